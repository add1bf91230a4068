"""Date expressions that are independent of the session time zone and parser policy."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring_index,
    unix_seconds,
    when,
)

from snapledger.contract import DATE_FORMATS, ISO_DATE

# Regex for each date format token. Year 0000 is not a valid calendar year.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_SEPARATORS = "-/."
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the whole string with the first format that yields a valid date, or return null.

    A format consists of yyyy, MM or M, and dd or d, in any order, separated by dashes, slashes or
    dots. Matching the pattern and then casting is several times faster than `try_to_date`, which
    incurs an exception on every failed parse.
    """
    return coalesce(
        *(_normalize_date_string(text, fmt).try_cast("date") for fmt in formats)
    )


def date_literal(value: date) -> Column:
    """Build a date literal. Passing a date to `F.lit` would convert it via the JVM's time zone."""
    return lit(value.isoformat()).cast("date")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def _normalize_date_string(text: Column, date_format: str) -> Column:
    """Reorder `text` as year-month-day, or return null if it does not match the format."""
    if date_format == ISO_DATE:
        return when(_matches_iso_format(text), text)
    separator, tokens = _split_format(date_format)
    pattern = re.escape(separator).join(
        _FORMAT_TOKEN_PATTERNS[token] for token in tokens
    )
    date_parts = {
        token[0]: substring_index(
            substring_index(text, separator, position), separator, -1
        )
        for position, token in enumerate(tokens, start=1)
    }
    reordered = concat_ws("-", date_parts["y"], date_parts["M"], date_parts["d"])
    return when(text.rlike(rf"\A{pattern}\z"), reordered)


def _matches_iso_format(text: Column) -> Column:
    """Check the most common format without a regex. The later cast validates the other digits."""
    return (
        (octet_length(text) == len(ISO_DATE))
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
        & ~text.startswith("0000")
    )


def _split_format(date_format: str) -> tuple[str, list[str]]:
    for separator in _SEPARATORS:
        tokens = date_format.split(separator)
        if set(tokens) <= set(_FORMAT_TOKEN_PATTERNS) and sorted(
            token[0] for token in tokens
        ) == list("Mdy"):
            return separator, tokens
    raise ValueError(f"unsupported date format: {date_format}")
