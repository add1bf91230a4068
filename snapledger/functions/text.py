"""Text expressions."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    trim,
    when,
)


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty. Tabs and line breaks are preserved."""
    return nullif(trim(text), lit(""))


def is_too_long(text: Column, max_length: int) -> Column:
    """Check whether `text` exceeds `max_length` code points after trimming spaces.

    The byte length needs no scan of the string and short-circuits the check for most values.
    """
    return (octet_length(text) > max_length) & (length(trim(text)) > max_length)


def parse_flag(text: Column | str) -> Column:
    """Return true only for "true", ignoring case. A cast would also accept "yes", "t" and "1"."""
    return coalesce(trim(text).rlike(r"(?i)\Atrue\z"), lit(False))


def fold_label(label: Column | str) -> Column:
    """Lowercase a label and normalize its whitespace so that variants compare equal."""
    return lower(trim(regexp_replace(label, r"[ \t\r\n\xA0]+", " ")))


def format_template(template: str, **values: Column) -> Column:
    """Render a `{name}` template. Propagates nulls, whereas `format_string` prints "null"."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [lit(literal)] if name is None else [lit(literal), values[name]]
    return concat(*parts)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, comma-separated in the given order; '' if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, defaulting to `otherwise`."""
    (first_name, first_condition), *rest = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
