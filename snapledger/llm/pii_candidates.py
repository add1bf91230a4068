"""Extract candidate PII spans and compute their format and context features.

Each generator scans the full text independently, so spans may overlap. The patterns limit
backtracking, which keeps matching linear and avoids stack overflows on long alphanumeric runs.
"""

from collections.abc import Callable
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from snapledger.llm.lists import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "birth_date", "secret")

_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 63
_OBFUSCATED_AT_PATTERN = r" ?[\[(](?i:at)[\])] ?"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(](?i:dot)[\])] ?| dot )"
_DIGITS = tuple("0123456789")

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
PII_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|client|server|addr|adresse|login",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobil|cell|fax|handy|\btél|móvil|llam",
    "national_id": r"ssn|social|\btax|national|steuer|sécu",
    "bank_account": "iban|account|bank|konto|compte|cuenta",
    "birth_date": r"born|birth|\bdob|gebo|geburt|\bnée?\b|naissance|naci",
    "secret": "password|passwd|pwd|secret|token|key|bearer|auth|passwort|passe|contraseña|clave",
}
# Context keywords that precede non-PII numbers.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|sku|\bpart|serial|ticket|\bref|version|release|publish|updated|commit"
    r"|checksum|sha-?\d|md5|digest|build|price|total|page|bestell|commande|pedido"
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the trailing check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return when(length(digits).between(13, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII, with a substring prefilter.

    Every match contains one of `hints`, so texts without any are skipped. A match that passes the
    `certain` validator is a base span. All other matches are scored by the classifier.
    """

    kind: str
    hints: tuple[str, ...]
    pattern: str
    certain: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        ("@",),
        # A leftmost match either starts a run of these characters or directly follows the last match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", _DIGITS, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", _DIGITS, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", ("+",), r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        ("[", "(", " dot "),
        rf"(?<![\w.+-])[\w.+-]++(?:{_OBFUSCATED_AT_PATTERN}[\w-]++(?:(?:\.|{_OBFUSCATED_DOT_PATTERN})[\w-]++)++"
        rf"| at [\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip", (":",), r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card", _DIGITS, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        _DIGITS,
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,}+(?!\w)",
    ),
    CandidateGenerator(
        "national_id", _DIGITS, r"(?<!\w)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)"
    ),
    CandidateGenerator(
        "bank_account",
        _DIGITS,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", _DIGITS, r"(?<!\w)[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?!\w)"
    ),
    CandidateGenerator(
        "secret", _DIGITS, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"
    ),
    CandidateGenerator("secret", ("AKIA",), r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"),
    CandidateGenerator("secret", (":", "="), r"""(?<=[:=] ?["']?)[^\s"',;:=]{6,}+"""),
)


def extract_candidates(text: Column) -> Column:
    """Return an array of (generator, kind, base, start, end, value, before, after) structs.

    `kind` is an index into `KINDS`. Offsets are zero-based, in code points, and end exclusive.
    """
    matches_by_hints = {}
    for generator_id, generator in enumerate(CANDIDATE_GENERATORS):
        values = regexp_extract_all(text, lit(generator.pattern), 0)
        matches = struct(lit(generator_id).alias("generator"), values.alias("values"))
        matches_by_hints.setdefault(generator.hints, []).append(matches)
    prefiltered_matches = [
        when(reduce(or_, map(text.contains, hints)), array(matches))
        for hints, matches in matches_by_hints.items()
    ]
    results = flatten(array_compact(array(prefiltered_matches)))
    non_empty = F.filter(results, lambda matches: size(matches["values"]) > 0)
    return flatten(
        transform(
            non_empty,
            lambda m: _matches_to_candidates(text, m["generator"], m["values"]),
        )
    )


def features(candidate: Column) -> Column:
    """Return an array of small integer features for a candidate's format and surrounding text."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def distance_to_keyword(pattern: str) -> Column:
        distance = length(regexp_replace(before, f"(?sU)^.*(?:{pattern})", ""))
        return when(distance < length(before), distance).otherwise(_MAX_FEATURE_VALUE)

    same_kind_distances = [
        when(
            candidate["kind"] == kind_index,
            distance_to_keyword(PII_CONTEXT_PATTERNS[kind]),
        )
        for kind_index, kind in enumerate(KINDS)
    ]
    feature_cols = [
        *(
            candidate["generator"] == generator_id
            for generator_id in range(len(CANDIDATE_GENERATORS))
        ),
        length(value),
        *map(
            count_matches,
            (
                "[0-9]",
                "[a-z]",
                "[A-Z]",
                "[g-zG-Z]",
                "[0-9]+",
                " ",
                r"\.",
                "-",
                ":",
                "/",
            ),
        ),
        count_matches(r"[\[(]"),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        value.rlike(r"^\(?0"),
        value.rlike("^(?:AKIA|gh[opsu]_|sk[_-]|xox[bp]-)"),
        _is_card(value),
        coalesce(*same_kind_distances),
        distance_to_keyword("|".join(PII_CONTEXT_PATTERNS.values())),
        distance_to_keyword(NON_PII_CONTEXT_PATTERN),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"[0-9+][ .:/)-]{0,2}\z"),
        after.rlike("^[ .:/-]?[0-9]"),
        before.rlike(r"[a-z_]\z") | after.rlike("^[A-Za-z_]"),
    ]
    return array(
        [least(column.cast("int"), lit(_MAX_FEATURE_VALUE)) for column in feature_cols]
    )


def _matches_to_candidates(
    text: Column, generator_id: Column, values: Column
) -> Column:
    """Convert a generator's matches to candidates. Offsets are prefix sums of match and gap lengths."""
    kind = lit([KINDS.index(generator.kind) for generator in CANDIDATE_GENERATORS])[
        generator_id
    ]
    pattern = lit([generator.pattern for generator in CANDIDATE_GENERATORS])[
        generator_id
    ]

    def is_base(value: Column) -> Column:
        checks = [
            when(generator_id == index, generator.certain(value))
            for index, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.certain
        ]
        return coalesce(*checks, lit(False))

    def build_candidates(gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                generator_id.alias("generator"),
                kind.alias("kind"),
                is_base(value).alias("base"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            prefix_scan(segment_lengths, add), lambda ends: build_candidates(gaps, ends)
        )

    return let(split(text, pattern), locate_matches)
