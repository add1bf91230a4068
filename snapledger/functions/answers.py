"""Column expressions for HTTP responses and their JSON bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, regexp_replace
from pyspark.sql.types import DataType

MASK = "***"
STRING_TAG = "s"

# Spark's JSON parser accepts single quotes and NaN by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures a string literal's opening quote (single or double), then the rest of the literal.
_STRING_LITERAL_PATTERN = (
    r"""(["'])((?<=")(?:[^"\\]++|\\.)*+"|(?<=')(?:[^'\\]++|\\.)*+')"""
)


def is_success_status(status_col: str = "status") -> Column:
    """Check that a response was received with a status below 400. Never returns null."""
    return col(status_col).isNotNull() & (col(status_col) < 400)


def mask_api_key(text: Column | str) -> Column:
    """Mask the value of every `key` query parameter in a URL or a message containing one."""
    return regexp_replace(text, "([?&]key=)[^& ]*", f"$1{MASK}")


def from_strict_json(text: Column, schema: DataType | str) -> Column:
    """Parse the first JSON value in `text` using the given schema."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def tag_strings(json_text: Column) -> Column:
    """Prefix every string literal in JSON text with STRING_TAG, including object keys.

    When parsed as strings, the number 1 and the string "1" are indistinguishable. After tagging,
    the first character of any parsed value identifies its JSON type.
    """
    return regexp_replace(json_text, _STRING_LITERAL_PATTERN, f"$1{STRING_TAG}$2")


def strip_strings(json_text: Column) -> Column:
    """Remove all string literals from JSON text."""
    return regexp_replace(json_text, _STRING_LITERAL_PATTERN, "")
