"""Parse JSON bodies with an explicit schema, flagging malformed ones instead of dropping them.

Single-quoted names and strings are accepted, and unquoted NaN, Infinity and -Infinity are doubles.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    forall,
    from_json,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from snapledger.contract import TRANSACTIONS, TableContract
from snapledger.functions.answers import is_success_status, strip_strings
from snapledger.functions.text import first_matching_name
from snapledger.sources.responses import deduplicate_attempts
from snapledger.sources.tables import FEED_RESPONSES

# Spark also parses these as doubles: other unquoted spellings, and any quoted non-finite value.
_OTHER_INFINITY = r"INF|\+Infinity"
_QUOTED_NON_NUMBER = r"""(?<=["'])(?:NaN|[+-]?(?:INF|Infinity))(?=\\?["'])"""
# Spark adds quotes when it reads an unquoted non-finite token into a string field.
_REQUOTED = r'\A"(NaN|-?Infinity)"\z'


def is_well_formed(body: Column) -> Column:
    """Return whether the body's first JSON value is an object or an array containing only objects.

    A typed parse cannot detect this: it ignores a syntax error inside a field like a type mismatch.
    Parsing with an empty struct converts nothing, so it is cheap and detects every syntax error.
    """
    all_objects = forall(from_json(body, "array<struct<>>"), lambda x: x.isNotNull())
    has_invalid_infinity = _contains_non_finite(body) & strip_strings(body).rlike(
        _OTHER_INFINITY
    )
    return coalesce(all_objects & ~has_invalid_infinity, lit(False))


def response_fault() -> Column:
    """Return 'failed' for a failed request, 'malformed' for an invalid non-blank body, or null."""
    body = col("body")
    is_malformed = ~is_well_formed(body) & ~_is_blank(body)
    return first_matching_name(
        {"failed": ~is_success_status(), "malformed": is_malformed}
    )


def parse_records(body: Column, schema: StructType, checked: bool = False) -> Column:
    """Parse a body into an array of records: empty if it is null or blank, null if malformed.

    Field names must match exactly, and unknown fields are dropped. Missing fields, and numeric or
    boolean fields of the wrong JSON type, become null without affecting the rest of the record.
    Set `checked` to skip the validation parse when the body is known not to be malformed.
    """

    def fix_non_finite(record: Column, reparsed_record: Column) -> Column:
        fields = {name: record[name] for name in schema.names}
        for field in schema:
            value = reparsed_record[field.name]
            if field.dataType == DoubleType():
                fields[field.name] = value
            elif field.dataType == StringType():
                unquoted = when(value.rlike(_REQUOTED), btrim(value, lit('"')))
                fields[field.name] = coalesce(unquoted, record[field.name])
        return struct(*(value.alias(name) for name, value in fields.items()))

    parsed = from_json(body, ArrayType(schema))
    # Reparse the few affected bodies with quoted non-finite values masked, leaving unquoted ones.
    reparsed = from_json(
        regexp_replace(body, _QUOTED_NON_NUMBER, "text"), ArrayType(schema)
    )
    corrected = zip_with(parsed, reparsed, fix_non_finite)
    records = when(_contains_non_finite(body), corrected).otherwise(parsed)
    well_formed = ~_is_blank(body) if checked else is_well_formed(body)
    return when(well_formed, records).when(_is_blank(body), array())


def parse_responses(
    responses: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Add a `fault` column. For valid responses, parse `body` into `records` and null it out."""
    is_valid = isnull("fault")
    records = _records_or_one_null(contract, checked=True)
    return responses.withColumn("fault", response_fault()).withColumns(
        {"records": when(is_valid, records), "body": when(~is_valid, col("body"))}
    )


def scan_json(
    pages: DataFrame, contract: TableContract = TRANSACTIONS, parsed: str | None = None
) -> DataFrame:
    """Explode `body` into one row per record, with `pos`, `malformed` and the wire schema fields.

    A malformed body yields one row of null fields, so the load fails instead of silently losing
    data. `parsed` names the records column if `parse_responses` has already produced one.
    """
    records = col(parsed) if parsed else _records_or_one_null(contract)
    passthrough_cols = [name for name in pages.columns if name not in ("body", parsed)]
    df = pages.select(*passthrough_cols, posexplode(records).alias("pos", "record"))
    return df.select(
        *passthrough_cols, "pos", isnull("record").alias("malformed"), "record.*"
    )


def read_json_folder(
    spark: SparkSession, folder: str, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Parse each file in `folder` as one body with `scan_json`, adding `file_path`."""
    files = spark.read.text(folder, wholetext=True)
    return scan_json(
        files.select("_metadata.file_path", col("value").alias("body")), contract
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all successful attempts, with malformed bodies flagged."""
    successes = FEED_RESPONSES.read(spark, data_dir).filter(is_success_status())
    return scan_json(deduplicate_attempts(successes, "body"))


def _records_or_one_null(contract: TableContract, checked: bool = False) -> Column:
    records = parse_records(col("body"), contract.wire_schema, checked)
    return coalesce(records, array(lit(None)))


def _contains_non_finite(body: Column) -> Column:
    return body.contains("NaN") | body.contains("Inf") | body.contains("INF")


def _is_blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"\A[ \t\r\n]*+\z")
