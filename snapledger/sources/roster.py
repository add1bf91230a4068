"""Parse roster poll responses: JSON envelopes containing a head count and a list of people."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from snapledger.functions.answers import (
    STRING_TAG,
    from_strict_json,
    is_success_status,
    tag_strings,
)
from snapledger.functions.hints import evaluate_once
from snapledger.functions.text import first_matching_name
from snapledger.sources.tables import ROSTER_FALLBACK, ROSTER_RESPONSES

PERSON = "struct<craft: string, name: string>"
ENVELOPE = f"struct<number: int, people: array<{PERSON}>>"
POLL_COLUMNS = ("request_id", "source_id", "fetched_at")
POLL_ORDER = ("fetched_at", "request_id")

# Randomized so that it cannot collide with a field name in a response body.
_END_SENTINEL = f"end_{uuid4().hex}"


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    """Return one row per poll with its `status` and `body`, dropping duplicates."""
    return responses.select(*POLL_COLUMNS, "status", "body").distinct()


def parse_polls(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per poll, with POLL_COLUMNS, `number`, `people` and `fault`.

    `fault` is 'fetch_failed', 'bad_json' or 'missing_key', or null for a valid poll. The head count
    is not validated against the list, and an empty list is valid.
    """
    body = col("body")
    typed_df = deduplicate_polls(responses).withColumn(
        "typed",
        when(
            is_success_status() & _is_single_json_object(body),
            from_strict_json(body, ENVELOPE),
        ),
    )
    needs_reparse = isnotnull("typed") & isnull("typed.people")
    envelope = when(needs_reparse, _parse_people_individually(body)).otherwise(
        col("typed")
    )
    fault = first_matching_name(
        {
            "fetch_failed": ~is_success_status(),
            "bad_json": isnull("envelope"),
            "missing_key": isnull("envelope.number") | isnull("envelope.people"),
        }
    )
    parsed_df = typed_df.select(
        *POLL_COLUMNS, "status", evaluate_once(envelope).alias("envelope")
    )
    return parsed_df.select(
        *POLL_COLUMNS, "envelope.number", "envelope.people", fault.alias("fault")
    )


def get_usable_polls(responses: DataFrame) -> DataFrame:
    """Return only the valid polls, without applying the fallback."""
    return (
        parse_polls(responses.filter(is_success_status()))
        .filter(isnull("fault"))
        .drop("fault")
    )


def read_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Read a fallback roster from a JSON file holding an array of `craft` and `name` objects."""
    people = from_json("value", f"array<{PERSON}>", {"mode": "FAILFAST"})
    exploded_df = spark.read.text(path, wholetext=True).select(posexplode(people))
    return exploded_df.select(col("pos").cast("bigint"), "col.craft", "col.name")


def fallback_list(fallback: DataFrame) -> Column:
    """Return the fallback roster as a scalar subquery: a (pos, craft, name) array sorted by pos."""
    return fallback.agg(
        sort_array(collect_list(struct("pos", "craft", "name")))
    ).scalar()


def with_fallback(polls: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill `people` and `number` from the fallback where `fault` is set; add `used_fallback`."""
    has_fault = isnotnull("fault")
    people = transform("_fallback", lambda entry: entry.dropFields("pos"))
    return (
        polls.withColumn("_fallback", when(has_fault, fallback_list(fallback)))
        .withColumns(
            {
                "number": when(has_fault, array_size("_fallback")).otherwise(
                    col("number")
                ),
                "people": when(has_fault, people).otherwise(col("people")),
                "used_fallback": has_fault,
            }
        )
        .drop("_fallback")
    )


def envelope_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's head count and people, or the fallback roster and why it was used."""
    return _read_rosters(spark, data_dir).select(
        "request_id",
        "number",
        "people",
        array_size("people").alias("listed"),
        col("fault").alias("fallback_reason"),
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fallback usage per source: polls by reason, and people taken from the fallback."""
    fault = col("fault")
    fallback_size = when(col("used_fallback"), array_size("people")).otherwise(0)
    return (
        _read_rosters(spark, data_dir)
        .groupBy("source_id")
        .agg(
            count("*").alias("polls"),
            count_if(fault == "fetch_failed").alias("fetch_failed"),
            count_if(fault == "bad_json").alias("bad_json"),
            count_if(fault == "missing_key").alias("missing_key"),
            F.sum(array_size("people")).alias("people_listed"),
            F.sum(fallback_size).alias("people_from_fallback"),
        )
    )


def _read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = parse_polls(ROSTER_RESPONSES.read(spark, data_dir))
    return with_fallback(polls, ROSTER_FALLBACK.read(spark, data_dir))


def _is_single_json_object(body: Column) -> Column:
    """Return whether the body is a single JSON object with no trailing content.

    The parser stops after one value, so the body is wrapped in an array and followed by a sentinel
    element that is only reached if nothing trails the object.
    """
    schema = f"array<struct<{_END_SENTINEL}: int>>"
    suffix = f',{{"{_END_SENTINEL}": 1}}]'
    wrapped = from_strict_json(concat(lit("["), body, lit(suffix)), schema)
    return wrapped == from_strict_json(lit("[{}" + suffix), schema)


def _parse_people_individually(body: Column) -> Column:
    """Parse `people` element by element (slow path), so only non-object elements become null."""
    raw = from_strict_json(body, "number int, people array<string>")
    tagged_name = f"{STRING_TAG}people"
    tagged = from_strict_json(tag_strings(body), f"{tagged_name} array<string>")
    people = zip_with(
        raw["people"],
        tagged[tagged_name],
        lambda text, tag: when(tag.startswith("{"), from_strict_json(text, PERSON)),
    )
    return struct(raw["number"].alias("number"), people.alias("people"))
