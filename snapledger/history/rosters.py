"""Roster membership history, derived from each source's usable polls.

The data can be skewed: one source may account for a large share of polls, and one person may
appear in all of them. To avoid windows partitioned by source or person, polls are numbered using
range partitioning and then self-joined on that number to compare consecutive polls.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    stack,
    substr,
    substring_index,
    transform,
    when,
)

from snapledger.functions.dates import utc_date
from snapledger.operators.keys import last_per_key
from snapledger.operators.running import with_running_totals
from snapledger.sources.roster import POLL_COLUMNS, POLL_ORDER, get_usable_polls
from snapledger.sources.tables import ROSTER_RESPONSES
from snapledger.workspace import materialize


def get_roster_changes(polls: DataFrame) -> DataFrame:
    """Return one row per poll and (name, craft) added or removed since the previous poll."""
    poll_pairs = _join_previous_poll(_add_poll_number(polls)).filter(col("poll_no") > 1)
    unpivot_expr = stack(
        lit(2),
        lit("boarded"),
        _added_roster_keys(),
        lit("left"),
        _removed_roster_keys(),
    )
    changes = poll_pairs.select(*POLL_COLUMNS, unpivot_expr.alias("change", "seats"))
    return changes.withColumn("seat", explode("seats")).select(
        "request_id",
        *_parse_roster_key(col("seat")),
        "source_id",
        "fetched_at",
        "change",
    )


def sessionize_stays(polls: DataFrame) -> DataFrame:
    """Return one row per maximal run of a source's consecutive polls listing a (name, craft).

    Only the first and last poll of each run are exploded into rows, so downstream work scales
    with the number of stays rather than the number of roster entries.
    """
    is_last_poll = col("poll_no") == col("poll_no_total")
    current_cols = ["poll_no", "fetched_at"]
    previous_cols = [col("poll_no") - 1, "previous_at"]
    unpivot_expr = stack(
        lit(3),
        *[lit("begins"), *current_cols, _added_roster_keys()],
        *[lit("ends"), *previous_cols, _removed_roster_keys()],
        *[lit("goes on"), *current_cols, when(is_last_poll, col("aboard"))],
    )
    is_start = col("mark") == "begins"
    boundaries = (
        _join_previous_poll(_add_poll_number(polls))
        .select("source_id", unpivot_expr.alias("mark", "at_poll", "at_time", "seats"))
        .select(
            "source_id", explode("seats").alias("seat"), "mark", "at_poll", "at_time"
        )
    )
    numbered_boundaries = with_running_totals(
        boundaries,
        ["at_poll", "mark"],
        {"stay_no": is_start.cast("int")},
        ["source_id", "seat"],
    )
    aggregations = {
        "first_seen": F.min("at_time"),
        "last_seen": F.max("at_time"),
        "polls": F.max("at_poll") - F.min("at_poll") + 1,
        "ongoing": bool_or(col("mark") == "goes on"),
    }
    group_cols = [
        "source_id",
        *_parse_roster_key(col("seat")),
        col("stay_no").cast("int"),
    ]
    return numbered_boundaries.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def daily_occupancy(polls: DataFrame) -> DataFrame:
    """Count the people aboard each craft in the latest poll per source and UTC date."""
    dated_polls = polls.withColumn("poll_date", utc_date("fetched_at"))
    latest_polls = last_per_key(dated_polls, ["source_id", "poll_date"], POLL_ORDER)
    _, craft = _parse_roster_key(col("seat"))
    return (
        # Compare before the explode to avoid copying the whole array into each person's row.
        latest_polls.withColumn("count_agrees", col("number") == array_size("people"))
        .withColumn("seat", explode(_roster_keys()))
        .groupBy("source_id", "poll_date", craft, "count_agrees")
        .agg(count("*").alias("aboard"))
        .select("source_id", "poll_date", "craft", "aboard", "count_agrees")
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who boarded or left each craft between consecutive usable roster polls."""
    return get_roster_changes(get_usable_polls(ROSTER_RESPONSES.read(spark, data_dir)))


def roster_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's continuous stays aboard a craft. Unusable polls do not end a stay."""
    return sessionize_stays(get_usable_polls(ROSTER_RESPONSES.read(spark, data_dir)))


def craft_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report craft occupancy per source and day, and whether the reported headcount matches."""
    return daily_occupancy(get_usable_polls(ROSTER_RESPONSES.read(spark, data_dir)))


def _roster_keys() -> Column:
    """Encode a poll's distinct, non-null (name, craft) pairs as "<length of name>:<name><craft>".

    Spark uses hashing for set operations on string arrays, but compares struct arrays pairwise.
    """

    def encode_key(person: Column) -> Column:
        name = person["name"]
        return concat(F.length(name).cast("string"), lit(":"), name, person["craft"])

    return array_distinct(array_compact(transform("people", encode_key)))


def _parse_roster_key(key: Column) -> tuple[Column, Column]:
    length_prefix = substring_index(key, ":", 1)
    start = F.length(length_prefix) + 2
    length = length_prefix.cast("int")
    name = substr(key, start, length)
    craft = substr(key, start + length)
    return name.alias("name"), craft.alias("craft")


def _add_poll_number(polls: DataFrame) -> DataFrame:
    rosters = materialize(polls.select(*POLL_COLUMNS, _roster_keys().alias("aboard")))
    return with_running_totals(
        rosters, POLL_ORDER, {"poll_no": lit(1)}, within=["source_id"]
    )


def _join_previous_poll(numbered_polls: DataFrame) -> DataFrame:
    previous_polls = numbered_polls.select(
        "source_id",
        (col("poll_no") + 1).alias("poll_no"),
        col("fetched_at").alias("previous_at"),
        col("aboard").alias("previously_aboard"),
    )
    return numbered_polls.join(previous_polls, ["source_id", "poll_no"], "left")


def _added_roster_keys() -> Column:
    return array_except("aboard", coalesce("previously_aboard", array()))


def _removed_roster_keys() -> Column:
    return array_except("previously_aboard", "aboard")
