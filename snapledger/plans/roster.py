"""Roster pipeline: turn polled API responses into one message per person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from snapledger.functions.answers import is_success_status
from snapledger.functions.dates import utc_date
from snapledger.functions.text import format_template
from snapledger.sinks.table import Table
from snapledger.sources.http import Transport, poll_sources
from snapledger.sources.roster import (
    PERSON,
    deduplicate_polls,
    fallback_list,
    parse_polls,
    get_usable_polls,
    with_fallback,
)
from snapledger.sources.tables import ROSTER_FALLBACK, ROSTER_RESPONSES
from snapledger.workspace import output_folder

# Message template and its default closing greeting.
MESSAGE_TEMPLATE = "{name} is currently in space flying on the {craft}! {greeting}"
GREETING = "Hello! :)"

ROSTER_RETRIES = 3
RESPONSES_TABLE = "roster_answers"
ROSTER_COLUMNS = (
    "source_id bigint, request_id bigint, fetched_at timestamp, number int, "
    f"people array<{PERSON}>, used_fallback boolean"
)
_MESSAGE_COLUMNS = (
    "request_id bigint, pos bigint, message string, used_fallback boolean"
)


def message(greeting: str = GREETING) -> Column:
    """Build the message from the `name` and `craft` columns; null if either is null."""
    name, craft = col("name"), col("craft")
    return format_template(
        MESSAGE_TEMPLATE, name=name, craft=craft, greeting=lit(greeting)
    )


def explode_people(rosters: DataFrame) -> DataFrame:
    """Explode `people` into one row per person with a zero-based `pos`, `craft` and `name`."""
    passthrough_cols = [name for name in rosters.columns if name != "people"]
    exploded_df = rosters.select(
        *passthrough_cols, posexplode("people").alias("pos", "person")
    )
    return exploded_df.select(*passthrough_cols, "pos", "person.*")


def publish_rosters(
    responses: DataFrame, fallback_df: DataFrame, out_dir: str
) -> DataFrame:
    """Append each new poll's head count and people list to `rosters` and return the full table."""
    rosters_table = Table(responses.sparkSession, f"{out_dir}/rosters", ROSTER_COLUMNS)
    new_polls = deduplicate_polls(responses).join(
        rosters_table.read(), "request_id", "left_anti"
    )
    rosters_table.add_batch(
        rosters_table.stage(with_fallback(parse_polls(new_polls), fallback_df))
    )
    return rosters_table.read()


def poll_rosters(
    polls: DataFrame,
    fallback_df: DataFrame,
    out_dir: str,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll the sources, publish the rosters and return poll metrics per UTC date.

    `polls` has a unique request_id, a source_id and a url. Responses are saved to `roster_answers`.
    """
    responses = poll_sources(polls, f"{out_dir}/{RESPONSES_TABLE}", transport)
    failure_flags = responses.select(
        "request_id", (~is_success_status()).alias("failed")
    )
    incomplete_people = F.filter(
        "people", lambda person: person["name"].isNull() | person["craft"].isNull()
    )
    return (
        publish_rosters(responses, fallback_df, out_dir)
        .join(failure_flags, "request_id")
        .groupBy(utc_date("fetched_at").alias("poll_date"))
        .agg(
            count("*").alias("polls"),
            count_distinct("source_id").alias("sources"),
            count_if("failed").alias("failed_fetches"),
            count_if("used_fallback").alias("fallbacks"),
            F.sum("number").alias("head_count"),
            F.sum(array_size("people")).alias("listed"),
            F.sum(array_size(incomplete_people)).alias("incomplete"),
        )
    )


def announce_rosters(
    responses: DataFrame, fallback_df: DataFrame, out_dir: str, greeting: str = GREETING
) -> DataFrame:
    """Append new polls to the `rosters` and `messages` tables and return all messages.

    `rosters` stores each poll's head count and people list for downstream jobs. Each table skips
    polls it already contains, so reruns are idempotent even after a failure between the two writes.
    """
    rosters = publish_rosters(responses, fallback_df, out_dir)
    messages_table = Table(
        responses.sparkSession, f"{out_dir}/messages", _MESSAGE_COLUMNS
    )
    people = explode_people(
        rosters.join(messages_table.read(), "request_id", "left_anti")
    )
    fallback_pos = when(
        col("used_fallback"), get(fallback_list(fallback_df), "pos")["pos"]
    )
    new_messages = people.withColumns(
        {"pos": coalesce(fallback_pos, "pos"), "message": message(greeting)}
    )
    messages_table.add_batch(messages_table.stage(new_messages))
    return messages_table.read()


def roster_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    greeting: str = GREETING,
) -> DataFrame:
    """Run the roster pipeline on the landed polls and return one message per poll and person."""
    responses = ROSTER_RESPONSES.read(spark, data_dir)
    fallback_df = ROSTER_FALLBACK.read(spark, data_dir)
    return announce_rosters(
        responses, fallback_df, output_folder(spark, out_dir), greeting
    )


def fan_out(spark: SparkSession, data_dir: str, greeting: str = GREETING) -> DataFrame:
    """Return one indexed row per person in each usable poll, all with the same greeting."""
    people = explode_people(get_usable_polls(ROSTER_RESPONSES.read(spark, data_dir)))
    return people.select(
        "request_id", "pos", "craft", "name", lit(greeting).alias("greeting")
    )


def format_message(
    spark: SparkSession, data_dir: str, greeting: str = GREETING
) -> DataFrame:
    """Return the message and mention count for each name and craft in the usable polls."""
    mention_counts = (
        fan_out(spark, data_dir)
        .groupBy("name", "craft")
        .agg(count("*").alias("mentions"))
    )
    return mention_counts.withColumn("message", message(greeting))
