"""Streaming jobs that ingest records from feed responses and group failures into outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import StructType

from snapledger.errors import ColumnMismatchError
from snapledger.functions.answers import is_success_status
from snapledger.operators.conform import recompute_totals
from snapledger.operators.snapshots import filter_snapshots, snapshot_ids
from snapledger.quality.gates import quality_counts
from snapledger.sinks.table import Table
from snapledger.sources.json_records import parse_responses, scan_json
from snapledger.sources.responses import mask_api_keys
from snapledger.sources.tables import FEED_RESPONSES, WIRE_COLUMNS
from snapledger.streaming.runner import (
    Pace,
    append_idempotent,
    deduplicate_stream,
    is_batch_committed,
    drain_batch,
)
from snapledger.workspace import output_folder

OUTAGE_GAP_SECONDS = 600
OUTAGE_COLUMNS = (
    "snapshot_id bigint, started_at timestamp, ended_at timestamp, failed_attempts bigint, "
    "transport_errors bigint"
)
_ATTEMPT_COLUMNS = "snapshot_id bigint, request_id bigint, attempt int"
_COUNT_COLUMNS = ("record_count", "null_transaction_ids", "units")


class FeedLanding:
    """Landing tables for parsed `records`, rejected responses (`rejects`) and processed `attempts`.

    Record counts are stored with each attempt, so the summary never has to scan `records`.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        def open_table(name: str, *columns: str) -> Table:
            return Table(spark, f"{out_dir}/{name}", ", ".join(columns))

        self.records = open_table(
            "landed_records", _ATTEMPT_COLUMNS, "pos int", WIRE_COLUMNS
        )
        self.rejects = open_table(
            "rejected_answers", FEED_RESPONSES.columns, "fault string"
        )
        self.attempts = _open_attempts(
            spark, f"{out_dir}/handled_attempts", self.records
        )

    def take(self, responses: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, skipping attempts that an earlier batch already processed.

        `attempts` is written last, so a replay after a partial failure selects the same attempts.
        """
        processed = self.attempts.read()
        if self.attempts.parts:
            processed = filter_snapshots(processed, snapshot_ids(responses))
        new_responses = responses.distinct().join(
            processed, ["request_id", "attempt"], "left_anti"
        )
        parsed = _with_counts(parse_responses(new_responses)).persist()
        records = recompute_totals(
            scan_json(parsed.filter(isnull("fault")), parsed="records")
        )
        rejects = mask_api_keys(parsed.filter(isnotnull("fault")))
        try:
            append_idempotent(self.records, records, batch_id)
            append_idempotent(self.rejects, rejects, batch_id)
            append_idempotent(self.attempts, parsed, batch_id)
        finally:
            parsed.unpersist()

    def summary(self) -> DataFrame:
        """Return counts of attempts, rejected responses and ingested records per snapshot."""
        attempts = self.attempts.read()
        # Records from responses with a null snapshot ID are excluded from the record counts.
        has_snapshot_id = isnotnull("snapshot_id")
        totals = attempts.groupBy("snapshot_id").agg(
            count("*").alias("attempts"),
            count_if(col("fault") == "failed").alias("failed_attempts"),
            count_if(col("fault") == "malformed").alias("malformed_bodies"),
            *(
                F.sum(when(has_snapshot_id, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
        return totals.fillna(0)


def merge_outages(outages: DataFrame, failures: DataFrame) -> DataFrame:
    """Merge failed attempts into existing outages. A late failure may combine two outages.

    Failures in the same tumbling window of OUTAGE_GAP_SECONDS always belong to the same outage, so
    they are pre-aggregated. Each snapshot's window partition then has at most a few rows per hour.
    """
    time_bucket = window("fetched_at", f"{OUTAGE_GAP_SECONDS} seconds")
    bucketed_failures = failures.groupBy("snapshot_id", time_bucket).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("failed_attempts"),
        count_if(isnull("status")).alias("transport_errors"),
    )
    window_spec = Window.partitionBy("snapshot_id").orderBy("started_at")
    last_failure = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(last_failure)
    return (
        outages.unionByName(bucketed_failures.drop("window"))
        .withColumn("after_gap", gap_micros >= OUTAGE_GAP_SECONDS * 1_000_000)
        .withColumn("outage_no", count_if("after_gap").over(window_spec))
        .groupBy("snapshot_id", "outage_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failed_attempts").alias("failed_attempts"),
            F.sum("transport_errors").alias("transport_errors"),
        )
        .drop("outage_no")
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest feed responses into a landing table exactly once and return a per-snapshot summary."""
    landing = FeedLanding(spark, output_folder(spark, out_dir))
    pace.run(
        pace.follow(FEED_RESPONSES, spark, data_dir), landing.take, landing.attempts
    )
    return landing.summary()


def stream_feed_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return outages: each snapshot's failures, sessionized with a ten-minute gap."""
    outages = Table(spark, f"{output_folder(spark, out_dir)}/outages", OUTAGE_COLUMNS)

    def process_batch(failures: DataFrame, batch_id: int) -> None:
        if is_batch_committed(outages, batch_id):
            drain_batch(failures)
        else:
            outages.replace(merge_outages(outages.read(), failures), batch_id=batch_id)

    failed_responses = pace.follow(FEED_RESPONSES, spark, data_dir).filter(
        ~is_success_status()
    )
    deduplicated = deduplicate_stream(failed_responses.drop("url", "body", "error"))
    pace.run(deduplicated, process_batch, outages, "update")
    return outages.read()


def _with_counts(responses: DataFrame) -> DataFrame:
    quantities = array_compact("records.quantity")
    units = aggregate(quantities, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return responses.select(
        "*", *quality_counts(within="records"), units.alias("units")
    )


def _open_attempts(spark: SparkSession, path: str, records: Table) -> Table:
    """Open the attempts table, backfilling counts from `records` if it has the legacy schema."""
    legacy_ddl = f"{_ATTEMPT_COLUMNS}, fault string"
    schema = StructType.fromDDL(
        ", ".join([legacy_ddl, *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    )
    try:
        return Table(spark, path, schema)
    except ColumnMismatchError:
        attempts = Table(spark, path, legacy_ddl)
    key = struct("snapshot_id", "request_id", "attempt")
    units = F.sum("quantity").alias("units")
    counts = records.read().groupBy(key.alias("key")).agg(*quality_counts(), units)
    # If different responses share a key, join the counts to only one to avoid double counting.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("fault"))
    ranked = attempts.read().withColumn("place", row_number)
    backfilled = ranked.join(counts, (key == col("key")) & (col("place") == 1), "left")
    attempts.schema = schema
    attempts.replace(backfilled, **attempts.properties)
    return attempts
