"""Streaming jobs that deduplicate raw records and compute hourly data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, greatest, isnull, window

from snapledger.contract import TRANSACTIONS
from snapledger.operators.conform import trim_text
from snapledger.quality.gates import quality_counts, quality_verdict
from snapledger.sinks.table import Table
from snapledger.sources.tables import WIRE_TRANSACTIONS
from snapledger.streaming.runner import (
    Pace,
    deduplicate_stream,
    is_batch_committed,
    drain_batch,
)
from snapledger.workspace import output_folder

REQUIRED_FIELDS = ("user_id", "quantity", "price_per_unit", "transaction_date")


def append_distinct(records: DataFrame, table: Table, pace: Pace = Pace()) -> None:
    """Append each distinct record to `table` once, regardless of how late its duplicates arrive."""

    def process_batch(new_records: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            drain_batch(new_records)
        else:
            table.add_batch(table.stage(new_records), batch_id=batch_id)

    deduplicated = deduplicate_stream(trim_text(records.select(*table.schema.names)))
    pace.run(deduplicated, process_batch, table, "update")


def hourly_quality(records: DataFrame) -> DataFrame:
    """Run the quality check and count incomplete records for each UTC hour of `fetched_at`."""
    incomplete = count_if(greatest(*map(isnull, REQUIRED_FIELDS))).alias(
        "incomplete_records"
    )
    hour = window("fetched_at", "1 hour")["start"].alias("window_start")
    metrics = (
        records.select(hour, "*")
        .groupBy("window_start")
        .agg(*quality_counts(), incomplete)
    )
    return metrics.withColumn("verdict", quality_verdict())


def stream_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of records deduplicated across overlapping snapshots."""
    path = f"{output_folder(spark, out_dir)}/distinct_records"
    table = Table(spark, path, TRANSACTIONS.wire_schema)
    append_distinct(pace.follow(WIRE_TRANSACTIONS, spark, data_dir), table, pace)
    return table.read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return hourly quality metrics. Late records count in their event-time window."""
    metrics = hourly_quality(pace.follow(WIRE_TRANSACTIONS, spark, data_dir))
    table = Table(
        spark, f"{output_folder(spark, out_dir)}/hourly_quality", metrics.schema
    )
    pace.run(metrics, lambda batch_df, _: table.replace(batch_df), table, "complete")
    return table.read()
