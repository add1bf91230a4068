"""Refresh the target table to the latest valid snapshot as completion notifications arrive."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.conform import validate_wire_records
from snapledger.operators.snapshots import filter_snapshots, snapshot_ids
from snapledger.plans.refresh import read_live_rows, refresh_table
from snapledger.plans.target import target_table
from snapledger.sinks.table import Table
from snapledger.sources.tables import SNAPSHOT_MANIFESTS, WIRE_TRANSACTIONS
from snapledger.streaming.runner import Pace
from snapledger.workspace import output_folder


def verdict_table(spark: SparkSession, out_dir: str) -> Table:
    """Open the table that stores each processed snapshot's rejection reason (null if valid)."""
    return Table(
        spark, f"{out_dir}/snapshot_verdicts", "snapshot_id bigint, refusal string"
    )


def process_snapshot_notifications(
    notifications: DataFrame, records: DataFrame, out_dir: str
) -> None:
    """Audit unprocessed snapshots and publish the latest valid one.

    Audit results are written last, so a restart before that point repeats the work idempotently.
    """
    spark = records.sparkSession
    audit_table = verdict_table(spark, out_dir)
    pending_ids = snapshot_ids(
        notifications.join(audit_table.read(), "snapshot_id", "left_anti")
    )
    if not pending_ids:
        return
    validated = validate_wire_records(filter_snapshots(records, pending_ids))
    table = target_table(spark, out_dir)
    audit = refresh_table(table, validated, f"{out_dir}/quarantine", newest_only=True)
    reasons = [audit.refusals.get(snapshot_id, "empty") for snapshot_id in pending_ids]
    results = pa.table(
        {"snapshot_id": pending_ids, "refusal": pa.array(reasons, pa.string())}
    )
    audit_table.append(spark.createDataFrame(results))


def snapshot_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Refresh and return the target table, tolerating replayed and late snapshot notifications."""
    out_dir = output_folder(spark, out_dir)

    def process_batch(notifications: DataFrame, batch_id: int) -> None:
        process_snapshot_notifications(
            notifications, WIRE_TRANSACTIONS.read(spark, data_dir), out_dir
        )

    stream = pace.follow(SNAPSHOT_MANIFESTS, spark, data_dir).select("snapshot_id")
    pace.run(stream, process_batch, verdict_table(spark, out_dir))
    return read_live_rows(target_table(spark, out_dir))
