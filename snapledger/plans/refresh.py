"""Full refreshes: a valid snapshot overwrites the table; a rejected one leaves it unchanged."""

import logging
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, explode, lit

from snapledger.contract import TRANSACTIONS, TableContract
from snapledger.functions.numbers import sum_money
from snapledger.operators.conform import validate_text_records, validate_wire_records
from snapledger.operators.snapshots import filter_snapshots, snapshot_ids
from snapledger.plans.quarantine import quarantine
from snapledger.plans.target import target_table
from snapledger.quality.audit import Audit, audit_snapshots
from snapledger.session import run_concurrently
from snapledger.sinks.table import Table
from snapledger.sources.csv_records import staged_records
from snapledger.sources.tables import (
    SNAPSHOT_MANIFESTS,
    STORED_TRANSACTIONS,
    WIRE_TRANSACTIONS,
)
from snapledger.workspace import output_folder

log = logging.getLogger(__name__)

_REFRESH_LOG_COLUMNS = (
    "snapshot_id bigint, published boolean, live_snapshot_id bigint, table_rows bigint, "
    "table_total decimal(20,2)"
)


def get_live_snapshot_id(table: Table) -> int | None:
    """Return the ID of the table's current snapshot, or None if no refresh has published one."""
    return table.properties.get("snapshot_id")


def read_live_rows(table: Table) -> DataFrame:
    """Read the table with the live `snapshot_id` as the first column."""
    return table.read().select(
        lit(get_live_snapshot_id(table)).cast("bigint").alias("snapshot_id"), "*"
    )


def filter_candidate_snapshots(df: DataFrame, table: Table) -> DataFrame:
    """Keep rows from newer snapshots and from the live snapshot, which may have changed."""
    live_id = get_live_snapshot_id(table)
    return df if live_id is None else df.filter(col("snapshot_id") >= live_id)


def refresh_table(
    table: Table,
    validated_df: DataFrame,
    quarantine_path: str,
    contract: TableContract = TRANSACTIONS,
    newest_only: bool = False,
    **properties: str,
) -> Audit:
    """Overwrite the table with each valid snapshot in order, never replacing a newer snapshot.

    Records that cause a snapshot to be rejected are quarantined. Valid snapshots are staged in one
    pass, so each overwrite only commits a new table version. `newest_only` skips intermediate
    snapshots. If no newer snapshot is valid, the live one is reloaded so that a rerun picks up its
    late or corrected records.
    """
    audit = audit_snapshots(validated_df, contract)
    for snapshot_id, rejection_reason in audit.refusals.items():
        if rejection_reason:
            log.warning("snapshot %d is refused: %s", snapshot_id, rejection_reason)

    live_id = get_live_snapshot_id(table)
    newer_ids = [
        snapshot_id
        for snapshot_id in audit.sound
        if live_id is None or snapshot_id > live_id
    ]
    reload_ids = [live_id] if live_id in audit.sound else []
    pending_ids = (newer_ids[-1:] if newest_only else newer_ids) or reload_ids
    pending_df = filter_snapshots(validated_df, pending_ids).select(
        "snapshot_id", "stored.*"
    )
    staged_parts, _ = run_concurrently(
        table.spark,
        lambda: table.stage(pending_df, split_by="snapshot_id") if pending_ids else {},
        lambda: quarantine(audit.refused_records, quarantine_path, audit.refusals),
    )
    for snapshot_id in pending_ids:
        table.publish(
            {"snapshot": staged_parts[str(snapshot_id)]},
            snapshot_id=snapshot_id,
            **properties,
        )
        log.info("snapshot %d is published", snapshot_id)
    return audit


def load_text_records(
    table: Table,
    records: DataFrame,
    quarantine_path: str,
    contract: TableContract = TRANSACTIONS,
) -> Audit:
    """Create the table if it does not exist and refresh it from snapshots read from CSV."""
    table.ensure()
    validated_df = validate_text_records(
        filter_candidate_snapshots(records, table), contract
    )
    return refresh_table(table, validated_df, quarantine_path, contract)


def csv_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the load job: refresh the table from each staged CSV snapshot and return its rows."""
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    records = staged_records(spark, data_dir, "snapshot_id")
    load_text_records(table, records, f"{out_dir}/quarantine_text")
    return read_live_rows(table)


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored table once per announced snapshot and log the table state after each."""
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    if not table.parts:
        table.replace(STORED_TRANSACTIONS.read(spark, data_dir))
    refresh_log = Table(spark, f"{out_dir}/refresh_log", _REFRESH_LOG_COLUMNS)
    manifests = SNAPSHOT_MANIFESTS.read(spark, data_dir)
    pending_ids = snapshot_ids(
        manifests.join(refresh_log.read(), "snapshot_id", "left_anti")
    )
    if pending_ids:
        records = filter_snapshots(WIRE_TRANSACTIONS.read(spark, data_dir), pending_ids)
        refresh_table(
            table,
            validate_wire_records(filter_candidate_snapshots(records, table)),
            f"{out_dir}/quarantine",
        )
        refresh_log.append(_measure_table_per_snapshot(table, pending_ids))
    return refresh_log.read()


def _measure_table_per_snapshot(table: Table, processed_ids: list[int]) -> DataFrame:
    """Compute the table's row count and total as of each processed snapshot."""
    parts_by_snapshot = {
        version.properties.get("snapshot_id"): version.parts
        for version in table.history()
    }

    def get_live_id_as_of(snapshot_id: int) -> int | None:
        return max(
            (
                live_id
                for live_id in parts_by_snapshot.keys() - {None}
                if live_id <= snapshot_id
            ),
            default=None,
        )

    def compute_metrics(live_id: int | None, snapshots: list[int]) -> DataFrame:
        metrics_df = table.read(parts_by_snapshot.get(live_id, {})).agg(
            lit(live_id).cast("bigint").alias("live_snapshot_id"),
            count("*").alias("table_rows"),
            sum_money("total_price").alias("table_total"),
        )
        return metrics_df.withColumn("snapshot_id", explode(lit(snapshots)))

    metrics_dfs = (
        compute_metrics(live_id, list(snapshots))
        for live_id, snapshots in groupby(processed_ids, get_live_id_as_of)
    )
    is_published = equal_null("live_snapshot_id", "snapshot_id")
    return reduce(DataFrame.union, metrics_dfs).withColumn("published", is_published)
