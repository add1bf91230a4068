"""Reload the table on demand to pick up late records or restore an older snapshot.

Unlike a full refresh, a requested run proceeds regardless of which snapshot is live.
"""

import logging
import time
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from snapledger.errors import LoadRefused
from snapledger.functions.numbers import sum_money
from snapledger.operators.conform import validate_wire_records, invalid_records
from snapledger.operators.snapshots import (
    find_changed_snapshots,
    filter_snapshots,
    compute_snapshot_fingerprints,
)
from snapledger.plans.refresh import get_live_snapshot_id
from snapledger.plans.target import target_table
from snapledger.quality.audit import audit_snapshots
from snapledger.quality.gates import check_quality, enforce_quality
from snapledger.session import run_concurrently
from snapledger.sinks.table import Table
from snapledger.sources.tables import SNAPSHOT_MANIFESTS, WIRE_TRANSACTIONS
from snapledger.workspace import output_folder

log = logging.getLogger(__name__)

_LOG_COLUMNS = (
    "announced_at timestamp, snapshot_id bigint, published boolean, live_snapshot_id bigint, "
    "loaded_at timestamp, table_rows bigint, table_total decimal(20,2)"
)
_TIMESTAMP_COLUMNS = ("announced_at", "loaded_at")


class RunRequest(NamedTuple):
    """A request to load a snapshot's records as of `announced_at`, in epoch microseconds."""

    announced_at: int
    snapshot_id: int

    @property
    def name(self) -> str:
        return f"{self.snapshot_id}_at_{self.announced_at}"


def process_run_requests(
    records: DataFrame, requests: Sequence[RunRequest], out_dir: str, **log_properties
) -> list[bool]:
    """Process runs in order, log the table state after each, and return whether each was published.

    All runs are validated in one pass and staged in another. Each valid run then atomically
    overwrites the table. Invalid records from rejected runs go to `quarantine_reruns`. A repeated
    run keeps its existing log entry until the table has been overwritten.
    """
    spark = records.sparkSession
    table = target_table(spark, out_dir)
    table.ensure()
    audit = audit_snapshots(
        validate_wire_records(_assign_records_to_runs(records, requests))
    )
    invalid_df = invalid_records(audit.refused_records).withColumnsRenamed(
        {"snapshot_id": "run", "of_snapshot": "snapshot_id"}
    )
    quarantine_table = Table(
        spark, f"{out_dir}/quarantine_reruns", invalid_df.schema, partition_by="run"
    )
    valid_requests = [request for request in requests if request.name in audit.sound]

    def stage_valid_runs() -> dict[str, str]:
        valid_df = validate_wire_records(
            _assign_records_to_runs(records, valid_requests)
        ).select("snapshot_id", "stored.*")
        return table.stage(valid_df, split_by="snapshot_id")

    staged_parts, _ = run_concurrently(
        spark,
        stage_valid_runs if valid_requests else dict,
        lambda: quarantine_table.replace_partitions(
            invalid_df, clear=[request.name for request in requests]
        ),
    )

    total = sum_money("total_price").alias("total")
    metrics = check_quality(table.read(), total).first() if table.parts else None
    run_log = _open_run_log(spark, out_dir)
    unchanged_requests = _read_logged_requests(run_log)
    entries = []
    for request in requests:
        if request in valid_requests:
            parts = {"snapshot": staged_parts[request.name]}
            table.publish(
                parts, snapshot_id=request.snapshot_id, loaded_at=request.announced_at
            )
            metrics = enforce_quality(table.read(), total)
            unchanged_requests = set()
        else:
            rejection_reason = audit.refusals.get(request.name, "empty")
            log.warning("run %s is refused: %s", request.name, rejection_reason)
        if request not in unchanged_requests:
            table_totals = (
                (metrics.record_count, metrics.total) if metrics else (0, Decimal(0))
            )
            live_metadata = get_live_snapshot_id(table), table.properties.get(
                "loaded_at"
            )
            entries.append(
                (*request, request in valid_requests, *live_metadata, *table_totals)
            )
    properties = {**run_log.properties, **log_properties}
    run_log.replace(_upsert_log_entries(run_log.read(), entries), **properties)
    return [request in valid_requests for request in requests]


def reload_snapshot(records: DataFrame, snapshot_id: int, out_dir: str) -> None:
    """Overwrite the table with a snapshot's current records, or raise LoadRefused."""
    if not all(
        process_run_requests(
            records, [RunRequest(time.time_ns() // 1000, snapshot_id)], out_dir
        )
    ):
        raise LoadRefused(
            f"snapshot {snapshot_id} is empty or unsound; see quarantine_reruns"
        )


def manual_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the table as of each manifest's announcement time and log each run's result.

    Subsequent calls resume from the first manifest that is new or whose snapshot has changed.
    """
    out_dir = output_folder(spark, out_dir)
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    run_log = _open_run_log(spark, out_dir)
    manifest_requests = _collect_requests(SNAPSHOT_MANIFESTS.read(spark, data_dir))
    logged_requests = _read_logged_requests(run_log)
    fingerprints = compute_snapshot_fingerprints(records)
    changed_ids = find_changed_snapshots(
        fingerprints, run_log.properties.get("snapshots", {})
    )
    if pending_requests := [
        request
        for request in manifest_requests
        if request not in logged_requests or request.snapshot_id in changed_ids
    ]:
        all_requests = sorted(manifest_requests | logged_requests)
        process_run_requests(
            records,
            all_requests[all_requests.index(min(pending_requests)) :],
            out_dir,
            snapshots=fingerprints,
        )
    return _open_run_log(spark, out_dir).read()


def _open_run_log(spark: SparkSession, out_dir: str) -> Table:
    return Table(spark, f"{out_dir}/rerun_log", _LOG_COLUMNS)


def _read_logged_requests(run_log: Table) -> set[RunRequest]:
    return _collect_requests(run_log.read()) if run_log.parts else set()


def _collect_requests(df: DataFrame) -> set[RunRequest]:
    """Collect distinct run requests to the driver; each is only two integers."""
    requests_df = df.select(unix_micros("announced_at"), "snapshot_id").distinct()
    return {RunRequest(*row) for row in requests_df.collect()}


def _assign_records_to_runs(
    records: DataFrame, requests: Sequence[RunRequest]
) -> DataFrame:
    """Return one row per record and matching run, with the run name in `snapshot_id`."""
    run_rows = [{**request._asdict(), "run": request.name} for request in requests]
    runs_df = records.sparkSession.createDataFrame(pa.Table.from_pylist(run_rows))
    assigned_df = (
        filter_snapshots(records, sorted({request.snapshot_id for request in requests}))
        .join(runs_df, "snapshot_id")
        .filter(unix_micros("fetched_at") <= col("announced_at"))
        .withColumn("announced_at", timestamp_micros("announced_at"))
    )
    return assigned_df.withColumnsRenamed(
        {"snapshot_id": "of_snapshot", "run": "snapshot_id"}
    )


def _upsert_log_entries(log_df: DataFrame, entries: list[tuple]) -> DataFrame:
    if not entries:
        return log_df
    columns = dict(zip(log_df.columns, zip(*entries)))
    for name in (*_TIMESTAMP_COLUMNS, "live_snapshot_id"):
        columns[name] = pa.array(columns[name], pa.int64())
    updates_df = log_df.sparkSession.createDataFrame(pa.table(columns))
    updates_df = updates_df.withColumns(
        {name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    return log_df.join(updates_df, list(RunRequest._fields), "left_anti").union(
        updates_df
    )
