"""Extract fetched JSON pages into one directory of staging CSV files per snapshot."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, when

from snapledger.operators.conform import recompute_totals
from snapledger.operators.snapshots import filter_snapshots
from snapledger.plans.conversions import PREVIEW_ROWS
from snapledger.sinks.csv_export import CsvExport
from snapledger.sources.json_records import response_fault, scan_json
from snapledger.sources.responses import (
    get_successful_pages,
    count_requests,
    mask_api_keys,
)
from snapledger.sources.tables import FEED_RESPONSES, WIRE_COLUMNS
from snapledger.workspace import output_folder

log = logging.getLogger(__name__)


class ExtractResult(NamedTuple):
    """Fully fetched snapshots, their record count, and snapshots with failed or malformed pages."""

    snapshot_ids: list[int]
    record_count: int
    damaged_ids: list[int]


def staging_export(
    spark: SparkSession, base_dir: str, single_file: bool = False
) -> CsvExport:
    """Return the staging CSV export of the wire fields in `base_dir`, partitioned by snapshot."""
    schema = f"snapshot_id bigint, {WIRE_COLUMNS}"
    return CsvExport(spark, f"{base_dir}/staging", schema, "snapshot_id", single_file)


def extract_snapshots(responses: DataFrame, staging: CsvExport) -> ExtractResult:
    """Overwrite `staging` with the records of all fully fetched snapshots.

    Totals are recomputed; records are not validated or dropped. A snapshot with a failed request
    is skipped entirely, since a partial load would delete the missing page's transactions.
    """
    complete, incomplete = [], []
    for snapshot_id, requests, failed in count_requests(responses).collect():
        if failed:
            log.warning(
                "snapshot %d: %d of %d requests failed", snapshot_id, failed, requests
            )
            incomplete.append(snapshot_id)
        else:
            complete.append(snapshot_id)

    records = recompute_totals(
        scan_json(get_successful_pages(filter_snapshots(responses, complete)))
    )
    metrics = Observation()
    malformed = collect_set(when(col("malformed"), col("snapshot_id"))).alias(
        "malformed"
    )
    staging.replace(records.observe(metrics, count("*").alias("records"), malformed))
    record_count = metrics.get["records"]
    for snapshot_id in complete:
        if str(snapshot_id) not in staging.parts:
            log.warning("snapshot %d has no records", snapshot_id)
    log.info("staged %d records in %s", record_count, ", ".join(staging.folders()))
    for record in staging.read().take(PREVIEW_ROWS):
        log.info("sample: %s", record.asDict())
    damaged_ids = sorted([*incomplete, *metrics.get["malformed"]])
    return ExtractResult(sorted(complete), record_count, damaged_ids)


def find_unusable_pages(responses: DataFrame) -> DataFrame:
    """Return failed or malformed final attempts with their `faults`, masking API keys."""
    request_key = ["snapshot_id", "request_id"]
    last_attempts = responses.groupBy(*request_key).agg(
        F.max("attempt").alias("attempt")
    )
    failed = (
        responses.withColumn("faults", response_fault())
        .filter(isnotnull("faults"))
        .distinct()
    )
    return mask_api_keys(
        failed.join(last_attempts, [*request_key, "attempt"], "left_semi")
    )


def extract_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Stage every fully fetched snapshot as CSV and return the staged records."""
    staging = staging_export(spark, output_folder(spark, out_dir), single_file)
    extract_snapshots(FEED_RESPONSES.read(spark, data_dir), staging)
    return staging.read()
