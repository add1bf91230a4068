"""The daily pipeline, from fetched JSON pages to the validated table, and its run log."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from snapledger.errors import QualityCheckError
from snapledger.functions.text import first_matching_name
from snapledger.operators.conform import validate_wire_records
from snapledger.operators.snapshots import snapshot_order_window, filter_snapshots
from snapledger.plans.database_load import mirror
from snapledger.plans.extract import (
    extract_snapshots,
    staging_export,
    find_unusable_pages,
)
from snapledger.plans.quarantine import quarantine
from snapledger.plans.refresh import (
    filter_candidate_snapshots,
    read_live_rows,
    get_live_snapshot_id,
    refresh_table,
)
from snapledger.plans.steps import Retries, resume_or_create_run, run_steps
from snapledger.plans.target import set_up, target_table
from snapledger.quality.audit import snapshot_verdicts
from snapledger.quality.gates import enforce_quality
from snapledger.settings import require_settings
from snapledger.sinks.database import Database, DatabaseTable
from snapledger.sinks.table import Table, save_table
from snapledger.sources.json_records import scan_json
from snapledger.sources.responses import get_successful_pages, count_requests
from snapledger.sources.tables import FEED_RESPONSES
from snapledger.workspace import output_folder

log = logging.getLogger(__name__)


class DailyRun:
    """A daily pipeline run. Steps share only persisted state, so it can resume at any step.

    Resumes the last run with this `run_id` if it was interrupted, and otherwise starts a new one.
    `feed` returns the responses to load, in the FEED_RESPONSES schema. It is passed the run
    directory, where it may land them first.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Callable[[str], DataFrame],
        out_dir: str,
        run_id: str,
        database: Database | None = None,
    ):
        self.spark = spark
        self.feed = feed
        self.out_dir = out_dir
        self.database = database
        self.run_dir = resume_or_create_run(spark, f"{out_dir}/runs/{run_id}")

    def table(self) -> Table:
        return target_table(self.spark, self.out_dir)

    def published_snapshot(self) -> int | None:
        """Return the table's live snapshot id if this run published it, otherwise None."""
        table = self.table()
        return (
            get_live_snapshot_id(table)
            if table.properties.get("run") == self.run_dir
            else None
        )

    def execute(self, retry_policy: Retries = Retries()) -> None:
        """Run the steps, skipping any completed by an earlier attempt of this run."""
        steps = [self.create_table, self.extract, self.load, self.check]
        if self.database:
            steps.append(self.copy_to_database)
        run_steps(self.spark, self.run_dir, steps, retry_policy)

    def create_table(self) -> None:
        set_up(self.table())
        if self.database:
            set_up(DatabaseTable(self.spark, self.database))

    def extract(self) -> None:
        candidates = filter_candidate_snapshots(self.feed(self.run_dir), self.table())
        extracted = extract_snapshots(
            candidates, staging_export(self.spark, self.run_dir)
        )
        pages = find_unusable_pages(filter_snapshots(candidates, extracted.damaged_ids))
        quarantine(pages, f"{self.out_dir}/quarantine_pages", extracted.snapshot_ids)

    def load(self) -> None:
        validated = validate_wire_records(
            staging_export(self.spark, self.run_dir).read()
        )
        refresh_table(
            self.table(), validated, f"{self.out_dir}/quarantine_feed", run=self.run_dir
        )

    def check(self) -> None:
        enforce_quality(self.table().read())

    def copy_to_database(self) -> None:
        mirror(self.table(), self.database)


def todays_run_id() -> str:
    return datetime.now(UTC).date().isoformat()


def transactions_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline on the landed responses and return the target table.

    The result is empty if no snapshot has been accepted. With `strict`, an empty table raises
    QualityCheckError instead.
    """
    require_settings(data_dir=data_dir)
    out_dir = output_folder(spark, out_dir)
    run_id = run_id or todays_run_id()
    run = DailyRun(
        spark, lambda _: FEED_RESPONSES.read(spark, data_dir), out_dir, run_id
    )
    try:
        run.execute()
    except QualityCheckError as error:
        if strict:
            raise
        log.error("no snapshot has been accepted: %s", error)
    return read_live_rows(run.table())


def summarise_run_outcomes(responses: DataFrame) -> DataFrame:
    """Return each snapshot's publish outcome, its counts and the resulting live snapshot id."""
    audit_results = snapshot_verdicts(
        validate_wire_records(scan_json(get_successful_pages(responses))),
        malformed=col("malformed"),
        null_transaction_ids=~col("malformed") & isnull("transaction_id"),
    )
    runs = (
        count_requests(responses).join(audit_results, "snapshot_id", "left").fillna(0)
    )
    read_error = first_matching_name(
        {
            "fetch_failed": col("failed_requests") > 0,
            "malformed": col("malformed") > 0,
            "empty": col("record_count") == 0,
        }
    )
    published_id = when(col("outcome") == "published", col("snapshot_id"))
    return runs.withColumn(
        "outcome", coalesce(read_error, "refusal", lit("published"))
    ).select(
        "snapshot_id",
        "outcome",
        "requests",
        "failed_requests",
        (col("record_count") - col("malformed")).alias("record_count"),
        "null_transaction_ids",
        F.max(published_id).over(snapshot_order_window()).alias("live_snapshot_id"),
    )


def transactions_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the log of the daily runs, with one entry per snapshot."""
    outcomes = summarise_run_outcomes(FEED_RESPONSES.read(spark, data_dir))
    return save_table(outcomes, f"{output_folder(spark, out_dir)}/run_log")
