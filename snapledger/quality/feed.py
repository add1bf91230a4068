"""Feed health checks: failed requests, late-arriving records and stored table reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trim,
)

from snapledger.functions.answers import is_success_status
from snapledger.functions.dates import parse_date, utc_date
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import with_key_hash
from snapledger.operators.snapshots import (
    HASHED_KEY,
    KEY,
    get_earliest_versions,
    snapshot_order_window,
    filter_keyed_records,
    last_sent,
    build_snapshot_sequence,
)
from snapledger.sources.responses import deduplicate_attempts
from snapledger.sources.tables import (
    FEED_RESPONSES,
    STORED_TRANSACTIONS,
    WIRE_TRANSACTIONS,
)


def summarise_endpoint_attempts(responses: DataFrame) -> DataFrame:
    """Count attempts, errors by type, and recovered or permanently failed requests per snapshot."""
    status = col("status")
    conditions = {
        "attempts": lit(True),
        "transport_errors": status.isNull(),
        "client_errors": status.between(400, 499),
        "server_errors": status >= 500,
    }
    attempts = deduplicate_attempts(responses, "snapshot_id", "status", "fetched_at")
    requests = attempts.groupBy("snapshot_id", "request_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        max_by(is_success_status(), "attempt").alias("delivered"),
        bool_or(~is_success_status()).alias("ever_failed"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
    )
    return requests.groupBy("snapshot_id").agg(
        count("*").alias("requests"),
        *(F.sum(name).alias(name) for name in conditions),
        count_if(col("delivered") & col("ever_failed")).alias("recovered_requests"),
        count_if(~col("delivered")).alias("lost_requests"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def find_late_arriving_keys(records: DataFrame) -> DataFrame:
    """Return keys first seen with a transaction date before the previous run's fetch date."""
    fetch_day = utc_date(F.min("fetched_at")).alias("fetch_day")
    runs = build_snapshot_sequence(records, fetch_day).withColumn(
        "previous_fetch_day", lag("fetch_day").over(snapshot_order_window())
    )
    earliest = get_earliest_versions(filter_keyed_records(records))
    delay = datediff("fetch_day", "transaction_date")
    return (
        skew_aware_join(
            _with_parsed_date(earliest), runs, ["snapshot_id"], weight="record_count"
        )
        .filter(col("transaction_date") < col("previous_fetch_day"))
        .select(KEY, "snapshot_id", "transaction_date", delay.alias("delay_days"))
    )


def reconcile(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matched, differing and unmatched keys per snapshot for dates present on both sides.

    Unmatched stored rows are counted by subtraction to avoid replicating the table per snapshot.
    """
    values = struct(
        "quantity", coalesce("is_returned", lit(False)).alias("is_returned")
    )
    feed = _with_parsed_date(last_sent(filter_keyed_records(records))).withColumn(
        "sent", values
    )
    table = with_key_hash(
        stored.select(KEY, "transaction_date", values.alias("held")), KEY
    )
    feed_counts = (
        feed.join(table, [*HASHED_KEY, "transaction_date"], "left")
        .groupBy("snapshot_id", "transaction_date")
        .agg(
            count("held").alias("matched"),
            count_if(isnull("held")).alias("only_in_feed"),
            count_if(col("sent") != col("held")).alias("differing"),
        )
    )
    table_counts = stored.groupBy("transaction_date").agg(
        count("*").alias("table_rows")
    )
    only_in_table = (col("table_rows") - col("matched")).alias("only_in_table")
    return feed_counts.join(table_counts, "transaction_date").select(
        "snapshot_id",
        "transaction_date",
        "matched",
        "only_in_feed",
        only_in_table,
        "differing",
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise endpoint health for each run."""
    return summarise_endpoint_attempts(FEED_RESPONSES.read(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving transactions that should have been delivered in an earlier run."""
    return find_late_arriving_keys(WIRE_TRANSACTIONS.read(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot with the stored table by transaction date."""
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    return reconcile(records, STORED_TRANSACTIONS.read(spark, data_dir))


def _with_parsed_date(records: DataFrame) -> DataFrame:
    return records.withColumn("transaction_date", parse_date(trim("transaction_date")))
