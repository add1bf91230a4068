"""Streaming upserts of the latest row per key, and a summary updated from their changes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)

from snapledger.functions.numbers import sum_money
from snapledger.operators.conform import (
    validate_wire_records,
    invalid_records,
    select_valid_rows,
)
from snapledger.operators.keys import last_per_hashed_key, last_per_key
from snapledger.operators.snapshots import ARRIVAL_ORDER, KEY
from snapledger.plans.roster import ROSTER_COLUMNS
from snapledger.session import run_concurrently
from snapledger.sinks.table import Parts, Table
from snapledger.sources.roster import POLL_ORDER, parse_polls, with_fallback
from snapledger.sources.tables import (
    ROSTER_FALLBACK,
    ROSTER_RESPONSES,
    STORED_COLUMNS,
    WIRE_TRANSACTIONS,
)
from snapledger.streaming.runner import Pace, append_idempotent, is_batch_committed
from snapledger.workspace import output_folder

REVENUE_COLUMNS = (
    "transaction_date date, product_category string, record_count bigint, "
    "gross_revenue decimal(20,2), net_revenue decimal(20,2)"
)
_COUNTED_COLUMNS = (
    "transaction_id string, transaction_date date, product_category string, is_returned boolean, "
    "total_price decimal(10,2)"
)
_BUCKET_BITS = 10


class LatestByKey:
    """Maintains a table of the latest row per key, as determined by the `order` columns.

    Each batch writes only its own rows, and the table drops superseded rows when merging its parts.
    Taking the maximum is idempotent and order-independent, so batches may be reordered or replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        order: Sequence[str],
    ):
        self.table = Table(spark, path, f"{columns}, key_bucket int")
        self.key = key
        self.order = order

    def read(self, parts: Parts | None = None) -> DataFrame:
        """Read the table, or a staged batch if `parts` is given."""
        return self.table.read(parts).drop("key_bucket")

    def prepare(self, df: DataFrame) -> Parts:
        """Stage the latest row per key in `df`, sorted by bucket, without committing."""
        latest = last_per_hashed_key(df, self.key, self.order)
        bucket = shiftright(xxhash64(self.key), 64 - _BUCKET_BITS)
        return self.table.stage(latest.withColumn("key_bucket", bucket))

    def publish(self, batch: Parts) -> None:
        """Commit a staged batch, making it visible to readers."""
        self.table.add_batch(batch, newest_by=[self.key, *self.order])

    def changes(self, batch: Parts) -> DataFrame:
        """Return the rows that a staged batch would insert (`sign` 1) and retract (`sign` -1)."""
        incoming = self.read(batch)
        columns = self.read().columns
        if not self.table.parts:
            return incoming.withColumn("sign", lit(1))
        new, old = (
            df.select(self.key, struct(columns).alias(side))
            for side, df in (("new", incoming), ("old", self._held(batch)))
        )
        new_version, old_version = (
            struct([f"{side}.{c}" for c in self.order]) for side in ("new", "old")
        )
        upserts = new.join(old, self.key, "left").filter(
            isnull("old") | (new_version > old_version)
        )
        signed_rows = stack(lit(2), "new", lit(1), "old", lit(-1)).alias("row", "sign")
        return upserts.select(signed_rows).dropna().select("row.*", "sign")

    def _held(self, batch: Parts) -> DataFrame:
        """Return the table's current rows for the keys in a batch.

        Predicate pushdown lets Parquet skip other buckets and key ranges.
        """
        incoming = self.table.read(batch)
        key_stats = collect_set("key_bucket"), F.min(self.key), F.max(self.key)
        buckets, min_key, max_key = incoming.agg(*key_stats).first()
        key_filter = col("key_bucket").isin(buckets) & col(self.key).between(
            min_key, max_key
        )
        part_dfs = (
            self.table.read({name: part}) for name, part in self.table.parts.items()
        )
        candidates = reduce(DataFrame.union, part_dfs).filter(key_filter)
        versions = candidates.join(incoming, self.key, "left_semi")
        return last_per_hashed_key(versions, self.key, self.order)


def open_latest_transactions(
    spark: SparkSession, path: str, columns: str
) -> LatestByKey:
    """Open a table of latest transaction versions, with `columns` plus snapshot and record IDs."""
    schema_ddl = f"{columns}, snapshot_id bigint, record_id bigint"
    return LatestByKey(spark, path, schema_ddl, KEY, ARRIVAL_ORDER)


def apply_revenue_changes(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the REVENUE_COLUMNS summary with sales added or retracted according to `sign`."""
    amount = col("sign") * col("total_price")
    net_amount = when(~col("is_returned"), amount)
    deltas = changes.select(
        "transaction_date", "product_category", "sign", amount, net_amount
    )
    return (
        summary.union(deltas)
        .groupBy("transaction_date", "product_category")
        .agg(
            F.sum("record_count").alias("record_count"),
            sum_money("gross_revenue").alias("gross_revenue"),
            sum_money("net_revenue").alias("net_revenue"),
        )
        .filter("record_count > 0")
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert and return each transaction's latest valid version, quarantining invalid records."""
    out_dir = output_folder(spark, out_dir)
    latest = open_latest_transactions(
        spark, f"{out_dir}/live_transactions", STORED_COLUMNS
    )
    quarantine_columns = f"{WIRE_TRANSACTIONS.columns}, faults string"
    quarantine = Table(spark, f"{out_dir}/quarantine_live", quarantine_columns)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        validated = validate_wire_records(records)
        batch, _ = run_concurrently(
            spark,
            lambda: latest.prepare(select_valid_rows(validated, *ARRIVAL_ORDER)),
            lambda: append_idempotent(quarantine, invalid_records(validated), batch_id),
        )
        latest.publish(batch)

    pace.run(
        pace.follow(WIRE_TRANSACTIONS, spark, data_dir), process_batch, latest.table
    )
    return latest.read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return revenue by day and category, adjusting it as sales are updated."""
    out_dir = output_folder(spark, out_dir)
    sales = open_latest_transactions(
        spark, f"{out_dir}/live_revenue_sales", _COUNTED_COLUMNS
    )
    summary = Table(spark, f"{out_dir}/live_revenue", REVENUE_COLUMNS)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        batch = sales.prepare(
            select_valid_rows(validate_wire_records(records), *ARRIVAL_ORDER)
        )
        # Commit the summary first: once the batch is published, a replay cannot determine which
        # rows it replaced.
        if not is_batch_committed(summary, batch_id):
            updated_summary = apply_revenue_changes(
                summary.read(), sales.changes(batch)
            )
            summary.replace(updated_summary, batch_id=batch_id)
        sales.publish(batch)

    pace.run(pace.follow(WIRE_TRANSACTIONS, spark, data_dir), process_batch, summary)
    return summary.read()


def stream_current_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert and return each source's latest roster, or the fallback if that poll is invalid."""
    path = f"{output_folder(spark, out_dir)}/current_rosters"
    current = LatestByKey(spark, path, ROSTER_COLUMNS, "source_id", POLL_ORDER)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        polls = parse_polls(last_per_key(responses, [current.key], current.order))
        rosters = with_fallback(polls, ROSTER_FALLBACK.read(spark, data_dir))
        current.publish(current.prepare(rosters))

    pace.run(
        pace.follow(ROSTER_RESPONSES, spark, data_dir), process_batch, current.table
    )
    return current.read()
