"""Recover the change history that a full refresh discards by comparing successive snapshots.

Records are first deduplicated by key and snapshot. Each key's window partition therefore holds at
most one row per run, regardless of how many duplicates the feed sent.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    lag,
    lead,
    least,
    lit,
    max_by,
    nullif,
    stack,
    struct,
    when,
)

from snapledger.contract import TRANSACTIONS
from snapledger.functions.text import concat_matching_names
from snapledger.operators.conform import trim_text
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import with_key_hash
from snapledger.operators.snapshots import (
    HASHED_KEY,
    KEY,
    find_changed_snapshots,
    filter_keyed_records,
    last_sent,
    deduplicate_snapshot_records,
    compute_snapshot_fingerprints,
    build_snapshot_sequence,
)
from snapledger.sinks.table import Table, save_table
from snapledger.sources.tables import WIRE_TRANSACTIONS
from snapledger.workspace import output_folder

TRACKED_COLUMNS = ("quantity", "price_per_unit", "is_returned")
HISTORY_SCHEMA = (
    "transaction_id string, version int, from_snapshot_id bigint, to_snapshot_id bigint, "
    "quantity int, price_per_unit double, is_returned boolean"
)


def build_change_feed(records: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot relative to the previous one."""
    compare_cols = [
        f.name for f in TRANSACTIONS.fields if f.name != KEY and not f.product_of
    ]
    deduplicated, sequence = deduplicate_snapshot_records(trim_text(records))
    key_window = Window.partitionBy(*HASHED_KEY).orderBy("snapshot_id")
    change_flags = {
        name: ~equal_null(name, lag(name).over(key_window)) for name in compare_cols
    }
    diffs = deduplicated.select(
        KEY,
        "snapshot_id",
        lag("snapshot_id").over(key_window).alias("seen_last_in"),
        lead("snapshot_id").over(key_window).alias("seen_next_in"),
        concat_matching_names(change_flags).alias("differing"),
    )
    versions = _join_snapshot_sequence(diffs, sequence)
    current_id = col("snapshot_id")
    previous_id = col("previous_snapshot_id")
    in_previous = col("seen_last_in") == previous_id
    # Each record emits up to two events: an add or change, and a removal in the next snapshot.
    upsert_event = [
        current_id,
        previous_id,
        when(in_previous, "changed").otherwise("added"),
        when(in_previous, nullif("differing", lit(""))).otherwise(""),
    ]
    delete_event = [
        nullif("next_snapshot_id", "seen_next_in"),
        current_id,
        lit("removed"),
        lit(""),
    ]
    events = stack(lit(2), *upsert_event, *delete_event).alias(
        "newer", "older", "change", "changed_fields"
    )
    return (
        versions.select(KEY, events)
        .dropna()
        .select(
            col("newer").alias("snapshot_id"),
            KEY,
            col("older").alias("previous_snapshot_id"),
            "change",
            "changed_fields",
        )
    )


def extend_history(
    history: DataFrame, records: DataFrame, first_snapshot_id: int
) -> DataFrame:
    """Extend the SCD Type 2 `history` with `records`, the snapshots from `first_snapshot_id` on.

    A version spans consecutive snapshots in which the key has the same `TRACKED_COLUMNS` values.
    Each record starts as a single-snapshot interval and is merged with the previous one if they are
    adjacent and their values match. Closed versions are included so that version numbers continue
    when a key reappears. Existing history from `first_snapshot_id` on is discarded.
    """
    clipped_end = least("to_snapshot_id", lit(first_snapshot_id))
    prior_history = history.filter(col("from_snapshot_id") < first_snapshot_id)
    prior_intervals = prior_history.drop("version").withColumn(
        "to_snapshot_id", clipped_end
    )
    new_intervals = _join_snapshot_sequence(
        last_sent(filter_keyed_records(records)), build_snapshot_sequence(records)
    ).select(
        KEY,
        col("snapshot_id").alias("from_snapshot_id"),
        col("next_snapshot_id").alias("to_snapshot_id"),
        *TRACKED_COLUMNS,
    )
    intervals = new_intervals.fillna(False).unionByName(prior_intervals)

    key_window = Window.partitionBy(*HASHED_KEY).orderBy("from_snapshot_id")
    extends_previous = lag(_tracked_values_struct("to_snapshot_id")).over(
        key_window
    ) == _tracked_values_struct("from_snapshot_id")
    versions = (
        with_key_hash(intervals, KEY)
        .withColumn("step", when(extends_previous, 0).otherwise(1))
        .withColumn("version", F.sum("step").over(key_window).cast("int"))
        .groupBy(*HASHED_KEY, "version", *TRACKED_COLUMNS)
        .agg(
            F.min("from_snapshot_id").alias("from_snapshot_id"),
            max_by("to_snapshot_id", "from_snapshot_id").alias("to_snapshot_id"),
        )
    )
    return versions.select(history.columns)


def update_history(table: Table, records: DataFrame) -> None:
    """Update a history table from `records`, starting at the first new or changed snapshot."""
    stored_fingerprints = table.properties.get("snapshots", {})
    fingerprints = compute_snapshot_fingerprints(records)
    if changed_ids := find_changed_snapshots(fingerprints, stored_fingerprints):
        pending_records = records.filter(col("snapshot_id") >= changed_ids[0])
        table.replace(
            extend_history(table.read(), pending_records, changed_ids[0]),
            snapshots=stored_fingerprints | fingerprints,
        )


def snapshot_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a change feed from full snapshots, write it partitioned by snapshot and return it."""
    changes = build_change_feed(WIRE_TRANSACTIONS.read(spark, data_dir))
    return save_table(
        changes, f"{output_folder(spark, out_dir)}/changes", "snapshot_id"
    )


def transaction_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return every version of each transaction with its snapshot validity range."""
    table = Table(
        spark, f"{output_folder(spark, out_dir)}/transaction_history", HISTORY_SCHEMA
    )
    update_history(table, WIRE_TRANSACTIONS.read(spark, data_dir))
    return table.read()


def _join_snapshot_sequence(df: DataFrame, sequence: DataFrame) -> DataFrame:
    return skew_aware_join(df, sequence, ["snapshot_id"], "record_count")


def _tracked_values_struct(snapshot_column: str) -> Column:
    return struct(col(snapshot_column).alias("at"), *TRACKED_COLUMNS)
