"""Snapshot operators. Each run produces one potentially large snapshot of everything it fetched."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    isnotnull,
    lag,
    lead,
    pmod,
    when,
    xxhash64,
)

from snapledger.contract import TRANSACTIONS
from snapledger.functions.text import trim_to_null
from snapledger.operators.keys import (
    KEY_HASH,
    first_per_key,
    last_per_key,
    with_key_hash,
)
from snapledger.session import shuffle_partitions
from snapledger.workspace import materialize

KEY = TRANSACTIONS.key
# The deduplication operators leave their output sorted by these columns, ready for a join on them.
HASHED_KEY = [KEY_HASH, KEY]
ARRIVAL_ORDER = ["snapshot_id", "record_id"]

# A key with a quarter of an average task's records doubles the count of its hash slot.
_SLOTS_PER_TASK = 4


def snapshot_order_window() -> WindowSpec:
    """Return a window ordered by snapshot id, for tables with only one row per snapshot."""
    return Window.orderBy("snapshot_id")


def snapshot_ids(df: DataFrame) -> list[int]:
    """Collect the distinct snapshot ids, one per run, in ascending order."""
    return sorted(
        row.snapshot_id for row in df.select("snapshot_id").distinct().collect()
    )


def compute_snapshot_fingerprints(records: DataFrame) -> dict[str, str]:
    """Map each snapshot id string to a fingerprint that changes if records are added or removed."""
    fingerprint = concat_ws(":", F.count("*"), bit_xor(xxhash64("record_id")))
    return dict(
        records.groupBy(col("snapshot_id").cast("string")).agg(fingerprint).collect()
    )


def find_changed_snapshots(
    current: Mapping[str, str], previous: Mapping[str, str]
) -> list[int]:
    """Return the sorted ids of snapshots whose fingerprint is new or differs from `previous`."""
    return sorted(
        int(snapshot)
        for snapshot, fp in current.items()
        if previous.get(snapshot) != fp
    )


def filter_snapshots(df: DataFrame, ids: list[int]) -> DataFrame:
    """Filter to the given snapshots. Unlike a join, the filter is pushed down to the file scan."""
    return df.filter(col("snapshot_id").isin(ids))


def build_snapshot_sequence(
    records: DataFrame, *measures: Column, weight: str | None = None
) -> DataFrame:
    """Aggregate the records to one row per snapshot.

    The result has `record_count`, `measures`, `previous_snapshot_id` and `next_snapshot_id`. The
    optional `weight` column holds the number of records each input row represents.
    """
    count = F.sum(weight) if weight else F.count("*")
    snapshot_stats = records.groupBy("snapshot_id").agg(
        count.alias("record_count"), *measures
    )
    return snapshot_stats.withColumns(
        {
            "previous_snapshot_id": lag("snapshot_id").over(snapshot_order_window()),
            "next_snapshot_id": lead("snapshot_id").over(snapshot_order_window()),
        }
    )


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Trim the key and drop wire records whose key is null or blank."""
    return records.withColumn(KEY, trim_to_null(KEY)).filter(isnotnull(KEY))


def last_sent(records: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and key, keeping the last record to arrive."""
    return last_per_key(
        with_key_hash(records, KEY), [*HASHED_KEY, "snapshot_id"], ["record_id"]
    )


def deduplicate_snapshot_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keyed records deduplicated by `last_sent`, and `build_snapshot_sequence` output.

    The records are partitioned by key alone, so a window over a key's snapshots needs no extra
    shuffle. That would send all duplicates of a hot key to one task, so the pass that counts the
    snapshots also counts records per hash slot, and any skewed slots are deduplicated first.
    """
    num_slots = _SLOTS_PER_TASK * shuffle_partitions(records.sparkSession)
    key = trim_to_null(KEY)
    slot = when(key.isNotNull(), pmod(xxhash64(key), num_slots))
    counts = materialize(records.groupBy("snapshot_id", slot.alias("slot")).count())
    keyed = filter_keyed_records(records)
    if skewed_slots := _find_skewed_slots(counts, num_slots):
        deduplicated = last_sent(keyed.filter(slot.isin(skewed_slots))).drop(KEY_HASH)
        keyed = keyed.filter(~slot.isin(skewed_slots)).unionByName(deduplicated)
    return last_sent(keyed.repartition(KEY)), build_snapshot_sequence(
        counts, weight="count"
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return each key's last record to arrive in the latest snapshot containing that key."""
    return last_per_key(with_key_hash(records, KEY), HASHED_KEY, ARRIVAL_ORDER)


def get_earliest_versions(records: DataFrame) -> DataFrame:
    """Return each key's first record to arrive in the earliest snapshot containing that key."""
    return first_per_key(with_key_hash(records, KEY), HASHED_KEY, ARRIVAL_ORDER)


def _find_skewed_slots(counts: DataFrame, num_slots: int) -> list[int]:
    """Return the hash slots with more than twice the average number of keyed records."""
    sizes = (
        counts.dropna(subset="slot").groupBy("slot").agg(F.sum("count").alias("size"))
    )
    shares = sizes.withColumn(
        "share", col("size") / F.sum("size").over(Window.partitionBy())
    )
    return [row.slot for row in shares.filter(col("share") > 2 / num_slots).collect()]
