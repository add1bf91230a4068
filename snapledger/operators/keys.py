"""Deduplicate by key without shuffling all of a key's rows to one task.

Spark plans a `row_number() = 1` filter as a window group limit on both sides of the shuffle, so
each task emits one row per key regardless of how many it read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, xxhash64

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Add the KEY_HASH column, to be listed before string `keys` in windows and joins.

    Spark sorts on an eight-byte prefix before comparing full rows. Ids often share that prefix,
    while their hashes do not. Equality is still determined by the keys themselves.
    """
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1).drop("place")


def last_per_hashed_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Apply `last_per_key` to a single key column, leaving each partition sorted by key hash."""
    return last_per_key(with_key_hash(df, key), [KEY_HASH, key], order_by).drop(
        KEY_HASH
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with their 1-based rank in `place`."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(
        col("place") <= limit
    )
