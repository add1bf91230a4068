"""Join a DataFrame with potentially skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from snapledger.session import broadcast_limit, shuffle_partitions
from snapledger.workspace import Written, materialize, write_intermediate

# A hot key is split into salt buckets of at most a quarter of an average task's rows.
_PIECES_PER_TASK = 4


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame | Written,
    on: Sequence[str],
    weight: str | None,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup`, whose `weight` column holds each key's row count in `df`.

    Adaptive execution cannot split a skewed join whose other side is an unmaterialized aggregate,
    so `lookup` is written out and measured. If it fits the session's broadcast limit, it is
    broadcast and `df` is not shuffled; otherwise the hot keys are salted. `how` is "inner" or
    "left". Without a `weight`, salting first materializes `df` and counts its rows per key.

    Rows are always salted by source partition. Columns that vary within a key, named in
    `spread_by`, also distribute the rows of one partition, such as those of an unsplittable file.
    """
    written = lookup if isinstance(lookup, Written) else write_intermediate(lookup)
    if written.files.size_in_bytes() <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(written.rows), list(on), how)
    if weight:
        return _salted_join(df, written.rows, list(on), weight, how, spread_by)
    df = materialize(df)
    counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    weighted_lookup = materialize(counts.join(written.rows, list(on), how))
    return _salted_join(df, weighted_lookup, list(on), "_rows", how, spread_by).drop(
        "_rows"
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    weight: str,
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    num_buckets = _PIECES_PER_TASK * shuffle_partitions(df.sparkSession)
    (total,) = lookup.agg(F.sum(weight)).first()
    num_salts = greatest(ceil(col(weight) / max((total or 0) / num_buckets, 1)), lit(1))
    # Fewer than `num_buckets` keys can exceed one bucket, which bounds the broadcast size.
    hot_keys = broadcast(
        lookup.select(*on, num_salts.alias("_ways")).filter(col("_ways") > 1)
    )
    # Null keys never match, so their rows can be spread across all buckets.
    default_num_salts = when(reduce(or_, map(isnull, on)), num_buckets).otherwise(1)
    # The partition id also spreads exact duplicates and is stable across task retries.
    salt_seed = spark_partition_id().cast("bigint") + (
        F.hash(*spread_by) if spread_by else 0
    )
    salt = pmod(salt_seed, coalesce("_ways", default_num_salts))
    salted = df.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_ways", "_salt")
