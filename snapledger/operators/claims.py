"""Allocate keys greedily in priority order: a claimant gets all of its requested keys or none.

Each outcome depends on all earlier claimants. Claimants are therefore range-partitioned, and each
task scans its partition and resolves those that do not depend on an earlier partition. The first
partition is always fully resolved, so even a long dependency chain takes no more passes than there
are partitions.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import materialize, ship_library


def find_rejected_claimants(
    claims: DataFrame, claimant: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return claimants that request a key already allocated to an earlier, accepted claimant.

    `claims` has one row per integer claimant and key. `order_by` must rank claimants without ties.
    """
    ship_library(claims.sparkSession)
    rejected = []
    while True:
        outcomes = materialize(
            _resolve_claims_by_range(claims, claimant, key, order_by)
        )
        rejected.append(outcomes.filter("settled").select(claimant))
        pending = outcomes.filter("NOT settled")
        if pending.isEmpty():
            return reduce(DataFrame.union, rejected)
        allocated_keys = claims.join(outcomes, claimant, "left_anti").select(key)
        claims = claims.join(pending, claimant, "left_semi")
        rejected.append(
            materialize(
                claims.join(allocated_keys, key, "left_semi")
                .select(claimant)
                .distinct()
            )
        )
        claims = materialize(claims.join(rejected[-1], claimant, "left_anti"))


def _resolve_claims_by_range(
    claims: DataFrame, claimant: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return (claimant, settled): true if rejected, false if pending, and no row if accepted."""
    sort_key = struct(*order_by)
    contested_keys = (
        claims.groupBy(key)
        .agg(count("*").alias("rivals"), F.min(sort_key).alias("first"))
        .filter("rivals > 1")
    )
    sorted_claims = (
        skew_aware_join(claims, contested_keys, [key], "rivals", spread_by=[claimant])
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(claimant, key, (sort_key == col("first")).alias("is_first"))
    )
    return sorted_claims.mapInArrow(
        _resolve_partition_claims, "claimant bigint, settled boolean"
    ).toDF(claimant, "settled")


def _resolve_partition_claims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    available_keys = set()
    allocated_keys = set()
    outcomes = {}
    for claimant, claims in groupby(rows, itemgetter(0)):
        keys = {key: is_first for _, key, is_first in claims}
        available_keys.update(key for key, is_first in keys.items() if is_first)
        if not allocated_keys.isdisjoint(keys):
            outcomes[claimant] = True
            continue
        if available_keys.issuperset(keys):
            allocated_keys.update(keys)
        else:
            outcomes[claimant] = False
        available_keys.difference_update(keys)
    if outcomes:
        yield pa.record_batch(
            {"claimant": list(outcomes), "settled": list(outcomes.values())}
        )
