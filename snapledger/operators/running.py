"""Running totals and row numbers over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from snapledger.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum `<name>` and a group total `<name>_total` for each amount.

    Sums restart for each group of the non-null `within` columns; `order_by` must leave no ties in
    a group. An amount of 1 produces row numbers.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, each partition is summed independently, and only the subtotals are combined: at most
    one row per shuffle partition for each group.
    """
    # Range bounds are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*within, "_range"]
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*within).orderBy("_range")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *keys,
        *(
            coalesce(F.sum(name).over(preceding_frame), lit(0)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(full_frame).alias(f"{name}_total") for name in amounts),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col(name) + F.sum(amount).over(window) for name, amount in amounts.items()
    }
    return partitioned.join(offsets, keys).withColumns(sums).drop("_range")
