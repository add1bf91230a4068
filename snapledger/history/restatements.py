"""Analyze why previously reported figures are restated and how long they take to stabilize.

A full refresh silently restates past days, most often because of later returns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    every,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    some,
    stack,
    when,
)

from snapledger.functions.dates import utc_date
from snapledger.functions.numbers import sum_money
from snapledger.operators.conform import validate_wire_records, select_valid_rows
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.snapshots import (
    ARRIVAL_ORDER,
    KEY,
    last_sent,
    filter_snapshots,
    snapshot_ids,
    build_snapshot_sequence,
)
from snapledger.quality.audit import snapshot_verdicts
from snapledger.sources.tables import SNAPSHOT_MANIFESTS, WIRE_TRANSACTIONS


def get_published_records(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Filter to the snapshots a full refresh publishes: valid ones that have a manifest."""
    audit_results = snapshot_verdicts(
        validate_wire_records(filter_snapshots(records, snapshot_ids(manifests)))
    )
    return filter_snapshots(
        records, snapshot_ids(audit_results.filter(isnull("refusal")))
    )


def revenue_bridge(records: DataFrame) -> DataFrame:
    """Break down net revenue changes between consecutive valid snapshots by transaction date.

    `opening` plus `added`, `removed`, `returns` and `corrections` equals `closing`, the table's net
    revenue after that refresh. A sale whose date changes is removed from the old date and added to
    the new one. The first snapshot has no rows in the result.
    """
    sales = select_valid_rows(validate_wire_records(records), "snapshot_id")
    sequenced_sales = skew_aware_join(
        sales, build_snapshot_sequence(records), ["snapshot_id"], "record_count"
    )

    # Each sale counts toward its own snapshot's closing balance and the next one's opening balance.
    closing_id = when(isnotnull("previous_snapshot_id"), col("snapshot_id"))
    unpivot_expr = stack(
        lit(2), closing_id, lit(True), col("next_snapshot_id"), lit(False)
    )
    is_closing = col("closes")
    net_revenue = when(col("is_returned"), 0).otherwise(col("total_price"))
    sale_diffs = (
        sequenced_sales.select("*", unpivot_expr.alias("compared_id", "closes"))
        .filter(isnotnull("compared_id"))
        .groupBy(col("compared_id").alias("snapshot_id"), "transaction_date", KEY)
        .agg(
            F.max(when(~is_closing, net_revenue)).alias("before"),
            F.max(when(is_closing, net_revenue)).alias("after"),
            (some("is_returned") != every("is_returned")).alias("flag_changed"),
        )
    )
    delta = col("after") - col("before")
    flag_changed = col("flag_changed")
    return sale_diffs.groupBy("snapshot_id", "transaction_date").agg(
        sum_money("before").alias("opening"),
        sum_money("after", where=isnull("before")).alias("added"),
        sum_money(-col("before"), where=isnull("after")).alias("removed"),
        sum_money(delta, where=flag_changed).alias("returns"),
        sum_money(delta, where=~flag_changed).alias("corrections"),
        sum_money("after").alias("closing"),
    )


def return_lag_distribution(records: DataFrame) -> DataFrame:
    """Count returns by weeks from purchase to first appearance, with the cumulative share.

    Only sales first seen as not returned are counted, since the return time of the others is
    unknown. Each snapshot is deduplicated to the last valid record per key. The unpartitioned
    window has one row per week, so the date range bounds its size.
    """
    sales = last_sent(
        select_valid_rows(validate_wire_records(records), *ARRIVAL_ORDER, "fetched_at")
    )
    age_days = datediff(utc_date("fetched_at"), "transaction_date")
    return_snapshot_id = when(col("is_returned"), col("snapshot_id"))
    weekly_returns = (
        sales.groupBy(KEY)
        .agg(
            (F.min(return_snapshot_id) > F.min("snapshot_id")).alias("seen_returning"),
            floor(min_by(age_days, return_snapshot_id) / 7)
            .cast("int")
            .alias("weeks_after"),
        )
        .filter("seen_returning")
        .groupBy("weeks_after")
        .agg(count("*").alias("returns"))
    )
    running_window = Window.orderBy("weeks_after")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("returns").over(running_window) / F.sum("returns").over(
        total_window
    )
    return weekly_returns.withColumn("share_known", cumulative_share)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each refresh's change in daily net revenue into sales, returns and corrections."""
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    return revenue_bridge(
        get_published_records(records, SNAPSHOT_MANIFESTS.read(spark, data_dir))
    )


def return_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long returns take to appear in the feed, to size the snapshot lookback window."""
    return return_lag_distribution(WIRE_TRANSACTIONS.read(spark, data_dir))
