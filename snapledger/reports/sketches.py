"""Approximate aggregations using fixed-size sketches that each task builds independently.

A large scan produces enough partial sketches to overload the single task that merges a group.
They are therefore merged in two stages: within buckets of adjacent partitions, then across buckets.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from snapledger.contract import MONEY_TYPE
from snapledger.functions.text import trim_to_null
from snapledger.operators.snapshots import (
    KEY,
    snapshot_order_window,
    filter_keyed_records,
)
from snapledger.reports.measures import drop_missing, trailing_days_window
from snapledger.sinks.table import Table
from snapledger.sources.tables import STORED_TRANSACTIONS, WIRE_TRANSACTIONS
from snapledger.workspace import output_folder

# 2^14 registers or retained hashes give a standard error of 0.8 percent on a distinct count.
_LOG2_SKETCH_SIZE = 14
# A KLL sketch of this size has a normalized rank error of 0.02 percent at 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 16_384
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch has a maximum error of 3.5 * row count / number of counters.
_COUNTERS_PER_ITEM = 16
_TASKS_PER_MERGE = 1_000

DAY_SUMMARY_COLUMNS = "transaction_date date, record_count bigint, users binary"


def update_daily_sketches(sketch_table: Table, sales: DataFrame) -> None:
    """Upsert a HyperLogLog sketch of buyers for each date in `sales`, preserving other dates."""
    partials = _group_with_salt(
        drop_missing(sales, "user_id", "transaction_date"), "transaction_date"
    ).agg(
        count("*").alias("records"),
        hll_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("users"),
    )
    daily_sketches = partials.groupBy("transaction_date").agg(
        F.sum("records").alias("record_count"), hll_union_agg("users").alias("users")
    )
    unchanged = sketch_table.read().join(
        daily_sketches, "transaction_date", "left_anti"
    )
    sketch_table.replace(daily_sketches.unionByName(unchanged))


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyers from daily sketches alone."""
    merged = daily_sketches.withColumns(
        {
            "users_1d": col("users"),
            "users_30d": hll_union_agg("users").over(trailing_days_window(30)),
            "users_to_date": hll_union_agg("users").over(trailing_days_window(None)),
        }
    )
    # An unmerged sketch's estimate depends on insertion order. A self-union forces it to estimate
    # from its registers, which depend only on the set of buyers.
    estimates = (
        hll_sketch_estimate(hll_union(name, name)).alias(name)
        for name in ("users_1d", "users_30d", "users_to_date")
    )
    return merged.select("transaction_date", "record_count", *estimates)


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of transaction amounts per category."""
    cents = (col("total_price") * 100).cast("bigint")
    partials = _group_with_salt(
        drop_missing(sales, "total_price"), "product_category"
    ).agg(
        count("*").alias("records"),
        kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("cents"),
    )
    category_sketches = partials.groupBy("product_category").agg(
        F.sum("records").alias("record_count"),
        kll_merge_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("cents"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("cents", lit(probability)) / 100
        for name, probability in _QUANTILES.items()
    }
    amounts = (
        amount.cast(MONEY_TYPE).alias(name) for name, amount in quantiles.items()
    )
    return category_sketches.select("product_category", "record_count", *amounts)


def find_frequent_items(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find users and products in at least `share` of records, excluding any below `share / 2`."""
    items = {
        "user_id": col("user_id").cast("string"),
        "product_id": trim_to_null("product_id"),
    }
    max_items = int(2 / share) + 1
    counters = int(_COUNTERS_PER_ITEM / share)
    partials = _group_with_salt(records.withColumns(items)).agg(
        count("*").alias("records"),
        *(
            expr(f"approx_top_k_accumulate({name}, {counters})").alias(name)
            for name in items
        ),
    )
    merged = expr(f"approx_top_k_combine(sketch, {counters})")
    top_k = expr(f"approx_top_k_estimate(sketch, {max_items})")
    # The threshold is midway between the two bounds, so each margin exceeds the sketch's max error.
    is_frequent = isnotnull("item") & (col("count") >= col("records") * (0.75 * share))
    return (
        partials.unpivot("records", list(items), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("records").alias("records"), merged.alias("sketch"))
        .select("records", "column_name", inline(top_k))
        .filter(is_frequent)
        .select("column_name", "item", col("count").alias("estimated_count"))
    )


def estimate_key_overlaps(records: DataFrame) -> DataFrame:
    """Estimate pairwise Jaccard similarity of snapshot keys from one theta sketch per snapshot."""
    sketches = (
        _group_with_salt(filter_keyed_records(records), "snapshot_id")
        .agg(theta_sketch_agg(KEY, _LOG2_SKETCH_SIZE).alias("sketch"))
        .groupBy("snapshot_id")
        .agg(theta_union_agg("sketch", _LOG2_SKETCH_SIZE).alias("sketch"))
        .withColumn("place", row_number().over(snapshot_order_window()))
    )
    earlier_positions = explode(sequence(lit(1), col("place") - 1))
    later_sketches = sketches.filter(col("place") > 1).withColumn(
        "place", earlier_positions
    )
    pairs = sketches.toDF("snapshot_a", "a", "place").join(
        later_sketches.toDF("snapshot_b", "b", "place"), "place"
    )
    union = theta_union("a", "b", _LOG2_SKETCH_SIZE)
    # Restrict the intersection to the union's retained hashes so that both use the same sample.
    intersection = theta_intersection(theta_intersection("a", "b"), "either")
    return pairs.withColumn("either", union).select(
        "snapshot_a",
        "snapshot_b",
        theta_sketch_estimate("a").alias("keys_a"),
        theta_sketch_estimate("b").alias("keys_b"),
        (theta_sketch_estimate(intersection) / theta_sketch_estimate("either")).alias(
            "similarity"
        ),
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyers from stored daily sketches."""
    sketch_table = Table(
        spark, f"{output_folder(spark, out_dir)}/daily_buyers", DAY_SUMMARY_COLUMNS
    )
    update_daily_sketches(sketch_table, STORED_TRANSACTIONS.read(spark, data_dir))
    return active_users(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of the transaction amounts per category."""
    return estimate_amount_quantiles(STORED_TRANSACTIONS.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users and products in the raw feed in one pass with bounded memory."""
    return find_frequent_items(WIRE_TRANSACTIONS.read(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key overlap for each pair of snapshots to detect replayed or unrelated ones."""
    return estimate_key_overlaps(WIRE_TRANSACTIONS.read(spark, data_dir))


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    salt = floor(spark_partition_id() / _TASKS_PER_MERGE)
    return df.withColumn("_piece", salt).groupBy(*keys, "_piece")
