"""Checks for data quality issues that the stored table's constraints do not catch."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, min_by, shiftright, struct

from snapledger.functions.text import first_matching_name, fold_label
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import KEY_HASH, with_key_hash
from snapledger.operators.running import with_running_totals
from snapledger.operators.snapshots import KEY
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import materialize

PURCHASE_DEDUP_KEY = (
    "user_id",
    "product_id",
    "transaction_date",
    "quantity",
    "total_price",
    "payment_method",
)
LABEL_COLUMNS = ("product_category", "payment_method", "shipping_country")
_HALF_CENT = Decimal("0.005")


def find_total_mismatches(sales: DataFrame) -> DataFrame:
    """Return rows whose total is not price times quantity, flagging cent-rounding differences."""
    expected = col("price_per_unit") * col("quantity")
    drift = col("total_price") - expected
    rounding_tolerance = (F.abs(col("quantity").cast("bigint")) + 1) * lit(_HALF_CENT)
    return sales.filter(drift != 0).select(
        KEY,
        expected.alias("expected_total"),
        drift.alias("drift"),
        (F.abs(drift) <= rounding_tolerance).alias("within_rounding"),
    )


def find_duplicate_purchases(sales: DataFrame) -> DataFrame:
    """Return duplicate purchases, each linked to its original (the lowest key in its group)."""
    complete = sales.filter(col("product_id") != "").dropna(subset=PURCHASE_DEDUP_KEY)
    hashed = with_key_hash(complete, *PURCHASE_DEDUP_KEY)
    dedup_keys = [KEY_HASH, *PURCHASE_DEDUP_KEY]
    duplicate_groups = (
        hashed.groupBy(*dedup_keys)
        .agg(F.min(KEY).alias("original_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        skew_aware_join(
            hashed, duplicate_groups, dedup_keys, weight="group_size", spread_by=[KEY]
        )
        .filter(col(KEY) != col("original_id"))
        .select(KEY, "original_id", "group_size", "user_id", "total_price")
    )


def find_canonical_spellings(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each label spelling to the most frequent one that differs only in case or whitespace."""
    keys = ["column_name", "folded"]
    spellings = (
        sales.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("record_count"))
    )
    normalized = materialize(spellings.withColumn("folded", fold_label("spelling")))
    non_blank = normalized.filter(col("folded") != "")
    mode = min_by("spelling", struct(-col("record_count"), "spelling"))
    canonical = non_blank.groupBy(*keys).agg(
        mode.alias("preferred"), count("*").alias("forms")
    )
    return skew_aware_join(non_blank, canonical, keys, weight="forms").select(
        "column_name", "spelling", "folded", "preferred", "record_count"
    )


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's exact lower `median_price` and its `sales` count.

    The median is derived from cumulative counts over distinct prices, which avoids collecting all
    of a product's rows.
    """
    price_counts = sales.groupBy("product_id", "price_per_unit").agg(
        count("*").alias("at_price")
    )
    ranked = with_running_totals(
        price_counts,
        ["price_per_unit"],
        {"up_to": col("at_price")},
        within=["product_id"],
    )
    median_rank = shiftright(col("up_to_total") + 1, 1)
    is_median = median_rank.between(col("up_to") - col("at_price") + 1, col("up_to"))
    return ranked.filter(is_median).select(
        "product_id",
        col("price_per_unit").alias("median_price"),
        col("up_to_total").alias("sales"),
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return rows priced more than `factor` times above or below their product's median."""
    price = col("price_per_unit")
    median = col("median_price")
    priced = sales.filter(price.isNotNull() & (col("product_id") != ""))
    direction = first_matching_name(
        {"high": price > median * factor, "low": price * factor < median}
    )
    return (
        skew_aware_join(
            priced,
            compute_median_prices(priced),
            ["product_id"],
            weight="sales",
            spread_by=[KEY],
        )
        .filter((col("sales") >= min_sales) & (median > 0))
        .select(KEY, "product_id", price, median, direction.alias("direction"))
        .filter(isnotnull("direction"))
    )


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows whose total differs from unit price times quantity."""
    return find_total_mismatches(STORED_TRANSACTIONS.read(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases duplicated under different keys, which the primary key cannot catch."""
    return find_duplicate_purchases(STORED_TRANSACTIONS.read(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map category, payment method and country spellings to their most frequent variant."""
    return find_canonical_spellings(STORED_TRANSACTIONS.read(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit prices far from their product's median, such as amounts entered in cents."""
    return find_price_outliers(STORED_TRANSACTIONS.read(spark, data_dir))
