"""Find product pairs shared by several buyers, without enumerating all pairs in huge baskets.

A reseller's basket may hold the whole catalogue, so enumerating its pairs is infeasible. For a
threshold of k buyers, each product defers the k - 1 buyers with the most items in bulk baskets
containing it, and two items in a basket are paired only if at least one is not deferred. A pair's
skipped baskets come from at most k - 1 buyers, so every pair that reaches k is still generated by
another buyer. The skipped baskets are then counted exactly from both products' purchase days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import top_per_key
from snapledger.workspace import Written, materialize, write_intermediate

# A bulk basket has more products than this.
_BULK_BASKET_THRESHOLD = 16
_ITEMS_PER_TILE = 256
_BASKET_KEY = ["user_id", "day"]


def find_frequent_pairs(purchases: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Return the product pairs bought in the same basket by at least `min_buyers` users.

    `purchases` has non-null user_id, day and product_id; duplicates are ignored. A basket is what
    one user bought on one day. The result has product_a < product_b, `buyers`, `baskets` and
    `lift`.
    """
    if min_buyers < 2:
        raise ValueError("min_buyers must be at least 2")
    items = materialize(purchases.select("user_id", "day", "product_id").distinct())
    bulk = write_intermediate(_find_bulk_baskets(items))
    items = skew_aware_join(
        items, bulk, _BASKET_KEY, "size", "left", spread_by=["product_id"]
    )
    products = write_intermediate(_aggregate_frequent_products(items, min_buyers))

    enriched = skew_aware_join(
        items, products, ["product_id"], "baskets", spread_by=_BASKET_KEY
    )
    pair_counts = _listed_pairs(enriched)
    candidates = pair_counts.filter(col("buyers") + col("most_skipped") >= min_buyers)
    pairs = _join_product_stats(
        _join_product_stats(candidates, products, "a"), products, "b"
    )

    buyers = col("buyers") + array_size("skipped")
    baskets = aggregate("skipped", col("baskets"), lambda total, count: total + count)
    all_baskets = bulk.rows.agg(F.sum("alike").cast("double")).scalar()
    lift = (
        col("baskets")
        * all_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return (
        pairs.withColumn(
            "skipped", _count_shared_days(col("aside_days_a"), col("aside_days_b"))
        )
        .withColumns({"buyers": buyers, "baskets": baskets})
        .filter(col("buyers") >= min_buyers)
        .select("product_a", "product_b", "buyers", "baskets", lift.alias("lift"))
    )


def _find_bulk_baskets(items: DataFrame) -> DataFrame:
    """Return the `size` of each bulk basket.

    All other baskets are grouped into one row of nulls. `alike` is the basket count per row.
    """
    baskets = items.groupBy(_BASKET_KEY).agg(F.count("*").alias("size"))
    is_bulk = col("size") > _BULK_BASKET_THRESHOLD
    group_cols = [when(is_bulk, col(name)).alias(name) for name in baskets.columns]
    return baskets.groupBy(group_cols).agg(F.count("*").alias("alike"))


def _aggregate_frequent_products(items: DataFrame, min_buyers: int) -> DataFrame:
    """Return each frequent product's basket count, deferred buyers and their purchase days."""
    buyer_key = ["product_id", "user_id"]
    in_bulk = (
        items.filter(isnotnull("size"))
        .groupBy(buyer_key)
        .agg(F.sum("size").alias("company"))
    )
    top_buyers = top_per_key(
        in_bulk, ["product_id"], [desc("company"), "user_id"], min_buyers - 1
    )
    # A user has one basket per day, so each list is bounded by the number of days.
    deferred_by_product = (
        items.join(top_buyers, buyer_key, "left_semi")
        .groupBy(buyer_key)
        .agg(collect_list("day").alias("days"))
        .groupBy("product_id")
        .agg(collect_list(struct("user_id", "days")).alias("aside"))
    )
    deferred = coalesce("aside", array())
    return (
        items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"), count_distinct("user_id").alias("buyers"))
        .filter(col("buyers") >= min_buyers)
        .join(deferred_by_product, "product_id", "left")
        .withColumns(
            {
                "aside_users": deferred["user_id"],
                "aside_days": map_from_entries(deferred),
            }
        )
        .drop("aside", "buyers")
    )


def _listed_pairs(items: DataFrame) -> DataFrame:
    """Count the pairs with at least one non-deferred item. Large baskets are split into tiles."""
    flagged = items.select(
        "user_id",
        "day",
        "product_id",
        coalesce(ceil(col("size") / _ITEMS_PER_TILE), lit(1)).alias("tiles"),
        array_contains("aside_users", col("user_id")).alias("is_aside"),
        array_size("aside_users").alias("asides"),
    )
    left_items = flagged.filter(~col("is_aside")).select(
        "user_id",
        "day",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        col("product_id").alias("lead"),
        col("asides").alias("lead_asides"),
    )
    right_items = flagged.withColumn("tile", pmod(xxhash64("product_id"), "tiles"))
    return (
        # A broadcast join would generate all of a basket's pairs in the single task that reads it.
        left_items.join(right_items.hint("merge"), ["user_id", "day", "tile"])
        .filter(col("is_aside") | (col("lead") < col("product_id")))
        .groupBy(
            least("lead", "product_id").alias("product_a"),
            greatest("lead", "product_id").alias("product_b"),
            least("lead_asides", "asides").alias("most_skipped"),
        )
        .agg(count_distinct("user_id").alias("buyers"), F.count("*").alias("baskets"))
    )


def _join_product_stats(pairs: DataFrame, products: Written, side: str) -> DataFrame:
    names = f"product_{side}", f"baskets_{side}", f"aside_days_{side}"
    stats = products.rows.select("product_id", "baskets", "aside_days").toDF(*names)
    pair_key = ["product_a", "product_b"]
    return skew_aware_join(
        pairs, products.seen_as(stats), names[:1], weight=None, spread_by=pair_key
    )


def _count_shared_days(days_by_user_a: Column, days_by_user_b: Column) -> Column:
    """Return the number of days common to both maps for each user, omitting users with none."""
    counts = map_zip_with(
        days_by_user_a,
        days_by_user_b,
        lambda _, a, b: array_size(array_intersect(a, b)),
    )
    return F.filter(map_values(counts), lambda count: count > 0)
