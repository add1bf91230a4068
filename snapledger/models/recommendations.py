"""Recommend products using association rules and popularity.

A product's score for a buyer is its share of all purchases, plus the confidence of every rule
A -> product where the buyer has purchased A. Only rule consequents and best sellers that the buyer
has not purchased can reach the buyer's top N. Scoring just those candidates gives exactly the same
result as scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    stack,
)

from snapledger.functions.dates import date_literal
from snapledger.models.returns import TRAIN_BEFORE
from snapledger.operators.cooccurrence import find_frequent_pairs
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import top_per_key
from snapledger.operators.running import with_running_totals
from snapledger.reports.baskets import extract_purchases
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import Written, materialize, write_intermediate

MIN_CONFIDENCE = 0.02
# Pseudo-count added to the denominator, so a low-support rule (3 of 3) does not get confidence 1.
_CONFIDENCE_SMOOTHING = 10
_RANKS_PER_ROW = 1_000


def mine_association_rules(
    purchases: DataFrame, popularity: Written, min_confidence: float
) -> DataFrame:
    """Derive (product_id, suggested, confidence) rules from frequent pairs, in both directions."""
    directions = stack(lit(2), "product_a", "product_b", "product_b", "product_a")
    pairs = find_frequent_pairs(purchases).select(
        directions.alias("product_id", "suggested"), col("buyers").alias("together")
    )
    confidence = col("together") / (col("buyers") + _CONFIDENCE_SMOOTHING)
    return (
        skew_aware_join(
            pairs, popularity, ["product_id"], weight=None, spread_by=["suggested"]
        )
        .select("product_id", "suggested", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def recommend(
    purchases: DataFrame, top_n: int = 5, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the `top_n` highest-scoring products that each buyer has not yet purchased.

    Only rules with a confidence of at least `min_confidence` contribute to the scores.
    """
    user_products = materialize(purchases.select("user_id", "product_id").distinct())
    popularity = write_intermediate(_compute_popularity(user_products))
    # Both join sides are materialized, so AQE can split partitions skewed by best sellers.
    rules = materialize(mine_association_rules(purchases, popularity, min_confidence))
    rule_candidates = user_products.join(rules, "product_id").select(
        "user_id", col("suggested").alias("product_id"), "confidence"
    )
    # Summing integer millionths is order-independent, which keeps tie-breaking deterministic.
    rule_score = coalesce(F.sum(floor(col("confidence") * 1e6)) / 1e6, lit(0.0))
    best_sellers = _get_best_seller_candidates(user_products, popularity, top_n)
    candidates = (
        rule_candidates.unionByName(best_sellers, allowMissingColumns=True)
        .unionByName(
            user_products.withColumn("is_owned", lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(rule_score.alias("from_rules"), count("is_owned").alias("owned"))
        .filter(col("owned") == 0)
    )
    ranked = skew_aware_join(
        candidates, popularity, ["product_id"], None, spread_by=["user_id"]
    )
    scored = ranked.withColumn("score", col("from_rules") + col("share"))
    top_products = top_per_key(
        scored, ["user_id"], [desc("score"), "sales_rank"], top_n
    )
    return top_products.select("user_id", "place", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAIN_BEFORE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend five unpurchased products to each buyer, based on purchases before `cutoff`."""
    purchases = extract_purchases(STORED_TRANSACTIONS.read(spark, data_dir))
    history = purchases.filter(col("day") < date_literal(cutoff))
    return recommend(history, min_confidence=min_confidence)


def _compute_popularity(user_products: DataFrame) -> DataFrame:
    buyer_counts = user_products.groupBy("product_id").agg(count("*").alias("buyers"))
    increments = {"sales_rank": lit(1), "sold": col("buyers")}
    ranked = with_running_totals(
        buyer_counts, [desc("buyers"), "product_id"], increments
    )
    share = (col("buyers") / col("sold_total")).alias("share")
    return ranked.select("product_id", "buyers", "sales_rank", share)


def _get_best_seller_candidates(
    user_products: DataFrame, popularity: Written, top_n: int
) -> DataFrame:
    """Return k + `top_n` best sellers for a buyer of k products, so at least `top_n` are new."""
    depths = user_products.groupBy("user_id").agg((count("*") + top_n).alias("depth"))
    chunk_starts = explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    ranks = sequence("start", least("depth", col("start") + _RANKS_PER_ROW - 1))
    user_ranks = depths.withColumn("start", chunk_starts).withColumn(
        "sales_rank", explode(ranks)
    )
    candidates = skew_aware_join(
        user_ranks, popularity, ["sales_rank"], weight=None, spread_by=["user_id"]
    )
    return candidates.select("user_id", "product_id")
