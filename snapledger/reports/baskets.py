"""Market basket analysis: frequent product pairs, affinity groups and co-purchase centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from snapledger.operators.cooccurrence import find_frequent_pairs
from snapledger.operators.graph import connected_components, page_rank
from snapledger.operators.joins import skew_aware_join
from snapledger.reports.measures import drop_missing
from snapledger.sources.tables import STORED_TRANSACTIONS


def extract_purchases(sales: DataFrame) -> DataFrame:
    """Select (user_id, day, product_id) from sales that have all three, including returns."""
    complete = drop_missing(sales, "user_id", "transaction_date", "product_id")
    return complete.select(
        "user_id", col("transaction_date").alias("day"), "product_id"
    )


def build_product_edges(purchases: DataFrame) -> DataFrame:
    """Return frequent product pairs as graph edges (a, b)."""
    return (
        find_frequent_pairs(purchases).select("product_a", "product_b").toDF("a", "b")
    )


def find_product_components(purchases: DataFrame) -> DataFrame:
    """Label each product with its connected component's lowest product ID and size."""
    components = connected_components(build_product_edges(purchases)).toDF(
        "product_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    members = skew_aware_join(components, sizes, ["group_id"], weight="group_size")
    return (
        purchases.select("product_id")
        .distinct()
        .join(members, "product_id", "left")
        .select(
            "product_id",
            coalesce("group_id", "product_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report support and lift for same-day product pairs bought by at least three buyers."""
    return find_frequent_pairs(
        extract_purchases(STORED_TRANSACTIONS.read(spark, data_dir))
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return find_product_components(
        extract_purchases(STORED_TRANSACTIONS.read(spark, data_dir))
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products in the co-purchase graph by PageRank."""
    edges = build_product_edges(
        extract_purchases(STORED_TRANSACTIONS.read(spark, data_dir))
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")
