"""Product reports: best sellers, return rates and ABC classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from snapledger.functions.text import first_matching_name
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import top_per_key
from snapledger.operators.running import with_running_totals
from snapledger.reports.measures import (
    drop_missing,
    is_returned,
    net_revenue,
    returned_revenue,
    sale_month,
)
from snapledger.sources.tables import STORED_TRANSACTIONS

# A product gets the first class whose threshold exceeds the revenue share of all products above it.
ABC_PERCENT = {"A": 80, "B": 95}


def rank_best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by net revenue for each month and category."""
    net_sales = drop_missing(
        sales, "transaction_date", "product_id", "product_category"
    ).filter(~is_returned())
    totals = net_sales.groupBy(sale_month(), "product_category", "product_id").agg(
        net_revenue().alias("net_revenue"),
        coalesce(F.sum("quantity"), lit(0)).alias("units"),
    )
    group_keys = ["sale_month", "product_category"]
    best_sellers = top_per_key(
        totals, group_keys, [desc("net_revenue"), "product_id"], top_n
    )
    return best_sellers.select(
        *group_keys, "place", "product_id", "net_revenue", "units"
    )


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Compute product and category return rates, excluding sales with a null `is_returned`."""
    complete = drop_missing(sales, "is_returned", "product_id", "product_category")
    return_rate = count_if("is_returned") / count("*")
    products = complete.groupBy("product_category", "product_id").agg(
        count("*").alias("record_count"),
        count_if("is_returned").alias("returned_count"),
        return_rate.alias("return_rate"),
        returned_revenue().alias("returned_revenue"),
    )
    categories = complete.groupBy("product_category").agg(
        return_rate.alias("category_rate"), count("*").alias("category_sales")
    )
    return skew_aware_join(
        products, categories, ["product_category"], "category_sales"
    ).select(
        *products.drop("returned_revenue").columns, "category_rate", "returned_revenue"
    )


def classify_products_abc(sales: DataFrame) -> DataFrame:
    """Rank products with positive net revenue, adding cumulative revenue share and ABC class."""
    revenue = col("net_revenue")
    product_revenue = (
        drop_missing(sales, "product_id")
        .groupBy("product_id")
        .agg(net_revenue().alias("net_revenue"))
        .filter(revenue > 0)
    )
    ranked = with_running_totals(
        product_revenue,
        [revenue.desc(), "product_id"],
        {"place": lit(1), "so_far": revenue},
    )
    running_total = col("so_far")
    total = col("so_far_total")
    preceding_total = running_total - revenue
    classes = {
        name: preceding_total * 100 < total * limit
        for name, limit in ABC_PERCENT.items()
    }
    return ranked.select(
        "product_id",
        revenue,
        "place",
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        first_matching_name(classes, otherwise="C").alias("abc_class"),
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by net revenue for each category and month."""
    return rank_best_sellers(STORED_TRANSACTIONS.read(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with that of its category."""
    return returns_by_product(STORED_TRANSACTIONS.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes covering 80, 15 and 5 percent of net revenue."""
    return classify_products_abc(STORED_TRANSACTIONS.read(spark, data_dir))
