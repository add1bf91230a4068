"""Revenue over time and across the sales dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from snapledger.functions.numbers import MONEY_SUM_TYPE, sum_money
from snapledger.reports.measures import (
    gross_revenue,
    drop_missing,
    trailing_days_window,
    net_revenue,
    returned_revenue,
    sale_month,
)
from snapledger.sources.tables import STORED_TRANSACTIONS

CUBE_DIMENSIONS = ("product_category", "payment_method", "shipping_country")


def revenue_by_day(sales: DataFrame) -> DataFrame:
    """Compute daily volume, exact buyers, gross and net revenue, and 7-day and cumulative net."""
    daily_totals = (
        drop_missing(sales, "transaction_date")
        .groupBy("transaction_date")
        .agg(
            count("*").alias("record_count"),
            count_distinct("user_id").alias("buyers"),
            gross_revenue().alias("gross_revenue"),
            net_revenue().alias("net_revenue"),
        )
    )
    windows = {
        "net_revenue_7d": trailing_days_window(7),
        "net_revenue_to_date": trailing_days_window(None),
    }
    net_sum = F.sum("net_revenue")
    return daily_totals.withColumns(
        {
            name: net_sum.over(window).cast(MONEY_SUM_TYPE)
            for name, window in windows.items()
        }
    )


def build_revenue_cube(sales: DataFrame) -> DataFrame:
    """Aggregate revenue over all 16 grouping sets of month and CUBE_DIMENSIONS.

    `rolled_up` is the grouping ID, with a bit set for each omitted dimension. Sales are aggregated
    to the finest grain first, so the cube expands those rows 16 times instead of the raw sales.
    """
    pre_aggregated = sales.groupBy(sale_month(), *CUBE_DIMENSIONS).agg(
        count("*").alias("records"),
        gross_revenue().alias("gross"),
        returned_revenue().alias("returned"),
    )
    totals = {
        "record_count": F.sum("records"),
        "gross_revenue": sum_money("gross"),
        "returned_revenue": sum_money("returned"),
    }
    cube = pre_aggregated.cube("sale_month", *CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return cube.select("rolled_up", "sale_month", *CUBE_DIMENSIONS, *totals)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, buyers, gross and net revenue, and rolling 7-day net revenue."""
    return revenue_by_day(STORED_TRANSACTIONS.read(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and returns by month, category, payment method and country, with subtotals."""
    return build_revenue_cube(STORED_TRANSACTIONS.read(spark, data_dir))
