"""Buyer reports: RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    months_between,
)

from snapledger.functions.numbers import sum_money
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.running import with_running_totals
from snapledger.reports.measures import (
    gross_revenue,
    drop_missing,
    net_revenue,
    sale_month,
)
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import Written, materialize, write_intermediate

SCORE_LEVELS = 5


def aggregate_buyer_activity(sales: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate `measures` per buyer, with `recency_days` relative to the latest sale overall."""
    buyers = materialize(
        drop_missing(sales, "user_id", "transaction_date")
        .groupBy("user_id")
        .agg(
            F.max("transaction_date").alias("last_day"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    recency = datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select("user_id", recency.alias("recency_days"), *measures)


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score buyers by quintile (1-5) on recency, purchase days and net spend. Ties share a score.

    Ranks distinct values rather than individual buyers, and ranks all three measures in one job.
    """
    buyers = aggregate_buyer_activity(
        sales, purchase_days=count_distinct("transaction_date"), net_spend=net_revenue()
    )
    sort_keys = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "spend_score": col("net_spend"),
    }
    counts = (
        buyers.withColumns(sort_keys)
        .unpivot([], list(sort_keys), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("tied"))
    )
    ranked = with_running_totals(
        counts, ["merit"], {"up_to": col("tied")}, within=["measure"]
    )
    score = expr(f"cast(1 + ({SCORE_LEVELS} * (up_to - tied)) div up_to_total as int)")
    scores = write_intermediate(
        ranked.select("measure", "merit", "tied", score.alias("score"))
    )

    scored = buyers
    for name, sort_key in sort_keys.items():
        lookup = scores.rows.filter(col("measure") == name).withColumnRenamed(
            "score", name
        )
        scored = skew_aware_join(
            scored.withColumn("merit", sort_key),
            Written(lookup, scores.files),
            ["merit"],
            "tied",
        ).select(*scored.columns, name)
    return scored


def build_monthly_cohorts(sales: DataFrame) -> DataFrame:
    """Group buyers into cohorts by first purchase month and compute their monthly activity.

    Sales are first aggregated to one row per buyer and month to bound the size of both windows.
    """
    buyer_months = (
        drop_missing(sales, "user_id", "transaction_date")
        .groupBy("user_id", sale_month())
        .agg(gross_revenue().alias("gross"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("user_id"))
        )
    )
    months_since = (
        months_between("sale_month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = buyer_months.groupBy("cohort_month", "sale_month").agg(
        count("*").alias("active_users"), sum_money("gross").alias("gross_revenue")
    )
    # Every buyer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_users", cohort_users).select(
        "cohort_month",
        months_since,
        "active_users",
        "cohort_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
        "gross_revenue",
    )


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and net spend."""
    return compute_rfm_scores(STORED_TRANSACTIONS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort that buys again in later months."""
    return build_monthly_cohorts(STORED_TRANSACTIONS.read(spark, data_dir))
