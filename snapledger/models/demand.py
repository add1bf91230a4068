"""Forecast daily sales per category from a weekly level, a trend and day-of-week seasonality.

The full history is used, with weights that decay exponentially with age. Weeks whose total sales
deviate from the trend are also downweighted, so that a promotion, an outage or the year-end peak
does not distort the forecast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    max_by,
    median,
    pmod,
    sequence,
    tanh,
    try_divide,
    when,
)

from snapledger.reports.measures import drop_missing
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import materialize

HORIZON_DAYS = 28

_DAYS_PER_WEEK = 7
# Number of weeks over which the level and seasonal weights decay to 1/e.
_LEVEL_SMOOTHING_SPAN = 8
_SEASONAL_SMOOTHING_SPAN = 52
_GROWTH_LAG_WEEKS = 13
# Shrink the growth rate towards zero with a prior of this many zero-growth weeks.
_FLAT_TREND_WEEKS = 4
# Soft cap on weekly growth. It is below the level's decay rate, so old weeks always lose weight.
_MAX_GROWTH_RATE = 0.1
# Log-scale deviation from the trend at which a week's weight drops to a quarter.
_OUTLIER_WEEK_THRESHOLD = 0.15


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Return daily counts as (product_category, day, sales), omitting days without sales."""
    valid_sales = drop_missing(sales, "product_category", "transaction_date")
    day = col("transaction_date").alias("day")
    return valid_sales.groupBy("product_category", day).agg(count("*").alias("sales"))


def forecast_daily_sales(
    counts: DataFrame, last_known_day: Column, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a `forecast_count` per category for each of the `days` after `last_known_day`.

    Rows in `counts` after that day are ignored.
    """
    age = col("age")
    weeks_ago = floor(col("age") / _DAYS_PER_WEEK)
    history = counts.withColumn("age", datediff(last_known_day, "day")).filter(age >= 0)
    # Fill date gaps from each category's first sale on. The date range bounds the sequence length.
    dense_history = (
        history.groupBy("product_category")
        .agg(F.max(age).alias("oldest"))
        .select("product_category", explode(sequence(lit(0), "oldest")).alias("age"))
        .join(history, ["product_category", "age"], "left")
        .fillna({"sales": 0})
        .withColumn("weeks_ago", weeks_ago)
    )
    seasonal_weight = col("usualness") * exp(-weeks_ago / _SEASONAL_SMOOTHING_SPAN)
    level_weight = col("usualness") * exp(-weeks_ago / _LEVEL_SMOOTHING_SPAN)
    exposure_weight = col("usualness") * exp(
        -weeks_ago * (1 / _LEVEL_SMOOTHING_SPAN + col("growth"))
    )
    weekday_stats = (
        dense_history.join(
            _compute_weekly_trend(history.withColumn("weeks_ago", weeks_ago)),
            "weeks_ago",
            "left",
        )
        .fillna({"usualness": 1.0, "growth": 0.0})
        .groupBy("product_category", (age % _DAYS_PER_WEEK).alias("slot"))
        .agg(
            (F.sum(seasonal_weight * col("sales")) / F.sum(seasonal_weight)).alias(
                "pattern"
            ),
            F.sum(level_weight * col("sales")).alias("sold"),
            F.sum(exposure_weight).alias("exposure"),
            max_by("growth", "sales").alias("growth"),
        )
    )
    category_window = Window.partitionBy("product_category")
    expected = F.sum(col("pattern") * col("exposure")).over(category_window)
    level = coalesce(
        try_divide(F.sum("sold").over(category_window), expected), lit(0.0)
    )
    days_ahead = col("ahead")
    forecast = (
        col("level")
        * col("pattern")
        * exp(col("growth") * ceil(days_ahead / _DAYS_PER_WEEK))
    )
    # If a new category has no history for a weekday, fall back to the mean of its observed weekdays.
    weekday_forecast = F.max(
        when(pmod(-days_ahead, lit(_DAYS_PER_WEEK)) == col("slot"), forecast)
    )
    return (
        weekday_stats.withColumn("level", level)
        .withColumn("ahead", explode(sequence(lit(1), lit(days))))
        .groupBy("product_category", days_ahead)
        .agg(coalesce(weekday_forecast, avg(forecast)).alias("forecast_count"))
        .select(
            "product_category",
            date_add(last_known_day, days_ahead).alias("forecast_date"),
            "forecast_count",
        )
    )


def backtest(sales: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last `days` of `sales` and return their forecast and actual counts."""
    counts = materialize(aggregate_daily_sales(sales))
    last_known_day = counts.agg(date_sub(F.max("day"), days)).scalar()
    actual = counts.toDF("product_category", "forecast_date", "actual_count")
    return (
        forecast_daily_sales(counts, last_known_day, days)
        .join(actual, ["product_category", "forecast_date"], "left")
        .select(*actual.columns, "forecast_count")
        .fillna({"actual_count": 0})
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales per category for the last four weeks and compare with actuals."""
    return backtest(STORED_TRANSACTIONS.read(spark, data_dir))


def _compute_weekly_trend(counts: DataFrame) -> DataFrame:
    """Return the weekly log `growth` rate and an outlier weight (`usualness`) per week with sales.

    The trend is estimated from total sales because a single category is too noisy. The
    unpartitioned windows hold only one row per week.
    """
    totals = counts.groupBy("weeks_ago").agg(log(F.sum("sales")).alias("size"))
    global_window = Window.partitionBy()
    lag_window = Window.orderBy("weeks_ago").rangeBetween(
        _GROWTH_LAG_WEEKS, _GROWTH_LAG_WEEKS
    )
    slope = (col("size") - F.max("size").over(lag_window)) / _GROWTH_LAG_WEEKS
    slope_count = count("slope").over(global_window)
    median_slope = coalesce(median("slope").over(global_window), lit(0.0))
    growth = _MAX_GROWTH_RATE * tanh(
        median_slope
        * slope_count
        / (slope_count + _FLAT_TREND_WEEKS)
        / _MAX_GROWTH_RATE
    )
    detrended = col("size") + col("growth") * col("weeks_ago")
    scaled_residual = (
        detrended - median(detrended).over(global_window)
    ) / _OUTLIER_WEEK_THRESHOLD
    return (
        totals.withColumn("slope", slope)
        .withColumn("growth", growth)
        .select(
            "weeks_ago", "growth", F.pow(1 + scaled_residual**2, -2).alias("usualness")
        )
    )
