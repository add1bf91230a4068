"""Flag sales that pass validation but are outliers for their product or buyer.

Each sale is compared, on a log scale, with the other sales of its product and of its buyer. These
leave-one-out baselines prevent an outlier from masking itself. Products and buyers with little
history are shrunk towards the global statistics, so every sale can be scored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from snapledger.functions.text import concat_matching_names
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.snapshots import KEY
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import write_intermediate

# Maps each anomaly signal to its (baseline group key, value column).
SIGNALS = {
    "price_for_product": ("product_id", "price_per_unit"),
    "quantity_for_buyer": ("user_id", "quantity"),
    "amount_for_buyer": ("user_id", "total_price"),
}
Z_SCORE_THRESHOLD = 4.0

_PRIOR_SAMPLE_SIZE = 5
# Without this floor, an ordinary discount on a constant price would have an infinite z-score.
_MIN_STDDEV = 0.15


def compute_z_scores(sales: DataFrame) -> DataFrame:
    """Add a column per signal with the sale's z-score against its group baseline.

    The z-score is null only if the signal's value column is null. A sale without a product or
    buyer is compared with the global baseline.
    """
    log_sales = sales.withColumns(
        {name: _signed_log(field) for name, (_, field) in SIGNALS.items()}
    )
    scored = log_sales
    for group_key in dict.fromkeys(group_key for group_key, _ in SIGNALS.values()):
        signals = [
            name for name, (signal_key, _) in SIGNALS.items() if signal_key == group_key
        ]
        group_stats = write_intermediate(
            _aggregate_group_stats(log_sales, group_key, signals)
        )
        has_key = col(group_key).cast("string") != ""
        global_stats = group_stats.rows.agg(
            *(_global_stats(name, has_key) for name in signals)
        ).first()
        keyed_stats = group_stats.seen_as(group_stats.rows.filter(has_key))
        joined = skew_aware_join(
            scored, keyed_stats, [group_key], "sales", "left", spread_by=[KEY]
        )
        z_scores = {
            name: _z_score(name, stats) for name, stats in zip(signals, global_stats)
        }
        scored = joined.withColumns(z_scores).select(log_sales.columns)
    return scored


def detect_anomalous_sales(
    sales: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return sales whose largest absolute z-score (`score`) reaches `threshold`, with `reasons`."""
    abs_z_scores = {name: F.abs(name) for name in SIGNALS}
    reasons = concat_matching_names(
        {name: abs_z >= threshold for name, abs_z in abs_z_scores.items()}
    )
    columns = [
        KEY,
        "user_id",
        "product_id",
        "quantity",
        "price_per_unit",
        "total_price",
        *SIGNALS,
    ]
    return (
        compute_z_scores(sales)
        .select(
            *columns,
            greatest(*abs_z_scores.values()).alias("score"),
            reasons.alias("reasons"),
        )
        .filter(col("score") >= threshold)
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose price, quantity or amount is anomalous for their product or buyer."""
    return detect_anomalous_sales(STORED_TRANSACTIONS.read(spark, data_dir))


def _signed_log(field: str) -> Column:
    """Return sign(x) * log1p(|x|), a log transform that also handles zero and negative values."""
    return signum(field) * log1p(F.abs(col(field).cast("double")))


def _aggregate_group_stats(
    log_sales: DataFrame, group_key: str, signals: Sequence[str]
) -> DataFrame:
    return log_sales.groupBy(group_key).agg(
        F.count("*").alias("sales"),
        *(F.count(name).alias(f"{name}_count") for name in signals),
        *(avg(name).alias(f"{name}_mean") for name in signals),
        *((var_pop(name) * F.count("*")).alias(f"{name}_squares") for name in signals),
    )


def _group_stats_columns(signal: str) -> list[Column]:
    """Return a group's count, mean and sum of squared deviations; all 0 if it has no history."""
    return [
        coalesce(f"{signal}_{stat}", lit(0.0)) for stat in ("count", "mean", "squares")
    ]


def _global_stats(signal: str, has_key: Column) -> Column:
    """Return the global `mean`, mean `square` and pooled `within`-group variance as a struct."""
    count, mean, sum_squares = _group_stats_columns(signal)
    degrees_of_freedom = F.sum(when(has_key & (count > 0), count - 1))
    stats = {
        "mean": try_divide(F.sum(count * mean), F.sum(count)),
        "square": try_divide(F.sum(sum_squares + count * mean * mean), F.sum(count)),
        "within": try_divide(F.sum(when(has_key, sum_squares)), degrees_of_freedom),
    }
    return struct(
        *(coalesce(value, lit(0.0)).alias(name) for name, value in stats.items())
    )


def _z_score(signal: str, prior: Row) -> Column:
    """Return the z-score against leave-one-out group stats, shrunk towards the global `prior`."""
    within_var = max(prior.within, _MIN_STDDEV**2)
    between_var = max(prior.square - prior.mean**2 - prior.within, _MIN_STDDEV**2)
    value, (count, mean, sum_squares) = col(signal), _group_stats_columns(signal)
    loo_count = greatest(count - 1, lit(0.0))
    loo_mean = mean - (value - mean) / greatest(loo_count, lit(1.0))
    loo_sum_squares = when(
        loo_count > 0, sum_squares - (value - mean) * (value - loo_mean)
    )
    variance = coalesce(
        (loo_sum_squares + _PRIOR_SAMPLE_SIZE * prior.within)
        / (loo_count - 1 + _PRIOR_SAMPLE_SIZE),
        lit(within_var),
    )
    group_weight = loo_count * between_var / (loo_count * between_var + within_var)
    expected = prior.mean + group_weight * (loo_mean - prior.mean)
    stddev = sqrt(
        greatest(variance, lit(_MIN_STDDEV**2)) + (1 - group_weight) * between_var
    )
    return F.round((value - expected) / stddev, 2)
