"""Predict which purchases will be returned."""

from datetime import date
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, greatest, lit, log2

from snapledger.functions.dates import date_literal
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.snapshots import KEY
from snapledger.reports.measures import drop_missing
from snapledger.sinks.table import Table
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import materialize, output_folder

TRAIN_BEFORE = date(2025, 1, 1)

_FEATURE_COLUMNS = ["category", "payment", "price_band"]
_NUM_HASHED_FEATURES = 1 << 14
# L2 regularisation of the coefficients and per-buyer offsets, as prior precision (1 / variance).
_COEFFICIENT_PRECISION = 2.0
_BUYER_PRECISION = 2.5


class ReturnModel:
    """A logistic regression on category, payment method and price, plus a per-buyer offset.

    Sales with the same three features get the same base prediction, so training uses counts
    aggregated once by buyer, features and label. The model is saved to a directory: the log-odds
    offsets are stored in a table, and each table version references its matching regression.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tendencies = Table(
            spark, path, "user_id int, sales bigint, log_odds double"
        )
        self._load = lru_cache(1)(LogisticRegressionModel.load)

    def fit(self, sales: DataFrame) -> None:
        """Train on sales with a non-null `is_returned` and replace the saved model."""
        labelled = materialize(
            _with_feature_columns(drop_missing(sales, "is_returned"))
            .groupBy(
                "user_id",
                *_FEATURE_COLUMNS,
                col("is_returned").cast("double").alias("label"),
            )
            .agg(F.count("*").alias("sales"))
        )
        model_dir = f"regressions/{uuid4().hex}"
        _fit_regression(labelled).save(f"{self.tendencies.path}/{model_dir}")
        # Reload: a newly fitted model references its session, which cannot always be serialised.
        regression = self._load(f"{self.tendencies.path}/{model_dir}")

        # Estimate each buyer's offset with one Newton step on the regression residuals.
        expected = col("expected")
        count = col("sales")
        gradient = F.sum(count * (col("label") - expected))
        information = F.sum(count * expected * (1 - expected)) + _BUYER_PRECISION
        by_buyer = _with_return_probability(
            drop_missing(labelled, "user_id"), regression
        ).groupBy("user_id")
        offsets = by_buyer.agg(
            F.sum(count).alias("sales"), (gradient / information).alias("log_odds")
        )
        self.tendencies.replace(offsets, regression=model_dir)

    def score(self, sales: DataFrame) -> DataFrame:
        """Return (transaction_id, return_probability) per sale, even with null or unseen values."""
        model_dir = self.tendencies.properties["regression"]
        regression = self._load(f"{self.tendencies.path}/{model_dir}")
        predictions = _with_return_probability(
            _with_feature_columns(sales.drop("is_returned")), regression
        )
        predictions = predictions.select(KEY, "user_id", "expected")
        offsets = self.tendencies.read()
        odds_ratio = exp(coalesce("log_odds", lit(0.0)))
        numerator = col("expected") * odds_ratio
        probability = numerator / (numerator + 1 - col("expected"))
        scored = skew_aware_join(
            predictions, offsets, ["user_id"], weight=None, how="left", spread_by=[KEY]
        )
        return scored.select(KEY, probability.alias("return_probability"))


def return_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on sales before `cutoff`, save the model and score sales on or after `cutoff`."""
    sales = STORED_TRANSACTIONS.read(spark, data_dir)
    is_training = col("transaction_date") < date_literal(cutoff)
    model = ReturnModel(spark, f"{output_folder(spark, out_dir)}/return_model")
    model.fit(sales.filter(is_training))
    return model.score(sales.filter(~is_training))


def _with_feature_columns(sales: DataFrame) -> DataFrame:
    """Add non-null _FEATURE_COLUMNS. Each price band is twice as wide as the previous one."""
    price_band = floor(log2(greatest("price_per_unit", lit(0.5))))
    values = [col("product_category"), col("payment_method"), price_band.cast("string")]
    return sales.withColumns(dict(zip(_FEATURE_COLUMNS, values))).fillna(
        "", _FEATURE_COLUMNS
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(df)


def _fit_regression(labelled: DataFrame) -> LogisticRegressionModel:
    counts = labelled.groupBy(*_FEATURE_COLUMNS, "label").agg(
        F.sum("sales").cast("double").alias("weight")
    )
    # A pseudo-count of 0.5 per class keeps the fit finite on single-class or empty input.
    pseudo_counts = pa.table({"label": [0.0, 1.0], "weight": [0.5, 0.5]})
    prior = labelled.sparkSession.createDataFrame(pseudo_counts)
    training_data = materialize(counts.unionByName(prior, allowMissingColumns=True))
    (total_weight,) = training_data.agg(F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_COEFFICIENT_PRECISION / total_weight,
        standardization=False,
        maxIter=100,
        tol=1e-3,
    )
    return estimator.fit(_hash_features(training_data))


def _with_return_probability(
    df: DataFrame, regression: LogisticRegressionModel
) -> DataFrame:
    """Add `expected`, the return probability predicted by the regression."""
    expected = vector_to_array("probability")[1].alias("expected")
    return regression.transform(_hash_features(df)).select(*df.columns, expected)
