"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from snapledger.reports.buyers import aggregate_buyer_activity
from snapledger.reports.measures import gross_revenue
from snapledger.sources.tables import STORED_TRANSACTIONS

RFM_COLUMNS = ("recency_days", "record_count", "gross_spend")


def segment_buyers(sales: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each buyer's RFM_COLUMNS and k-means `segment`, numbered by ascending spend.

    Features are log-transformed and standardised, so that neither outliers such as resellers nor
    differences in scale dominate the clustering.
    """
    buyers = aggregate_buyer_activity(
        sales, record_count=count("*"), gross_spend=gross_revenue()
    )
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    moments = (struct(avg(value), stddev_pop(value)) for value in log_features)
    buyer_count, *stats = buyers.agg(count("*"), *moments).first()
    if buyer_count == 0:
        return buyers.withColumn("segment", lit(0))

    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    features = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features)
    centroid_spend = [
        centre[RFM_COLUMNS.index("gross_spend")] for centre in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(features).select(*buyers.columns, segment.alias("segment"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers into five segments by recency, frequency and spend."""
    return segment_buyers(STORED_TRANSACTIONS.read(spark, data_dir))
