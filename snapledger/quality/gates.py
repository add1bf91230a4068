"""Data quality gates: an empty table fails the load, while null keys only log a warning."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    isnull,
    lag,
    lit,
    trim,
    try_divide,
    when,
)

from snapledger.errors import QualityCheckError
from snapledger.functions.text import first_matching_name
from snapledger.operators.snapshots import KEY, snapshot_order_window
from snapledger.sources.csv_records import staged_records
from snapledger.sources.json_records import scan_json
from snapledger.sources.responses import get_successful_pages
from snapledger.sources.tables import (
    FEED_RESPONSES,
    SNAPSHOT_MANIFESTS,
    STORED_TRANSACTIONS,
    WIRE_TRANSACTIONS,
)

log = logging.getLogger(__name__)


def quality_counts(within: str | None = None) -> list[Column]:
    """Return the `record_count` and `null_transaction_ids` aggregates. Blank keys are not null.

    If `within` names an array column of records, the counts are computed per row over that array.
    """
    if within:
        count = array_size(within)
        null_keys = array_size(F.filter(within, lambda record: record[KEY].isNull()))
    else:
        count = F.count("*")
        null_keys = count_if(isnull(KEY))
    return [count.alias("record_count"), null_keys.alias("null_transaction_ids")]


def quality_verdict() -> Column:
    """Derive 'fail', 'warn' or 'pass' from the `quality_counts` columns."""
    rules = {"fail": col("record_count") == 0, "warn": col("null_transaction_ids") > 0}
    return first_matching_name(rules, otherwise="pass")


def check_quality(df: DataFrame, *measures: Column) -> DataFrame:
    """Compute one row with the quality counts, any extra `measures` and the verdict in one scan."""
    return df.agg(*quality_counts(), *measures).withColumn("verdict", quality_verdict())


def enforce_quality(df: DataFrame, *measures: Column) -> Row:
    """Enforce the quality gate: raise on 'fail', log on 'warn', and return the counts."""
    return enforce_counts(df.agg(*quality_counts(), *measures))


def enforce_counts(counts: DataFrame) -> Row:
    """Enforce the quality gate on one precomputed `quality_counts` row, e.g. from a database."""
    report = counts.withColumn("verdict", quality_verdict()).first()
    if report.verdict == "fail":
        raise QualityCheckError("the table is empty")
    if report.verdict == "warn":
        log.warning("%d rows have a null %s", report.null_transaction_ids, KEY)
    log.info("the table has %d rows", report.record_count)
    return report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality check on the stored table and the raw records, returning one row for each."""
    tables = (STORED_TRANSACTIONS, WIRE_TRANSACTIONS)
    checks = {
        table.name: check_quality(table.read(spark, data_dir)) for table in tables
    }
    return _union_with_labels(checks, "table_name")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per pipeline stage and snapshot. The stored table gets a null `snapshot_id`."""
    pages = get_successful_pages(FEED_RESPONSES.read(spark, data_dir))
    null_snapshot_id = lit(None).cast("bigint").alias("snapshot_id")
    stages = {
        "fetched": scan_json(pages).filter(~col("malformed")),
        "parsed": WIRE_TRANSACTIONS.read(spark, data_dir),
        "staged": staged_records(spark, data_dir, "snapshot_id"),
        "stored": STORED_TRANSACTIONS.read(spark, data_dir).select(null_snapshot_id),
    }
    records = _union_with_labels(
        {name: df.select("snapshot_id") for name, df in stages.items()}, "stage"
    )
    return records.groupBy("stage", "snapshot_id").agg(
        F.count("*").alias("record_count")
    )


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and blank keys separately for each snapshot."""
    blank_count = count_if(trim(KEY) == "").alias("blank_transaction_ids")
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    return records.groupBy("snapshot_id").agg(*quality_counts(), blank_count)


def snapshot_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality check on each snapshot and compare its row count with the previous one.

    A snapshot without a completion manifest is marked 'unfinished'.
    """
    counts = (
        WIRE_TRANSACTIONS.read(spark, data_dir)
        .groupBy("snapshot_id")
        .agg(*quality_counts())
    )
    manifests = SNAPSHOT_MANIFESTS.read(spark, data_dir)
    completed = manifests.select("snapshot_id", lit(True).alias("announced")).distinct()
    snapshots = completed.join(counts, "snapshot_id", "full").fillna(0).fillna(False)
    previous_count = lag("record_count").over(snapshot_order_window())
    return snapshots.withColumns(
        {
            "volume_ratio": try_divide("record_count", previous_count),
            "verdict": when(col("announced"), quality_verdict()).otherwise(
                "unfinished"
            ),
        }
    )


def _union_with_labels(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    labelled = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, labelled)
