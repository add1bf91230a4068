"""Run each load conversion in isolation to inspect its effect on the feed's values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, trim

from snapledger.contract import TRANSACTIONS, Kind
from snapledger.functions.dates import parse_date
from snapledger.functions.numbers import is_finite
from snapledger.functions.text import (
    first_matching_name,
    concat_matching_names,
    parse_flag,
)
from snapledger.operators.conform import (
    validate_text_records,
    validate_wire_records,
    recompute_totals,
)
from snapledger.operators.keys import top_per_key
from snapledger.sources.csv_records import staged_records
from snapledger.sources.tables import WIRE_TRANSACTIONS

PREVIEW_ROWS = 5


def derive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each record's total and report how it compares with the feed's total."""
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    total = col("total_price")
    incoming = col("incoming_total")
    match_status = first_matching_name(
        {
            "uncomputable": total.isNull() | ~is_finite(total),
            "missing": incoming.isNull(),
            "equal": incoming == total,
        },
        otherwise="different",
    )
    return recompute_totals(records.withColumn("incoming_total", total)).select(
        "record_id", incoming, total, match_status.alias("verdict")
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged records to target types, listing number and date fields that would fail a load."""
    cast_failures = {
        field.name: isnull(field.name)
        for field in TRANSACTIONS.fields
        if field.kind in (Kind.INTEGER, Kind.MONEY, Kind.DATE)
    }
    typed = validate_text_records(staged_records(spark, data_dir)).select(
        "file_id", "record_no", "stored.*"
    )
    return typed.withColumn("failed_fields", concat_matching_names(cast_failures))


def staged_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw return flag in the staged files, its parsed value and its count."""
    by_flag = staged_records(spark, data_dir).groupBy(
        col("is_returned").alias("flag_text")
    )
    return by_flag.agg(count("*").alias("record_count")).select(
        "flag_text", parse_flag("flag_text").alias("is_returned"), "record_count"
    )


def wire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date and its parsed value, which is null if parsing fails."""
    raw = col("transaction_date")
    return WIRE_TRANSACTIONS.read(spark, data_dir).select(
        "record_id",
        raw.alias("date_text"),
        parse_date(trim(raw)).alias("transaction_date"),
    )


def wire_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's unit price and total in target types, with an out-of-range flag."""
    amounts_contract = TRANSACTIONS.limited_to("price_per_unit", "total_price")
    return validate_wire_records(
        WIRE_TRANSACTIONS.read(spark, data_dir), amounts_contract
    ).select(
        "record_id",
        "stored.price_per_unit",
        "stored.total_price",
        col("faults").contains(":out_of_range").alias("out_of_range"),
    )


def preview(spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic, untruncated preview of each snapshot's first records by key."""
    order_by = [asc_nulls_last(TRANSACTIONS.key), "record_id"]
    top_rows = top_per_key(
        WIRE_TRANSACTIONS.read(spark, data_dir), ["snapshot_id"], order_by, rows
    )
    return top_rows.select("snapshot_id", "place", "record_id", *TRANSACTIONS.names)
