"""Report violations of the target table's contract so that the feed's owner can fix them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    max_by,
    str_to_map,
    struct,
    trim,
    when,
)

from snapledger.contract import TRANSACTIONS, TableContract
from snapledger.functions.text import trim_to_null
from snapledger.operators.conform import (
    validate_wire_records,
    invalid_records,
    is_valid,
)
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.repeats import count_keys, flag_repeated_keys, is_repeated
from snapledger.sources.tables import STORED_TRANSACTIONS, WIRE_TRANSACTIONS


def find_violations(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Return one row per record and invalid field, with the first reason that applies."""
    validated = validate_wire_records(records, contract)
    keys = validate_wire_records(records, contract.limited_to(contract.key))
    duplicate_keys = count_keys(keys, contract).filter(is_repeated())
    invalid = invalid_records(flag_repeated_keys(validated, duplicate_keys, contract))
    violations = explode(str_to_map("faults")).alias("column_name", "reason")
    return invalid.select("record_id", "snapshot_id", contract.key, violations).select(
        "record_id", "column_name", "snapshot_id", contract.key, "reason"
    )


def find_length_violations(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Return one row per string that is too long after trimming, with its length and the limit."""
    length_structs = [
        struct(
            lit(field.name).alias("column_name"),
            length(trim(field.name)).alias("length"),
            lit(field.max_length).alias("max_length"),
        )
        for field in contract.fields
        if field.max_length
    ]
    lengths = records.select("record_id", "snapshot_id", inline(array(*length_structs)))
    return lengths.filter(col("length") > col("max_length"))


def find_key_violations(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Return the missing and duplicate keys in each snapshot.

    A duplicate key with one variant is an exact duplicate; multiple variants indicate a conflict.
    Keys are counted first so that full rows are shuffled only for the violating records.
    """
    key = contract.key
    group_keys = ["snapshot_id", "_key"]
    keyed = records.withColumn("_key", coalesce(trim(key), lit("")))
    is_missing = col("_key") == ""
    counts = keyed.groupBy(*group_keys).agg(count("*").alias("record_count"))
    invalid = counts.filter(is_missing | (col("record_count") > 1))
    variant_count = count_distinct(
        struct(*(name for name in contract.names if name != key))
    )
    return (
        skew_aware_join(
            keyed, invalid, group_keys, weight="record_count", spread_by=["record_id"]
        )
        .groupBy(*group_keys, "record_count")
        .agg(
            variant_count.alias("variants"), F.min("record_id").alias("first_record_id")
        )
        .select(
            "snapshot_id",
            trim_to_null("_key").alias(key),
            when(is_missing, "missing").otherwise("repeated").alias("reason"),
            "record_count",
            "variants",
            "first_record_id",
        )
    )


def find_unrepaired_keys(
    records: DataFrame, stored: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Return keys with only invalid records in their latest snapshot, with the last record's ID.

    `state` is 'stale' if `stored` contains a version of the key, and 'never_loaded' otherwise.
    `last_valid_snapshot_id` is the latest snapshot with a valid record for the key.
    """
    validated = validate_wire_records(records, contract)
    key = col(f"stored.{contract.key}")
    per_snapshot = (
        validated.filter(key.isNotNull())
        .groupBy(key.alias(contract.key), "snapshot_id")
        .agg(
            F.max("record_id").alias("record_id"),
            count("*").alias("sent"),
            count_if(~is_valid()).alias("refusals"),
        )
    )
    valid_snapshot_id = when(col("refusals") < col("sent"), col("snapshot_id"))
    last_valid_snapshot_id = col("last_valid_snapshot_id")
    return (
        per_snapshot.groupBy(contract.key)
        .agg(
            F.max("snapshot_id").alias("snapshot_id"),
            max_by("record_id", "snapshot_id").alias("record_id"),
            F.sum("refusals").alias("refusals"),
            F.max(valid_snapshot_id).alias("last_valid_snapshot_id"),
        )
        .filter(~last_valid_snapshot_id.eqNullSafe(col("snapshot_id")))
        .join(
            stored.select(contract.key, lit("stale").alias("state")),
            contract.key,
            "left",
        )
        .fillna({"state": "never_loaded"})
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw value that would abort a load, with its record, field and reason."""
    return find_violations(WIRE_TRANSACTIONS.read(spark, data_dir))


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw strings that are too long for their column, with actual and maximum lengths."""
    return find_length_violations(WIRE_TRANSACTIONS.read(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that would abort a snapshot load, separating exact duplicates from conflicts."""
    return find_key_violations(WIRE_TRANSACTIONS.read(spark, data_dir))


def repair_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected transactions that the feed has not corrected and that need manual review."""
    stored = STORED_TRANSACTIONS.read(spark, data_dir)
    return find_unrepaired_keys(WIRE_TRANSACTIONS.read(spark, data_dir), stored)
