"""Create, load, read and export the target table."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from snapledger.contract import TRANSACTIONS, ColumnInfo, TableContract
from snapledger.errors import LoadRefused
from snapledger.functions.text import first_matching_name, trim_to_null
from snapledger.operators.conform import is_valid, length_violations
from snapledger.operators.joins import skew_aware_join
from snapledger.sinks.csv_export import export_csv
from snapledger.sinks.database import DatabaseTable
from snapledger.sinks.table import Table, save_table
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import output_folder

log = logging.getLogger(__name__)

_COLUMN_INFO_SCHEMA = (
    "ordinal_position int, column_name string, data_type string, is_nullable string"
)


def target_table(
    spark: SparkSession, out_dir: str, contract: TableContract = TRANSACTIONS
) -> Table:
    """Return the user-facing table in a job's output directory."""
    return Table(spark, f"{out_dir}/{contract.name}", contract.stored_schema)


def set_up(table: Table | DatabaseTable) -> list[ColumnInfo]:
    """Create the table if it does not exist, then log and return its column metadata."""
    columns = table.ensure()
    for column in columns:
        log.info("column %d: %s %s, nullable: %s", *column)
    return columns


def insert_rows(
    table: Table,
    batch_df: DataFrame,
    quarantine_path: str,
    contract: TableContract = TRANSACTIONS,
) -> DataFrame:
    """Append `batch_df`, rejecting the entire batch if any row violates a table constraint.

    The batch must already have the stored types. Parquet does not enforce constraints, so lengths
    are checked here, and keys are checked against both the batch and the table. Invalid rows are
    quarantined with their `faults` and returned.
    """
    key = contract.key
    all_keys = batch_df.select(key, lit(True).alias("sent")).union(
        table.read().select(key, lit(False))
    )
    duplicate_keys = (
        all_keys.groupBy(key)
        .agg(count_if("sent").alias("copies"), count("*").alias("holders"))
        .filter("copies > 0 AND holders > 1")
    )
    key_violation = first_matching_name(
        {
            f"{key}:missing": trim_to_null(key).isNull(),
            f"{key}:known_key": col("holders") > col("copies"),
            f"{key}:repeated_key": col("copies") > 1,
        }
    )
    violations = concat_ws(
        ",", key_violation, trim_to_null(length_violations(contract))
    )
    joined_df = skew_aware_join(batch_df, duplicate_keys, [key], "copies", "left")
    validated_df = joined_df.select(*contract.names, violations.alias("faults"))
    invalid_df = save_table(validated_df.filter(~is_valid()), quarantine_path)
    if invalid_df.isEmpty():
        table.append(batch_df, **table.properties)
    else:
        log.warning("the batch is refused; its offenders are in %s", quarantine_path)
    return invalid_df


def table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert the stored rows atomically and return the table's rows plus any invalid rows.

    Only invalid rows have non-empty `faults`. With `strict`, a rejected batch raises
    LoadRefused instead.
    """
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    quarantine_path = f"{out_dir}/quarantine_insert"
    set_up(table)
    invalid_df = insert_rows(
        table, STORED_TRANSACTIONS.read(spark, data_dir), quarantine_path
    )
    if strict and not invalid_df.isEmpty():
        raise LoadRefused(
            f"no row was inserted; the offenders are in {quarantine_path}"
        )
    return table.read().withColumn("faults", lit("")).union(invalid_df)


def table_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the target table, loading it first if no version has been published."""
    out_dir = output_folder(spark, out_dir)
    if target_table(spark, out_dir).version is None:
        table_load(spark, data_dir, out_dir, strict)
    return target_table(spark, out_dir).read()


def ensure_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create and seed the target table, rerun setup, and return its columns and row count.

    Only a new table is seeded, using the stored rows that satisfy the length constraints.
    """
    table = target_table(spark, output_folder(spark, out_dir))
    set_up(table)
    if not table.parts:
        table.append(
            STORED_TRANSACTIONS.read(spark, data_dir).filter(length_violations() == "")
        )
    column_metadata = pa.Table.from_pylist(
        [column._asdict() for column in set_up(table)]
    )
    row_count = table.read().agg(count("*")).scalar()
    return spark.createDataFrame(column_metadata, _COLUMN_INFO_SCHEMA).withColumn(
        "table_rows", row_count
    )


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the stored table as CSV and return the files read back as text."""
    path = f"{output_folder(spark, out_dir)}/transactions_csv"
    return export_csv(
        STORED_TRANSACTIONS.read(spark, data_dir), path, single_file
    ).read_text()
