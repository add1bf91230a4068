"""Input tables read by the jobs, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.contract import TRANSACTIONS
from snapledger.session import split_size
from snapledger.storage import StoragePath


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory, optionally partitioned, at `<data_dir>/<name>.parquet`."""

    name: str
    columns: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._in_order(
            spark.read.schema(self.columns).parquet(self.path(data_dir))
        )

    def read_spread(self, spark: SparkSession, data_dir: str, by: str) -> DataFrame:
        """Read the table, repartitioning on unique column `by` if it has fewer splits than cores.

        Intended for expensive per-row processing. Splits are sized in compressed bytes, so a large
        amount of text can end up in very few partitions.
        """
        df = self.read(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        num_splits = StoragePath(
            spark, self.path(data_dir)
        ).size_in_bytes() / split_size(spark)
        return df if num_splits >= num_cores else df.repartition(num_cores, by)

    def stream(self, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Read the table as a stream. `options` are passed to the file source."""
        path = self.path(data_dir)
        if not StoragePath(spark, path).is_folder():
            # The file source rejects a single file path, but accepts a glob that matches it.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        reader = spark.readStream.schema(self.columns).options(**options)
        return self._in_order(reader.parquet(path))

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Restore the declared column order, since Spark moves partition columns to the end."""
        return df.select(StructType.fromDDL(self.columns).names)


def column_list(schema: StructType) -> str:
    """Format a schema as a DDL string ("name type, ...") that can be extended with more columns."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


WIRE_COLUMNS = column_list(TRANSACTIONS.wire_schema)
STORED_COLUMNS = column_list(TRANSACTIONS.stored_schema)

FEED_RESPONSES = InputTable(
    "feed_responses",
    "request_id bigint, attempt int, snapshot_id bigint, url string, fetched_at timestamp, "
    "status int, body string, error string",
)
WIRE_TRANSACTIONS = InputTable(
    "wire_transactions",
    f"record_id bigint, snapshot_id bigint, fetched_at timestamp, {WIRE_COLUMNS}",
)
SNAPSHOT_MANIFESTS = InputTable(
    "snapshot_manifests",
    "snapshot_id bigint, run_date date, run_type string, announced_at timestamp",
)
STAGING_FILES = InputTable(
    "staging_files",
    "file_id bigint, snapshot_id bigint, file_name string, written_at timestamp, content string",
)
STORED_TRANSACTIONS = InputTable("stored_transactions", STORED_COLUMNS)
ROSTER_RESPONSES = InputTable(
    "roster_responses",
    "request_id bigint, source_id bigint, fetched_at timestamp, status int, body string, "
    "error string",
)
ROSTER_FALLBACK = InputTable("roster_fallback", "pos bigint, craft string, name string")

INPUT_TABLES = (
    FEED_RESPONSES,
    WIRE_TRANSACTIONS,
    SNAPSHOT_MANIFESTS,
    STAGING_FILES,
    STORED_TRANSACTIONS,
    ROSTER_RESPONSES,
    ROSTER_FALLBACK,
)
