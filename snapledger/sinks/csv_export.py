"""CSV exports that round-trip through any standard CSV reader."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from snapledger.operators.conform import trim_text
from snapledger.sinks.table import Table

# Multiline CSV files are not splittable, so limit each file to what one task can read.
RECORDS_PER_FILE = 1_000_000

# Escape quotes by doubling them (RFC 4180). Spark's default backslash escape breaks other readers.
_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


class CsvExport(Table):
    """A table of CSV files with headers. Each export atomically replaces the previous one."""

    file_format = "csv"
    read_options = _DIALECT | {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        single_file: bool = False,
    ):
        """Set `single_file` to write one file per folder, each from a single task."""
        super().__init__(spark, path, schema, partition_by)
        self.single_file = single_file

    def folders(self) -> list[str]:
        """Return the folder paths of the current export, for downstream consumers."""
        return [self.locate(folder) for folder in self.parts.values()]

    def read_text(self) -> DataFrame:
        """Read the files with all columns as strings and empty fields as ''."""
        names = [name for name in self.schema.names if name != self.partition_by]
        schema = StructType([StructField(name, StringType()) for name in names])
        return self._reader().schema(schema).load(self.folders()).fillna("")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # The CSV writer's built-in trimming would also strip tabs and line breaks.
        trimmed_df = trim_text(df)
        if self.single_file:
            repartitioned_df = trimmed_df.repartition(self.partition_by or 1)
            writer = repartitioned_df.write.option("maxRecordsPerFile", 0)
        else:
            writer = trimmed_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        return writer.format("csv").options(**_DIALECT, **_WRITE_OPTIONS)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> CsvExport:
    """Overwrite the export at `path` with `df`, trimming only leading and trailing spaces."""
    export = CsvExport(df.sparkSession, path, df.schema, single_file=single_file)
    export.replace(df)
    return export
