"""Versioned file-based tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed load loses the existing data.
These tables stage rows in a new folder under `data/`, then commit a numbered manifest under
`versions/` that lists the table's folders. No file is ever overwritten or deleted.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from snapledger.contract import ColumnInfo, describe_schema
from snapledger.errors import ColumnMismatchError, ConcurrentWriteError
from snapledger.operators.keys import last_per_hashed_key
from snapledger.storage import StoragePath

# Maps part names to folders. In a partitioned table, the name is the partition value as a string.
Parts = Mapping[str, str]

# Compact once this many similarly sized folders accumulate. Only unkeyed tables have a size limit.
_FOLDERS_PER_COMPACTION = 4
_COMPACTION_LIMIT_BYTES = 16 << 30


@dataclass(frozen=True)
class Version:
    """A committed table version. `properties` holds metadata set by the job that committed it."""

    number: int
    schema: dict
    partition_by: str | None
    file_format: str
    read_options: Mapping[str, Any]
    parts: Parts
    properties: Mapping[str, Any]


class Table:
    """A Parquet table, pinned to the latest version as of when it was opened or last committed.

    Opening an existing table with a different schema raises ColumnMismatchError without changing it.
    Only one writer is supported at a time; committing from a stale version raises
    ConcurrentWriteError.
    """

    file_format = "parquet"
    read_options: Mapping[str, Any] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.version = _read_latest_version(spark, path)
        if self.version:
            self._verify(self.version)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored schema."""
        version = _read_latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no table at {path}")
        table = cls(
            spark, path, StructType.fromJson(version.schema), version.partition_by
        )
        table.file_format, table.read_options = (
            version.file_format,
            version.read_options,
        )
        return table

    @property
    def parts(self) -> dict[str, str]:
        return dict(self.version.parts) if self.version else {}

    @property
    def properties(self) -> Mapping[str, Any]:
        return self.version.properties if self.version else {}

    def ensure(self) -> list[ColumnInfo]:
        """Create the table if needed, reopen it to confirm it exists and return its columns."""
        if self.version is None:
            self.publish({})
        return describe_schema(self.open(self.spark, self.path).schema)

    def read(
        self, parts: Parts | None = None, hidden: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the table, or the given `parts` from a staged write or an older version.

        The `newest_by` property lists a key column followed by ordering columns. If it is set, keys
        must be unique within each part, and only the latest row per key across parts is returned.
        """
        schema = StructType([*self.schema, *hidden])
        folders = (self.parts if parts is None else parts).values()
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self._reader().schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.load([self.locate(folder) for folder in folders])
        if len(folders) > 1 and "newest_by" in self.properties:
            key, *order_by = self.properties["newest_by"]
            df = last_per_hashed_key(df, key, order_by)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def stage(
        self,
        df: DataFrame,
        split_by: str | None = None,
        hidden: Sequence[StructField] = (),
    ) -> dict[str, str]:
        """Write `df` to a new folder without committing it, resolving columns by name.

        `split_by` stages several candidate parts for an unpartitioned table in one pass, one per
        value of that column. `hidden` columns are also stored, but only read on request.
        """
        write_id = uuid4().hex
        folder = f"data/write={write_id}"
        partition_col = split_by or self.partition_by
        fields = [*self.schema, *hidden, *([df.schema[split_by]] if split_by else [])]
        if missing := sorted({field.name for field in fields} - set(df.columns)):
            raise ColumnMismatchError(
                f"the rows for {self.path} lack {', '.join(missing)}"
            )
        writer = self._writer(df.to(StructType(fields).toNullable()))
        if partition_col is None:
            writer.save(self.locate(folder))
            return {write_id: folder}
        writer.partitionBy(partition_col).save(self.locate(folder))
        return {
            part.removeprefix(f"{folder}/{partition_col}="): part
            for part in self._folders_in(folder)
        }

    def publish(self, parts: Parts, **properties: Any) -> None:
        """Atomically commit a new version containing exactly `parts`."""
        number = self.version.number + 1 if self.version else 0
        layout = (
            self.schema.jsonValue(),
            self.partition_by,
            self.file_format,
            self.read_options,
        )
        version = Version(number, *layout, parts, properties)
        try:
            _version_file(self.spark, self.path, number).create_text(
                json.dumps(asdict(version))
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {number}"
            ) from None
        self.version = version

    def replace(self, df: DataFrame, **properties: Any) -> None:
        self.publish(self.stage(df), **properties)

    def append(self, df: DataFrame, **properties: Any) -> DataFrame:
        """Append `df` to an unpartitioned table and return the written rows."""
        if self.partition_by:
            raise ValueError("a partitioned table changes through replace_partitions")
        staged_parts = self.stage(df)
        self.publish(self.parts | staged_parts, **properties)
        return self.read(staged_parts)

    def add_batch(self, staged_parts: Parts, **properties: Any) -> None:
        """Append a staged batch, applying size-tiered compaction to the most recent folders.

        A folder is only compacted with newer data totaling at least half its size, so folder count
        and write amplification grow logarithmically with the number of batches. Compacted files are
        sorted by key hash, or by the first column if unkeyed, so filters skip most Parquet pages.
        """
        parts, is_keyed = self.parts | staged_parts, "newest_by" in properties
        candidates, total_size = {}, 0
        for name, folder in reversed(parts.items()):
            size = StoragePath(self.spark, self.locate(folder)).size_in_bytes()
            if candidates and (
                size > 2 * total_size
                or (size > _COMPACTION_LIMIT_BYTES and not is_keyed)
            ):
                break
            candidates[name], total_size = folder, total_size + size
        if len(candidates) >= _FOLDERS_PER_COMPACTION:
            older_parts = {
                name: folder for name, folder in parts.items() if name not in candidates
            }
            df = self.read(candidates)
            if not is_keyed:
                df = df.hint("rebalance").sortWithinPartitions(df.columns[0])
            parts = older_parts | self.stage(df)
        self.publish(parts, **properties)

    def replace_partitions(
        self, df: DataFrame, clear: Iterable = (), **properties: Any
    ) -> None:
        """Overwrite the partitions in `df`, drop any others in `clear` and keep the rest."""
        if not self.partition_by:
            raise ValueError("the table is not partitioned")
        self.publish(self.parts_except(clear) | self.stage(df), **properties)

    def parts_except(self, partitions: Iterable) -> dict[str, str]:
        """Return the parts of a partitioned table, excluding the given partition values."""
        excluded = {str(value) for value in partitions}
        return {
            name: folder for name, folder in self.parts.items() if name not in excluded
        }

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, evenly sized files."""
        if self.file_format != Table.file_format:
            raise ValueError(
                "only Parquet tables are compacted; an export is written anew"
            )
        partition_cols = [self.partition_by] if self.partition_by else []
        self.replace(self.read().hint("rebalance", *partition_cols), **self.properties)

    def start_from(self, parquet_path: str) -> None:
        """Bootstrap the table from existing Parquet files, unless it already has parts.

        Unpartitioned files are referenced in place and must not be moved or deleted. Partitioned
        files are copied, since one scan cannot mix two partition layouts.
        """
        if self.parts:
            return
        source_path = StoragePath(self.spark, parquet_path)
        if source_path.is_partitioned():
            self.replace(self.spark.read.schema(self.schema).parquet(parquet_path))
        else:
            self.publish({"start": source_path.qualified()})

    def history(self) -> list[Version]:
        """Return all versions, oldest first. Use `read(version.parts)` for time travel."""
        count = self.version.number + 1 if self.version else 0
        return [_read_version(self.spark, self.path, number) for number in range(count)]

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by this version, for a retention policy to remove."""
        used, unused = set(self.parts.values()), []
        used_parents = {folder.rpartition("/")[0] for folder in used}
        for write_dir in self._folders_in("data"):
            folders = (
                self._folders_in(write_dir)
                if write_dir in used_parents
                else [write_dir]
            )
            unused += [self.locate(folder) for folder in folders if folder not in used]
        return unused

    def locate(self, folder: str) -> str:
        """Return the full path of a part's folder."""
        return f"{self.path}/{folder}" if _is_managed_folder(folder) else folder

    def _folders_in(self, folder: str) -> list[str]:
        names = StoragePath(self.spark, f"{self.path}/{folder}").child_names()
        return [f"{folder}/{name}" for name in names]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(**self.read_options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format)

    def _verify(self, version: Version) -> None:
        actual = _describe_layout(
            StructType.fromJson(version.schema), version.partition_by
        )
        expected = _describe_layout(self.schema, self.partition_by)
        if actual != expected:
            raise ColumnMismatchError(f"{self.path} has {actual}, not {expected}")


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the written rows."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def register_tables(spark: SparkSession, folder: str) -> list[str]:
    """Register the current version of each table in `folder` as a temp view; return the names."""
    names = StoragePath(spark, folder).child_names()
    tables = [name for name in names if _read_latest_version(spark, f"{folder}/{name}")]
    for name in tables:
        Table.open(spark, f"{folder}/{name}").read().createOrReplaceTempView(
            f"`{name}`"
        )
    return tables


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith("data/")


def _describe_layout(schema: StructType, partition_by: str | None) -> str:
    columns = ", ".join(
        f"{column.column_name} {column.data_type}" for column in describe_schema(schema)
    )
    return f"({columns})" + (f" by {partition_by}" if partition_by else "")


def _version_file(spark: SparkSession, path: str, number: int) -> StoragePath:
    return StoragePath(spark, f"{path}/versions/{number:010}.json")


def _read_version(spark: SparkSession, path: str, number: int) -> Version:
    return Version(**json.loads(_version_file(spark, path, number).read_text()))


def _read_latest_version(spark: SparkSession, path: str) -> Version | None:
    name = StoragePath(spark, f"{path}/versions").last_child_name()
    return _read_version(spark, path, int(name.removesuffix(".json"))) if name else None
