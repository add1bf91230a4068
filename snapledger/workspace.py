"""Working folders on the storage that all executors share, named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from io import BytesIO
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from snapledger.errors import MissingSettings
from snapledger.session import is_single_process
from snapledger.storage import StoragePath, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INTERMEDIATES = "snapledger/intermediate"
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only a single-process session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_process(spark):
        raise MissingSettings([SHARED_FOLDER_SETTING])
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapledger-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: `out_dir`, or a unique shared path for a one-off run."""
    return out_dir or f"{shared_folder(spark)}/snapledger/output/{uuid4().hex}"


class Written(NamedTuple):
    """A materialized intermediate DataFrame and its backing files."""

    rows: DataFrame
    files: TemporaryFolder

    def seen_as(self, rows: DataFrame) -> "Written":
        """Pair the same backing files with `rows`, a filtered or renamed view of `self.rows`."""
        return Written(rows, self.files)

    def release(self) -> None:
        """Delete the backing files. Any results derived from them must already be written out."""
        self.files.close()


def intermediate_path(spark: SparkSession) -> str:
    """Return a unique shared path for temporary files that are deleted on application exit."""
    return f"{_intermediates_folder(spark)}/{uuid4().hex}"


def write_intermediate(rows: DataFrame) -> Written:
    """Materialize `rows` as shared Parquet files that are deleted on application exit."""
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, _intermediates_folder(spark))
    # Disabling dictionary encoding speeds up the write and keeps file size a proxy for data size.
    rows.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        temp_dir.location
    )
    return Written(spark.read.schema(rows.schema).parquet(temp_dir.location), temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing to shared storage, which survives executor loss.

    Unlike a checkpoint, a Parquet table supports downstream column pruning and gives the optimizer
    accurate size statistics.
    """
    return write_intermediate(rows).rows


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in a stream."""
    with closing(
        TemporaryFolder(spark, f"{shared_folder(spark)}/{_INTERMEDIATES}")
    ) as temp_dir:
        token = _scoped_folder.set(temp_dir.location)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@contextmanager
def files_for_tasks(rows: DataFrame) -> Iterator[list[str]]:
    """Write `rows` as Parquet files of at most one row, which tasks locate with `SparkFiles.get`.

    Files on a shared mount are read in place. For other storage, Spark copies the files to each
    node, and they are retained until application exit because new executors also fetch them.
    """
    spark = rows.sparkSession
    app_dir = _application_folder(
        spark.sparkContext.applicationId, shared_folder(spark)
    )
    temp_dir = TemporaryFolder(spark, app_dir)
    rows.write.mode("append").option("maxRecordsPerFile", 1).parquet(temp_dir.location)
    location = temp_dir.qualified()
    file_names = temp_dir.child_names()
    if location.startswith("file:"):
        with closing(temp_dir):
            yield [f"{location.removeprefix('file:')}/{name}" for name in file_names]
    else:
        for name in file_names:
            spark.sparkContext.addFile(f"{location}/{name}")
        yield file_names


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    _ship_once(spark.sparkContext.applicationId, shared_folder(spark))


def _intermediates_folder(spark: SparkSession) -> str:
    application_id = spark.sparkContext.applicationId
    return _scoped_folder.get() or _application_folder(
        application_id, shared_folder(spark)
    )


@cache
def _ship_once(application_id: str, shared: str) -> None:
    spark = SparkSession.active()
    package = Path(__file__).parent
    zip_buffer = BytesIO()
    if not package.is_dir():
        # The package was imported from an archive that spark-submit already sent to the executors.
        return
    with ZipFile(zip_buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    app_dir = _application_folder(application_id, shared)
    zip_path = StoragePath(spark, f"{app_dir}/{package.name}-{uuid4().hex}.zip")
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())


@cache
def _application_folder(application_id: str, shared: str) -> str:
    temp_dir = TemporaryFolder(SparkSession.active(), f"{shared}/{_INTERMEDIATES}")
    return f"{temp_dir.location}/{application_id}"
