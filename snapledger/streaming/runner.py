"""Run streaming queries with idempotent table writes, so a replayed batch is applied only once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from snapledger.sinks.table import Table
from snapledger.sources.tables import InputTable
from snapledger.workspace import intermediates_removed

FILES_PER_BATCH = 1000

# State is unbounded without a watermark, so store it on executor disk instead of the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size for a streaming query.

    `every` is the processing-time interval. If unset, the query processes available data and stops.
    """

    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def follow(
        self, table: InputTable, spark: SparkSession, data_dir: str
    ) -> DataFrame:
        """Read an input table as a stream, with at most `files_per_batch` files per micro-batch."""
        return table.stream(spark, data_dir, maxFilesPerTrigger=self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        target: Table,
        mode: str = "append",
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint.

        The checkpoint is stored in the `target` table's directory to keep it with the data.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with intermediates_removed(stream.sparkSession):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(run_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
            query = writer.start(checkpointLocation=f"{target.path}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed, using the `batch_id` property set by jobs."""
    return table.properties.get("batch_id", -1) >= batch_id


def append_idempotent(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a stateless micro-batch, unless it was already committed before a restart."""
    if not is_batch_committed(table, batch_id):
        table.add_batch(table.stage(batch_df), batch_id=batch_id)


def drain_batch(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since stateful operators only commit state when executed."""
    batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires "update" output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. All rows in a batch share one timestamp, which is stable
    across replays, so a row is new if and only if its minimum and maximum timestamps are equal.
    """
    grouped = stream.withColumn("_at", current_timestamp()).groupBy(*stream.columns)
    flagged = grouped.agg((F.min("_at") == F.max("_at")).alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to session config keys that are not already set.

    A query copies the session config when it starts, so the defaults are only needed until then.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
