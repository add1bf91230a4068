"""Quarantine rejected records in their original form, along with the rejection reasons."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from snapledger.operators.conform import invalid_records
from snapledger.operators.snapshots import snapshot_ids
from snapledger.sinks.table import Table


def quarantine(
    validated_df: DataFrame, path: str, snapshots: Iterable[int] | None = None
) -> Table:
    """Write records that failed validation to the table at `path`, partitioned by snapshot.

    Overwrites the partitions for `snapshots` (by default, those in `validated_df`), so reruns are
    idempotent and a corrected snapshot leaves no stale records.
    """
    invalid_df = invalid_records(validated_df)
    table = Table(
        validated_df.sparkSession, path, invalid_df.schema, partition_by="snapshot_id"
    )
    if snapshots is None:
        snapshots = snapshot_ids(validated_df) if table.parts else []
    table.replace_partitions(invalid_df, clear=snapshots)
    return table
