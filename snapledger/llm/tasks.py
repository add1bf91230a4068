"""Run NumPy code inside Spark tasks, processing text in blocks to limit memory use."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from snapledger.llm.arrays import bounded_slices
from snapledger.workspace import ship_library

# Arrays of this many elements fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def iter_text_blocks(texts: pa.Array, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice whole texts into blocks of about `block_size` bytes or tokens; longer texts get their own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    return bounded_slices(length_fn(texts).fill_null(0).to_numpy() + 1, block_size)


def make_text_udf(
    spark: SparkSession, model: object, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `func(model, *blocks)` on a text column and any extra columns.

    The model is broadcast, so its size must be bounded independently of the data.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[row_slice] for column in columns]
            for row_slice in iter_text_blocks(columns[0])
        )
        return pa.concat_arrays(
            [func(broadcast_model.value, *block) for block in blocks]
        )

    return arrow_udf(apply_in_blocks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and return the batches it yields as a DataFrame."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    return df.mapInArrow(process_partition, schema)
