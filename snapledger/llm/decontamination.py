"""Find and remove documents that contain exact or fuzzy matches of benchmark passages.

The corpus is searched in a single scan, without a shuffle. Tasks index the benchmark in blocks of
about `block_chars` characters and write the indexes to the shared directory. Each search task
loads them one at a time, so the benchmark can be of any size.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from snapledger.llm.qgrams import MatchRule, PassageIndex
from snapledger.llm.tasks import BLOCK_BYTES, iter_text_blocks
from snapledger.operators.running import with_running_totals
from snapledger.workspace import files_for_tasks, materialize, ship_library

BLOCK_CHARS = 2_000_000


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, item_id, edits, share) for each matching pair of document and benchmark item.

    `benchmark` has an integer `item_id` and a `text`. `edits` is the minimum edit distance of any
    matching passage, and `share` is the fraction of the item's passages that match. Matching
    ignores case, punctuation and whitespace. Texts are never truncated; null and empty texts on
    either side match nothing. Ids may be null or duplicated, as rows are matched independently.
    Other columns are ignored, and the result is empty if either input is.
    """
    texts = docs.select(id_col, text_col)
    match_schema = StructType.fromDDL("item_id bigint, edits bigint, share double")
    schema = StructType([texts.schema.fields[0], *match_schema.fields])
    ship_library(docs.sparkSession)
    with files_for_tasks(_build_indexes(benchmark, rule, block_chars)) as files:
        return materialize(texts.mapInArrow(partial(_search_batches, files), schema))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, contaminated, n_items, item_id, edits, share) for each row of `docs`.

    The last three columns describe the best match: highest share, then fewest edits, then lowest
    item id. Clean documents have a null `item_id` and `edits`, and a `share` of 0. See
    `find_benchmark_matches` for the matching rules.
    """
    keyed_docs = _with_row_key(docs, id_col, text_col)
    best_match = F.min(struct((-col("share")).alias("minus_share"), "edits", "item_id"))
    match_summary = (
        find_benchmark_matches(keyed_docs, benchmark, rule, id_col="key")
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("items"),
            best_match.alias("closest"),
        )
    )
    return keyed_docs.join(match_summary, "key", "left").select(
        col("key.id").alias(id_col),
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edits",
        coalesce(-col("closest.minus_share"), lit(0.0)).alias("share"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that match no benchmark item, with all columns unchanged.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently.
    """
    keyed_docs = _with_row_key(docs, id_col, text_col)
    matched_keys = find_benchmark_matches(
        keyed_docs, benchmark, rule, id_col="key"
    ).select("key")
    return keyed_docs.join(matched_keys, "key", "left_anti").select("row.*")


def _with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return (key, text, row). A text hash in the join key disambiguates null or duplicate ids."""
    key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("digest"))
    return docs.select(
        key.alias("key"), col(text_col).alias("text"), struct("*").alias("row")
    )


def _build_indexes(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Build one index row per `block_chars` block, assigning whole items by their start offset."""

    def index_block(block: pa.Table) -> pa.Table:
        index = PassageIndex(block["text"].combine_chunks(), rule)
        return pa.table(
            {"index": [pickle.dumps((index, block["item_id"].combine_chunks()))]}
        )

    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    size = length("text") + 1
    # Only exact duplicates tie in this ordering, so their relative order does not matter.
    with_offsets = with_running_totals(items, ["item_id", "text"], {"end": size})
    block_id = floor((col("end") - size) / block_chars)
    blocks = with_offsets.select("item_id", "text", block_id.alias("block"))
    return blocks.groupBy("block").applyInArrow(index_block, "index binary")


def _read_indexes(file: str) -> list[tuple[PassageIndex, pa.Array]]:
    with pq.ParquetFile(SparkFiles.get(file)) as reader:
        return [
            pickle.loads(row.as_buffer())
            for row in reader.read(use_threads=False)["index"]
        ]


def _search_batches(
    files: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_cached = lru_cache(maxsize=1)(_read_indexes)
    for batch in batches:
        for file in files:
            for index, item_ids in read_cached(file):
                yield from _find_matches(index, item_ids, batch)


def _find_matches(
    index: PassageIndex, item_ids: pa.Array, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids, texts = batch.columns
    for rows in iter_text_blocks(texts, 4 * BLOCK_BYTES):
        matches = index.search(texts[rows])
        if len(matches):
            yield pa.record_batch(
                {
                    batch.schema.names[0]: ids[rows].take(matches["text"].to_numpy()),
                    "item_id": item_ids.take(matches["item"].to_numpy()),
                    "edits": matches["edits"].to_numpy(),
                    "share": matches["share"].to_numpy(),
                }
            )
