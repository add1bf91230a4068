"""Group near-duplicate texts by SimHash fingerprints (Charikar, 2002) and multi-index hashing."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    lpad,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from snapledger.llm.hamming import (
    NO_DENSE_CLUSTER,
    MultiIndex,
    Segment,
    local_connected_components,
    explode_index_entries,
)
from snapledger.llm.tasks import map_batches, make_text_udf
from snapledger.llm.words import to_utf8_bytes
from snapledger.operators.graph import connected_components
from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import materialize, write_intermediate

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Approximate cost of fetching and comparing a matched bucket, measured in probes.
_PROBES_PER_MATCH = 10
# Above this many cells per bucket, detecting dense clusters is cheaper than comparing all cells.
_HOT_BUCKET_CELLS = 8


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, fingerprint), with each bit set if over half of the shingle hashes have it set.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle of `shingle_words`
    words is hashed with XXH64. A shorter text is a single shingle, and a text with no words
    has fingerprint zero.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, shingle_words, _fingerprint_texts, "bigint"
    )
    fingerprints = docs.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("bigint").alias("id"),
        fingerprint_udf(text_col).alias("fingerprint"),
    )
    return fingerprints.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))


def build_exact_index(
    max_distance: int, num_fingerprints: int, cell_size: int = 256
) -> MultiIndex:
    """Build the lowest-cost index that finds every pair within `max_distance`.

    A pair missed by every table must exceed the radius in each segment. The radii are chosen so this
    takes at least `max_distance + 1` bits, so `num_fingerprints` affects the cost, not the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]

    def build_segments(num_segments: int) -> tuple[Segment, ...]:
        distances = split_evenly(max_distance + 1, num_segments)
        return tuple(
            Segment(bits, n - 1)
            for bits, n in zip(split_evenly(FINGERPRINT_BITS, num_segments), distances)
        )

    def estimate_cost(segments: tuple[Segment, ...]) -> float:
        return sum(
            s.ball_size() * (1 + _PROBES_PER_MATCH * num_fingerprints / 2**s.bits)
            for s in segments
        )

    best_segments = min(
        map(build_segments, range(1, max_distance + 2)), key=estimate_cost
    )
    return MultiIndex(best_segments, max_distance, cell_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, cell_size: int = 256
) -> DataFrame:
    """Add `component_id`, the lowest id reachable through links of at most `max_distance` bits."""
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    index = build_exact_index(max_distance, distinct.count(), cell_size)
    segment_keys, offset = [], 0
    for segment in index.segments:
        segment_keys.append(
            shiftrightunsigned(
                shiftleft("fingerprint", offset), FINGERPRINT_BITS - segment.bits
            )
        )
        offset += segment.bits
    codes = _with_dense_clusters(
        distinct.select("id", "fingerprint", array(segment_keys).alias("code")), index
    )
    tiles = index.tiles(codes.withColumn("scope", lit(0)))
    links = map_batches(tiles, partial(_spanning_links, index), "a bigint, b bigint")
    cluster_links = codes.filter(col("crowd") < col("id")).select("crowd", "id")
    components = connected_components(links.union(cluster_links)).withColumnRenamed(
        "node", "id"
    )
    fingerprint_components = distinct.join(components, "id", "left").select(
        "fingerprint", "copies", coalesce("component", "id").alias("component_id")
    )
    joined = skew_aware_join(
        fingerprints,
        fingerprint_components,
        ["fingerprint"],
        "copies",
        spread_by=["id"],
    )
    return joined.select("id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id with its hex `fingerprint` and `component_id` (lowest in group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Texts are never truncated. Null, empty and blank texts all have fingerprint zero and so form
    one group. Rows with the same id count as one document with their minimum fingerprint, and
    rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    grouped = group_fingerprints(
        compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return grouped.select(
        col("id").alias(id_col), fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each group, with all of its columns unchanged.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_ids = (
        groups.toDF("id", "fingerprint", "leader").filter("id = leader").select("id")
    )
    # Wrap the input columns in a struct to avoid name collisions with the helper columns.
    wrapped = docs.select(col(id_col).alias("id"), struct("*").alias("row"))
    window_spec = Window.partitionBy("id").orderBy(
        col("row")[text_col].asc_nulls_last()
    )
    ranked = wrapped.join(canonical_ids, "id", "left_semi").withColumn(
        "rank", row_number().over(window_spec)
    )
    return (
        ranked.filter("rank = 1")
        .select("row.*")
        .union(docs.filter(col(id_col).isNull()))
    )


def _fingerprint_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _with_dense_clusters(codes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add `crowd`, the lowest id of the row's dense cluster, as found by a linear-cost pass.

    The pass sorts the hot buckets and compares each fingerprint with the next `cell_size`
    fingerprints. The index later finds any links it missed, so it only affects performance.
    """
    entries = explode_index_entries(codes)
    bucket_sizes = entries.groupBy("table", "key").count()
    hot_buckets = write_intermediate(
        bucket_sizes.filter(col("count") > _HOT_BUCKET_CELLS * index.cell_size)
    )
    if hot_buckets.rows.isEmpty():
        return codes.withColumn("crowd", lit(NO_DENSE_CLUSTER))
    # Start each table's sort key at its own segment, so that different fingerprints become adjacent.
    rotated_code = concat(
        F.slice("code", col("table") + 1, len(index.segments)), "code"
    )
    hot_entries = skew_aware_join(
        entries, hot_buckets, ["table", "key"], "count", spread_by=["id"]
    )
    sorted_entries = hot_entries.orderBy("table", rotated_code).select(
        "id", "fingerprint"
    )
    links = map_batches(
        sorted_entries, partial(_successor_links, index), "a bigint, b bigint"
    )
    components = connected_components(links).toDF("id", "crowd")
    large_clusters = (
        components.groupBy("crowd").count().filter(col("count") > index.cell_size)
    )
    cluster_members = skew_aware_join(
        components, large_clusters, ["crowd"], "count", spread_by=["id"]
    ).drop("count")
    joined = codes.join(cluster_members, "id", "left")
    return materialize(
        joined.withColumn("crowd", coalesce("crowd", lit(NO_DENSE_CLUSTER)))
    )


def _successor_links(
    index: MultiIndex, in_order: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids = in_order["id"].to_numpy()
    fingerprints = in_order["fingerprint"].to_numpy().view(np.uint64)
    pairs = []
    for lag in range(1, index.cell_size + 1):
        match_idx = np.flatnonzero(
            np.bitwise_count(fingerprints[:-lag] ^ fingerprints[lag:])
            <= index.max_distance
        )
        pairs.append([ids[match_idx], ids[match_idx + lag]])
    yield _build_star_links(*np.hstack(pairs))


def _spanning_links(
    index: MultiIndex, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    left_ids, right_ids = (
        tiles[side].flatten().field("id").to_numpy() for side in ("left", "right")
    )
    for pairs in index.near_pairs(tiles):
        yield _build_star_links(left_ids[pairs.left], right_ids[pairs.right])


def _build_star_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    nodes, roots = local_connected_components(a, b)
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})
