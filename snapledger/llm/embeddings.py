"""Link near-duplicate vectors: quantise, retrieve candidates by Hamming distance, rerank by cosine."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from snapledger.llm.arrays import bounded_slices, list_sizes
from snapledger.llm.cones import Cones, fit_cones
from snapledger.llm.hamming import (
    NO_DENSE_CLUSTER,
    MultiIndex,
    Segment,
    local_connected_components,
)
from snapledger.llm.quantisation import Quantiser, fit_quantiser, normalize_vectors
from snapledger.llm.tasks import map_batches
from snapledger.llm.training import bounded_sample
from snapledger.operators.graph import connected_components
from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import materialize

_TILE_COLUMNS = ["table", "left_cell", "right_cell"]
_SIDES = ("left", "right")
# Each hash table has 2 ** _SPARE_BITS buckets per vector of the largest label, to limit collisions.
_SPARE_BITS = 4
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the near-duplicate index.

    `recall` is the target for pairs exactly at the threshold; more similar pairs have higher recall.
    Rotations, and the cones around dense clusters of near duplicates, are fitted on at most
    `sample_size` distinct vectors. Every vector is indexed.
    """

    recall: float = 0.99
    sample_size: int = 5000
    cell_size: int = 256
    seed: int = 0


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return one row per integer id with `n_links`, `component_id` and `kept`.

    `component_id` is the minimum id in the vector's connected component.

    Two vectors are linked if they have the same label and dimension, the index retrieves the pair,
    and their double-precision cosine similarity is at least `threshold`. Without `label_col`, all
    vectors share one label. Exact duplicates are always linked. Rows with a null label, or a vector
    that is null, empty, all zeros or has a null or non-finite element, are never linked.

    Duplicate ids are deduplicated deterministically. Rows with a null id are dropped, other columns
    are ignored, and empty input produces empty output.
    """
    keyed = _with_content_key(vectors, id_col, vector_col, label_col)
    content_by_id = materialize(
        keyed.groupBy("id").agg(F.min("content").alias("content"))
    )
    copy_counts = content_by_id.groupBy("content").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct_vectors = (
        keyed.filter("content IS NOT NULL").drop("id").dropDuplicates(["content"])
    )
    points = materialize(distinct_vectors.join(copy_counts, "content"))

    partial_links = materialize(_link_points(points, threshold, settings))
    edges = (
        partial_links.filter("id != root").selectExpr("root AS a", "id AS b").distinct()
    )
    content_stats = (
        points.join(
            partial_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "content",
            "copies",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    component = coalesce("component", "id")
    return skew_aware_join(
        content_by_id, content_stats, ["content"], "copies", "left", ["id"]
    ).select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _with_content_key(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return (id, scope, vector, content). `content` is a 128-bit hash, or null for invalid rows."""
    vector = col(vector_col)
    label = col(label_col).cast("string") if label_col else lit("")
    scope = concat(size(vector).cast("string"), lit(":"), label)
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = scope.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hash_parts = [F.hex(xxhash64(lit(salt), scope, vector)) for salt in range(2)]
    return vectors.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("bigint").alias("id"),
        scope.alias("scope"),
        vector.alias("vector"),
        when(is_valid, concat_ws(":", *hash_parts)).alias("content"),
    )


def _link_points(
    points: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return (id, root, links): partial link counts per point, each with a local component root."""
    quantiser, cones = _fit_quantiser_and_cones(points, threshold, settings)
    index = MultiIndex(quantiser.segments, quantiser.max_distance, settings.cell_size)
    encode = partial(
        _encode, points.sparkSession.sparkContext.broadcast((quantiser, cones))
    )
    codes = materialize(
        map_batches(
            points.select("id", "scope", "copies", "vector"),
            encode,
            "id long, scope string, copies long, code array<long>, crowd long",
        )
    )
    # Fetch vectors only for tile members that have a candidate match on the other side of the tile.
    candidates = map_batches(
        index.tiles(codes),
        partial(_retrieve_candidates, index),
        "table int, left_cell long, right_cell long, side string, id long, code array<long>",
    )
    member = struct("id", "code", "copies", "vector")
    side_aggs = [
        collect_list(when(col("side") == side, member)).alias(side) for side in _SIDES
    ]
    tiles = candidates.join(points, "id").groupBy(_TILE_COLUMNS).agg(*side_aggs)
    links = map_batches(
        tiles, partial(_rerank, index, threshold), "id long, root long, links long"
    )
    return links.union(_link_within_dense_clusters(codes)) if len(cones.axes) else links


def _link_within_dense_clusters(codes: DataFrame) -> DataFrame:
    """Return (id, root, links), linking all points that share a scope and a dense cluster."""
    members = codes.filter(col("crowd") != NO_DENSE_CLUSTER)
    cluster_stats = members.groupBy("scope", "crowd").agg(
        F.min("id").alias("root"),
        F.sum("copies").alias("vectors"),
        count("*").alias("points"),
    )
    joined = skew_aware_join(
        members, cluster_stats, ["scope", "crowd"], "points", spread_by=["id"]
    )
    return joined.selectExpr("id", "root", "vectors - copies AS links")


def _fit_quantiser_and_cones(
    points: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[Quantiser, Cones]:
    (max_scope_size,) = points.groupBy("scope").count().agg(F.max("count")).first()
    sample = bounded_sample(points, "id", settings.sample_size, settings.seed)
    vectors = (
        sample.select("id", "vector").toArrow().sort_by("id")["vector"].combine_chunks()
    )
    unit_vectors = normalize_vectors(vectors, list_sizes(vectors).max(initial=2))
    segment = Segment((max_scope_size or 1).bit_length() + _SPARE_BITS, radius=1)
    quantiser = fit_quantiser(
        unit_vectors, segment, threshold, settings.recall, settings.seed
    )
    return quantiser, fit_cones(unit_vectors, threshold)


def _encode(fitted: Broadcast, points: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    quantiser, cones = fitted.value
    for chunk in bounded_slices(list_sizes(points["vector"]), _VALUES_PER_CHUNK):
        vectors = points["vector"][chunk]
        encoded = (
            points[chunk]
            .drop_columns("vector")
            .append_column("code", quantiser.encode(vectors))
        )
        yield encoded.append_column("crowd", pa.array(cones.crowds(vectors)))


def _retrieve_candidates(
    index: MultiIndex, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    members_by_side = [tiles[side].flatten() for side in _SIDES]
    tile_indices = [np.full(len(members), -1) for members in members_by_side]
    for pairs in index.near_pairs(tiles):
        tile_indices[0][pairs.left] = tile_indices[1][pairs.right] = pairs.tile
    for side, members, tile_idx in zip(_SIDES, members_by_side, tile_indices):
        candidates = members.filter(tile_idx >= 0)
        tile_keys = tiles.select(_TILE_COLUMNS).take(tile_idx[tile_idx >= 0]).columns
        columns = [*tile_keys, pa.repeat(side, len(candidates)), *candidates.flatten()]
        yield pa.record_batch(columns, names=[*_TILE_COLUMNS, "side", "id", "code"])


def _rerank(
    index: MultiIndex, threshold: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    max_dim = list_sizes(batch["left"].flatten().field("vector")).max(initial=1)
    tile_sizes = sum(list_sizes(batch[side]) for side in _SIDES) * max_dim
    for chunk in bounded_slices(tile_sizes, _VALUES_PER_CHUNK):
        left, right = (batch[side][chunk].flatten() for side in _SIDES)
        members = pa.concat_arrays([left, right])
        ids = members.field("id").to_numpy()
        copy_counts = members.field("copies").to_numpy()
        unit_vectors = normalize_vectors(members.field("vector"), max_dim)
        for pairs in index.near_pairs(batch[chunk]):
            a, b = pairs.left, pairs.right + len(left)
            is_match = _cosine_similarities(unit_vectors, a, b) >= threshold
            a, b = a[is_match], b[is_match]
            nodes, roots = local_connected_components(ids[a], ids[b])
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(
                link_counts,
                np.searchsorted(nodes, ids[np.r_[a, b]]),
                copy_counts[np.r_[b, a]],
            )
            yield pa.record_batch({"id": nodes, "root": roots, "links": link_counts})


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    chunks = bounded_slices(
        np.full(len(a), unit_vectors.shape[1]), _VALUES_PER_CHUNK // 16
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", unit_vectors[a[s]], unit_vectors[b[s]]) for s in chunks]
    )
