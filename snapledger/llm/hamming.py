"""Find all pairs of similar binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into segments, and each segment is the key of a separate hash table. Every
non-empty bucket probes the buckets within a small Hamming radius of its key. Only codes in matching
buckets are compared.

Large buckets are split into cells of bounded size. The unit of work is a tile: a pair of cells to
compare. Tiles are distributed across all tasks, and code pairs are never materialized as rows.

The caller may assign codes to dense clusters (the `crowd` column) whose internal links are already
known. Each cluster has its own buckets, which are never paired with each other, so intra-cluster
comparisons are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from snapledger.llm.arrays import (
    bounded_slices,
    expand_ranges,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
)
from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import materialize

# Sentinel for codes outside any dense cluster. It sorts after every real cluster id.
NO_DENSE_CLUSTER = 2**63 - 1

_BUCKET_COLUMNS = ["scope", "table", "key", "crowd"]
_PAIRS_PER_CHUNK = 1 << 18


class Segment(NamedTuple):
    """A code segment: its width in bits and the maximum Hamming distance for a table match."""

    bits: int
    radius: int

    def ball_size(self) -> int:
        return sum(comb(self.bits, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return every bitmask with at most `radius` bits set."""
        bit_masks = [1 << bit for bit in range(self.bits)]
        return [
            sum(masks)
            for flips in range(self.radius + 1)
            for masks in combinations(bit_masks, flips)
        ]


class Pairs(NamedTuple):
    """Pairs in a batch of tiles: tile row indices and indices into the flattened member lists."""

    tile: np.ndarray
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class MultiIndex:
    """Retrieves code pairs that match in some table and differ in at most `max_distance` bits."""

    segments: tuple[Segment, ...]
    max_distance: int
    cell_size: int = 256

    def tiles(self, codes: DataFrame) -> DataFrame:
        """Return the cell pairs to compare, as (table, left_cell, left, right_cell, right).

        `codes` is read twice. It must have a unique `id`, a `scope`, a dense cluster id `crowd` and
        a `code` with one integer per segment. Codes are compared only within a scope, and never
        within a dense cluster. `left` and `right` are lists of (id, code), and each cell is
        identified by its minimum id.
        """
        entries = explode_index_entries(codes)
        bucket_sizes = entries.groupBy(_BUCKET_COLUMNS).agg(count("*").alias("size"))
        buckets = materialize(bucket_sizes).withColumn(
            "cells", ceil(col("size") / self.cell_size)
        )
        cells = materialize(
            skew_aware_join(
                entries,
                buckets.filter("cells > 1"),
                _BUCKET_COLUMNS,
                "size",
                "left",
                ["id"],
            )
            .withColumn("cell", pmod(xxhash64("id"), coalesce("cells", lit(1))))
            .groupBy(*_BUCKET_COLUMNS, "cell")
            .agg(collect_list(struct("id", "code")).alias("members"))
        )

        def explode_cells(start):
            return explode(sequence(start, col("cells") - 1)).alias("cell")

        left_cells = self._meeting(buckets).select("*", explode_cells(lit(0)))
        # Within a bucket, pair each cell only with itself and later cells.
        first_right_cell = expr("if(key = other_key AND crowd = other_crowd, cell, 0)")
        with_left_members = left_cells.join(cells, [*_BUCKET_COLUMNS, "cell"]).select(
            "scope",
            "table",
            col("other_key").alias("key"),
            col("other_crowd").alias("crowd"),
            col("other_cells").alias("cells"),
            first_right_cell.alias("first"),
            col("members").alias("left"),
        )
        cell_pairs = with_left_members.select("*", explode_cells(col("first")))
        return cell_pairs.join(cells, [*_BUCKET_COLUMNS, "cell"]).select(
            "table",
            array_min("left.id").alias("left_cell"),
            "left",
            array_min("members.id").alias("right_cell"),
            col("members").alias("right"),
        )

    def near_pairs(self, tiles: pa.RecordBatch) -> Iterator[Pairs]:
        """Yield pairs within `max_distance` in bounded chunks. Each pair comes from only one tile."""
        left = tiles["left"].flatten()
        right = tiles["right"].flatten()
        left_ids = left.field("id").to_numpy()
        right_ids = right.field("id").to_numpy()
        left_codes = self._by_segment(left)
        right_codes = self._by_segment(right)
        table = tiles["table"].to_numpy()
        is_cross_cell = tiles["left_cell"].to_numpy() != tiles["right_cell"].to_numpy()
        tile_idx = parent_indices(sizes_to_offsets(list_sizes(tiles["left"])))
        right_offsets = sizes_to_offsets(list_sizes(tiles["right"]))
        pair_counts = np.diff(right_offsets)[tile_idx]
        for chunk in bounded_slices(pair_counts, _PAIRS_PER_CHUNK):
            a, b = expand_ranges(right_offsets[tile_idx[chunk]], pair_counts[chunk])
            a += chunk.start
            keep = is_cross_cell[tile_idx[a]] | (left_ids[a] < right_ids[b])
            distance = np.zeros(len(a), np.int32)
            for segment_idx, segment in enumerate(self.segments):
                a, b, distance = a[keep], b[keep], distance[keep]
                segment_distance = np.bitwise_count(
                    left_codes[segment_idx][a] ^ right_codes[segment_idx][b]
                )
                distance += segment_distance
                already_matched = (segment_distance <= segment.radius) & (
                    segment_idx < table[tile_idx[a]]
                )
                keep = (distance <= self.max_distance) & ~already_matched
            if keep.any():
                yield Pairs(tile_idx[a[keep]], a[keep], b[keep])

    def _meeting(self, buckets: DataFrame) -> DataFrame:
        """Return each bucket pair within its table's radius once, excluding intra-cluster pairs."""
        masks_sql = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in segment.ball())})"
            for segment in self.segments
        )
        key, probe_key = col("key"), col("other_key")
        cluster = col("crowd")
        other_cluster = col("other_crowd")
        probes = (
            buckets.withColumn(
                "mask", explode(expr(f"array({masks_sql})")[col("table")])
            )
            .withColumn("other_key", key.bitwiseXOR(col("mask")))
            .filter(
                (probe_key > key)
                | (
                    (probe_key == key)
                    & ((col("size") > 1) | (cluster != NO_DENSE_CLUSTER))
                )
            )
        )
        other_buckets = buckets.selectExpr(
            "scope",
            "table",
            "key AS other_key",
            "crowd AS other_crowd",
            "cells AS other_cells",
        )
        return (
            probes.join(other_buckets, ["scope", "table", "other_key"])
            .filter((probe_key > key) | (cluster <= other_cluster))
            .filter((cluster != other_cluster) | (cluster == NO_DENSE_CLUSTER))
            .drop("mask", "size")
        )

    def _by_segment(self, members: pa.StructArray) -> np.ndarray:
        flat_codes = members.field("code").flatten().to_numpy().view(np.uint64)
        return np.ascontiguousarray(flat_codes.reshape(-1, len(self.segments)).T)


def explode_index_entries(codes: DataFrame) -> DataFrame:
    """Explode `code` into one row per hash `table`, with the corresponding segment as `key`."""
    return codes.select("*", posexplode("code").alias("table", "key"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (sorted nodes, minimum node of each one's component) for the edges (src[i], dst[i]).

    Linking each node to its root gives exactly the same connectivity as the input edges.
    """
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return nodes, nodes[root]
