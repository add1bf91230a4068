"""Test SimHash fingerprints and grouping against a brute-force reference implementation."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from snapledger.llm import jobs
from snapledger.llm.hamming import (
    NO_DENSE_CLUSTER,
    MultiIndex,
    Segment,
    local_connected_components,
)
from snapledger.llm.simhash import (
    drop_near_duplicates,
    build_exact_index,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    connected_components,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def assert_matches_brute_force(result_df, texts: dict[int, str | None]):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in cluster_fingerprints(fingerprints).items()
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_sample_corpus_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in table(small, "documents")}
    assert_matches_brute_force(jobs.simhash_groups(spark, small), texts)


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b\x0bc",
        "a\xa0b c",
        "a b c d e",
    ]
    texts += ["x y " * 50, long_text, long_text + " end"]
    result_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts))
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)))


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_chains_and_skewed_buckets_match_brute_force(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 3))
        )
        values.append(rng.choice([values[0], values[-1]]) ^ flip_mask)
    signed_rows = list(enumerate(np.array(values, np.uint64).view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(
        signed_rows, "id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(fingerprints_df, distance, cell_size=8)
    expected = cluster_fingerprints(dict(enumerate(values)), distance)
    assert {row.id: row.component_id for row in groups_df.collect()} == expected


def test_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal(64) + 0.3 * rng.standard_normal((2, 64))
    noise = rng.uniform(0.05, 0.4, (1500, 1)) * rng.standard_normal((1500, 64))
    values = np.packbits(centroids[np.arange(1500) % 2] + noise > 0).view(np.int64)
    signed_rows = list(enumerate(values.tolist(), -700))
    fingerprints_df = spark.createDataFrame(
        signed_rows, "id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(fingerprints_df, cell_size=4)
    expected = cluster_fingerprints(
        dict(enumerate(values.view(np.uint64).tolist(), -700))
    )
    assert {row.id: row.component_id for row in groups_df.collect()} == expected


def test_pairs_are_compared_once_except_within_dense_clusters(spark):
    cluster_ids = [1] * 9 + [2] + [3] * 4 + [NO_DENSE_CLUSTER] * 5
    rows = [(i, 0, cluster_id, [i % 2]) for i, cluster_id in enumerate(cluster_ids)]
    codes_df = spark.createDataFrame(
        rows, "id long, scope int, crowd long, code array<long>"
    )
    compared_pairs = [
        tuple(sorted((a.id, b.id)))
        for tile in MultiIndex((Segment(4, 1),), 1, cell_size=2)
        .tiles(codes_df)
        .collect()
        for a, b in product(tile.left, tile.right)
        if tile.left_cell != tile.right_cell or a.id < b.id
    ]
    pairs = combinations(range(len(cluster_ids)), 2)
    assert sorted(compared_pairs) == [
        (a, b)
        for a, b in pairs
        if not cluster_ids[a] == cluster_ids[b] != NO_DENSE_CLUSTER
    ]


@pytest.mark.parametrize("count", [1, 10**4, 10**6, 10**8, 10**11])
def test_index_segments_cover_max_hamming_distance(count):
    segments = build_exact_index(4, count).segments
    assert sum(segment.bits for segment in segments) == 64
    assert sum(segment.radius + 1 for segment in segments) == 5
    assert all(len(set(segment.ball())) == segment.ball_size() for segment in segments)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (9, generate_text(2)),
        (None, generate_text(3)),
    ]
    rows += [(7, None), (8, "")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.rank) for row in deduplicated_df.collect()), key=str
    ) == [(doc_id, "mine") for doc_id in (3, 7, 9, None)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_connected_components_maps_each_node_to_its_root(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == connected_components(
        {n for edge in edges for n in edge}, edges
    )
