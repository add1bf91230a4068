"""Test near-duplicate embedding detection against exact pairwise cosine similarity."""

import numpy as np
import pyarrow as pa

from snapledger.llm import jobs
from snapledger.llm.cones import fit_cones
from snapledger.llm.embeddings import IndexSettings, link_near_duplicates
from snapledger.llm.hamming import NO_DENSE_CLUSTER
from snapledger.llm.quantisation import fit_rotation, normalize_vectors
from tests.llm.support import (
    collect_by_id,
    connected_components,
    table,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_df(spark, vectors, labels):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return spark.createDataFrame(rows, VECTOR_SCHEMA)


def expected_adjacency_matrix(vectors, labels) -> np.ndarray:
    rounded = np.float32(vectors).astype(float)
    unit = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    return (
        (unit @ unit.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )


def test_recall_of_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((1000, 64))
    vectors = np.vstack([centres, centres + 0.39 * rng.standard_normal(centres.shape)])
    labels = np.tile(np.arange(1000) % 3, 2)
    expected = expected_adjacency_matrix(vectors, labels).sum(axis=1)
    rows_by_id = collect_by_id(
        link_near_duplicates(make_vectors_df(spark, vectors, labels)), "vec_id"
    )
    link_counts = np.array([rows_by_id[vec_id].n_links for vec_id in range(2000)])
    assert 600 < expected.sum() < 1400
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.97 * expected.sum()


def test_link_counts_are_exact_for_dense_cluster_of_duplicates_and_near_duplicates(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((450, 32))
    vectors[100:250] = vectors[0] + 0.04 * rng.standard_normal((150, 32))
    vectors[250:300] = vectors[100]
    vectors[300:310] = 3 * vectors[1]
    labels = np.where(np.arange(450) % 10 == 9, 1, 0)
    adjacency = expected_adjacency_matrix(vectors, labels)
    component_ids = connected_components(range(450), zip(*np.nonzero(adjacency)))
    result_df = link_near_duplicates(
        make_vectors_df(spark, vectors, labels), 0.93, IndexSettings(cell_size=16)
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(450)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_adjacent_dense_clusters_with_outliers_produce_no_false_links(spark):
    rng = np.random.default_rng(4)
    first_centre = rng.standard_normal(32)
    centres = np.array([first_centre, first_centre + 0.4 * rng.standard_normal(32)])
    noise_scale = rng.uniform(0.02, 0.4, (800, 1))
    vectors = centres[np.arange(800) % 2] + noise_scale * rng.standard_normal((800, 32))
    labels = np.arange(800) % 3
    expected = expected_adjacency_matrix(vectors, labels).sum(axis=1)
    rows_by_id = collect_by_id(
        link_near_duplicates(make_vectors_df(spark, vectors, labels)), "vec_id"
    )
    link_counts = np.array([rows_by_id[vec_id].n_links for vec_id in range(800)])
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.99 * expected.sum()


def test_cone_covers_dense_cluster_and_all_members_meet_similarity_threshold():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16))
    vectors[:600] = 1 + np.linspace(0.01, 0.5, 600)[:, None] * vectors[:600]
    arrow_vectors = pa.array(list(vectors))
    cluster_ids = fit_cones(normalize_vectors(arrow_vectors, 16)[::3], 0.93).crowds(
        arrow_vectors
    )
    assert (cluster_ids[:100] == 0).all() and (
        cluster_ids[600:] == NO_DENSE_CLUSTER
    ).all()
    for cluster_id in set(cluster_ids) - {NO_DENSE_CLUSTER}:
        members = normalize_vectors(arrow_vectors, 16)[cluster_ids == cluster_id]
        assert (members @ members.T).min() >= 0.93


def test_input_of_only_near_duplicates_forms_one_component(spark):
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((600, 8))
    result_df = link_near_duplicates(
        make_vectors_df(spark, vectors, np.zeros(600, int))
    )
    assert {(row.n_links, row.component_id) for row in result_df.collect()} == {
        (599, 0)
    }


def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    valid = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [inf, 2.0, 3.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid * 2)]
    rows += [
        (20, valid, None),
        (21, valid, None),
        (22, valid, 2),
        (23, [*valid, 0.0], 1),
    ]
    rows += [
        (30, valid, 1),
        (30, valid, 1),
        (31, [1e30, 2e30, 3e30], 1),
        (None, valid, 1),
    ]
    result_df = link_near_duplicates(
        with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in (*range(12), 20, 21, 22, 23)]
    assert sorted(map(tuple, result_df.collect())) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_handles_empty_input(spark):
    assert (
        link_near_duplicates(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )


def test_sample_embedding_link_counts_match_brute_force(spark, tiny):
    rows = table(tiny, "embeddings")
    adjacency = expected_adjacency_matrix(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    rows_by_id = collect_by_id(jobs.embedding_groups(spark, tiny), "vec_id")
    assert [rows_by_id[row["vec_id"]].n_links for row in rows] == adjacency.sum(
        axis=1
    ).tolist()


def test_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.1, 2, 16)
    rotation = fit_rotation(points, rng)
    rotated = points @ rotation
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert np.abs((rotated > 0).mean(axis=0) - 0.5).max() < 0.05
    assert ((np.sign(rotated) - rotated) ** 2).sum() < 0.8 * (
        (np.sign(points) - points) ** 2
    ).sum()
