"""Test the co-purchase graph jobs against brute-force reference implementations."""

from collections import Counter

import pytest

from snapledger.reports.baskets import product_affinity_groups, product_rank
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    read_input_rows,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture(params=["small", "odd_rows"])
def folder(request, spark):
    with session_settings(
        spark, LARGE_DATA_CONF if request.param == "odd_rows" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def purchases(folder) -> list[tuple]:
    return brute_force.extract_purchases(read_input_rows(folder, "stored_transactions"))


def test_affinity_groups_match_connected_components(spark, folder, purchases):
    components = brute_force.components(brute_force.frequent_pairs(purchases))
    groups = {product: components.get(product, product) for *_, product in purchases}
    group_sizes = Counter(groups.values())
    assert max(group_sizes.values()) > 1
    assert collect_sorted_tuples(product_affinity_groups(spark, folder)) == sorted(
        (product, group, group_sizes[group]) for product, group in groups.items()
    )


def test_product_rank_matches_pagerank_after_twenty_iterations(
    spark, folder, purchases
):
    edges = brute_force.frequent_pairs(purchases)
    adjacency = brute_force.build_adjacency(edges)
    scores = brute_force.page_rank(edges)
    assert collect_sorted_tuples(product_rank(spark, folder)) == [
        (product, len(adjacency[product]), pytest.approx(scores[product], rel=1e-9))
        for product in sorted(scores)
    ]
