"""Tests for the shared operators: correctness against brute-force results and skew handling."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, when

from snapledger.operators import cooccurrence
from snapledger.operators.cooccurrence import find_frequent_pairs
from snapledger.operators.graph import connected_components, page_rank
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import last_per_key
from snapledger.operators.running import with_running_totals
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    column,
    create_dataframe,
    get_query_plan,
    session_settings,
    collect_sorted_tuples,
)

MULTI_PARTITION_CONF = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
PURCHASES_SCHEMA = "user_id int, day date, product_id string"
DAY = date(2025, 3, 1)


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        column(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot_key", [-1, None])
@pytest.mark.parametrize(("tasks", "spread_by"), [(32, []), (1, ["id"])])
def test_join_above_broadcast_threshold_distributes_hot_key(
    spark, hot_key, tasks, spread_by
):
    join_key = when(col("id") % 3 > 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = spark.range(0, 6000, 1, tasks).withColumn("key", join_key)
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("copies"))
    with session_settings(spark, MULTI_PARTITION_CONF):
        joined_df = skew_aware_join(
            skewed_df, counts_df, ["key"], "copies", how="left", spread_by=spread_by
        )
        assert Counter(column(joined_df, "copies")) == {1: 2000, hot_key and 4000: 4000}
        assert get_max_partition_fraction(joined_df) < 0.25


def test_join_within_broadcast_threshold_avoids_shuffle(spark):
    df = spark.range(100)
    plan = get_query_plan(
        skew_aware_join(df, df.groupBy("id").count(), ["id"], weight="count")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_last_per_key_reduces_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    latest_df = last_per_key(df, ["key"], ["id"])
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)
    assert collect_sorted_tuples(latest_df) == [(98, 0), (99, 1)]


def test_running_totals_are_exact_and_distribute_skewed_group(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aaaaaabc"), position, rng.randint(-5, 9))
        for position in range(3000)
    ]
    totals, expected = Counter(), []
    for group, position, amount in rows:
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))

    with session_settings(spark, MULTI_PARTITION_CONF):
        amounts_df = create_dataframe(
            spark, rng.sample(rows, len(rows)), "kind string, place int, amount int"
        )
        totals_df = with_running_totals(
            amounts_df, ["place"], {"so_far": col("amount")}, within=["kind"]
        )
        assert collect_sorted_tuples(totals_df) == sorted(
            (*row, totals[row[0]]) for row in expected
        )
        assert get_max_partition_fraction(totals_df) < 0.3


@pytest.mark.parametrize("min_buyers", [2, 3, 4])
def test_frequent_pairs_match_brute_force(spark, min_buyers):
    rng = Random(min_buyers)
    basket_sizes = [400, 300, 280, 40, 20, 17, *[4] * 40]
    purchases = [
        (user_id, DAY + timedelta(day_offset), f"P{product}")
        for user_id, size in enumerate(basket_sizes)
        for day_offset in range(2)
        for product in rng.sample(range(max(2 * size, 30)), size // (1 + day_offset))
    ]
    pairs_df = find_frequent_pairs(
        create_dataframe(spark, purchases + purchases[:50], PURCHASES_SCHEMA),
        min_buyers,
    )
    expected = brute_force.frequent_pairs(purchases, min_buyers)
    assert [row[:4] for row in collect_sorted_tuples(pairs_df)] == [
        row[:4] for row in expected
    ]
    assert [row[4] for row in collect_sorted_tuples(pairs_df)] == pytest.approx(
        [row[4] for row in expected]
    )


def test_frequent_pairs_avoid_quadratic_work_for_two_bulk_buyers(spark):
    bulk_purchases = [
        (user_id, DAY, f"P{product}") for user_id in (1, 2) for product in range(30_000)
    ]
    repeat_purchases = [
        (user_id, DAY + timedelta(1), product) for user_id, _, product in bulk_purchases
    ]
    small_basket = [(3, DAY, product) for product in ("P1", "P2", "P3")]
    pairs_df = find_frequent_pairs(
        create_dataframe(
            spark, bulk_purchases + repeat_purchases + small_basket, PURCHASES_SCHEMA
        )
    )
    assert collect_sorted_tuples(pairs_df) == [
        (*pair, 3, 5, 1.0) for pair in combinations(["P1", "P2", "P3"], 2)
    ]


def test_bulk_basket_avoids_quadratic_work_when_other_baskets_are_larger(
    spark, monkeypatch
):
    basket_size, pair_counts = 2000, []
    purchases = [(1, DAY, f"P{n}") for n in range(basket_size)]
    for user_id in (2, 3):
        purchases += [(user_id, DAY, f"U{user_id}-{n}") for n in range(2 * basket_size)]
        purchases += [
            (user_id, DAY + timedelta(1 + n // 2), f"P{n}") for n in range(basket_size)
        ]
    original_listed_pairs = cooccurrence._listed_pairs

    def spy_on_listed_pairs(items):
        pair_counts.append(original_listed_pairs(items).count())
        return original_listed_pairs(items)

    monkeypatch.setattr(cooccurrence, "_listed_pairs", spy_on_listed_pairs)
    pairs_df = find_frequent_pairs(create_dataframe(spark, purchases, PURCHASES_SCHEMA))
    assert column(pairs_df, "buyers") == [3] * (basket_size // 2)
    assert pair_counts == [basket_size // 2]


def test_join_distributes_hot_key_without_weight_column(spark):
    skewed_df = spark.range(0, 8000, 1, 1).withColumn(
        "key", greatest(col("id") - 4000, lit(0))
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS twice")
    with session_settings(spark, MULTI_PARTITION_CONF):
        joined_df = skew_aware_join(
            skewed_df, lookup_df, ["key"], None, "left", spread_by=["id"]
        )
        arrow_table = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(column(arrow_table, "task")).values()) < 1500
    assert Counter(column(arrow_table, "twice")).most_common(2) == [
        (0, 4001),
        (None, 1000),
    ]
    assert joined_df.columns == ["key", "id", "twice"]


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(3)
    chain_edges = pairwise(rng.sample(range(60), 60))
    hub_edges = [(500, leaf) for leaf in range(100, 140)]
    random_edges = {tuple(sorted(rng.sample(range(200, 260), 2))) for _ in range(40)}
    edges = [*chain_edges, *hub_edges, *random_edges]
    components_df = connected_components(create_dataframe(spark, edges, "a int, b int"))
    assert dict(collect_sorted_tuples(components_df)) == brute_force.components(edges)


@pytest.mark.parametrize("arcs_per_shard", [7, 1000])
def test_page_rank_matches_brute_force_with_and_without_sharded_hubs(
    spark, arcs_per_shard
):
    edges = [*((0, leaf) for leaf in range(1, 40)), *pairwise(range(30, 50)), (60, 61)]
    ranks_df = page_rank(
        create_dataframe(spark, edges, "a int, b int"), 7, arcs_per_shard=arcs_per_shard
    )
    assert dict(collect_sorted_tuples(ranks_df, "node", "score")) == pytest.approx(
        brute_force.page_rank(edges, 7)
    )
    assert dict(collect_sorted_tuples(ranks_df, "node", "links")) == Counter(
        node for edge in edges for node in edge
    )
