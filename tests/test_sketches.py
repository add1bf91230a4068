"""Tests for sketch estimates against exact counts, on edge cases and beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from snapledger.reports import sketches
from tests.support import (
    collect_dicts,
    read_input_rows,
    record,
    make_transaction_row,
    collect_sorted_tuples,
    make_wire_transaction_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def many_values(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("many_values")
    rng = Random(6)
    for part in range(4):
        ids = range(part * 20_000, part * 20_000 + 40_000)
        sales = [
            make_transaction_row(
                f"T{part}-{id_}",
                user_id=id_,
                transaction_date=date(2025, 1, 1)
                + timedelta(rng.choice([0, 0, 1, 29, 30, 90])),
                total_price=Decimal(int(rng.lognormvariate(9, 2)) - 500) / 100,
            )
            for id_ in ids
        ]
        records = [
            record(f"T{id_}", user_id=rng.choice([id_, int(rng.paretovariate(1))]))
            for id_ in ids
        ]
        write_inputs(
            input_dir,
            stored_transactions=sales,
            wire_transactions=make_wire_transaction_rows({part % 3: records}),
        )
    return str(input_dir)


@pytest.fixture(params=["odd_rows", "many_values"])
def folder(request, monkeypatch) -> str:
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_users(spark, folder):
    users_by_day = defaultdict(list)
    for row in read_input_rows(
        folder, "stored_transactions", "user_id", "transaction_date"
    ):
        users_by_day[row["transaction_date"]].append(row["user_id"])

    def approx_user_count(end_date: date, window_days: int):
        daily_users = (
            users
            for day, users in users_by_day.items()
            if 0 <= (end_date - day).days < window_days
        )
        return approx_count(len(set().union(*daily_users)))

    assert collect_sorted_tuples(sketches.approx_active_users(spark, folder)) == [
        (
            day,
            len(users_by_day[day]),
            approx_user_count(day, 1),
            approx_user_count(day, 30),
            approx_user_count(day, 10**6),
        )
        for day in sorted(users_by_day)
    ]


def test_active_user_estimates_update_incrementally_and_ignore_duplicates(
    spark, tmp_path, out_dir
):
    def write_daily_input(users, day: int) -> str:
        rows = [
            make_transaction_row(user_id=user, transaction_date=date(2025, 3, day))
            for user in users
        ]
        return write_inputs(tmp_path / f"{day}-{len(users)}", stored_transactions=rows)

    sketches.approx_active_users(spark, write_daily_input(range(20_000), 1), out_dir)
    users = list(range(10_000, 30_000))
    baseline_df = sketches.approx_active_users(
        spark, write_daily_input(users, 2), out_dir
    ).drop("record_count")
    with_duplicates_df = sketches.approx_active_users(
        spark, write_daily_input(users[::-1] + users, 2), out_dir
    )
    assert collect_sorted_tuples(baseline_df, "users_to_date") == [
        (approx_count(20_000),),
        (approx_count(30_000),),
    ]
    assert collect_sorted_tuples(
        with_duplicates_df.drop("record_count")
    ) == collect_sorted_tuples(baseline_df)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_category = defaultdict(list)
    for row in read_input_rows(folder, "stored_transactions", "total_price"):
        amounts_by_category[row["product_category"]].append(row["total_price"])
    actual = collect_dicts(sketches.approx_amount_quantiles(spark, folder))
    assert len(actual) == len(amounts_by_category)
    for row in actual:
        sorted_amounts = sorted(amounts_by_category[row["product_category"]])
        count = len(sorted_amounts)
        tolerance = 0.001 * len(sorted_amounts) + 1
        assert row["record_count"] == count
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect_right(sorted_amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, folder):
    records = read_input_rows(folder, "wire_transactions")
    counts = Counter()
    for name in ("user_id", "product_id"):
        items = (str(row[name]).strip(" ") for row in records if row[name] is not None)
        counts.update((name, item) for item in items if item)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(sketches.approx_heavy_hitters(spark, folder))
    }
    tolerance = 0.001 * len(records)
    assert {item for item, count in counts.items() if count >= 2 * tolerance} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert counts[item] >= tolerance and abs(estimate - counts[item]) <= tolerance


def test_snapshot_overlap(spark, folder):
    keys_by_snapshot = defaultdict(set)
    for row in read_input_rows(folder, "wire_transactions", "transaction_id"):
        if key := row["transaction_id"].strip(" "):
            keys_by_snapshot[row["snapshot_id"]].add(key)

    def approx_jaccard(a: set, b: set):
        return pytest.approx(len(a & b) / len(a | b), abs=0.05)

    assert collect_sorted_tuples(sketches.approx_snapshot_overlap(spark, folder)) == [
        (
            a,
            b,
            approx_count(len(keys_by_snapshot[a])),
            approx_count(len(keys_by_snapshot[b])),
            approx_jaccard(keys_by_snapshot[a], keys_by_snapshot[b]),
        )
        for a, b in combinations(sorted(keys_by_snapshot), 2)
    ]
