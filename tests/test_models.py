"""Tests for the ML jobs: holdout accuracy, data leakage, and edge-case handling."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from snapledger.functions.dates import date_literal
from snapledger.models import demand
from snapledger.models.demand import demand_forecast
from snapledger.models.recommendations import product_recommendations
from snapledger.models.returns import TRAIN_BEFORE, ReturnModel, return_prediction
from snapledger.models.segments import RFM_COLUMNS, user_segments
from snapledger.models.unusual import unusual_transactions
from snapledger.sources.tables import STORED_COLUMNS
from tests import brute_force
from tests.support import (
    column,
    collect_dicts,
    create_dataframe,
    read_input_rows,
    get_query_plan,
    plans_written,
    make_transaction_row,
    collect_sorted_tuples,
)

LAST_YEAR = date(2024, 6, 3)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_return_prediction_beats_category_baseline(spark, large):
    labelled_rows = read_input_rows(
        large, "stored_transactions", "transaction_date", "is_returned"
    )
    sales_pdf = pd.DataFrame(labelled_rows)
    train_pdf = sales_pdf[sales_pdf.transaction_date < TRAIN_BEFORE]
    holdout_pdf = sales_pdf.merge(return_prediction(spark, large).toPandas())
    return_rates = train_pdf.groupby("product_category").is_returned.mean()
    baseline_scores = holdout_pdf.product_category.map(return_rates).fillna(
        train_pdf.is_returned.mean()
    )

    model_auc = compute_roc_auc(holdout_pdf.return_probability, holdout_pdf.is_returned)
    assert model_auc > compute_roc_auc(baseline_scores, holdout_pdf.is_returned)
    assert holdout_pdf.return_probability.mean() == pytest.approx(
        train_pdf.is_returned.mean(), abs=0.05
    )


def test_saved_model_reproduces_edge_case_scores_regardless_of_label(
    spark, odd_rows, out_dir
):
    scores = dict(collect_sorted_tuples(return_prediction(spark, odd_rows, out_dir)))
    dated_rows = read_input_rows(odd_rows, "stored_transactions", "transaction_date")
    holdout_rows = [
        row for row in dated_rows if row["transaction_date"] >= TRAIN_BEFORE
    ]
    assert len(scores) == len(holdout_rows) and all(
        0 < probability < 1 for probability in scores.values()
    )

    flipped_rows = [
        row | {"is_returned": not row["is_returned"]} for row in holdout_rows
    ]
    model = ReturnModel(spark, f"{out_dir}/return_model")
    assert (
        dict(
            collect_sorted_tuples(
                model.score(create_dataframe(spark, flipped_rows, STORED_COLUMNS))
            )
        )
        == scores
    )


def test_training_data_without_returns_yields_low_probability(spark, inputs):
    unreturned_rows = [
        make_transaction_row(f"T{i}", transaction_date=LAST_YEAR) for i in range(100)
    ]
    holdout_row = dict.fromkeys(make_transaction_row()) | {
        "transaction_id": "new",
        "transaction_date": TRAIN_BEFORE,
    }
    scored_df = return_prediction(
        spark, inputs(stored_transactions=[*unreturned_rows, holdout_row])
    )
    assert collect_sorted_tuples(scored_df) == [
        ("new", pytest.approx(0.025, abs=0.025))
    ]


@pytest.mark.parametrize("tables", ["small", "large"])
def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    users_pdf = user_segments(spark, request.getfixturevalue(tables)).toPandas()
    log_features = np.log1p(
        users_pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assignments = users_pdf.segment.to_numpy()
    centroids = np.array(
        [points[assignments == segment].mean(0) for segment in range(5)]
    )

    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1)
    assert (nearest == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])


def test_rfm_features_match_reference_on_edge_cases(spark, odd_rows):
    sales = read_input_rows(
        odd_rows, "stored_transactions", "user_id", "transaction_date"
    )
    sales_by_user = {}
    for row in sales:
        sales_by_user.setdefault(row["user_id"], []).append(row)
    latest_date = max(row["transaction_date"] for row in sales)
    assert collect_sorted_tuples(
        user_segments(spark, odd_rows), "user_id", *RFM_COLUMNS
    ) == [
        (
            user_id,
            min((latest_date - row["transaction_date"]).days for row in rows),
            len(rows),
            sum(row["total_price"] or 0 for row in rows),
        )
        for user_id, rows in sorted(sales_by_user.items())
    ]


def test_identical_users_share_a_segment(spark, inputs):
    sales = [
        make_transaction_row(f"T{user_id}", user_id=user_id) for user_id in range(9)
    ]
    assert (
        column(user_segments(spark, inputs(stored_transactions=sales)), "segment")
        == [0] * 9
    )


def split_purchases_at_cutoff(input_dir: str) -> tuple[dict, dict]:
    """Return the products each user bought before the training cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    sales = read_input_rows(input_dir, "stored_transactions")
    for user_id, day, product in brute_force.extract_purchases(sales):
        (before if day < TRAIN_BEFORE else after)[user_id].add(product)
    return before, after


def get_validated_recommendations(spark, input_dir: str, train_purchases: dict) -> dict:
    entries_by_user = defaultdict(list)
    catalogue = set().union(*train_purchases.values())
    for user_id, *entry in collect_sorted_tuples(
        product_recommendations(spark, input_dir)
    ):
        entries_by_user[user_id].append(entry)
    recommendations = {
        user_id: {product for _, product, _ in entries_by_user[user_id]}
        for user_id in train_purchases
    }
    assert set(entries_by_user) == set(train_purchases)
    for user_id, entries in entries_by_user.items():
        expected_count = min(5, len(catalogue) - len(train_purchases[user_id]))
        scores = [e[2] for e in entries]
        assert [entry[0] for entry in entries] == list(range(1, expected_count + 1))
        assert (
            len(recommendations[user_id] - train_purchases[user_id]) == expected_count
        )
        assert scores == sorted(scores, reverse=True)
    return recommendations


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large):
    train_purchases, holdout_purchases = split_purchases_at_cutoff(large)
    recommendations = get_validated_recommendations(spark, large, train_purchases)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_popular(purchased: set) -> set:
        return set(
            islice((product for product in best_sellers if product not in purchased), 5)
        )

    hits = sum(
        bool(recommendations[user_id] & holdout_purchases[user_id])
        for user_id in train_purchases
    )
    assert hits > sum(
        bool(recommend_popular(purchased) & holdout_purchases[user_id])
        for user_id, purchased in train_purchases.items()
    )


def test_user_with_few_unpurchased_products_gets_fewer_recommendations(spark, odd_rows):
    recommendations = get_validated_recommendations(
        spark, odd_rows, split_purchases_at_cutoff(odd_rows)[0]
    )
    assert min(map(len, recommendations.values())) < max(
        map(len, recommendations.values())
    )


def count_daily_sales_by_category(input_dir: str) -> Counter:
    sales = read_input_rows(
        input_dir, "stored_transactions", "transaction_date", "product_category"
    )
    return Counter((row["product_category"], row["transaction_date"]) for row in sales)


@pytest.mark.parametrize("tables", ["small", "large"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts = count_daily_sales_by_category(input_dir)
    rows = collect_sorted_tuples(demand_forecast(spark, input_dir))
    holdout_start = min(day for _, day, *_ in rows)
    model_sse = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
    baseline_sse = sum(
        (
            actual
            - counts[
                category, holdout_start + timedelta((day - holdout_start).days % 7 - 7)
            ]
        )
        ** 2
        for category, day, actual, _ in rows
    )
    assert model_sse < baseline_sse


def test_forecast_covers_all_training_categories_and_ignores_holdout_rows(
    spark, odd_rows, inputs
):
    counts = count_daily_sales_by_category(odd_rows)
    holdout_dates = [
        max(day for _, day in counts) - timedelta(days_ago)
        for days_ago in range(27, -1, -1)
    ]
    train_categories = sorted(
        {category for category, day in counts if day < holdout_dates[0]}
    )
    rows = collect_sorted_tuples(demand_forecast(spark, odd_rows))
    expected_counts = [
        (category, day, counts[category, day])
        for category in train_categories
        for day in holdout_dates
    ]
    assert [row[:3] for row in rows] == expected_counts
    assert all(0 <= row[3] < 1000 for row in rows)

    spike_sales = [
        make_transaction_row(
            f"R{n}", product_category="Toys", transaction_date=holdout_dates[0]
        )
        for n in range(99)
    ]
    spike_input_dir = inputs(
        stored_transactions=read_input_rows(odd_rows, "stored_transactions")
        + spike_sales
    )
    rows_with_spike = collect_sorted_tuples(demand_forecast(spark, spike_input_dir))
    assert [row[3] for row in rows_with_spike] == pytest.approx(
        [row[3] for row in rows]
    )


def test_forecast_is_exact_for_constant_weekly_seasonality(spark, inputs):
    sales = [
        make_transaction_row(f"T{day}-{i}", transaction_date=LAST_YEAR + timedelta(day))
        for day in range(200)
        for i in range(1 + day % 7)
    ]
    for *_, actual, forecast in collect_sorted_tuples(
        demand_forecast(spark, inputs(stored_transactions=sales))
    ):
        assert forecast == pytest.approx(actual)


def test_sales_older_than_one_year_still_affect_forecast(spark):
    def run_forecast(oldest_day_sales: int) -> list[float]:
        counts = [
            ("Toys", LAST_YEAR - timedelta(days_ago), 100) for days_ago in range(419)
        ]
        counts.append(("Toys", LAST_YEAR - timedelta(419), oldest_day_sales))
        train_df = create_dataframe(
            spark, counts, "product_category string, day date, sales bigint"
        )
        return column(
            demand.forecast_daily_sales(train_df, date_literal(LAST_YEAR)),
            "forecast_count",
        )

    assert run_forecast(100) == pytest.approx([100] * 28)
    assert 100.1 < max(run_forecast(150)) < 101


def test_injected_anomalies_are_flagged_and_normal_sales_are_not(spark, inputs):
    rng = Random(8)

    def make_sale(
        transaction_id: str,
        user_id: int,
        price_multiplier: int = 1,
        quantity_multiplier: int = 1,
    ) -> dict:
        product = rng.randrange(20)
        price = Decimal((20 + product) * rng.randint(90, 110) * price_multiplier) / 100
        quantity = rng.randint(1, 3) * quantity_multiplier
        amounts = {
            "price_per_unit": price,
            "quantity": quantity,
            "total_price": price * quantity,
        }
        return make_transaction_row(
            transaction_id, user_id=user_id, product_id=f"P{product}", **amounts
        )

    sales = [make_sale(f"T{i}", i % 50) for i in range(2000)]
    sales += [
        make_sale(f"wholesale {i}", 99, quantity_multiplier=80) for i in range(40)
    ]
    sales += [
        make_sale("in cents", 1, price_multiplier=100),
        make_sale("by the crate", 2, quantity_multiplier=80),
    ]
    sales += [
        make_transaction_row("no price", price_per_unit=None),
        make_transaction_row("newcomer", user_id=-1, quantity=500),
    ]
    sales += [
        make_sale("anonymous", None, price_multiplier=100),
        make_sale("first visit", -2),
    ]
    flagged_df = unusual_transactions(spark, inputs(stored_transactions=sales))
    assert collect_sorted_tuples(flagged_df, "transaction_id", "reasons") == [
        ("anonymous", "price_for_product,amount_for_buyer"),
        ("by the crate", "quantity_for_buyer,amount_for_buyer"),
        ("in cents", "price_for_product,amount_for_buyer"),
        ("newcomer", "quantity_for_buyer"),
    ]


def test_anomaly_rate_is_low_and_edge_case_scores_are_finite(spark, small, odd_rows):
    flagged_rows = collect_dicts(unusual_transactions(spark, small))
    assert (
        0
        < len(flagged_rows)
        < 0.03 * len(read_input_rows(small, "stored_transactions"))
    )
    assert np.isfinite(column(unusual_transactions(spark, odd_rows), "score")).all()


def test_return_prediction_scans_sales_once_for_training_and_once_for_scoring(
    spark, tiny
):
    with plans_written() as plans:
        scored_df = return_prediction(spark, tiny)
    assert (
        "".join([*plans, get_query_plan(scored_df)]).count(
            "stored_transactions.parquet"
        )
        == 2
    )
