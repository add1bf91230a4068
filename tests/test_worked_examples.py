"""Tests for each job against small hand-computed examples covering ties, nulls and boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from snapledger.catalog import discover_jobs
from tests.support import (
    START_TIME,
    make_feed_response,
    to_csv_text,
    envelope,
    make_snapshot_notifications,
    poll,
    record,
    make_transaction_row,
    staged,
    collect_sorted_tuples,
    make_wire_transaction_rows,
)

DAY = date(2025, 3, 2)
MARCH = date(2025, 3, 1)
TOTAL = Decimal("59.97")


@pytest.fixture
def result(spark, inputs):
    """Provide a job runner that returns the selected columns (default: all) as sorted tuples."""

    def run_job(
        job_name: str, columns: str = "", predicate: str = "true", **tables
    ) -> list[tuple]:
        return collect_sorted_tuples(
            discover_jobs()[job_name](spark, inputs(**tables)).filter(predicate),
            *columns.split(),
        )

    return run_job


def sales(field: str, values, **overrides) -> list[dict]:
    """Build one transaction per value of `field`, with keys unique to each set of `overrides`."""
    prefix = "".join(map(str, overrides.values()))
    return [
        make_transaction_row(f"{prefix}{n}", **{field: value}, **overrides)
        for n, value in enumerate(values)
    ]


def test_format_message_requires_name_and_craft(result):
    polls = [poll(1, envelope("Ada", "Ada", None)), poll(2, envelope("Bo"), status=500)]
    assert result("format_message", "mentions message", roster_responses=polls * 2) == [
        (1, None),
        (2, "Ada is currently in space flying on the Alpha! Hello! :)"),
    ]


def test_fallback_is_counted_by_reason_and_not_used_for_empty_roster(result):
    bodies = [envelope("Ada", "Bo"), envelope(), "{", {"number": 1}]
    polls = [
        *(poll(n, body) for n, body in enumerate(bodies)),
        poll(9, None, status=None),
    ]
    fallback_roster = [{"pos": 0, "craft": "Spare", "name": "Cy"}]
    actual = result(
        "source_fallback", roster_responses=polls, roster_fallback=fallback_roster
    )
    assert actual == [(1, 5, 1, 1, 1, 5, 3)]


def test_typed_projection_casts_fields_and_reports_failures(result):
    valid_record = record(
        " A ", quantity="+03", price_per_unit="1.005", is_returned="TRUE"
    )
    invalid_record = record(
        "", quantity="2.5", price_per_unit="1.0E8", is_returned="yes"
    )
    columns = (
        "record_no transaction_id quantity price_per_unit is_returned failed_fields"
    )
    assert result(
        "typed_projection",
        columns,
        staging_files=[staged(1, to_csv_text(valid_record, invalid_record))],
    ) == [
        (1, "A", 3, Decimal("1.01"), True, ""),
        (2, None, None, None, False, "quantity,price_per_unit"),
    ]


def test_preview_returns_first_five_by_raw_key_with_nulls_last(result):
    snapshots = {
        1: list(map(record, [None, "b", "B", "B", " z", "a", "c"])),
        2: [record(None)],
    }
    actual = result(
        "preview",
        "snapshot_id place record_id",
        wire_transactions=make_wire_transaction_rows(snapshots),
    )
    assert [row[2] for row in actual] == [
        10_004,
        10_002,
        10_003,
        10_005,
        10_001,
        20_000,
    ]


def test_rows_are_counted_at_each_stage(result):
    assert result(
        "row_count",
        feed_responses=[
            make_feed_response(1, [record()] * 3),
            make_feed_response(2, "[{"),
        ],
        wire_transactions=make_wire_transaction_rows({2: [record()] * 2}),
        staging_files=[staged(1, to_csv_text(record()), 3)],
        stored_transactions=[make_transaction_row()],
    ) == [("fetched", 1, 3), ("parsed", 2, 2), ("staged", 3, 1), ("stored", None, 1)]


def test_blank_and_null_keys_are_counted_separately(result):
    rows = make_wire_transaction_rows({1: list(map(record, [None, "", "  ", "A"]))})
    assert result("null_key_count", wire_transactions=rows) == [(1, 4, 1, 2)]


def test_primary_key_check_is_per_snapshot_and_case_sensitive(result):
    first_snapshot = [
        *map(record, ["A", " A", "a", None, "", "B"]),
        record("B", quantity=1),
    ]
    assert result(
        "primary_key_check",
        wire_transactions=make_wire_transaction_rows(
            {1: first_snapshot, 2: [record("a")]}
        ),
    ) == [
        (1, None, "missing", 2, 1, 10_003),
        (1, "A", "repeated", 2, 1, 10_000),
        (1, "B", "repeated", 2, 2, 10_005),
    ]


def test_snapshot_diff_ignores_padding_and_totals_but_detects_null_changes(result):
    old_snapshot = [
        record("same", price_per_unit=float("nan")),
        record("changed"),
        record("gone"),
    ]
    equivalent_record = record(
        "same ", price_per_unit=float("nan"), product_id=" P42", total_price=1.0
    )
    new_snapshot = [
        equivalent_record,
        record("changed"),
        record("changed", user_id=None, quantity=1),
        record("new"),
    ]
    assert result(
        "snapshot_diff",
        wire_transactions=make_wire_transaction_rows(
            {1: old_snapshot, 5: new_snapshot}
        ),
    ) == [
        (5, "changed", 1, "changed", "user_id,quantity"),
        (5, "gone", 1, "removed", ""),
        (5, "new", 1, "added", ""),
    ]


def test_only_published_snapshots_restate_revenue(result):
    restated_records = [
        record("A", is_returned=True),
        record("B", quantity=6),
        record("D"),
    ]
    snapshots = {
        1: list(map(record, "ABC")),
        2: [record(None)],
        3: [],
        4: restated_records,
        5: [record("A")],
    }
    tables = {
        "wire_transactions": make_wire_transaction_rows(snapshots),
        "snapshot_manifests": make_snapshot_notifications(1, 2, 3, 4),
    }
    expected_amounts = [3 * TOTAL, TOTAL, -TOTAL, -TOTAL, TOTAL, 3 * TOTAL]
    assert result("revenue_restatements", **tables) == [(4, DAY, *expected_amounts)]


def test_return_delays_exclude_sales_first_seen_as_returned(result):
    returned_records = [record(key, is_returned=True) for key in "ABC"]
    rows = make_wire_transaction_rows(
        {
            1: [record("A"), record("B"), returned_records[2]],
            2: returned_records[:1],
            9: returned_records,
        }
    )
    assert result("return_delays", wire_transactions=rows) == [(4, 1, 0.5), (5, 1, 1.0)]


def test_repair_backlog_distinguishes_stale_from_never_loaded(result):
    invalid_records = [
        record(key, user_id=None) for key in ("stored", "sent once", "mended")
    ]
    rows = make_wire_transaction_rows(
        {1: [record("sent once")], 2: invalid_records, 3: [record("mended")]}
    )
    columns = "transaction_id last_valid_snapshot_id state"
    tables = {
        "wire_transactions": rows,
        "stored_transactions": [make_transaction_row("stored")],
    }
    assert result("repair_backlog", columns, **tables) == [
        ("sent once", 1, "never_loaded"),
        ("stored", None, "stale"),
    ]


def test_roster_changes_emit_two_events_per_transfer_and_skip_failed_polls(result):
    polls = [poll(1, envelope("Ada", "Ada")), poll(2, None, status=500)]
    polls += [poll(3, envelope("Ada", None, craft="Beta")), poll(4, envelope())]
    assert result(
        "roster_changes", "request_id craft change", roster_responses=polls
    ) == [
        (3, "Alpha", "left"),
        (3, "Beta", "boarded"),
        (4, "Beta", "left"),
    ]


def test_quality_gate_reports_first_matching_status(result):
    rows = make_wire_transaction_rows(
        {1: [record(""), record()], 2: [record(None)], 4: [record(None)]}
    )
    tables = {
        "wire_transactions": rows,
        "snapshot_manifests": make_snapshot_notifications(1, 1, 2, 3),
    }
    assert result("snapshot_quality_gate", **tables) == [
        (1, True, 2, 0, None, "pass"),
        (2, True, 1, 1, 0.5, "warn"),
        (3, True, 0, 0, 0.0, "fail"),
        (4, False, 1, 1, None, "unfinished"),
    ]


def test_column_profile_counts_raw_values_and_uses_finite_min_max(result):
    prices = [float("nan"), float("inf"), 2.0, None]
    ids = ["A", " A", f" {'🎈' * 20} ", "K" * 21]
    rows = make_wire_transaction_rows(
        {1: [record(key, price_per_unit=price) for key, price in zip(ids, prices)]}
    )
    predicate = "column_name IN ('price_per_unit', 'transaction_id')"
    assert result("column_profile", "", predicate, wire_transactions=rows) == [
        (1, "price_per_unit", 1, 3, None, None, 2.0, 2.0),
        (1, "transaction_id", 0, 4, 21, 1, None, None),
    ]


def test_distribution_drift_is_total_variation_distance(result):
    methods_by_snapshot = {
        1: ["card", "cash", None, "card "],
        2: ["card", "Card", "", ""],
    }
    rows = make_wire_transaction_rows(
        {
            n: [record(payment_method=method) for method in methods]
            for n, methods in methods_by_snapshot.items()
        }
    )
    actual = result(
        "snapshot_distribution_drift", "", "distance > 0", wire_transactions=rows
    )
    assert actual == [(2, "payment_method", 0.5, 1, 1)]


def test_late_arrivals_flag_new_sales_dated_before_previous_fetch(result):
    dates_by_key = {"late": "4/1/2025", "on time": "2025-04-02", "undated": "2/30/2025"}
    new_snapshot = [
        record("known"),
        *(record(key, transaction_date=day) for key, day in dates_by_key.items()),
    ]
    rows = make_wire_transaction_rows({1: [record("known")], 3: new_snapshot})
    assert result("late_arrivals", wire_transactions=rows) == [
        ("late", 3, START_TIME.date(), 3)
    ]


def test_rows_are_reconciled_by_key_and_date(result):
    source_records = [
        record("A", is_returned=None),
        record("B", quantity=None),
        record("C"),
        record("moved"),
    ]
    stored_rows = [
        make_transaction_row("A"),
        make_transaction_row("B"),
        make_transaction_row("D"),
        make_transaction_row("moved", transaction_date=MARCH),
    ]
    tables = {
        "wire_transactions": make_wire_transaction_rows({1: source_records}),
        "stored_transactions": stored_rows,
    }
    assert result("load_reconciliation", **tables) == [(1, DAY, 2, 2, 1, 1)]


def test_duplicate_charges_treat_lowest_key_as_original(result):
    rows = [
        make_transaction_row("b"),
        make_transaction_row("C", is_returned=True),
        make_transaction_row("D", payment_method="Card"),
    ]
    rows += sales("user_id", [None, None])
    assert result("duplicate_charges", stored_transactions=rows) == [
        ("b", "C", 2, 7, TOTAL)
    ]


def test_label_variants_prefer_most_frequent_spelling_with_lexical_tiebreak(result):
    rows = sales("payment_method", ["a b", "a b", " A\xa0\tB", "É", "é", " ", None])
    predicate = "column_name = 'payment_method'"
    assert result(
        "label_variants", "spelling preferred", predicate, stored_transactions=rows
    ) == [
        (" A\xa0\tB", "a b"),
        ("a b", "a b"),
        ("É", "É"),
        ("é", "É"),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_10x(result):
    rows = sales(
        "price_per_unit", map(Decimal, ["0.99", "1", "10", "20", "100", "100.01"])
    )
    rows += sales("price_per_unit", map(Decimal, [1, 1, 1, 500]), product_id="few")
    columns = "price_per_unit median_price direction"
    assert result("price_outliers", columns, stored_transactions=rows) == [
        (Decimal("0.99"), 10, "low"),
        (Decimal("100.01"), 10, "high"),
    ]


def test_revenue_cube_distinguishes_null_values_from_subtotals(result):
    rows = [make_transaction_row("A", shipping_country=None, is_returned=True)]
    rows += [
        make_transaction_row(
            "B", shipping_country="", total_price=None, is_returned=None
        )
    ]
    columns = "rolled_up shipping_country record_count gross_revenue returned_revenue"
    assert result(
        "revenue_cube", columns, "rolled_up >= 14", stored_transactions=rows
    ) == [
        (14, None, 1, TOTAL, TOTAL),
        (14, "", 1, 0, 0),
        (15, None, 2, TOTAL, TOTAL),
    ]


def test_top_ten_products_break_ties_by_id_and_exclude_returns(result):
    rows = sales("product_id", [*"abcdefghijk", "k", ""])
    rows += sales("product_id", "jjj", is_returned=True)
    actual = result("top_products", "place product_id", stored_transactions=rows)
    assert actual == list(enumerate("kabcdefghi", 1))


def test_return_rates_exclude_null_flags(result):
    rows = sales("is_returned", [True, False, None], product_id="A")
    rows += sales("is_returned", [False, False], product_id="B")
    assert result("return_rates", stored_transactions=rows) == [
        ("Garden", "A", 2, 1, 0.5, 0.25, TOTAL),
        ("Garden", "B", 2, 0, 0.0, 0.25, 0),
    ]


def test_abc_class_uses_cumulative_revenue_share_of_preceding_products(result):
    revenues = {"p": 80, "q": 5, "r": 5, "s": 5, "t": 5, "loss": -3}
    rows = [
        make_transaction_row(name, product_id=name, total_price=Decimal(revenue))
        for name, revenue in revenues.items()
    ]
    actual = result(
        "product_abc_classes", "place product_id abc_class", stored_transactions=rows
    )
    assert actual == list(zip(range(1, 6), "pqrst", "ABBBC"))


def test_tied_users_get_equal_rfm_scores(result):
    rows = sales("user_id", [1, 2, 3, None])
    rows += sales(
        "user_id", [3, 4], transaction_date=DAY - timedelta(9), is_returned=True
    )
    assert result("user_value_scores", stored_transactions=rows) == [
        (1, 0, 1, TOTAL, 2, 1, 2),
        (2, 0, 1, TOTAL, 2, 1, 2),
        (3, 0, 2, TOTAL, 2, 4, 2),
        (4, 9, 1, 0, 1, 1, 1),
    ]


def test_retention_counts_calendar_months_and_distinct_buyers(result):
    rows = sales("user_id", [1, 2], transaction_date=date(2025, 1, 31))
    rows += sales("user_id", [1, 1, 3, None], total_price=None)
    assert result("cohort_retention", stored_transactions=rows) == [
        (date(2025, 1, 1), 0, 2, 2, 1.0, 2 * TOTAL),
        (date(2025, 1, 1), 2, 1, 2, 0.5, 0),
        (MARCH, 0, 1, 1, 1.0, 0),
    ]
