"""Tests for constraint-checked inserts, manual reruns, and star schema loads."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from snapledger.errors import LoadRefused
from snapledger.operators.claims import find_rejected_claimants
from snapledger.plans.file_insert import checked_file_insert
from snapledger.plans.reruns import manual_rerun
from snapledger.plans.star_schema import DIMENSIONS, load_star_schema, star_schema_load
from snapledger.plans.target import table_load, table_scan
from snapledger.sources.tables import STORED_COLUMNS, STORED_TRANSACTIONS
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    START_TIME,
    assert_same_rows,
    column,
    to_csv_text,
    create_dataframe,
    keys,
    make_snapshot_notifications,
    read_table,
    record,
    make_transaction_row,
    session_settings,
    staged,
    stop_before_publishing,
    collect_sorted_tuples,
    make_wire_transaction_rows,
    write_inputs,
)

TOTAL_PRICE = Decimal("59.97")


def test_batch_is_inserted_atomically_or_rejected_with_reasons(
    spark, tmp_path, out_dir
):
    def write_batch(name: str, *rows: dict) -> str:
        return write_inputs(tmp_path / name, stored_transactions=list(rows))

    table_load(spark, write_batch("first", make_transaction_row("A")), out_dir)
    assert keys(
        table_load(spark, write_batch("second", make_transaction_row("a")), out_dir)
    ) == ["A", "a"]
    invalid_batch_dir = write_batch(
        "third",
        make_transaction_row("A"),
        make_transaction_row("B", product_id="P" * 21),
        make_transaction_row("C"),
        *[make_transaction_row("D")] * 2,
    )
    assert collect_sorted_tuples(
        table_load(spark, invalid_batch_dir, out_dir), "faults", "transaction_id"
    ) == [
        ("", "A"),
        ("", "a"),
        ("product_id:too_long", "B"),
        ("transaction_id:known_key", "A"),
        *[("transaction_id:repeated_key", "D")] * 2,
    ]
    with pytest.raises(LoadRefused):
        table_load(
            spark,
            write_batch("fourth", make_transaction_row(" ")),
            out_dir,
            strict=True,
        )
    expected_df = create_dataframe(
        spark, [make_transaction_row("A"), make_transaction_row("a")], STORED_COLUMNS
    )
    assert_same_rows(table_scan(spark, invalid_batch_dir, out_dir), expected_df)


def test_only_inserted_files_cause_key_conflicts_for_later_files(
    spark, inputs, out_dir
):
    def make_staged_file(file_id: int, transaction_ids: str, **overrides) -> dict:
        return staged(
            file_id,
            to_csv_text(
                *(
                    record(transaction_id, **overrides)
                    for transaction_id in transaction_ids
                )
            ),
        )

    earliest_file = make_staged_file(9, "AB") | {
        "written_at": START_TIME - timedelta(1)
    }
    files = [
        make_staged_file(1, "BC"),
        make_staged_file(2, "CD"),
        make_staged_file(3, "SE"),
        make_staged_file(4, "FF"),
        make_staged_file(5, ""),
    ]
    files += [earliest_file, make_staged_file(6, "GG", quantity="two")]
    input_dir = inputs(
        stored_transactions=[make_transaction_row("S")], staging_files=files
    )
    assert collect_sorted_tuples(checked_file_insert(spark, input_dir, out_dir)) == [
        (1, "known_key", 2, 0, 3),
        (2, "inserted", 2, 0, 5),
        (3, "known_key", 2, 0, 5),
        (4, "repeated_key", 2, 0, 5),
        (5, "empty", 0, 0, 5),
        (6, "invalid_record", 2, 2, 5),
        (9, "inserted", 2, 0, 3),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out_dir, "quarantine_inserts"), "transaction_id", "faults"
    ) == [
        ("B", "transaction_id:known_key"),
        ("C", "transaction_id:known_key"),
        *[("F", "transaction_id:repeated_key")] * 2,
        *[("G", "transaction_id:repeated_key,quantity:bad_number")] * 2,
        ("S", "transaction_id:known_key"),
    ]

    inputs(staging_files=[make_staged_file(10, "E"), make_staged_file(11, "D")])
    with stop_before_publishing("insert_log"):
        checked_file_insert(spark, input_dir, out_dir)
    new_log_entries_df = checked_file_insert(spark, input_dir, out_dir).filter(
        "file_id >= 10"
    )
    assert collect_sorted_tuples(new_log_entries_df) == [
        (10, "inserted", 1, 0, 6),
        (11, "known_key", 1, 0, 6),
    ]
    assert keys(read_table(spark, out_dir, "transactions")) == list("ABCDES")


@pytest.mark.parametrize("tables", ["small", "odd_rows"])
def test_file_insert_matches_sequential_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(
        checked_file_insert(spark, input_dir)
    ) == brute_force.simulate_file_inserts(input_dir)


def test_chained_key_conflicts_across_ranges_are_resolved_in_order(spark):
    rng = Random(2)
    keys_by_claimant = {
        n: {n, n + 1} if n < 150 else set(rng.sample(range(400), 2)) for n in range(300)
    }
    keys_by_claimant |= {n: {-1} for n in range(300, 450)}
    claimed_keys, expected_rejected = set(), []
    for claimant, requested_keys in keys_by_claimant.items():
        (
            expected_rejected.append(claimant)
            if requested_keys & claimed_keys
            else claimed_keys.update(requested_keys)
        )
    claims = [
        (claimant, key)
        for claimant, requested_keys in keys_by_claimant.items()
        for key in requested_keys
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        rejected_df = find_rejected_claimants(
            create_dataframe(spark, claims, "who bigint, key int"),
            "who",
            "key",
            ["who"],
        )
        assert column(rejected_df, "who") == expected_rejected


def test_rerun_includes_late_records_and_restores_older_snapshot(
    spark, inputs, out_dir
):
    def days_after_start(days: int):
        return START_TIME + timedelta(days)

    def make_notification(snapshot_id: int, day_offset: int) -> dict:
        return make_snapshot_notifications(snapshot_id)[0] | {
            "announced_at": days_after_start(day_offset)
        }

    late_record = record("B", fetched_at=days_after_start(4))
    snapshots = {1: [record("A"), late_record], 2: [record("C")], 3: [record("")]}
    initial_notifications = [
        make_notification(1, 0),
        make_notification(1, 1),
        make_notification(1, 1),
        make_notification(2, 2),
        make_notification(3, 3),
    ]
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=initial_notifications,
    )
    manual_rerun(spark, input_dir, out_dir)
    inputs(snapshot_manifests=[make_notification(1, 4)])
    with stop_before_publishing("transactions"):
        manual_rerun(spark, input_dir, out_dir)
    assert keys(read_table(spark, out_dir, "transactions")) == ["C"]
    assert collect_sorted_tuples(manual_rerun(spark, input_dir, out_dir)) == [
        (days_after_start(0), 1, False, None, None, 0, 0),
        (days_after_start(1), 1, True, 1, days_after_start(1), 1, TOTAL_PRICE),
        (days_after_start(2), 2, True, 2, days_after_start(2), 1, TOTAL_PRICE),
        (days_after_start(3), 3, False, 2, days_after_start(2), 1, TOTAL_PRICE),
        (days_after_start(4), 1, True, 1, days_after_start(4), 2, 2 * TOTAL_PRICE),
    ]
    quarantine_df = read_table(spark, out_dir, "quarantine_reruns")
    assert collect_sorted_tuples(quarantine_df, "snapshot_id", "faults") == [
        (3, "transaction_id:missing")
    ]


def test_records_arriving_after_their_notification_are_not_skipped(
    spark, inputs, out_dir
):
    snapshots = {1: [record("A")], 2: [record("")], 3: [record("C")]}
    notifications = [
        notification | {"announced_at": START_TIME + timedelta(9)}
        for notification in make_snapshot_notifications(1, 2, 3)
    ]
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=notifications,
    )
    manual_rerun(spark, input_dir, out_dir)
    inputs(
        wire_transactions=make_wire_transaction_rows(
            {n: [record("late", record_id=n)] for n in (2, 3)}
        )
    )
    assert_same_rows(
        manual_rerun(spark, input_dir, out_dir), manual_rerun(spark, input_dir)
    )
    assert keys(read_table(spark, out_dir, "transactions")) == ["C", "late"]


def test_joining_facts_to_dimensions_reproduces_stored_rows(spark, odd_rows):
    with session_settings(spark, LARGE_DATA_CONF):
        joined = star_schema_load(spark, odd_rows).toArrow()
    stored_df = STORED_TRANSACTIONS.read(spark, odd_rows)
    assert_same_rows(joined.select(stored_df.columns), stored_df)
    for name, fields in DIMENSIONS.items():
        dimension_rows = set(collect_sorted_tuples(joined, f"{name}_key", *fields))
        surrogate_keys = {row[0] for row in dimension_rows}
        natural_keys = {row[1:] for row in dimension_rows}
        assert len(dimension_rows) == len(surrogate_keys - {None}) == len(natural_keys)


def test_reload_preserves_surrogate_keys_and_interrupted_load_preserves_facts(
    spark, out_dir
):
    def load_countries(*countries: str | None) -> list[tuple]:
        rows = [
            make_transaction_row(f"T{i}", shipping_country=country)
            for i, country in enumerate(countries)
        ]
        fact_df = load_star_schema(
            create_dataframe(spark, rows, STORED_COLUMNS), out_dir
        )
        return collect_sorted_tuples(fact_df, "country_key", "shipping_country")

    assert load_countries("Peru", None, "") == [(1, None), (2, ""), (3, "Peru")]
    with stop_before_publishing("fact_transactions"):
        load_countries("Chad")
    fact_df, dim_country_df = (
        read_table(spark, out_dir, n) for n in ("fact_transactions", "dim_country")
    )
    assert column(fact_df.join(dim_country_df, "country_key"), "shipping_country") == [
        None,
        "",
        "Peru",
    ]
    assert load_countries("Chad", "Peru", None, "Mali") == [
        (1, None),
        (3, "Peru"),
        (4, "Chad"),
        (5, "Mali"),
    ]
