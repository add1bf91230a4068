"""Tests for batch loads: table state after a rejected, interrupted, or repeated run."""

import logging
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from snapledger.catalog import discover_jobs
from snapledger.errors import ColumnMismatchError, QualityCheckError
from snapledger.history.transactions import transaction_history
from snapledger.plans.daily import DailyRun, transactions_flow, transactions_run_log
from snapledger.plans.extract import extract_snapshots, staging_export
from snapledger.plans.incremental import (
    append_new_transactions,
    date_partition_backfill,
    load_with_quarantine,
    upsert_transactions,
)
from snapledger.plans.refresh import csv_table_load, full_refresh
from snapledger.plans.roster import roster_flow
from snapledger.plans.steps import Retries
from snapledger.quality.gates import enforce_quality
from snapledger.sinks.table import Table
from snapledger.sources.tables import (
    FEED_RESPONSES,
    STORED_COLUMNS,
    STORED_TRANSACTIONS,
)
from tests import awkward
from tests.support import (
    CSV_HEADER,
    make_feed_response,
    assert_same_rows,
    column,
    to_csv_text,
    envelope,
    create_dataframe,
    keys,
    make_snapshot_notifications,
    plans_written,
    poll,
    read_table,
    record,
    make_transaction_row,
    staged,
    stop_before_publishing,
    collect_sorted_tuples,
    make_wire_transaction_rows,
    write_inputs,
)

TOTAL_PRICE = Decimal("59.97")


@pytest.mark.parametrize(
    "name",
    [
        "checked_file_insert",
        "csv_sink",
        "csv_table_load",
        "date_partition_backfill",
        "ensure_table",
        "extract_to_csv",
        "full_refresh",
        "load_with_quarantine",
        "manual_rerun",
        "roster_flow",
        "star_schema_load",
        "transaction_history",
        "transactions_run_log",
    ],
)
def test_job_is_idempotent(spark, odd_rows, out_dir, name):
    first_result, second_result = (
        discover_jobs()[name](spark, odd_rows, out_dir).toArrow() for _ in range(2)
    )
    assert_same_rows(second_result, first_result)


def test_daily_runs_publish_valid_snapshots_and_record_rejection_reasons(
    spark, inputs, out_dir
):
    input_dir = inputs(
        feed_responses=[
            make_feed_response(1, [record("A")]),
            make_feed_response(2, record("B")),
        ]
    )
    assert keys(transactions_flow(spark, input_dir, out_dir, "monday")) == ["A", "B"]

    inputs(
        feed_responses=[
            *[
                make_feed_response(3, [record("C")], 2),
                make_feed_response(4, None, 2, status=500),
            ],
            *[make_feed_response(5, [record("C")], 3), make_feed_response(6, "[{", 3)],
            *[make_feed_response(7, "[{", 4), make_feed_response(7, [], 4, attempt=2)],
            make_feed_response(8, [record("C"), record("D", quantity="3")], 5),
            make_feed_response(9, [record("C"), record(" C")], 6),
        ]
    )
    assert keys(transactions_flow(spark, input_dir, out_dir, "tuesday")) == ["A", "B"]
    assert collect_sorted_tuples(
        transactions_run_log(spark, input_dir), "snapshot_id", "outcome"
    ) == [
        (1, "published"),
        (2, "fetch_failed"),
        (3, "malformed"),
        (4, "empty"),
        (5, "invalid_record"),
        (6, "repeated_key"),
    ]
    quarantined_pages_df = read_table(spark, out_dir, "quarantine_pages")
    assert collect_sorted_tuples(quarantined_pages_df, "request_id", "faults") == [
        (4, "failed"),
        (6, "malformed"),
    ]
    assert all("key=***" in url for url in column(quarantined_pages_df, "url"))
    quarantined_records_df = read_table(spark, out_dir, "quarantine_feed").filter(
        "snapshot_id > 3"
    )
    assert collect_sorted_tuples(
        quarantined_records_df, "transaction_id", "faults"
    ) == [
        *[("C", "transaction_id:repeated_key")] * 2,
        ("D", "quantity:missing"),
    ]

    inputs(
        feed_responses=[
            make_feed_response(10, [record("E")], 7),
            make_feed_response(11, [record("older")], 0),
        ]
    )
    published_df = transactions_flow(spark, input_dir, out_dir, "wednesday")
    assert collect_sorted_tuples(published_df, "snapshot_id", "transaction_id") == [
        (7, "E")
    ]


def test_finished_daily_run_does_not_block_same_day_rerun(spark, inputs, out_dir):
    input_dir = inputs(feed_responses=[make_feed_response(1, [])])
    with pytest.raises(QualityCheckError):
        transactions_flow(spark, input_dir, out_dir, strict=True)
    inputs(feed_responses=[make_feed_response(2, [record("A")], 2)])
    assert keys(transactions_flow(spark, input_dir, out_dir)) == ["A"]
    inputs(feed_responses=[make_feed_response(3, [record("late")], 2)])
    assert keys(transactions_flow(spark, input_dir, out_dir)) == ["A", "late"]


def test_daily_run_fails_fast_on_schema_mismatch(spark, out_dir):
    Table(spark, f"{out_dir}/transactions", "id int").ensure()
    feed = Mock()
    with pytest.raises(ColumnMismatchError):
        DailyRun(spark, feed, out_dir, "monday").execute()
    feed.assert_not_called()


@pytest.mark.parametrize(("error", "calls"), [(OSError(), 3), (QualityCheckError(), 1)])
def test_step_is_retried_twice_unless_error_is_non_retryable(error, calls):
    step = Mock(side_effect=error, __name__="step")
    with pytest.raises(type(error)):
        Retries().run(step)
    assert step.call_count == calls


def test_extract_stages_one_partition_per_fully_fetched_snapshot(
    spark, out_dir, caplog
):
    records = [record(f"T{i}") for i in range(6)]
    responses = [
        make_feed_response(1, records),
        make_feed_response(2, [record()], 2),
        make_feed_response(3, None, 3, status=404),
    ]
    staging = staging_export(spark, out_dir, single_file=True)
    with caplog.at_level(logging.INFO, "snapledger"):
        result = extract_snapshots(
            create_dataframe(spark, responses, FEED_RESPONSES.columns), staging
        )

    assert result == ([1, 2], 7, [3])
    assert caplog.text.count("sample: ") == 5
    (file,) = Path(staging.folders()[1]).glob("*.csv")
    expected_line = "T1,7,P42,Garden,3,19.99,card,2025-03-02,Chile,false,59.97"
    assert (file.parent.name, file.read_text()) == (
        "snapshot_id=2",
        f"{CSV_HEADER}\n{expected_line}\n",
    )


def test_rejected_or_interrupted_csv_load_preserves_existing_rows(
    spark, inputs, out_dir
):
    valid_csv = to_csv_text(record("A"))
    invalid_csv = to_csv_text(record("B", quantity="two"))
    input_dir = inputs(staging_files=[staged(1, valid_csv), staged(2, invalid_csv, 2)])
    loaded_df = csv_table_load(spark, input_dir, out_dir)
    assert collect_sorted_tuples(loaded_df, "transaction_id", "total_price") == [
        ("A", 0)
    ]
    quarantine_df = read_table(spark, out_dir, "quarantine_text")
    assert collect_sorted_tuples(quarantine_df, "file_id", "quantity", "faults") == [
        (2, "two", "quantity:bad_number")
    ]

    inputs(staging_files=[staged(3, to_csv_text(record("C")), 3)])
    with stop_before_publishing("transactions"):
        csv_table_load(spark, input_dir, out_dir)
    assert keys(read_table(spark, out_dir, "transactions")) == ["A"]
    assert keys(csv_table_load(spark, input_dir, out_dir)) == ["C"]
    inputs(staging_files=[staged(4, to_csv_text(record("late")), 3)])
    assert keys(csv_table_load(spark, input_dir, out_dir)) == ["C", "late"]


def test_interrupted_full_refresh_leaves_complete_snapshot_and_resumes(
    spark, inputs, out_dir
):
    snapshots = {
        1: [record(None)],
        2: [record("A"), record("B")],
        4: [record("C")],
        5: [record()],
    }
    input_dir = inputs(
        stored_transactions=[make_transaction_row("old")],
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=make_snapshot_notifications(1, 2, 3, 4),
    )
    with stop_before_publishing("transactions", after=2):
        full_refresh(spark, input_dir, out_dir)
    assert keys(read_table(spark, out_dir, "transactions")) == ["A", "B"]

    assert collect_sorted_tuples(full_refresh(spark, input_dir, out_dir)) == [
        (1, False, None, 1, TOTAL_PRICE),
        (2, True, 2, 2, 2 * TOTAL_PRICE),
        (3, False, 2, 2, 2 * TOTAL_PRICE),
        (4, True, 4, 1, TOTAL_PRICE),
    ]
    assert column(read_table(spark, out_dir, "quarantine"), "faults") == [
        "transaction_id:missing"
    ]


def test_full_refresh_resumes_after_unused_directories_are_removed(
    spark, inputs, out_dir
):
    snapshots = {1: [record("A")], 2: [record("B")], 3: [record(None)]}
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=make_snapshot_notifications(1, 2),
    )
    full_refresh(spark, input_dir, out_dir)
    unused_dirs = Table.open(spark, f"{out_dir}/transactions").unused_folders()
    assert [Path(path).name for path in unused_dirs].count("snapshot_id=1") == 1
    for path in unused_dirs:
        shutil.rmtree(path)
    inputs(snapshot_manifests=make_snapshot_notifications(3))
    assert column(full_refresh(spark, input_dir, out_dir), "live_snapshot_id") == [
        1,
        2,
        2,
    ]


def test_quarantine_preserves_raw_records(spark, inputs, out_dir):
    raw_records = [
        record(" A ", quantity=1),
        record("A", quantity=2),
        record("A", user_id=None),
    ]
    load_with_quarantine(
        spark,
        inputs(wire_transactions=make_wire_transaction_rows({1: raw_records})),
        out_dir,
    )
    assert column(read_table(spark, out_dir, "snapshots"), "quantity") == [2]
    quarantine_df = read_table(spark, out_dir, "quarantine")
    assert collect_sorted_tuples(
        quarantine_df, "transaction_id", "total_price", "faults"
    ) == [
        (" A ", 0.0, "transaction_id:superseded"),
        ("A", 0.0, "user_id:missing"),
    ]


@pytest.fixture
def changes(inputs) -> str:
    snapshots = {
        1: [record("same"), record("changed", quantity=9), record("new", quantity=1)],
        2: [record("new", quantity=2), record("changed", quantity=None)],
    }
    stored_rows = [
        make_transaction_row("same"),
        make_transaction_row("changed"),
        make_transaction_row("NEW"),
    ]
    return inputs(
        stored_transactions=stored_rows,
        wire_transactions=make_wire_transaction_rows(snapshots),
    )


def test_upsert_is_atomic_and_idempotent(spark, changes, out_dir):
    with stop_before_publishing("transactions", after=1):
        upsert_transactions(spark, changes, out_dir)
    assert column(read_table(spark, out_dir, "transactions"), "quantity") == [3, 3, 3]

    merged_df, rerun_df = (
        upsert_transactions(spark, changes, out_dir) for _ in range(2)
    )
    assert collect_sorted_tuples(merged_df, "transaction_id", "quantity", "action") == [
        ("NEW", 3, "unchanged"),
        ("changed", 9, "updated"),
        ("new", 2, "inserted"),
        ("same", 3, "unchanged"),
    ]
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
    assert set(column(rerun_df, "action")) == {"unchanged"}
    assert column(read_table(spark, out_dir, "quarantine"), "faults") == [
        "quantity:missing"
    ]


def test_subsequent_upsert_rewrites_only_partitions_with_matching_keys(
    spark, inputs, out_dir, tmp_path
):
    stored_rows = [
        make_transaction_row(f"M{month}", transaction_date=date(2025, month, 5))
        for month in (1, 2, 3)
    ]
    stored_rows.append(make_transaction_row("undated", transaction_date=None))
    first_input_dir = inputs(
        stored_transactions=stored_rows,
        wire_transactions=make_wire_transaction_rows({1: [record("M3")]}),
    )
    upsert_transactions(spark, first_input_dir, out_dir)
    moved_and_new_rows = make_wire_transaction_rows(
        {2: [record(" M2 ", transaction_date="2025-01-09"), record("new")]}
    )
    second_input_dir = write_inputs(
        tmp_path / "next_day", wire_transactions=moved_and_new_rows
    )
    merged_df = upsert_transactions(spark, second_input_dir, out_dir)

    assert collect_sorted_tuples(
        merged_df, "transaction_id", "transaction_date", "action"
    ) == [
        ("M1", date(2025, 1, 5), "unchanged"),
        ("M2", date(2025, 1, 9), "updated"),
        ("M3", date(2025, 3, 2), "unchanged"),
        ("new", date(2025, 3, 2), "inserted"),
        ("undated", None, "unchanged"),
    ]
    table = Table.open(spark, f"{out_dir}/transactions")
    assert_same_rows(table.read(), merged_df.drop("action"))
    _, before, after = table.history()
    unchanged_partitions = dict(before.parts.items() & after.parts.items())
    assert keys(table.read(unchanged_partitions)) == ["M1", "M3", "undated"]


def test_insert_only_upsert_does_not_rewrite_existing_files(spark, inputs, out_dir):
    input_dir = inputs(
        stored_transactions=[make_transaction_row("A")],
        wire_transactions=make_wire_transaction_rows({1: [record("B")]}),
    )
    merged_df = upsert_transactions(spark, input_dir, out_dir)
    assert collect_sorted_tuples(merged_df, "transaction_id", "action") == [
        ("A", "unchanged"),
        ("B", "inserted"),
    ]
    table = Table.open(spark, f"{out_dir}/transactions")
    assert keys(table.read()) == ["A", "B"]
    assert table.history()[0].parts.items() < table.parts.items()


def test_interrupted_append_does_not_insert_duplicate_keys(spark, changes, out_dir):
    with stop_before_publishing("transactions", after=1):
        append_new_transactions(spark, changes, out_dir)
    appended_df, rerun_df = (
        append_new_transactions(spark, changes, out_dir) for _ in range(2)
    )
    assert (
        collect_sorted_tuples(appended_df, "transaction_id", "quantity"),
        keys(rerun_df),
    ) == ([("new", 1)], [])
    assert column(read_table(spark, out_dir, "transactions"), "quantity") == [
        1,
        3,
        3,
        3,
    ]


def test_table_seeded_from_partitioned_files_returns_all_rows_after_append(
    spark, odd_rows_partitioned, out_dir
):
    appended_df = append_new_transactions(spark, odd_rows_partitioned, out_dir)
    stored_df = STORED_TRANSACTIONS.read(spark, odd_rows_partitioned)
    assert_same_rows(
        read_table(spark, out_dir, "transactions"), stored_df.union(appended_df)
    )


def test_backfill_rewrites_only_affected_date_partitions(spark, inputs, out_dir):
    stored_rows = [
        make_transaction_row("A", transaction_date=date(2025, 3, 1)),
        make_transaction_row("B"),
        make_transaction_row("C"),
    ]
    input_dir = inputs(
        stored_transactions=stored_rows,
        wire_transactions=make_wire_transaction_rows(
            {1: [record("D"), record("E")], 2: [record("A")], 3: [record()]}
        ),
        snapshot_manifests=make_snapshot_notifications(1),
    )
    date_partition_backfill(spark, input_dir, out_dir)
    inputs(snapshot_manifests=make_snapshot_notifications(2))
    with stop_before_publishing("transactions_by_date"):
        date_partition_backfill(spark, input_dir, out_dir)
    assert collect_sorted_tuples(
        date_partition_backfill(spark, input_dir, out_dir)
    ) == [
        (date(2025, 3, 1), None, 1, TOTAL_PRICE),
        (date(2025, 3, 2), 2, 1, TOTAL_PRICE),
    ]
    before, after = Table.open(spark, f"{out_dir}/transactions_by_date").history()
    assert [day for day in before.parts if before.parts[day] != after.parts[day]] == [
        "2025-03-02"
    ]


def test_backfill_reads_only_new_snapshots_and_handles_late_data(
    spark, inputs, out_dir
):
    march_1, march_2, march_3 = (date(2025, 3, day) for day in (1, 2, 3))
    snapshots = {
        1: [record("B"), record("C", transaction_date="3/1/2025")],
        2: [record("D")],
    }
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=make_snapshot_notifications(2),
    )

    def run_backfill() -> list[tuple]:
        summary_df = date_partition_backfill(spark, input_dir, out_dir)
        return collect_sorted_tuples(
            summary_df, "transaction_date", "source_snapshot_id"
        )

    assert run_backfill() == [(march_2, 2)]
    inputs(snapshot_manifests=make_snapshot_notifications(1))
    with plans_written() as plans:
        assert run_backfill() == [(march_1, 1), (march_2, 2)]
    scans = [plan for plan in plans if "wire_transactions" in plan]
    assert scans and all("EqualTo(snapshot_id,1)" in plan for plan in scans)
    with plans_written() as plans:
        run_backfill()
    assert plans == []
    moved_record = record("D", transaction_date="3/3/2025", record_id=29_999)
    inputs(wire_transactions=make_wire_transaction_rows({2: [moved_record]}))
    assert run_backfill() == [(march_1, 1), (march_2, 1), (march_3, 2)]


def test_history_with_late_records_matches_full_rebuild(spark, inputs, out_dir):
    records = [record("A"), record("B")]
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(
            {1: records, 2: records[:1], 4: records}
        )
    )
    assert column(transaction_history(spark, input_dir, out_dir), "version") == [
        1,
        1,
        2,
    ]
    inputs(
        wire_transactions=make_wire_transaction_rows(
            {2: [record("B", record_id=29_999)]}
        )
    )
    assert column(transaction_history(spark, input_dir, out_dir), "version") == [1, 1]
    inputs(wire_transactions=make_wire_transaction_rows({3: [record("A", quantity=9)]}))
    incremental_df = transaction_history(spark, input_dir, out_dir)
    assert_same_rows(incremental_df, transaction_history(spark, input_dir))


def test_incremental_history_matches_full_rebuild(spark, inputs, out_dir):
    records = awkward.tables()["wire_transactions"]
    for snapshot_id in sorted({row["snapshot_id"] for row in records}):
        snapshot_rows = [row for row in records if row["snapshot_id"] == snapshot_id]
        input_dir = inputs(wire_transactions=snapshot_rows)
        incremental_df = transaction_history(spark, input_dir, out_dir)
    assert_same_rows(incremental_df, transaction_history(spark, input_dir))


def test_interrupted_roster_run_writes_each_message_exactly_once(
    spark, inputs, out_dir
):
    input_dir = inputs(
        roster_responses=[
            poll(1, envelope("Ada", None) | {"number": 5}),
            poll(2, None),
        ],
        roster_fallback=[{"pos": 7, "craft": "Spare", "name": "Bo"}],
    )
    with stop_before_publishing("messages"):
        roster_flow(spark, input_dir, out_dir)
    assert collect_sorted_tuples(
        roster_flow(spark, input_dir, out_dir, greeting="Hi {all}")
    ) == [
        (1, 0, "Ada is currently in space flying on the Alpha! Hi {all}", False),
        (1, 1, None, False),
        (2, 7, "Bo is currently in space flying on the Spare! Hi {all}", True),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out_dir, "rosters"), "request_id", "number"
    ) == [(1, 5), (2, 1)]


def test_quality_check_fails_on_empty_table_and_warns_on_null_keys(spark, caplog):
    with pytest.raises(QualityCheckError):
        enforce_quality(create_dataframe(spark, [], STORED_COLUMNS))
    report = enforce_quality(
        create_dataframe(
            spark,
            [
                make_transaction_row(None),
                make_transaction_row(""),
                make_transaction_row("A"),
            ],
            STORED_COLUMNS,
        )
    )
    assert tuple(report) == (3, 1, "warn")
    assert "1 rows have a null transaction_id" in caplog.text
