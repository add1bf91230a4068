"""Tests that final stream output is independent of arrival order, batching, stops and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from snapledger.catalog import discover_jobs
from snapledger.crosscheck import load_sql
from snapledger.sinks.table import Table
from snapledger.streaming.feed import stream_feed_ingest, stream_feed_outages
from snapledger.streaming.newest import stream_daily_revenue, stream_upsert
from snapledger.streaming.runner import Pace
from snapledger.streaming.snapshots import snapshot_refresh
from snapledger.workspace import shared_folder
from tests import awkward
from tests.support import (
    LARGE_DATA_CONF,
    START_TIME,
    make_feed_response,
    assert_same_rows,
    column,
    collect_dicts,
    keys,
    make_snapshot_notifications,
    read_table,
    record,
    run_sql,
    session_settings,
    stop_after_publishing,
    stop_before_publishing,
    collect_sorted_tuples,
    make_wire_transaction_rows,
)

# Maps each job to its streaming source and the first table that each micro-batch publishes.
STREAMS = {
    "snapshot_refresh": ("snapshot_manifests", "transactions"),
    "stream_current_roster": ("roster_responses", "current_rosters"),
    "stream_daily_revenue": ("wire_transactions", "live_revenue"),
    "stream_dedupe": ("wire_transactions", "distinct_records"),
    "stream_feed_ingest": ("feed_responses", "landed_records"),
    "stream_feed_outages": ("feed_responses", "outages"),
    "stream_quality_windows": ("wire_transactions", "hourly_quality"),
    "stream_upsert": ("wire_transactions", "live_transactions"),
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, inputs, out_dir, name
):
    source_table, sink_table = STREAMS[name]
    tables = awkward.tables(seed=2)
    rows = tables.pop(source_table)
    Random(4).shuffle(rows)
    midpoint = len(rows) // 2

    def run_stream():
        return discover_jobs()[name](spark, input_dir, out_dir, Pace(files_per_batch=1))

    input_dir = inputs(**tables, **{source_table: rows[:midpoint]})
    with stop_before_publishing(sink_table):
        run_stream()
    with stop_after_publishing(sink_table):
        run_stream()
    inputs(**{source_table: rows[midpoint::2]})
    inputs(**{source_table: rows[midpoint + 1 :: 2]})
    assert_same_rows(run_stream(), run_sql(load_sql(name), input_dir))

    version = Table.open(spark, f"{out_dir}/{sink_table}").version
    run_stream()
    assert Table.open(spark, f"{out_dir}/{sink_table}").version == version


def test_running_stream_processes_new_files(spark, inputs, out_dir):
    input_dir = inputs(wire_transactions=make_wire_transaction_rows({1: [record("A")]}))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_upsert, spark, input_dir, out_dir, Pace(every="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            inputs(wire_transactions=make_wire_transaction_rows({2: [record("B")]}))
            query.processAllAvailable()
        finally:
            query.stop()
    assert keys(future.result()) == ["A", "B"]


def test_late_notification_does_not_restore_older_snapshot(spark, inputs, out_dir):
    snapshots = {
        1: [record("A")],
        2: [record("B")],
        3: [record(None)],
        5: [record("unfinished")],
    }
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(snapshots),
        snapshot_manifests=make_snapshot_notifications(2),
    )
    assert keys(snapshot_refresh(spark, input_dir, out_dir)) == ["B"]
    inputs(snapshot_manifests=make_snapshot_notifications(1, 2, 3, 4))
    assert keys(snapshot_refresh(spark, input_dir, out_dir)) == ["B"]
    verdicts_df = read_table(spark, out_dir, "snapshot_verdicts")
    assert collect_sorted_tuples(verdicts_df) == [
        (1, None),
        (2, None),
        (3, "invalid_record"),
        (4, "empty"),
    ]


def test_sale_date_update_retracts_revenue_from_original_month(spark, inputs, out_dir):
    input_dir = inputs(wire_transactions=make_wire_transaction_rows({2: [record("A")]}))
    stream_daily_revenue(spark, input_dir, out_dir)
    updated_record = record("A", transaction_date="4/1/2025", is_returned=True)
    inputs(wire_transactions=make_wire_transaction_rows({3: [updated_record]}))
    with stop_after_publishing("live_revenue_sales"):
        stream_daily_revenue(spark, input_dir, out_dir)
    inputs(
        wire_transactions=make_wire_transaction_rows({1: [record("A", quantity=100)]})
    )
    revenue_df = stream_daily_revenue(spark, input_dir, out_dir)
    assert collect_sorted_tuples(revenue_df) == [
        (date(2025, 4, 1), "Garden", 1, Decimal("59.97"), 0)
    ]


def test_micro_batch_writes_incrementally_and_removes_intermediate_files(
    spark, inputs, out_dir
):
    initial_records = [
        record("A", transaction_date="1/5/2025"),
        record("B"),
        record("C", user_id=None),
    ]
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows({1: initial_records})
    )
    stream_upsert(spark, input_dir, out_dir)
    intermediate_files_before = set(
        Path(shared_folder(spark)).glob("snapledger/intermediate/**/*.parquet")
    )

    inputs(
        wire_transactions=make_wire_transaction_rows(
            {2: [record("B", quantity=1), record("A", quantity=None)]}
        )
    )
    assert column(stream_upsert(spark, input_dir, out_dir), "quantity") == [1, 3]
    table = Table.open(spark, f"{out_dir}/live_transactions")
    old_version, new_version = table.history()
    added_parts = dict(new_version.parts.items() - old_version.parts.items())
    assert old_version.parts.items() < new_version.parts.items()
    assert (keys(table.read(added_parts)), keys(table.read())) == (["B"], ["A", "B"])
    assert keys(read_table(spark, out_dir, "quarantine_live")) == ["A", "C"]
    intermediate_files_after = set(
        Path(shared_folder(spark)).glob("snapledger/intermediate/**/*.parquet")
    )
    assert intermediate_files_after == intermediate_files_before


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_daily_revenue", ["live_revenue_sales"]),
        (
            "stream_feed_ingest",
            ["landed_records", "handled_attempts", "rejected_answers"],
        ),
        ("stream_upsert", ["live_transactions", "quarantine_live"]),
    ],
)
def test_small_batches_are_compacted_without_rewriting_large_part(
    spark, inputs, out_dir, name, tables
):
    def write_snapshot(snapshot_id: int, records: list[dict]) -> str:
        responses = [make_feed_response(snapshot_id, records, snapshot_id)]
        return inputs(
            wire_transactions=make_wire_transaction_rows({snapshot_id: records}),
            feed_responses=responses,
        )

    input_dir = write_snapshot(1, [record(f"T{n}", user_id=n**2) for n in range(9000)])
    discover_jobs()[name](spark, input_dir, out_dir)
    for snapshot_id in range(2, 11):
        write_snapshot(
            snapshot_id, [record(f"T{snapshot_id // 2}", quantity=snapshot_id)]
        )
    result_df = discover_jobs()[name](
        spark, input_dir, out_dir, Pace(files_per_batch=1)
    )
    assert_same_rows(result_df, run_sql(load_sql(name), input_dir))
    histories = [Table.open(spark, f"{out_dir}/{table}").history() for table in tables]
    assert max(len(version.parts) for history in histories for version in history) <= 5
    assert histories[0][0].parts.items() < histories[0][-1].parts.items()


def test_late_failure_merges_two_outages(spark, inputs, out_dir):
    def make_failed_response(minute: int) -> dict:
        return make_feed_response(
            minute, None, status=None, fetched_at=START_TIME + timedelta(minutes=minute)
        )

    input_dir = inputs(
        feed_responses=[
            make_failed_response(0),
            make_failed_response(18),
            make_failed_response(28),
        ]
    )
    assert column(
        stream_feed_outages(spark, input_dir, out_dir), "failed_attempts"
    ) == [1, 1, 1]
    inputs(feed_responses=[make_failed_response(9), make_failed_response(28)])
    assert column(
        stream_feed_outages(spark, input_dir, out_dir), "failed_attempts"
    ) == [1, 3]


def test_rejected_responses_are_stored_with_api_key_redacted(spark, inputs, out_dir):
    # The API key and error page are synthetic test data.
    error_message = "no page at /records?key=made-up today"
    responses = [
        make_feed_response(1, [record()]),
        make_feed_response(2, "[{"),
        make_feed_response(3, error_message, status=404, error=error_message),
    ]
    stream_feed_ingest(spark, inputs(feed_responses=responses), out_dir)
    rejected_df = read_table(spark, out_dir, "rejected_answers")
    assert collect_sorted_tuples(rejected_df, "request_id", "fault") == [
        (2, "malformed"),
        (3, "failed"),
    ]
    assert "made-up" not in str(collect_dicts(rejected_df))
    assert column(read_table(spark, out_dir, "landed_records"), "total_price") == [
        59.97
    ]
