"""Tests for feed ingestion: files scanned, response parsing, and edge-case summary counts."""

import pytest

from snapledger.sinks.table import Table
from snapledger.sources.json_records import parse_responses, scan_json
from snapledger.sources.tables import FEED_RESPONSES
from snapledger.streaming.feed import FeedLanding, stream_feed_ingest
from tests.support import (
    make_feed_response,
    assert_same_rows,
    create_dataframe,
    get_query_plan,
    plans_written,
    read_table,
    record,
    stop_after_publishing,
    collect_sorted_tuples,
)

INT32_MAX = 2**31 - 1

# These responses, including the malformed ones, are synthetic test data.
EDGE_CASE_RESPONSES = 2 * [
    make_feed_response(
        1, [record(quantity=INT32_MAX), record(None, quantity=INT32_MAX)]
    ),
    make_feed_response(2, record(" ", quantity="three")),
    make_feed_response(3, [{}, record(quantity=-1, price_per_unit=float("nan"))]),
    make_feed_response(4, None, snapshot_id=2),
    make_feed_response(5, " \n", snapshot_id=2),
    make_feed_response(6, [], snapshot_id=2),
    make_feed_response(7, [record()], snapshot_id=3, status=None),
    make_feed_response(7, [record(), None], snapshot_id=3, attempt=2),
    make_feed_response(8, [record()], snapshot_id=4),
    make_feed_response(8, [record(quantity=5)], snapshot_id=4),
    make_feed_response(9, [record()], snapshot_id=4, attempt=None),
    make_feed_response(10, [record()], snapshot_id=None),
]
EXPECTED_EDGE_CASE_SUMMARY = [
    (0, 1, 0, 0, 0, 0, 0),
    (1, 3, 0, 0, 5, 2, 2 * INT32_MAX - 1),
    (2, 3, 0, 0, 0, 0, 0),
    (3, 2, 1, 1, 0, 0, 0),
    (4, 3, 0, 0, 3, 0, 11),
]


def batch(spark, responses: list[dict]):
    return create_dataframe(spark, responses, FEED_RESPONSES.columns)


def test_summary_scans_only_attempts_table(spark, tiny, out_dir):
    summary_df = stream_feed_ingest(spark, tiny, out_dir)
    files = summary_df.inputFiles()
    assert files and all("/handled_attempts/" in file for file in files)
    assert "Join" not in get_query_plan(summary_df)


def test_response_body_syntax_is_validated_once(spark, tiny, out_dir):
    with plans_written() as plans:
        FeedLanding(spark, out_dir).take(FEED_RESPONSES.read(spark, tiny), 0)
    assert plans[0].count("forall(from_json(") == 1


def test_parsed_responses_yield_same_records_as_raw_bodies(spark, odd_rows):
    responses_df = FEED_RESPONSES.read(spark, odd_rows).distinct()
    valid_df = parse_responses(responses_df).filter("fault IS NULL").drop("fault")
    raw_df = responses_df.join(valid_df, ["request_id", "attempt"], "left_semi")
    assert_same_rows(scan_json(valid_df, parsed="records"), scan_json(raw_df))


def test_ingest_handles_duplicates_null_keys_and_empty_or_malformed_bodies(
    spark, inputs, out_dir
):
    summary_df = stream_feed_ingest(
        spark, inputs(feed_responses=EDGE_CASE_RESPONSES), out_dir
    )
    assert collect_sorted_tuples(summary_df) == EXPECTED_EDGE_CASE_SUMMARY
    assert read_table(spark, out_dir, "landed_records").count() == 9
    rejected_df = read_table(spark, out_dir, "rejected_answers")
    assert collect_sorted_tuples(rejected_df, "attempt", "body") == [
        (row["attempt"], row["body"]) for row in EDGE_CASE_RESPONSES[6:8]
    ]


def test_interrupted_ingest_resumes_when_attempts_lack_count_columns(
    spark, tmp_path, out_dir
):
    next_batch_df = batch(
        spark,
        [EDGE_CASE_RESPONSES[0], make_feed_response(11, [record()], snapshot_id=5)],
    )
    interrupted = FeedLanding(spark, str(tmp_path / "stopped"))
    interrupted.take(batch(spark, EDGE_CASE_RESPONSES), 0)
    with stop_after_publishing("landed_records"):
        interrupted.take(next_batch_df, 1)
    tables = {
        "landed_records": interrupted.records,
        "handled_attempts": interrupted.attempts,
    }
    for name, table in tables.items():
        df = table.read().drop("record_count", "null_transaction_ids", "units")
        Table(spark, f"{out_dir}/{name}", df.schema).replace(df, **table.properties)

    resumed = FeedLanding(spark, out_dir)
    assert collect_sorted_tuples(resumed.summary()) == EXPECTED_EDGE_CASE_SUMMARY
    resumed.take(next_batch_df, 1)
    assert collect_sorted_tuples(resumed.summary()) == [
        *EXPECTED_EDGE_CASE_SUMMARY,
        (5, 1, 0, 0, 1, 0, 3),
    ]
    assert resumed.records.read().count() == 10
    assert FeedLanding(spark, out_dir).attempts.version == resumed.attempts.version
