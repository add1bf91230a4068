"""Tests for parsing JSON bodies, CSV files and roster envelopes. Malformed inputs are synthetic."""

import csv
import io
import json
from random import Random

import pytest

from snapledger.sources.csv_records import read_csv_folder, scan_csv
from snapledger.sources.json_records import read_json_folder, scan_json
from snapledger.sources.responses import get_successful_pages, count_requests
from snapledger.sources.roster import envelope_extract
from snapledger.sources.tables import FEED_RESPONSES
from tests.support import (
    make_feed_response,
    column,
    collect_dicts,
    envelope,
    create_dataframe,
    keys,
    get_query_plan,
    poll,
    record,
    collect_sorted_tuples,
)


def scan_json_body(spark, body):
    return scan_json(create_dataframe(spark, [(body,)], "body string"))


@pytest.mark.parametrize(
    ("body", "quantities"),
    [
        ('[{"quantity": 1}, {"quantity": 1}, {}]', [None, 1, 1]),
        ('\n {"quantity":\n 2}', [2]),
        ('{"quantity": 3}\n{"quantity": 4}', [3]),
        ("[]", []),
        (" \r\n", []),
        (None, []),
    ],
)
def test_scan_json_parses_array_or_single_record(spark, body, quantities):
    assert collect_sorted_tuples(
        scan_json_body(spark, body), "malformed", "quantity"
    ) == [(False, n) for n in quantities]


@pytest.mark.parametrize(
    "body",
    [
        '[{"quantity": 1}, {"qua',
        '[{"quantity": 1}, 2]',
        "[null]",
        "[[]]",
        '"quota"',
        '{"a": +INF}',
    ],
)
def test_malformed_body_yields_one_flagged_row(spark, body):
    (row,) = collect_dicts(scan_json_body(spark, body))
    assert row == dict.fromkeys(record()) | {"pos": 0, "malformed": True}


def test_type_mismatch_nulls_field_without_dropping_record(spark):
    raw_record = record(
        user_id=2**31, quantity="3", is_returned=1, price_per_unit=4, product_id=[1]
    )
    (row,) = collect_dicts(
        scan_json_body(spark, json.dumps(raw_record | {"Quantity": 5})).drop(
            "pos", "malformed"
        )
    )
    null_fields = dict.fromkeys(["user_id", "quantity", "is_returned"])
    assert row == record(price_per_unit=4.0, product_id="[1]", **null_fields)


def test_scan_json_accepts_single_quotes_and_unquoted_nan_and_infinity(spark):
    body = """[
        {'transaction_id': 'INF', "price_per_unit": NaN, "total_price": -Infinity, "quantity": NaN},
        {"transaction_id": "NaN", "price_per_unit": "NaN", "total_price": Infinity}
    ]"""
    rows = collect_sorted_tuples(
        scan_json_body(spark, body),
        "transaction_id",
        "price_per_unit",
        "total_price",
        "quantity",
    )
    assert str(rows) == "[('INF', nan, -inf, None), ('NaN', None, inf, None)]"
    nan_strings_df = scan_json_body(
        spark, r'[{"product_id": NaN}, {"product_id": "\"NaN\""}]'
    )
    assert column(nan_strings_df, "product_id") == ['"NaN"', "NaN"]


def test_reads_json_bodies_from_directory(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([record("A"), record("B")], indent=2))
    (tmp_path / "b.json").write_text("<html>")
    records_df = read_json_folder(spark, str(tmp_path))
    assert keys(records_df) == [None, "A", "B"]
    assert column(records_df.filter("malformed"), "file_path")[0].endswith("/b.json")


def test_uses_only_latest_attempt_per_request(spark):
    successful_request = [
        make_feed_response(1, "stale", status=500),
        *[make_feed_response(1, "fresh", attempt=2)] * 2,
    ]
    failed_request = [
        make_feed_response(2, "stale"),
        make_feed_response(2, None, attempt=2, status=None),
    ]
    responses_df = create_dataframe(
        spark, successful_request + failed_request, FEED_RESPONSES.columns
    )
    assert collect_sorted_tuples(get_successful_pages(responses_df)) == [
        (1, 1, "fresh")
    ]
    assert collect_sorted_tuples(count_requests(responses_df)) == [(1, 2, 1)]


def test_scan_csv_matches_stdlib_parser(spark):
    rng = Random(5)
    tokens = ["x", "é🎈", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    headers = ["a,b,c", "c,extra,a", '"a",b,"b"', "A,b"]
    contents = [
        f"{rng.choice(headers)}\n" + "".join(rng.choices(tokens, k=rng.randrange(30)))
        for _ in range(1000)
    ]
    expected = [
        (file_id, record_no, fields.get("a"), fields.get("b"), fields.get("c"))
        for file_id, content in enumerate(contents)
        for record_no, fields in enumerate(
            csv.DictReader(io.StringIO(content, newline="")), 1
        )
    ]
    files_df = create_dataframe(
        spark, list(enumerate(contents)), "file_id int, content string"
    )
    assert collect_sorted_tuples(scan_csv(files_df, ["a", "b", "c"])) == expected


def test_long_csv_field_is_not_truncated(spark, tmp_path):
    text = 'say "hi",\n' * 200_000
    with (tmp_path / "long.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["b", "a"], [text, "end"]])
    assert collect_sorted_tuples(
        read_csv_folder(spark, str(tmp_path), ["a", "b"]), "a", "b"
    ) == [("end", text)]


def test_read_csv_folder_uses_native_scan_with_per_file_headers(spark, tmp_path):
    (tmp_path / "one [1].csv").write_text('a,b\n1,\n\n2\n3,"x,""y""",extra\n')
    (tmp_path / "two.csv").write_text('\r\nb,c,"a"\r\n z ,,4\r\nshort\r\n')
    (tmp_path / "three.csv").write_text("A,b\n5,w")
    (tmp_path / "empty.csv").write_text("")
    records_df = read_csv_folder(spark, str(tmp_path), ["a", "b"])
    expected = [
        (None, "short"),
        (None, "w"),
        ("1", ""),
        ("2", None),
        ("3", 'x,"y"'),
        ("4", " z "),
    ]
    assert collect_sorted_tuples(records_df, "a", "b") == expected
    assert "Scan csv" in get_query_plan(
        records_df
    ) and "Scan text" not in get_query_plan(records_df)
    assert (
        collect_sorted_tuples(
            read_csv_folder(spark, str(tmp_path / "empty.csv"), ["a"])
        )
        == []
    )


def test_fallback_applies_only_to_failed_or_invalid_polls(spark, inputs):
    input_dir = inputs(
        roster_responses=[
            poll(1, envelope("Ada") | {"number": 9}),
            poll(2, envelope()),
            poll(3, envelope("Ada"), status=503),
            poll(4, '{"number": 1, "peo'),
            poll(5, {"number": None, "people": []}),
            poll(6, '{"number":1,"people":[]},null] <html>'),
        ],
        roster_fallback=[
            {"pos": pos, "craft": "Spare", "name": f"No. {pos}"} for pos in (1, 0)
        ],
    )
    live_roster = [{"craft": "Alpha", "name": "Ada"}]
    fallback_roster = [
        {"craft": "Spare", "name": "No. 0"},
        {"craft": "Spare", "name": "No. 1"},
    ]
    assert collect_sorted_tuples(envelope_extract(spark, input_dir)) == [
        (1, 9, live_roster, 1, None),
        (2, 0, [], 0, None),
        (3, 2, fallback_roster, 2, "fetch_failed"),
        (4, 2, fallback_roster, 2, "bad_json"),
        (5, 2, fallback_roster, 2, "missing_key"),
        (6, 2, fallback_roster, 2, "bad_json"),
    ]
