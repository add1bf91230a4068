"""Tests for physical plans: column pruning, filter pushdown, shuffles and execution efficiency."""

import re

import pytest

from snapledger.catalog import discover_jobs
from snapledger.operators.conform import validate_wire_records
from snapledger.operators.snapshots import filter_snapshots
from snapledger.sources.csv_records import staged_records
from snapledger.sources.tables import WIRE_TRANSACTIONS
from tests.support import get_query_plan, plans_written, session_settings

# Methods with more bytes of bytecode than this are interpreted rather than JIT-compiled by the JVM.
HUGE_METHOD_LIMIT = 8000


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("quality_report", "transaction_id"),
        ("derive_total", "record_id quantity price_per_unit total_price"),
        ("feed_health", "request_id attempt snapshot_id fetched_at status"),
        ("date_format_census", "snapshot_id transaction_date"),
        ("daily_revenue", "user_id transaction_date is_returned total_price"),
        ("approx_heavy_hitters", "user_id product_id"),
    ],
)
def test_scan_prunes_unused_columns(spark, tiny, name, columns):
    assert columns_read(get_query_plan(discover_jobs()[name](spark, tiny))) == set(
        columns.split()
    )


@pytest.mark.parametrize(
    "name",
    ["derive_total", "length_check", "rounding_drift", "wire_amounts", "wire_dates"],
)
def test_conversions_do_not_shuffle(spark, tiny, name):
    assert "Exchange" not in get_query_plan(discover_jobs()[name](spark, tiny))


@pytest.mark.parametrize(
    "name",
    [
        "craft_occupancy",
        "csv_scan",
        "fan_out",
        "json_scan",
        "payload_schema_drift",
        "roster_stays",
    ],
)
def test_explode_does_not_copy_source_array_into_output_rows(spark, tiny, name):
    with plans_written() as plans:
        result_df = discover_jobs()[name](spark, tiny)
    plan = "".join([*plans, get_query_plan(result_df)])
    generators = re.findall(
        r"\) Generate.*\n.*\nArguments: (.*), \[(.*)\], false, \[", plan
    )
    passthrough_columns = [
        columns for call, columns in generators if not call.startswith("explode(array(")
    ]
    source_column_pattern = r"\b(body|content|_lines|people|aboard|seats|names|fields)#"
    assert passthrough_columns and not re.search(
        source_column_pattern, " ".join(passthrough_columns)
    )


def test_staged_files_are_repartitioned_only_with_too_few_input_splits(spark, tiny):
    assert "Exchange" in get_query_plan(staged_records(spark, tiny))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert "Exchange" not in get_query_plan(staged_records(spark, tiny))


def test_duplicate_key_detection_reads_only_key_columns(spark, tiny):
    with plans_written() as plans:
        discover_jobs()["contract_violations"](spark, tiny)
    assert list(map(columns_read, plans)) == [{"snapshot_id", "transaction_id"}]


def test_snapshot_filter_is_pushed_down_through_validation(spark, tiny):
    validated_df = validate_wire_records(WIRE_TRANSACTIONS.read(spark, tiny))
    assert "PushedFilters: [In(snapshot_id, [3,4])]" in get_query_plan(
        filter_snapshots(validated_df, [3, 4])
    )
