"""Test that each job with a reference SQL file matches that query's result in DuckDB."""

import inspect
import re
from pathlib import Path

import pytest

from snapledger.catalog import discover_jobs
from snapledger.crosscheck import load_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_query_plan,
    plans_written,
    run_sql,
    session_settings,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small, name):
    actual = JOBS[name](spark, small).toArrow()
    expected = run_sql(load_sql(name), small)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts_cross_joins_or_python_udfs(
    spark, odd_rows, name
):
    with session_settings(spark, LARGE_DATA_CONF), plans_written() as plans:
        result_df = JOBS[name](spark, odd_rows)
        actual = result_df.toArrow()
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", "".join([*plans, get_query_plan(result_df)])
    )
    expected = run_sql(load_sql(name), odd_rows)
    # The edge-case stored rows exceed text length limits, so the insert is rejected and the scan is empty.
    assert (expected.num_rows == 0) == (name == "table_scan")
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "append_new_transactions",
        "csv_sink",
        "csv_table_load",
        "full_refresh",
        "stream_current_roster",
        "stream_upsert",
        "transactions_flow",
    ],
)
def test_matches_sql_on_partitioned_tables(spark, odd_rows, odd_rows_partitioned, name):
    assert_same_rows(
        JOBS[name](spark, odd_rows_partitioned), run_sql(load_sql(name), odd_rows)
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, no_rows, name):
    actual = JOBS[name](spark, no_rows).toArrow()
    if name in JOBS_WITH_SQL:
        assert_same_rows(actual, run_sql(load_sql(name), no_rows))
    else:
        assert actual.num_rows == 0
