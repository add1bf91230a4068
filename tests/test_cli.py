"""Test CLI settings, exit codes and subcommands. All credentials are fake."""

import json
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlsplit
from urllib.request import urlopen

import pytest

from snapledger import cli
from snapledger.catalog import discover_jobs
from snapledger.settings import database_from_env
from snapledger.sources import http
from tests.support import (
    make_feed_response,
    to_csv_text,
    envelope,
    keys,
    poll,
    read_table,
    record,
    make_transaction_row,
    staged,
    collect_sorted_tuples,
    make_wire_transaction_rows,
)


@pytest.fixture
def command(spark, out_dir, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns (exit code, stdout)."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run(*argv: str, **environ: str) -> tuple[int, str]:
        exit_code = cli.main(argv, {"SNAPLEDGER_WAREHOUSE": out_dir} | environ)
        return exit_code, capsys.readouterr().out

    return run


def test_reports_all_missing_settings_before_running():
    result = subprocess.run(
        [sys.executable, "-m", "snapledger", "daily", "--url", "https://feed.invalid"],
        env={"DB_USER": "loader"},
        cwd=Path(cli.__file__).parent.parent,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 2
    assert "(SNAPLEDGER_WAREHOUSE), API_KEY, DB_NAME, DB_PASSWORD" in result.stderr


def test_database_defaults_to_postgresql_unless_url_is_set():
    credentials = {"DB_USER": "loader", "DB_PASSWORD": "made-up"}
    assert database_from_env({}) is None
    assert (
        database_from_env(credentials | {"DB_NAME": "shop"}).url
        == "jdbc:postgresql://postgres:5432/shop"
    )
    assert (
        database_from_env(credentials | {"DB_URL": "jdbc:other:x"}).url
        == "jdbc:other:x"
    )


def test_list_shows_all_jobs_with_summaries(command):
    exit_code, output = command("list")
    listed_jobs = dict(line.split(maxsplit=1) for line in output.splitlines())
    assert (exit_code, set(listed_jobs)) == (0, set(discover_jobs()))


def test_setup_extract_load_and_check_run_as_separate_steps(
    spark, command, inputs, out_dir
):
    exit_code, setup_output = command("setup")
    assert (exit_code, setup_output.splitlines()[0]) == (
        0,
        "1\ttransaction_id\tvarchar(20)\tNO",
    )
    assert command("check")[0] == 1

    input_dir = inputs(
        feed_responses=[make_feed_response(1, [record("A"), record('B"')])]
    )
    exit_code, extract_output = command(
        "extract", "--input", input_dir, "--single-file"
    )
    heading, staging_dir, *_ = extract_output.splitlines()
    assert (exit_code, heading) == (0, "2 records in")

    assert command("load", "--csv", staging_dir, "--snapshot-id", "1")[0] == 0
    exit_code, check_output = command("check")
    assert exit_code == 0 and "'record_count': 2" in check_output
    assert keys(read_table(spark, out_dir, "transactions")) == ["A", 'B"']


def test_rejected_load_exits_with_code_3(command, tmp_path):
    csv_path = tmp_path / "twice.csv"
    csv_path.write_text(to_csv_text(record("A"), record("A")))
    assert command("load", "--csv", str(csv_path))[0] == 3


def test_same_day_rerun_loads_corrected_file(spark, command, tmp_path, out_dir):
    csv_path = tmp_path / "sales.csv"
    for key, expected_exit_code in (("A", 0), ("B", 0), ("", 3)):
        csv_path.write_text(to_csv_text(record(key)))
        assert command("load", "--csv", str(csv_path))[0] == expected_exit_code
    assert keys(read_table(spark, out_dir, "transactions")) == ["B"]


def test_daily_job_fails_if_table_is_left_empty(command, inputs):
    assert command("run", "transactions_flow", "--input", inputs())[0] == 1


def test_reload_loads_requested_snapshot(spark, command, inputs, out_dir):
    input_dir = inputs(
        wire_transactions=make_wire_transaction_rows(
            {1: [record("A")], 2: [record("B")]}
        )
    )
    exit_codes = [
        command("reload", snapshot_id, "--input", input_dir)[0] for snapshot_id in "219"
    ]
    assert exit_codes == [0, 0, 3]
    assert keys(read_table(spark, out_dir, "transactions")) == ["A"]


def test_insert_fails_only_on_files_rejected_in_current_run(command, inputs):
    input_dir = inputs(staging_files=[staged(1, to_csv_text())])
    assert command("insert", "--input", input_dir)[0] == 3
    inputs(staging_files=[staged(2, to_csv_text(record()))])
    assert command("insert", "--input", input_dir)[0] == 0


def test_poll_requires_only_urls_and_fallback_file(spark, command, tmp_path, out_dir):
    source_path = tmp_path / "roster.json"
    fallback_path = tmp_path / "fallback.json"
    source_path.write_text(json.dumps(envelope("Ada", "Cy")))
    fallback_path.write_text('[{"craft": "Spare", "name": "Bo"}]')
    source_args = [
        "--poll",
        source_path.as_uri(),
        "--poll",
        (tmp_path / "gone.json").as_uri(),
    ]
    assert command("poll", *source_args)[0] == 2
    assert command("poll", *source_args, "--fallback", str(fallback_path))[0] == 0
    rosters_df = read_table(spark, out_dir, "rosters")
    assert collect_sorted_tuples(rosters_df, "number", "used_fallback") == [
        (1, True),
        (2, False),
    ]

    source_path.write_text("not asked again")
    exit_code, output = command("roster", "--fallback", str(fallback_path))
    assert exit_code == 0 and all(
        f"{name} is currently" in output for name in ("Ada", "Bo", "Cy")
    )


def test_daily_fetches_pages_and_preserves_table_on_fetch_failure(
    spark, command, tmp_path, out_dir, monkeypatch, caplog
):
    file_transport = http.http_transport(
        lambda url, timeout: urlopen(f"file:{urlsplit(url).path}"), 1
    )
    monkeypatch.setattr(http, "http_transport", lambda: file_transport)

    def publish_page(page: int) -> None:
        (tmp_path / f"{page}.json").write_text(json.dumps([record(f"T{page}")]))

    def run_daily(day: str, pages: str) -> int:
        source_args = [
            "--url",
            f"https://feed.invalid{tmp_path}/{{page}}.json",
            "--pages",
            pages,
        ]
        run_args = ["--snapshot-id", day, "--run-id", day, "--retry-delay", "0"]
        return command("daily", *source_args, *run_args, API_KEY="made-up")[0]

    publish_page(1)
    assert run_daily("1", pages="1") == 0
    assert run_daily("2", pages="2") == 3
    assert keys(read_table(spark, out_dir, "transactions")) == ["T1"]
    assert "1 of 2 requests failed" in caplog.text and "made-up" not in caplog.text
    publish_page(2)
    assert run_daily("2", pages="2") == 0
    assert keys(read_table(spark, out_dir, "transactions")) == ["T1", "T2"]


def test_roster_accepts_custom_greeting(command, inputs):
    input_dir = inputs(roster_responses=[poll(1, envelope("Ada"))])
    exit_code, output = command("roster", "--input", input_dir, "--greeting", "Ahoy")
    assert (
        exit_code == 0
        and "Ada is currently in space flying on the Alpha! Ahoy" in output
    )


def test_saved_report_can_be_queried_and_compacted(command, inputs):
    input_dir = inputs(
        stored_transactions=[make_transaction_row("A"), make_transaction_row("B")]
    )
    assert (
        command("run", "daily_revenue", "--input", input_dir, "--save", "revenue")[0]
        == 0
    )
    assert command("compact", "revenue")[0] == 0
    assert len(command("unused", "revenue")[1].splitlines()) == 1
    assert "119.94" in command("sql", "SELECT sum(net_revenue) FROM revenue")[1]
