"""Tests for atomic writes to Parquet tables, CSV exports and database tables."""

import csv
import shutil
import subprocess
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when
from snapledger.errors import ColumnMismatchError, ConcurrentWriteError
from snapledger.sinks.csv_export import CsvExport, export_csv
from snapledger.sinks.table import Table
from snapledger.sources.tables import STORED_COLUMNS
from tests.awkward import EDGE_CASE_LABELS
from tests.support import (
    column,
    create_dataframe,
    keys,
    plans_written,
    collect_sorted_tuples,
)

SCHEMA = "id int, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def days(spark, *rows: tuple):
    return create_dataframe(spark, list(rows), SCHEMA)


def sales(spark, *rows: dict):
    return create_dataframe(spark, list(rows), STORED_COLUMNS)


def read_csv_files(export) -> list[list[list[str]]]:
    files = []
    for directory in export.folders():
        for path in Path(directory).glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                files.append(list(csv.reader(file)))
    return files


def test_failed_write_preserves_existing_rows(spark, out_dir):
    table = Table(spark, out_dir, "id bigint")
    table.replace(spark.range(2))
    failing_expr = when(col("id") < 90, col("id")).otherwise(
        raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert column(Table.open(spark, out_dir).read(), "id") == [0, 1]


def test_reads_are_snapshot_isolated_and_exclude_staged_rows(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA)
    table.replace(days(spark, (1, MONDAY)))
    staged = table.stage(days(spark, (2, MONDAY)))
    snapshot_df = Table.open(spark, out_dir).read()
    table.publish(staged)
    assert column(snapshot_df, "id") == [1]
    assert [column(table.read(version.parts), "id") for version in table.history()] == [
        [1],
        [2],
    ]


def test_stale_writer_raises_concurrent_write_error(spark, out_dir):
    stale_writer = Table(spark, out_dir, SCHEMA)
    first_writer = Table(spark, out_dir, SCHEMA)
    first_writer.append(days(spark, (1, MONDAY)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(days(spark, (2, MONDAY)))
    assert column(Table.open(spark, out_dir).read(), "id") == [1]


def test_append_resolves_columns_by_name(spark, out_dir):
    table = Table(spark, out_dir, "low int, high int")
    table.append(
        create_dataframe(spark, [(9, "ignored", 1)], "high int, extra string, low int")
    )
    assert collect_sorted_tuples(table.read()) == [(1, 9)]


def test_append_rejects_missing_column(spark, out_dir):
    with pytest.raises(ColumnMismatchError, match="high"):
        Table(spark, out_dir, "low int, high int").append(
            create_dataframe(spark, [(1,)], "low int")
        )


def test_schema_mismatch_raises_and_leaves_table_unchanged(spark, out_dir):
    Table(spark, out_dir, SCHEMA).replace(days(spark, (1, MONDAY)))
    with pytest.raises(ColumnMismatchError):
        Table(spark, out_dir, "id bigint, day date")
    assert collect_sorted_tuples(Table.open(spark, out_dir).read()) == [(1, MONDAY)]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA, partition_by="day")
    table.replace(days(spark, (1, MONDAY), (2, TUESDAY), (3, None)))
    untouched_parts = table.parts_except([TUESDAY])
    table.replace_partitions(days(spark, (4, TUESDAY)))
    assert table.parts_except([TUESDAY]) == untouched_parts
    assert collect_sorted_tuples(table.read()) == [(1, MONDAY), (3, None), (4, TUESDAY)]
    table.replace_partitions(days(spark), clear=[MONDAY])
    assert column(table.read(), "id") == [3, 4]


def test_compaction_preserves_rows_properties_and_old_directories(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA)
    for batch_id in range(3):
        table.append(days(spark, (batch_id, MONDAY)), batch_id=batch_id)
    table.compact()
    assert column(table.read(), "id") == [0, 1, 2]
    assert (len(table.read().inputFiles()), table.properties) == (1, {"batch_id": 2})
    assert [Path(directory).exists() for directory in table.unused_folders()] == [
        True
    ] * 3


@pytest.mark.parametrize(("single_file", "file_count"), [(False, 3), (True, 1)])
def test_csv_export_round_trips_through_stdlib_reader(
    spark, out_dir, single_file, file_count
):
    df = create_dataframe(
        spark, list(enumerate(EDGE_CASE_LABELS)), "id int, label string"
    ).repartition(3)
    export_csv(df.limit(1), out_dir)
    export = export_csv(df, out_dir, single_file)

    files = read_csv_files(export)
    expected = sorted(
        (str(id_), (label or "").strip(" "))
        for id_, label in enumerate(EDGE_CASE_LABELS)
    )
    assert [lines[0] for lines in files] == [["id", "label"]] * file_count
    assert sorted(tuple(line) for lines in files for line in lines[1:]) == expected
    assert collect_sorted_tuples(export.read_text()) == expected


def test_partitioned_single_file_export_avoids_single_task(spark, out_dir):
    export = CsvExport(spark, out_dir, SCHEMA, partition_by="day", single_file=True)
    with plans_written() as plans:
        export.replace(days(spark, (1, MONDAY), (2, MONDAY), (3, TUESDAY)))
    assert "hashpartitioning(day" in plans[0] and "SinglePartition" not in plans[0]
    assert [len(lines) for lines in read_csv_files(export)] == [3, 2]
