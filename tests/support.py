"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from snapledger.contract import TRANSACTIONS
from snapledger.sinks.table import Table
from snapledger.sources.tables import INPUT_TABLES

START_TIME = datetime(2025, 4, 1, tzinfo=UTC)
CSV_HEADER = ",".join(TRANSACTIONS.names)

# Simulate large-cluster query plans by disabling auto-broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def record(key="T1", **changes) -> dict:
    """Build a valid transaction in the feed's wire format."""
    return {
        "transaction_id": key,
        "user_id": 7,
        "product_id": "P42",
        "product_category": "Garden",
        "quantity": 3,
        "price_per_unit": 19.99,
        "payment_method": "card",
        "transaction_date": "2025-03-02",
        "shipping_country": "Chile",
        "is_returned": False,
        "total_price": 0.0,
    } | changes


def make_transaction_row(key="T1", **changes) -> dict:
    """Build the same transaction as `record`, conformed to the target table schema."""
    stored_fields = {
        "price_per_unit": Decimal("19.99"),
        "transaction_date": date(2025, 3, 2),
        "total_price": Decimal("59.97"),
    }
    return record(key) | stored_fields | changes


def make_wire_transaction_rows(snapshots: dict[int, list[dict]]) -> list[dict]:
    """Build wire_transactions rows from records keyed by snapshot. Later records get higher IDs."""
    return [
        {
            "record_id": snapshot_id * 10_000 + index,
            "snapshot_id": snapshot_id,
            "fetched_at": START_TIME + timedelta(days=snapshot_id),
        }
        | fields
        for snapshot_id, records in snapshots.items()
        for index, fields in enumerate(records)
    ]


def make_snapshot_notifications(*snapshot_ids: int) -> list[dict]:
    return [
        {
            "snapshot_id": id_,
            "run_date": START_TIME.date(),
            "run_type": "manual",
            "announced_at": START_TIME,
        }
        for id_ in snapshot_ids
    ]


def make_feed_response(
    request_id: int, body, snapshot_id=1, attempt=1, status=200, **changes
) -> dict:
    """Build a feed_responses row, serializing `body` as JSON unless it is a string or None."""
    return {
        "request_id": request_id,
        "attempt": attempt,
        "snapshot_id": snapshot_id,
        "url": f"https://feed.invalid/records?key=made-up&page={request_id}",
        "fetched_at": START_TIME,
        "status": status,
        "body": _serialize_body(body),
    } | changes


def poll(request_id: int, body, source_id=1, status=200, **changes) -> dict:
    """Build a roster_responses row. Consecutive request IDs are timestamped one day apart."""
    return {
        "request_id": request_id,
        "source_id": source_id,
        "fetched_at": START_TIME + timedelta(days=request_id),
        "status": status,
        "body": _serialize_body(body),
    } | changes


def envelope(*names: str, craft="Alpha") -> dict:
    return {
        "number": len(names),
        "people": [{"craft": craft, "name": name} for name in names],
    }


def staged(file_id: int, content: str, snapshot_id=1) -> dict:
    return {
        "file_id": file_id,
        "snapshot_id": snapshot_id,
        "file_name": f"{file_id}.csv",
        "written_at": START_TIME,
        "content": content,
    }


def to_csv_text(*records: dict) -> str:
    lines = (
        ",".join(str(fields[name]) for name in TRANSACTIONS.names) for fields in records
    )
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def create_arrow_table(rows: list[dict], schema_ddl: str) -> pa.Table:
    fields = (column.split() for column in schema_ddl.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(rows, schema)


def create_dataframe(spark, rows: list, schema_ddl: str):
    """Create a DataFrame from dicts, or from tuples in `schema_ddl` column order."""
    column_names = [column.split()[0] for column in schema_ddl.split(", ")]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(records, schema_ddl))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table. Other input tables are created empty if missing."""
    for table in INPUT_TABLES:
        path = Path(table.path(str(folder)))
        if table.name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = create_arrow_table(tables.get(table.name, []), table.columns)
            # Write, then rename atomically so a running stream never reads a partial file.
            pq.write_table(arrow_table, path / "_landing")
            (path / "_landing").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def read_input_rows(data_dir: str, table: str, *required_columns: str) -> list[dict]:
    """Read an input table, dropping rows with null or '' in any of `required_columns`."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        row
        for row in rows
        if all(row[name] not in (None, "") for name in required_columns)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            if table.name in sql:
                connection.register(table.name, pq.read_table(table.path(data_dir)))
        return connection.sql(sql).to_arrow_table()


def collect_dicts(data) -> list[dict]:
    return _as_arrow(data).to_pylist()


def collect_sorted_tuples(data, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    projected_rows = (
        tuple(row[name] for name in columns or row) for row in collect_dicts(data)
    )
    return sorted(
        projected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def column(data, name: str) -> list:
    return [value for (value,) in collect_sorted_tuples(data, name)]


def keys(data) -> list[str]:
    return column(data, TRANSACTIONS.key)


def read_table(spark, folder: str, name: str):
    """Open the table and read its currently published data."""
    return Table.open(spark, f"{folder}/{name}").read()


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def plans_written():
    """Capture the query plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans


def assert_same_rows(actual, expected) -> None:
    """Assert multiset row equality, with NaNs equal and doubles rounded to ten significant digits."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(
            zip(
                *(
                    map(_normalize_for_comparison, values.to_pylist())
                    for values in table.columns
                )
            )
        )
        for table in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"extra: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(table_name: str, after: int = 0):
    """Inject a failure between writing rows and publishing them, and expect the job to raise."""
    original_publish = Table.publish
    allowed_calls = iter(range(after))

    def publish_or_fail(table, parts, **properties):
        if (
            table.path.endswith(f"/{table_name}")
            and parts
            and next(allowed_calls, None) is None
        ):
            raise OSError("stopped for the test")
        original_publish(table, parts, **properties)

    with _inject_publish_failure(publish_or_fail):
        yield


@contextmanager
def stop_after_publishing(table_name: str):
    """Inject a failure between publishing rows and recording progress, and expect the job to raise."""
    original_publish = Table.publish

    def publish_then_fail(table, parts, **properties):
        original_publish(table, parts, **properties)
        if table.path.endswith(f"/{table_name}"):
            raise OSError("stopped for the test")

    with _inject_publish_failure(publish_then_fail):
        yield


@contextmanager
def _inject_publish_failure(stopping_publish):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", stopping_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _as_arrow(data) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _serialize_body(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_for_comparison(item)) for name, item in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    return value
