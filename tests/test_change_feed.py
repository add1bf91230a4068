"""Test the change feed's shuffles and its handling of hot keys and edge-case records."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from snapledger.history.transactions import build_change_feed
from snapledger.operators import snapshots
from snapledger.operators.snapshots import (
    last_sent,
    deduplicate_snapshot_records,
    build_snapshot_sequence,
)
from snapledger.sources.tables import WIRE_TRANSACTIONS
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column,
    create_dataframe,
    get_query_plan,
    record,
    session_settings,
    collect_sorted_tuples,
    make_wire_transaction_rows,
)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_compared_columns_are_shuffled_once(spark, small, settings):
    with session_settings(spark, settings):
        plan = get_query_plan(build_change_feed(WIRE_TRANSACTIONS.read(spark, small)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("product_id#" in columns for columns in shuffle_inputs) == 1


def test_deduplication_avoids_partition_skew_on_hot_key(spark, monkeypatch):
    records = [record("hot" if i % 2 else f"T{i}") for i in range(4000)]
    records_df = create_dataframe(
        spark,
        make_wire_transaction_rows({1: records, 2: records}),
        WIRE_TRANSACTIONS.columns,
    )
    captured_dfs = []
    monkeypatch.setattr(
        snapshots, "last_sent", lambda df: captured_dfs.append(df) or last_sent(df)
    )
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        deduplicated_df, sequence_df = deduplicate_snapshot_records(records_df)
        partition_sizes = Counter(
            column(captured_dfs[-1].withColumn("task", spark_partition_id()), "task")
        )
        assert max(partition_sizes.values()) < 0.1 * partition_sizes.total()
        assert_same_rows(deduplicated_df, last_sent(records_df))
        assert_same_rows(sequence_df, build_snapshot_sequence(records_df))


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_handles_gaps_duplicates_and_missing_keys_or_snapshot_ids(spark, settings):
    key_only_record = dict.fromkeys(record()) | {"transaction_id": "blank"}
    rows = make_wire_transaction_rows(
        {
            1: [record("A"), record("gap"), key_only_record],
            2: [
                record("A", quantity=1),
                record(" A"),
                record("B"),
                key_only_record,
                record(None),
            ],
            3: [record("A", user_id=None), record("gap", quantity=9)],
            4: [record(None), record(" "), record("B", snapshot_id=None)],
            5: [record("A")],
        }
    )
    with session_settings(spark, settings):
        changes = collect_sorted_tuples(
            build_change_feed(
                create_dataframe(spark, rows * 2, WIRE_TRANSACTIONS.columns)
            )
        )
    assert changes == [
        (2, "B", 1, "added", ""),
        (2, "gap", 1, "removed", ""),
        (3, "A", 2, "changed", "user_id"),
        (3, "B", 2, "removed", ""),
        (3, "blank", 2, "removed", ""),
        (3, "gap", 2, "added", ""),
        (4, "A", 3, "removed", ""),
        (4, "gap", 3, "removed", ""),
        (5, "A", 4, "added", ""),
    ]
