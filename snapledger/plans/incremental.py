"""Incremental loads that retain existing data and quarantine bad records, not whole snapshots."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, trunc, when
from pyspark.sql.types import StringType, StructField

from snapledger.contract import TRANSACTIONS
from snapledger.functions.numbers import sum_money
from snapledger.functions.text import first_matching_name
from snapledger.operators.conform import (
    validate_wire_records,
    is_valid,
    select_valid_rows,
)
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.keys import with_key_hash
from snapledger.operators.repeats import flag_superseded
from snapledger.operators.snapshots import (
    ARRIVAL_ORDER,
    HASHED_KEY,
    KEY,
    find_changed_snapshots,
    get_earliest_versions,
    filter_keyed_records,
    last_sent,
    get_latest_versions,
    filter_snapshots,
    snapshot_ids,
    compute_snapshot_fingerprints,
)
from snapledger.plans.quarantine import quarantine
from snapledger.plans.target import target_table
from snapledger.session import shuffle_partitions, run_concurrently
from snapledger.sinks.table import Parts, Table
from snapledger.sources.tables import (
    SNAPSHOT_MANIFESTS,
    STORED_COLUMNS,
    STORED_TRANSACTIONS,
    WIRE_TRANSACTIONS,
)
from snapledger.workspace import materialize, output_folder

_LOADED_COLUMNS = f"record_id bigint, snapshot_id bigint, {STORED_COLUMNS}"
_DATED_COLUMNS = f"{STORED_COLUMNS}, source_snapshot_id bigint"
_ACTION = StructField("action", StringType())


def load_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each snapshot, quarantining invalid and superseded records; return all dispositions."""
    out_dir = output_folder(spark, out_dir)
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    table = Table(
        spark, f"{out_dir}/snapshots", _LOADED_COLUMNS, partition_by="snapshot_id"
    )
    snapshots, validated_df = run_concurrently(
        spark,
        lambda: snapshot_ids(records),
        lambda: flag_superseded(validate_wire_records(records)),
    )
    _, quarantine_table = run_concurrently(
        spark,
        lambda: table.replace_partitions(
            select_valid_rows(validated_df, *ARRIVAL_ORDER), clear=snapshots
        ),
        lambda: quarantine(validated_df, f"{out_dir}/quarantine", snapshots),
    )

    quarantined_df = validate_wire_records(quarantine_table.read()).withColumns(
        {
            "disposition": when(is_valid(), "superseded").otherwise("invalid"),
            "stored": when(is_valid(), col("stored")),
        }
    )
    metadata_cols = ["record_id", "snapshot_id", "disposition"]
    loaded_df = table.read().withColumn("disposition", lit("loaded"))
    return loaded_df.select(*metadata_cols, *TRANSACTIONS.names).union(
        quarantined_df.select(*metadata_cols, "stored.*")
    )


def merge_latest_versions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert the latest source version of each key into `target_df`, adding an `action` column."""
    row = struct(*TRANSACTIONS.names)
    old_df = with_key_hash(target_df, KEY).select(*HASHED_KEY, row.alias("old"))
    new_df = get_latest_versions(source_df).select(*HASHED_KEY, row.alias("new"))
    action = first_matching_name(
        {"inserted": isnull("old"), "updated": col("new") != col("old")},
        otherwise="unchanged",
    )
    merged_df = old_df.join(new_df, HASHED_KEY, "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged_df.select("row.*", action.alias("action"))


def find_new_records(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the earliest source version of each key that is not in `target_df`."""
    return get_earliest_versions(source_df).join(
        with_key_hash(target_df, KEY), HASHED_KEY, "left_anti"
    )


def find_parts_with_keys(table: Table, keys_df: DataFrame) -> Parts:
    """Return the table parts containing any key in `keys_df`, reading only the key on each side."""
    parts = table.parts
    part_dfs = [
        table.read({name: parts[name]}).withColumn("part", lit(name)) for name in parts
    ]
    matched_df = reduce(DataFrame.union, part_dfs).join(
        keys_df.select(KEY).distinct(), KEY, "left_semi"
    )
    return {
        row.part: parts[row.part]
        for row in matched_df.select("part").distinct().collect()
    }


def upsert_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each transaction's latest valid version into the stored table and return all rows.

    Only parts containing an incoming key are merged, and they are rewritten partitioned by month.
    After the first merge, months unaffected by the feed are neither shuffled nor rewritten.
    """
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    table.start_from(STORED_TRANSACTIONS.path(data_dir))
    records = WIRE_TRANSACTIONS.read(spark, data_dir)
    validated_df = validate_wire_records(records)

    def stage_merged_parts() -> tuple[Parts, Parts]:
        affected_parts = find_parts_with_keys(table, filter_keyed_records(records))
        merged_df = merge_latest_versions(
            table.read(affected_parts), select_valid_rows(validated_df, *ARRIVAL_ORDER)
        )
        with_month_df = merged_df.withColumn(
            "month", trunc("transaction_date", "month")
        )
        folders = table.stage(
            with_month_df, split_by="month", hidden=[_ACTION]
        ).values()
        return table.parts_except(affected_parts), {
            folder: folder for folder in folders
        }

    (unchanged_parts, staged_parts), _ = run_concurrently(
        spark,
        stage_merged_parts,
        lambda: quarantine(validated_df, f"{out_dir}/quarantine"),
    )
    table.publish(unchanged_parts | staged_parts, **table.properties)
    unchanged_df = table.read(unchanged_parts).withColumn("action", lit("unchanged"))
    return table.read(staged_parts, hidden=[_ACTION]).union(unchanged_df)


def append_new_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the earliest valid version of each new transaction and return the appended rows."""
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    table.start_from(STORED_TRANSACTIONS.path(data_dir))
    validated_df = validate_wire_records(WIRE_TRANSACTIONS.read(spark, data_dir))
    staged_parts, _ = run_concurrently(
        spark,
        lambda: table.stage(
            find_new_records(
                table.read(), select_valid_rows(validated_df, *ARRIVAL_ORDER)
            )
        ),
        lambda: quarantine(validated_df, f"{out_dir}/quarantine"),
    )
    table.publish(table.parts | staged_parts, **table.properties)
    return table.read(staged_parts)


def select_latest_source_per_date(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each date's rows from its latest snapshot, unless `existing_df` has a newer one."""
    date_col = "transaction_date"
    source_id = col("source_snapshot_id")
    latest_df = (
        incoming_df.select(date_col, source_id, lit(1).alias("_rows"))
        .union(existing_df.select(date_col, source_id, lit(0)))
        .groupBy(date_col)
        .agg(F.max(source_id).alias("_newest"), F.sum("_rows").alias("_rows"))
    )
    joined_df = skew_aware_join(
        incoming_df, latest_df, [date_col], "_rows", spread_by=[KEY]
    )
    return joined_df.filter(source_id == col("_newest")).select(incoming_df.columns)


def backfill(
    table: Table, stored_df: DataFrame, records: DataFrame, quarantine_path: str
) -> None:
    """Atomically backfill a date-partitioned table from the snapshots in `records`.

    A change to an already loaded snapshot triggers a full rebuild, because a late record can
    remove a date from that snapshot.
    """
    loaded_fingerprints = table.properties.get("snapshots", {})
    fingerprints = compute_snapshot_fingerprints(records)
    full_rebuild = not loaded_fingerprints or any(
        str(changed_id) in loaded_fingerprints
        for changed_id in find_changed_snapshots(fingerprints, loaded_fingerprints)
    )
    pending_ids = find_changed_snapshots(
        fingerprints, {} if full_rebuild else loaded_fingerprints
    )
    if not (pending_ids or full_rebuild):
        return
    validated_df = validate_wire_records(filter_snapshots(records, pending_ids))
    existing_parts = {} if full_rebuild else table.parts

    def stage_stored_rows() -> Parts:
        return table.stage(
            _repartition_by_date_range(
                stored_df.withColumn("source_snapshot_id", lit(None))
            )
        )

    def stage_updated_dates() -> Parts:
        deduplicated_df = materialize(
            last_sent(select_valid_rows(validated_df, *ARRIVAL_ORDER))
        )
        incoming_df = deduplicated_df.withColumnRenamed(
            "snapshot_id", "source_snapshot_id"
        )
        return table.stage(
            _repartition_by_date_range(
                select_latest_source_per_date(incoming_df, table.read(existing_parts))
            )
        )

    base_parts, updated_parts, _ = run_concurrently(
        table.spark,
        stage_stored_rows if full_rebuild else existing_parts.copy,
        stage_updated_dates,
        lambda: quarantine(validated_df, quarantine_path, pending_ids),
    )
    table.publish(
        base_parts | updated_parts, snapshots=loaded_fingerprints | fingerprints
    )


def date_partition_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each date from its latest announced snapshot, if any; return totals for all dates.

    Subsequent runs load only new snapshots and rewrite only the dates for which they are latest.
    """
    out_dir = output_folder(spark, out_dir)
    table = Table(
        spark, f"{out_dir}/transactions_by_date", _DATED_COLUMNS, "transaction_date"
    )
    announced_ids = snapshot_ids(SNAPSHOT_MANIFESTS.read(spark, data_dir))
    records = filter_snapshots(WIRE_TRANSACTIONS.read(spark, data_dir), announced_ids)
    backfill(
        table,
        STORED_TRANSACTIONS.read(spark, data_dir),
        records,
        f"{out_dir}/quarantine",
    )
    return (
        table.read()
        .groupBy("transaction_date", "source_snapshot_id")
        .agg(count("*").alias("record_count"), sum_money("total_price").alias("total"))
    )


def _repartition_by_date_range(df: DataFrame) -> DataFrame:
    """Range-partition by date and key to limit file count while splitting very large dates."""
    return df.repartitionByRange(
        shuffle_partitions(df.sparkSession), "transaction_date", KEY
    )
