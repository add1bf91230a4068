"""Insert each staged CSV file into the keyed table atomically, or reject it with a reason."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, some, when

from snapledger.contract import TRANSACTIONS
from snapledger.errors import LoadRefused
from snapledger.functions.text import first_matching_name
from snapledger.operators.claims import find_rejected_claimants
from snapledger.operators.conform import (
    validate_text_records,
    invalid_records,
    is_valid,
)
from snapledger.operators.repeats import count_keys, flag_repeated_keys, is_repeated
from snapledger.operators.running import with_running_totals
from snapledger.operators.snapshots import KEY
from snapledger.plans.target import target_table
from snapledger.sinks.table import Table
from snapledger.sources.csv_records import scan_csv
from snapledger.sources.tables import STAGING_FILES, STORED_TRANSACTIONS
from snapledger.workspace import materialize, output_folder

log = logging.getLogger(__name__)

_FILE_ORDER = ["written_at", "file_id"]
_LOG_COLUMNS = "file_id bigint, outcome string, record_count bigint, invalid_records bigint, table_rows bigint"
_REJECTED_RECORD_COLUMNS = ", ".join(
    ["file_id bigint", "record_no int"]
    + [f"{name} string" for name in (*TRANSACTIONS.names, "faults")]
)


def compute_file_outcomes(
    files: DataFrame, key_counts: DataFrame, target: DataFrame
) -> DataFrame:
    """Add `outcome`, `record_count` and `invalid_records` columns to `files`.

    `key_counts` has one row per file and `stored_key`, with `copies` and `invalid` record counts.
    """
    existing_keys = target.select(
        col(KEY).alias("stored_key"), lit(True).alias("known")
    )
    counts = (
        key_counts.join(existing_keys, "stored_key", "left")
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("record_count"),
            F.sum("invalid").alias("invalid_records"),
            some(is_repeated()).alias("repeats"),
            some("known").alias("known"),
        )
    )
    rejection_reason = first_matching_name(
        {
            "empty": col("record_count") == 0,
            "invalid_record": col("invalid_records") > 0,
            "repeated_key": col("repeats"),
            "known_key": col("known"),
        }
    )
    file_stats = files.join(counts, "file_id", "left").fillna(0)
    validated_files = materialize(file_stats.withColumn("refusal", rejection_reason))
    candidates = validated_files.filter(isnull("refusal")).select(_FILE_ORDER)
    candidate_keys = key_counts.join(candidates, "file_id").select(
        *_FILE_ORDER, "stored_key"
    )
    conflicts = find_rejected_claimants(
        candidate_keys, "file_id", "stored_key", _FILE_ORDER
    )
    conflict_outcomes = conflicts.withColumn("beaten", lit("known_key"))
    outcome = coalesce("refusal", "beaten", lit("inserted"))
    return validated_files.join(conflict_outcomes, "file_id", "left").withColumn(
        "outcome", outcome
    )


def checked_file_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate and insert new staged files in write order, logging each file's outcome.

    A file is rejected if it is empty, has an invalid record or duplicate key, or has a key already
    in the table or an earlier inserted file. Its offending records go to `quarantine_inserts`.
    With `strict`, LoadRefused is raised after the load if any of its files was rejected.
    """
    out_dir = output_folder(spark, out_dir)
    table = target_table(spark, out_dir)
    table.start_from(STORED_TRANSACTIONS.path(data_dir))
    file_log = Table(spark, f"{out_dir}/insert_log", _LOG_COLUMNS)
    quarantine = Table(spark, f"{out_dir}/quarantine_inserts", _REJECTED_RECORD_COLUMNS)
    # Each table version references its log and quarantine parts, keeping all three consistent.
    logged, quarantined = (
        table.properties.get(name, {}) for name in ("insert_log", "offenders")
    )

    staged = STAGING_FILES.read_spread(spark, data_dir, by="file_id")
    files = staged.join(file_log.read(logged), "file_id", "left_anti")
    records = scan_csv(files.select("file_id", "content"), TRANSACTIONS.names)
    validated = materialize(validate_text_records(records))
    keys = materialize(
        count_keys(validated, within="file_id", invalid=count_if(~is_valid()))
    )
    outcomes = compute_file_outcomes(files.select(_FILE_ORDER), keys, table.read())
    is_inserted = col("outcome") == "inserted"
    added = {"added": when(is_inserted, col("record_count")).otherwise(0)}
    outcomes = with_running_totals(outcomes, _FILE_ORDER, added)

    metrics = Observation()
    entries = outcomes.withColumn("table_rows", col("added") + table.read().count())
    new_log = file_log.stage(
        entries.observe(metrics, count_if(~is_inserted).alias("refused"))
    )
    outcomes = file_log.read(new_log)
    accepted = validated.join(outcomes.filter(is_inserted), "file_id", "left_semi")
    parts = table.parts | table.stage(accepted.select("stored.*"))
    rejected = quarantine.stage(
        _find_rejected_records(validated, keys, outcomes, table.read(parts))
    )

    audit_parts = {"insert_log": logged | new_log, "offenders": quarantined | rejected}
    table.publish(parts, **{**table.properties, **audit_parts})
    file_log.publish(audit_parts["insert_log"])
    quarantine.publish(audit_parts["offenders"])
    if rejected_count := metrics.get["refused"]:
        message = f"{rejected_count} files are refused; see {file_log.path} and {quarantine.path}"
        if strict:
            raise LoadRefused(message)
        log.warning("%s", message)
    return file_log.read()


def _find_rejected_records(
    validated: DataFrame, key_counts: DataFrame, outcomes: DataFrame, target: DataFrame
) -> DataFrame:
    """Return records that are invalid, duplicate a key, or were rejected for an existing key."""
    flagged = flag_repeated_keys(
        validated, key_counts.filter(is_repeated()), within="file_id"
    )
    rejected = validated.join(
        outcomes.filter("outcome = 'known_key'"), "file_id", "left_semi"
    )
    conflicts = rejected.join(
        target, rejected["stored"][KEY] == target[KEY], "left_semi"
    )
    flagged_conflicts = conflicts.withColumn("faults", lit(f"{KEY}:known_key"))
    return invalid_records(flagged.unionByName(flagged_conflicts))
