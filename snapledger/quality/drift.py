"""Detect schema drift and distribution drift in the feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_keys,
    map_values,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
)

from snapledger.contract import TRANSACTIONS, TableContract
from snapledger.functions.answers import STRING_TAG, tag_strings
from snapledger.functions.hints import evaluate_once
from snapledger.functions.text import first_matching_name
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.snapshots import build_snapshot_sequence
from snapledger.sources.json_records import is_well_formed
from snapledger.sources.responses import get_successful_pages
from snapledger.sources.tables import FEED_RESPONSES, WIRE_TRANSACTIONS

DISTRIBUTION_COLUMNS = (
    "product_id",
    "product_category",
    "payment_method",
    "shipping_country",
)


def profile_json_fields(
    pages: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Count records per snapshot, top-level field and JSON type, with the first-seen snapshot."""
    body = col("body")
    tagged_body = tag_strings(body)
    record_schema = "map<string, string>"
    parsed_array = from_json(tagged_body, f"array<{record_schema}>")
    parsed_object = from_json(tagged_body, record_schema)
    records = when(is_well_formed(body), coalesce(parsed_array, array(parsed_object)))
    # Nearly all records share a few schemas, so aggregate by schema before exploding the fields.
    first_chars = transform(map_values("record"), lambda value: substring(value, 1, 1))
    schema_counts = (
        pages.select("snapshot_id", explode(records).alias("record"))
        .groupBy(
            "snapshot_id",
            map_keys("record").alias("names"),
            array_join(first_chars, "", null_replacement="n").alias("initials"),
        )
        .agg(count("*").alias("records"))
    )
    field_counts = (
        _deduplicate_field_names(schema_counts)
        .groupBy(
            "snapshot_id",
            substr("tagged_name", lit(len(STRING_TAG) + 1)).alias("field_name"),
            _json_type(col("initial")).alias("json_type"),
        )
        .agg(F.sum("records").alias("record_count"))
    )
    field_window = Window.partitionBy("field_name", "json_type")
    return field_counts.withColumns(
        {
            "declared": col("field_name").isin(contract.names),
            "first_snapshot_id": F.min("snapshot_id").over(field_window),
        }
    )


def compute_distribution_drift(
    records: DataFrame, columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Compute each column's total variation distance (0 to 1) from the previous snapshot."""
    normalized_cols = (coalesce(trim(name), lit("")).alias(name) for name in columns)
    value_counts = (
        records.select("snapshot_id", *normalized_cols)
        .unpivot("snapshot_id", list(columns), "column_name", "value")
        .groupBy("snapshot_id", "column_name", "value")
        .agg(count("*").alias("records"))
    )
    joined_df = skew_aware_join(
        value_counts, build_snapshot_sequence(records), ["snapshot_id"], "record_count"
    )

    # Each proportion is used in two comparisons: its own snapshot's and, negated, the next one's.
    proportion = col("records") / col("record_count")
    current_id = when(isnotnull("previous_snapshot_id"), col("snapshot_id"))
    signed_proportions = stack(
        lit(2), current_id, proportion, col("next_snapshot_id"), -proportion
    )
    deltas = (
        joined_df.select(
            "column_name", "value", signed_proportions.alias("compared_id", "share")
        )
        .filter(isnotnull("compared_id"))
        .groupBy(col("compared_id").alias("snapshot_id"), "column_name", "value")
        .agg(F.sum("share").alias("shift"), (count("*") == 1).alias("one_sided"))
    )
    return deltas.groupBy("snapshot_id", "column_name").agg(
        least(F.sum(F.abs("shift")) / 2, lit(1.0)).alias("distance"),
        count_if(col("one_sided") & (col("shift") > 0)).alias("new_values"),
        count_if(col("one_sided") & (col("shift") < 0)).alias("lost_values"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, renamed and retyped JSON fields, which the fixed schema drops or sets to null."""
    return profile_json_fields(
        get_successful_pages(FEED_RESPONSES.read(spark, data_dir))
    )


def snapshot_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per snapshot for product, category, payment method and country."""
    return compute_distribution_drift(WIRE_TRANSACTIONS.read(spark, data_dir))


def _deduplicate_field_names(schema_counts: DataFrame) -> DataFrame:
    """Return one row per schema and `tagged_name`, keeping the `initial` of its last occurrence."""

    def build_field_struct(name: Column, pos: Column) -> Column:
        first_char = get("initials", pos).alias("initial")
        return struct(name.alias("tagged_name"), pos.alias("pos"), first_char)

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~equal_null(
            field["tagged_name"], get("fields", index + 1)["tagged_name"]
        )

    return (
        schema_counts.withColumn("initials", evaluate_once(split("initials", "")))
        .withColumn(
            "fields", evaluate_once(sort_array(transform("names", build_field_struct)))
        )
        .select(
            "snapshot_id", "records", inline(F.filter("fields", is_last_occurrence))
        )
    )


def _json_type(first_char: Column) -> Column:
    """Infer a JSON value's type from its first character. Strings must already be tagged."""
    first_chars_by_type = {
        "string": STRING_TAG,
        "boolean": "tf",
        "null": "n",
        "array": "[",
        "object": "{",
    }
    return first_matching_name(
        {
            type_name: first_char.isin(*chars)
            for type_name, chars in first_chars_by_type.items()
        },
        otherwise="number",
    )
