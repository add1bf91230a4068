"""Publish the stored table as a star schema with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
)

from snapledger.contract import TRANSACTIONS
from snapledger.errors import QualityCheckError
from snapledger.operators.joins import skew_aware_join
from snapledger.operators.running import with_running_totals
from snapledger.operators.snapshots import KEY
from snapledger.session import run_concurrently
from snapledger.sinks.table import Table
from snapledger.sources.tables import STORED_TRANSACTIONS
from snapledger.workspace import Written, materialize, output_folder, write_intermediate

# Natural key columns for each dimension. Null is treated as a distinct value.
DIMENSIONS = {
    "product": ("product_id", "product_category"),
    "payment": ("payment_method",),
    "country": ("shipping_country",),
}
_DIMENSION_KEYS = [f"{name}_key" for name in DIMENSIONS]


def extend_dimension(sales: DataFrame, name: str, out_dir: str) -> Written:
    """Assign sequential surrogate keys to new members in `sales` and return the full dimension.

    Members are never deleted or rekeyed, so foreign keys from earlier loads remain valid.
    The `facts` column is the number of rows in `sales` for each member.
    """
    surrogate_key = f"{name}_key"
    natural_key_cols = DIMENSIONS[name]
    schema = ", ".join(
        [
            f"{surrogate_key} bigint",
            *(f"{column} string" for column in natural_key_cols),
            "facts bigint",
        ]
    )
    table = Table(sales.sparkSession, f"{out_dir}/dim_{name}", schema)
    # Use a struct as the join key, since struct equality is null-safe for its fields.
    member = struct(*natural_key_cols).alias("member")
    fact_counts = sales.groupBy(member).agg(count("*").alias("facts"))
    max_key = table.properties.get("members", 0)
    members = materialize(
        fact_counts.join(table.read().select(member, surrogate_key), "member", "full")
    )
    numbered_df = with_running_totals(
        members.filter(isnull(surrogate_key)), ["member"], {"number": lit(1)}
    )
    new_members = numbered_df.withColumn(surrogate_key, col("number") + max_key).select(
        members.columns
    )
    all_members = (
        members.filter(isnotnull(surrogate_key)).union(new_members).fillna({"facts": 0})
    )
    staged_parts = table.stage(all_members.select(surrogate_key, "member.*", "facts"))

    dimension = write_intermediate(
        table.read(staged_parts).select(surrogate_key, member, "facts")
    )
    counts = dimension.rows.agg(
        count("*"), *map(count_distinct, (surrogate_key, "member"))
    ).first()
    if len(set(counts)) > 1:
        raise QualityCheckError(f"the {name} dimension repeats a key or a member")
    table.publish(staged_parts, members=counts[0])
    return dimension


def load_star_schema(sales: DataFrame, out_dir: str) -> DataFrame:
    """Extend the dimensions, overwrite `fact_transactions`, and return the denormalized facts."""
    spark = sales.sparkSession
    dimension_tasks = (
        partial(extend_dimension, sales, name, out_dir) for name in DIMENSIONS
    )
    sales_count, *dimensions = run_concurrently(spark, sales.count, *dimension_tasks)

    facts = sales
    for natural_key_cols, dimension in zip(DIMENSIONS.values(), dimensions):
        keyed_df = facts.withColumn("member", struct(*natural_key_cols)).drop(
            *natural_key_cols
        )
        enriched_df = skew_aware_join(
            keyed_df, dimension, ["member"], "facts", "left", spread_by=[KEY]
        )
        facts = enriched_df.drop("member", "facts")
    table = Table(spark, f"{out_dir}/fact_transactions", facts.schema)
    staged_parts = table.stage(facts)
    if set(
        table.read(staged_parts).agg(*map(count, ["*", *_DIMENSION_KEYS])).first()
    ) != {sales_count}:
        raise QualityCheckError(
            "not every transaction has exactly one member of each dimension"
        )
    table.publish(staged_parts)

    denormalized_df = table.read()
    for surrogate_key, dimension in zip(_DIMENSION_KEYS, dimensions):
        joined_df = skew_aware_join(
            denormalized_df, dimension, [surrogate_key], "facts", spread_by=[KEY]
        )
        denormalized_df = joined_df.select(*denormalized_df.columns, "member.*")
    return denormalized_df.select(*TRANSACTIONS.names, *_DIMENSION_KEYS)


def star_schema_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored table as facts with product, payment and country dimensions."""
    return load_star_schema(
        STORED_TRANSACTIONS.read(spark, data_dir), output_folder(spark, out_dir)
    )
