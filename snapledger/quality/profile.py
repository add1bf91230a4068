"""Column and date format profiling for each snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    stack,
    trim,
    when,
)

from snapledger.contract import (
    ISO_DATE,
    MONTH_FIRST_DATE,
    TRANSACTIONS,
    Field,
    Kind,
    TableContract,
)
from snapledger.functions.dates import parse_date
from snapledger.functions.numbers import is_finite
from snapledger.functions.text import first_matching_name, trim_to_null
from snapledger.sources.tables import WIRE_TRANSACTIONS

DAY_FIRST_DATE = "d/M/yyyy"


def profile_fields(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Profile nulls, exact cardinality, string lengths and numeric ranges per snapshot and field.

    All fields are profiled in one pass. Rows are aggregated to value counts before the shuffle,
    and lengths and ranges are computed once per distinct value.
    """
    stack_expr = stack(lit(len(contract.fields)), *_build_unpivot_columns(contract))
    stack_columns = ["field_no", "text", "number"]
    value_counts = (
        records.select("snapshot_id", stack_expr.alias(*stack_columns))
        .groupBy("snapshot_id", *stack_columns)
        .agg(count("*").alias("records"))
    )

    def lookup_by_field(values_by_field: list) -> Column:
        return get(lit(values_by_field), "field_no")

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, F.col("records")).otherwise(0))

    limit = lookup_by_field([field.max_length for field in contract.fields])
    has_range = lookup_by_field(
        [field.kind is not Kind.FLAG for field in contract.fields]
    )
    is_null = isnull("text") & isnull("number")
    length = F.length(trim("text"))
    finite_value = when(has_range & is_finite(F.col("number")), F.col("number"))
    profile = value_counts.groupBy("snapshot_id", "field_no").agg(
        lookup_by_field(contract.names).alias("column_name"),
        count_records_if(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length).alias("max_length"),
        when(limit.isNotNull(), count_records_if(length > limit)).alias(
            "overlong_count"
        ),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return profile.drop("field_no")


def profile_date_formats(records: DataFrame) -> DataFrame:
    """Return the record count and date range for each snapshot and date format."""
    raw_date = F.col("text")
    grouped = records.groupBy(
        "snapshot_id", trim_to_null("transaction_date").alias("text")
    )
    parsed = grouped.agg(count("*").alias("records")).withColumns(
        {
            "iso": parse_date(raw_date, [ISO_DATE]),
            "month_first": parse_date(raw_date, [MONTH_FIRST_DATE]),
            "day_first": parse_date(raw_date, [DAY_FIRST_DATE]),
        }
    )
    date_format = first_matching_name(
        {
            "missing": raw_date.isNull(),
            "iso": isnotnull("iso"),
            "ambiguous": F.col("month_first") != F.col("day_first"),
            "month_first": isnotnull("month_first"),
            "day_first": isnotnull("day_first"),
        },
        otherwise="unreadable",
    )
    parsed_date = coalesce("iso", "month_first", "day_first")
    return parsed.groupBy("snapshot_id", date_format.alias("date_form")).agg(
        F.sum("records").alias("record_count"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every snapshot against the limits of the stored table."""
    return profile_fields(WIRE_TRANSACTIONS.read(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date formats per snapshot, including ambiguous, day-first and unparseable dates."""
    return profile_date_formats(WIRE_TRANSACTIONS.read(spark, data_dir))


def _build_unpivot_columns(contract: TableContract) -> list[Column]:
    return [
        col
        for i, field in enumerate(contract.fields)
        for col in _build_field_columns(i, field)
    ]


def _build_field_columns(
    field_index: int, field: Field
) -> tuple[Column, Column, Column]:
    value, null = F.col(field.name), lit(None)
    text, number = (
        (value, null) if field.kind in (Kind.TEXT, Kind.DATE) else (null, value)
    )
    return lit(field_index), text.cast("string"), number.cast("double")
