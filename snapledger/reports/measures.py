"""Measures shared by all reports. Sums ignore null amounts and include negative ones."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trunc, unix_date

from snapledger.functions.numbers import sum_money


def is_returned() -> Column:
    """Return the `is_returned` flag, treating null as false."""
    return coalesce("is_returned", lit(False))


def gross_revenue() -> Column:
    return sum_money("total_price")


def net_revenue() -> Column:
    return sum_money("total_price", where=~is_returned())


def returned_revenue() -> Column:
    return sum_money("total_price", where=is_returned())


def sale_month() -> Column:
    """Truncate the transaction date to the first day of its month."""
    return trunc("transaction_date", "month").alias("sale_month")


def drop_missing(sales: DataFrame, *columns: str) -> DataFrame:
    """Drop sales with a missing value in any of `columns`. The table stores missing text as ''."""
    dtypes = dict(sales.dtypes)
    for name in columns:
        sales = sales.filter(
            col(name) != "" if dtypes[name] == "string" else isnotnull(name)
        )
    return sales


def trailing_days_window(days: int | None) -> WindowSpec:
    """Return a window of `days` calendar days ending on each row's date, or cumulative if None.

    The window is unpartitioned, so use it only on small tables aggregated to one row per date.
    """
    start = Window.unboundedPreceding if days is None else 1 - days
    return Window.orderBy(unix_date("transaction_date")).rangeBetween(start, 0)
