"""Optimizer hints: expressions that affect the query plan without changing results."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Predicate pushdown inlines projected expressions into filters, which would re-parse a string
    for every condition on the result. Filters cannot be pushed through a generator.
    """
    return explode(array(expr))
