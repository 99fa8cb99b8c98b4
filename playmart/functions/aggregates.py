"""Custom aggregates. Like Spark's built-ins, they use partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.schemas import ARRIVAL_COLUMNS


def sum_where(condition: Column, value_col: str = "count") -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def first_by_arrival(*columns: str) -> Column:
    """Return a struct of `columns` from the group's first row in arrival order, keeping nulls."""
    return F.min_by(F.struct(*columns), F.struct(*ARRIVAL_COLUMNS))


def latest_value(column: str) -> Column:
    """Return the value at the group's highest `ts`, breaking ties by latest arrival."""
    return F.max_by(column, F.struct("ts", *ARRIVAL_COLUMNS))
