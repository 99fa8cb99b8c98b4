"""Date pruning: limit work to a delivery's dates so that run time doesn't grow with history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates of a timestamp column, which are few enough to collect."""
    dates_df = df.select(F.to_date(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in dates_df.collect())


def filter_by_dates(df: DataFrame, column: str, dates: Collection[date]) -> DataFrame:
    """Keep rows whose timestamp falls on one of `dates`. The range is pushed down to Parquet."""
    if not dates:
        return df.limit(0)
    date_col = F.to_date(column)
    date_literals = [F.expr(f"DATE'{day}'") for day in sorted(dates)]
    return df.filter(
        date_col.between(date_literals[0], date_literals[-1])
        & date_col.isin(date_literals)
    )
