"""How two sets of rows differ: key by key, or in the shares of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.operators.keyed import union_all
from playmart.operators.sparse import with_possible_match
from playmart.plans.staging import event_rows
from playmart.schemas import STAR_TABLES, TEXT, Table
from playmart.sources.events import user_facts
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

_IN_FIRST = "_in_first"
_PRESENCES = ("only_first", "only_second", "shared")
_TEXTS_OF_WIDE_TABLE = 5


def table_differences(
    first: DataFrame, second: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Per value column: the keys that one table lacks, the `shared` ones, and the `differing`.

    A shared key differs in a column unless all its rows agree there; null equals null. Values are
    compared by their 64-bit hashes in aggregates, so no long text is shuffled and the copies of
    a key are never paired with each other. Rows with many texts are first compared as a whole, and
    column by column only where that finds a difference.
    """
    names = [name for name in first.columns if name not in key]
    hashes = {name: F.xxhash64(name) for name in names}
    differing = F.array(*(F.count_if(F.col("shared") & F.col(name)) for name in names))
    by_column = F.map_from_arrays(F.lit(names), differing).alias("per_column")
    both = _stacked(first, second)
    if (
        sum(first.schema[name].dataType == TEXT for name in names)
        < _TEXTS_OF_WIDE_TABLE
    ):
        presences = (F.count_if(name).alias(name) for name in _PRESENCES)
        counted = _per_key(both, key, hashes).agg(*presences, by_column)
    else:
        whole = _per_key(both, key, {"_differs": F.xxhash64(*hashes.values())})
        changed = F.when(F.col("shared") & F.col("_differs"), F.struct(*key)).alias(
            "changed"
        )
        verdicts = materialize(whole.groupBy(*_PRESENCES, changed).count(), "verdicts")
        changed_keys = verdicts.filter(F.isnotnull("changed")).select("changed.*")
        suspects = with_possible_match(both, changed_keys, key, "_suspect").filter(
            "_suspect"
        )
        totals = verdicts.agg(
            *(F.zeroifnull(sum_where(F.col(n))).alias(n) for n in _PRESENCES)
        )
        counted = totals.crossJoin(_per_key(suspects, key, hashes).agg(by_column))
    per_column = counted.select(
        "*", F.explode("per_column").alias("column_name", "differing")
    )
    return per_column.select("column_name", *_PRESENCES, "differing")


def warehouse_differences(first: Warehouse, second: Warehouse) -> DataFrame:
    """The `table_differences` of all five star tables, to vet a rebuild or a change of load."""

    def compared(table: Table) -> DataFrame:
        found = table_differences(first.read(table), second.read(table), table.key)
        return found.select(F.lit(table.name).alias("table_name"), "*")

    return union_all(map(compared, STAR_TABLES))


def value_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per column, how far the shares of its values have moved. Null is a value like any other.

    `distance` is the total variation distance: the share of rows that would have to change to
    restore the earlier shares. `unseen_share` is the share of later rows whose value is new. The
    `top_mover` is the value whose share moved most, by `share_change`; ties go to the lowest.
    """
    as_text = {name: F.col(name).cast(TEXT) for name in earlier.columns}
    counts = (
        _stacked(earlier, later)
        .withColumns(as_text)
        .unpivot(_IN_FIRST, earlier.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count_if(_IN_FIRST).alias("earlier"),
            F.count_if(~F.col(_IN_FIRST)).alias("later"),
        )
    )
    # The totals are one row per column, however many values there are.
    totals = counts.groupBy("column_name").agg(
        F.sum("earlier").alias("earlier_rows"), F.sum("later").alias("later_rows")
    )
    change = F.try_divide("later", "later_rows") - F.try_divide(
        "earlier", "earlier_rows"
    )
    largest_first = F.struct(-F.abs(change), "value")
    unseen_rows = sum_where(F.col("earlier") == 0, "later")
    return (
        counts.join(F.broadcast(totals), "column_name")
        .filter("earlier_rows > 0 AND later_rows > 0")
        .groupBy("column_name")
        .agg(
            (F.sum(F.abs(change)) / 2).alias("distance"),
            (unseen_rows / F.sum("later")).alias("unseen_share"),
            F.min_by("value", largest_first).alias("top_mover"),
            F.min_by(change, largest_first).alias("share_change"),
        )
    )


def delivery_drift(songplays: DataFrame, log_records: DataFrame) -> DataFrame:
    """The `value_drift` from the stored facts to the events of a delivery.

    A producer that renames a level, loses a field or shifts its clock passes every check of types.
    """
    watched = [
        "level",
        "location",
        "user_agent",
        "artist",
        F.hour("start_time").alias("hour"),
    ]
    stored = user_facts(songplays)
    delivered = user_facts(event_rows(log_records))
    return value_drift(stored.select(watched), delivered.select(watched))


def _per_key(
    both: DataFrame, key: Sequence[str], hashes: dict[str, Column]
) -> DataFrame:
    """Which of the stacked tables hold each key, and whether its rows differ in each hash."""
    return both.groupBy(*key).agg(
        F.bool_and(_IN_FIRST).alias("only_first"),
        (~F.bool_or(_IN_FIRST)).alias("only_second"),
        (F.bool_or(_IN_FIRST) & ~F.bool_and(_IN_FIRST)).alias("shared"),
        *((F.min(value) != F.max(value)).alias(name) for name, value in hashes.items()),
    )


def _stacked(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.withColumn(_IN_FIRST, F.lit(True)).unionByName(
        second.withColumn(_IN_FIRST, F.lit(False))
    )
