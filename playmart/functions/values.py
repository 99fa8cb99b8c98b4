"""Helpers for cleaning and validating raw input values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"
NAN_TEXT = "NaN"

# Up to 18 digits always fit in a 64-bit integer. Unlike `$`, `\z` rejects a trailing newline.
_ID_PATTERN = r"^[0-9]{1,18}\z"


def is_play() -> Column:
    """Check whether a log record is a song play. Never returns null."""
    return F.col("page").eqNullSafe(PLAY_PAGE)


def is_empty(text: Column) -> Column:
    """Check whether `text` is an empty string. Returns false for null."""
    return text.eqNullSafe("")


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or "NaN" (loaded as null). Empty strings are not missing."""
    return text.isNull() | (text == NAN_TEXT)


def is_known(text: Column) -> Column:
    """Check that `text` is not null, empty or "NaN"."""
    return text.isNotNull() & ~text.isin("", NAN_TEXT)


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(number) < float("inf")


def id_number(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, so 0042 and 42 are the same id; otherwise return null."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def is_invalid_id(text: Column) -> Column:
    """Check whether an id is present but is not 1 to 18 digits."""
    return is_known(text) & ~text.rlike(_ID_PATTERN)


def exceeds_max_length(text: Column, max_length: int) -> Column:
    """Check whether right-trimmed `text` exceeds `max_length` code points. Never returns null."""
    return is_known(text) & (F.length(F.rtrim(text)) > max_length)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase `text` so that comparisons ignore padding and case."""
    return F.lower(F.trim(text))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def nan_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace "NaN" strings and NaN doubles with null in `columns` (default: all columns).

    Producers use both to represent missing values. Empty strings and 0 are preserved.
    """
    cleaned_columns = {}
    for name, dtype in df.dtypes:
        if columns and name not in columns:
            continue
        if dtype == "string":
            cleaned_columns[name] = F.nullif(F.col(name), F.lit(NAN_TEXT))
        elif dtype == "double":
            cleaned_columns[name] = F.nanvl(name, F.lit(None))
    return df.withColumns(cleaned_columns)
