r"""Read and write pipe-delimited text with `\N` for null, as used by database bulk loaders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from playmart.functions.values import first_matching_label, id_number, is_finite
from playmart.schemas import ARRIVAL_COLUMNS, BIGINT, DOUBLE, INT, TEXT, TIMESTAMP

SEPARATOR = "|"
NULL_MARKER = r"\N"

# Reason codes for lines that fail to parse.
PARSE_ERROR_REASONS = ("field_count", "bad_value")

# Backslash escapes of the SQL COPY text format, in the order they are applied. With the octal
# forms, no value contains a delimiter or line break, so files can be split at any line.
_ESCAPES = {"\\": r"\134", SEPARATOR: r"\174", "\n": r"\n", "\r": r"\r"}

_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write one escaped line per row to a new directory."""
    df.select(to_delimited_line(df.columns)).write.text(path)


def to_delimited_line(columns: Sequence[str]) -> Column:
    r"""Serialize columns as one escaped line. A value that is exactly `\N` is treated as null."""
    fields = []
    for name in columns:
        text = F.nullif(F.col(name).cast(TEXT), F.lit(NULL_MARKER))
        for char, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(escape))
        fields.append(F.coalesce(text, F.lit(NULL_MARKER)))
    return F.concat_ws(SEPARATOR, *fields)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_delimited`."""
    values = (
        _extract_field(position, escaped=True).cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    )
    return _with_fields(spark.read.text(path).toDF("line")).select(*values)


def parse_delimited(
    lines: DataFrame,
    schema: StructType,
    columns: Sequence[str] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Parse pipe-delimited lines into rows of `schema`, plus `line` and `reason` columns.

    Fields are read in schema order, or in `columns` order if given; omitted columns are null.
    Backslashes are literal unless `escaped` is set, which decodes the escapes of `write_delimited`.
    Invalid lines get a `reason` of `field_count` or `bad_value`, and null for every parsed value.
    """
    dtypes = {
        field.name: field.dataType
        for field in schema
        if field.name not in ARRIVAL_COLUMNS
    }
    columns = list(columns or dtypes)
    if len(set(columns) & set(dtypes)) != len(columns):
        raise ValueError(f"Columns must be distinct and among {', '.join(dtypes)}")

    raw_values = {
        name: _extract_field(position, escaped) for position, name in enumerate(columns)
    }
    values = {
        name: _strict_cast(raw_values.get(name, F.lit(None).cast(TEXT)), dtypes[name])
        for name in dtypes
    }
    cast_failed = F.lit(False)
    for name, text in raw_values.items():
        if dtypes[name] != TEXT:
            cast_failed |= text.isNotNull() & values[name].isNull()
    reason = first_matching_label(
        dict(zip(PARSE_ERROR_REASONS, [F.size("fields") != len(columns), cast_failed]))
    )
    parsed_columns = [
        F.when(F.isnull("reason"), value).alias(name) for name, value in values.items()
    ]
    validated_df = _with_fields(lines).withColumn("reason", reason)
    return validated_df.select(*ARRIVAL_COLUMNS, *parsed_columns, "line", "reason")


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split `line` into `fields`. The generator stops later filters from repeating the split."""
    return lines.withColumn(
        "fields", F.explode_outer(F.array(F.split("line", rf"\{SEPARATOR}")))
    )


def _extract_field(position: int, escaped: bool) -> Column:
    text = F.nullif(F.get("fields", position), F.lit(NULL_MARKER))
    if escaped:
        for char, escape in reversed(_ESCAPES.items()):
            text = F.replace(text, F.lit(escape), F.lit(char))
    return text


def _strict_cast(text: Column, dtype: DataType) -> Column:
    """Cast text to `dtype`, or null if invalid. Spark's built-in casts accept many more formats."""
    if dtype == TIMESTAMP:
        return F.when(text.rlike(_TIME_PATTERN), text.try_cast(dtype))
    if dtype in (INT, BIGINT):
        return id_number(text).try_cast(dtype)
    if dtype == DOUBLE:
        number = text.try_cast(dtype)
        return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    return text.try_cast(dtype)
