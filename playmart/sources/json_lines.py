"""Parse JSON lines, distinguishing malformed lines and type mismatches from missing values."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from playmart.functions.aggregates import sum_where
from playmart.functions.values import NAN_TEXT, first_matching_label
from playmart.schemas import ARRIVAL_COLUMNS, LOG_RECORDS, SONG_RECORDS, TEXT, struct

# Event columns whose JSON key differs from the column name.
_EVENT_JSON_KEYS = {
    "first_name": "firstName",
    "item_in_session": "itemInSession",
    "last_name": "lastName",
    "session_id": "sessionId",
    "user_agent": "userAgent",
    "user_id": "userId",
}

# Numeric fields loaded into staging. A type mismatch in any other field is just read as null.
_STAGED_EVENT_NUMERIC_COLUMNS = ("ts", "session_id", "length")
_STAGED_SONG_NUMERIC_COLUMNS = (
    "year",
    "duration",
    "artist_latitude",
    "artist_longitude",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL_FIELD = "line_seal"

# Maps the variant types that Spark infers from JSON to column types.
_COLUMN_TYPES = {
    "STRING": "string",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into log records. See `parse_records` for the two extra columns."""
    return parse_records(
        lines, LOG_RECORDS, _EVENT_JSON_KEYS, _STAGED_EVENT_NUMERIC_COLUMNS
    )


def parse_songs(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into song records. See `parse_records` for the two extra columns."""
    return parse_records(lines, SONG_RECORDS, {}, _STAGED_SONG_NUMERIC_COLUMNS)


def parse_records(
    lines: DataFrame,
    schema: StructType,
    json_keys: dict[str, str],
    checked_columns: Collection[str],
) -> DataFrame:
    """Parse each line into `schema`, keeping the raw `line` and adding an error code, `damage`.

    Unknown keys are ignored. Missing and mistyped fields are null, and string fields accept any
    value as its JSON text. `damage` is `malformed` if the line isn't exactly one object,
    `mistyped_<column>` if a numeric field in `checked_columns` has the wrong type, or else null.
    """
    keys = {
        name: json_keys.get(name, name)
        for name in schema.names
        if name not in ARRIVAL_COLUMNS
    }
    json_schema = struct(**{key: schema[name].dataType for name, key in keys.items()})
    line = F.col("line")
    typed = F.col("typed")
    raw_values = F.col("texts")
    parsed_df = with_parsed_json(lines, "typed", line, json_schema)

    # Reparse only the few lines that don't match the schema: first to read their numeric fields
    # as strings, then to recover the values that do match.
    string_schema = struct(**{keys[name]: TEXT for name in checked_columns})
    parsed_df = with_parsed_json(
        parsed_df, "texts", F.when(typed.isNull(), line), string_schema
    )
    fallback = F.from_json(
        F.when(raw_values.isNotNull(), line),
        _with_sentinel_field(json_schema),
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = parsed_df.withColumn("malformed", typed.isNull() & raw_values.isNull())
    records = parsed_df.select("*", F.inline(F.array(F.coalesce(typed, fallback))))

    error_conditions = {"malformed": F.col("malformed")} | {
        f"mistyped_{name}": F.isnull(keys[name]) & (raw_values[keys[name]] != NAN_TEXT)
        for name in checked_columns
    }
    values = (F.col(key).alias(name) for name, key in keys.items())
    return records.select(
        *ARRIVAL_COLUMNS,
        *values,
        line,
        first_matching_label(error_conditions).alias("damage"),
    )


def to_json_line(columns: Sequence[str]) -> Column:
    """Serialize a parsed record's columns as a JSON line, using the producer's key names."""
    fields = (
        F.col(n).alias(_EVENT_JSON_KEYS.get(n, n))
        for n in columns
        if n not in ARRIVAL_COLUMNS
    )
    return F.to_json(F.struct(*fields))


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into `output_column`; null unless it is exactly one object matching `schema`.

    Spark's parser stops after the first value and would accept `{...} junk`. To detect this, the
    text is wrapped in an array between two sentinel objects containing its hash. The parsed array
    must contain exactly one value between those sentinels.
    """
    schema = _with_sentinel_field(schema) if isinstance(schema, StructType) else schema
    text_hash = F.xxhash64(text).cast(TEXT)
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, struct(items=ArrayType(schema), damage=TEXT), _STRICT_JSON_OPTIONS
    )
    items = F.col("_parsed.items")
    first, last = (
        F.get(items, index)[_SENTINEL_FIELD].try_cast(TEXT) for index in (0, 2)
    )
    is_valid = (
        F.isnull("_parsed.damage")
        & (F.size(items) == 3)
        & (first == text_hash)
        & (last == first)
    )
    # The generator makes Spark parse the text once, however many later filters use the result.
    parsed_df = df.withColumn("_parsed", F.explode_outer(F.array(parsed)))
    return parsed_df.withColumn(output_column, F.when(is_valid, F.get(items, 1))).drop(
        "_parsed"
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer a common type and count the non-null values for each source and top-level field."""
    parsed_df = with_parsed_json(
        lines, "object", F.col("line"), MapType(TEXT, VariantType())
    )
    entries = F.map_entries("object")
    # If a line has duplicate keys, keep the last value.
    keys = F.map_keys("object")
    last_entries = F.filter(
        entries,
        lambda entry, i: i
        == F.size(keys) - F.array_position(F.reverse(keys), entry.key),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    fields_df = parsed_df.select(
        "source", F.inline(F.when(has_duplicates, last_entries).otherwise(entries))
    )

    type_counts = (
        fields_df.withColumn("variant_type", F.schema_of_variant("value"))
        .groupBy("source", F.col("key").alias("field"), "variant_type")
        .count()
        .withColumn("kind", _column_type(F.col("variant_type")))
    )
    observed_types = F.collect_set("kind")
    inferred_type = (
        F.when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("source", "field").agg(
        inferred_type.alias("inferred_type"),
        sum_where(F.isnotnull("kind")).alias("filled"),
    )


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read non-hidden JSON files with schema inference, for exploration."""
    return spark.read.json(path, recursiveFileLookup=True, pathGlobFilter="*.json")


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_FIELD, TEXT)])


def _column_type(variant_type: Column) -> Column:
    """Map a variant type to a column type, e.g. DECIMAL(8,5) to double. JSON null maps to null."""
    type_map = F.map_from_arrays(
        F.lit(list(_COLUMN_TYPES)), F.lit(list(_COLUMN_TYPES.values()))
    )
    return F.try_element_at(type_map, F.regexp_extract(variant_type, "^[A-Z]+", 0))
