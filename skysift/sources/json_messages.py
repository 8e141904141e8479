"""Encode and decode samples as JSON, with one object per message or per line of a file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skysift.functions.numeric import ColumnOrName, column
from skysift.schema import SAMPLE_SCHEMA, SAMPLE_FIELDS, SAMPLE_KEY
from skysift.sources.dataset import read_telemetry

# Maps current field names to the names used by older firmware.
LEGACY_FIELD_NAMES = {"flight_id": "drone_id", "timestamp": "timestamp_ms"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def payload_text(payload: ColumnOrName) -> Column:
    """Cast a binary or text payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(column(payload).cast("string"))


def with_json_object(
    messages: DataFrame, text: Column, dtype: DataType, name: str
) -> DataFrame:
    """Parse ``text`` into a new struct or map column; null unless it is exactly one JSON object.

    On its own, ``from_json`` ignores trailing content and cannot distinguish a malformed message
    from one with no known fields. Wrapping the text in an array with an empty sentinel object at
    the end fixes both. Exploding that array also stops downstream filters from reparsing the JSON.
    """
    ends_with_brace = text.endswith("}") | rtrim(text, lit(" \t\r\n")).endswith("}")
    wrapped = when(ends_with_brace, concat(lit("["), text, lit(",{}]")))
    parsed = messages.withColumn(
        name, from_json(wrapped, ArrayType(dtype), _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(
        name, explode_outer(when(size(name) == 2, F.slice(name, 1, 1)))
    )


def decode_messages(
    messages: DataFrame,
    payload: str,
    keep: Sequence[str] = (),
    schema: StructType = SAMPLE_SCHEMA,
) -> DataFrame:
    """Decode each message into a row of the ``keep`` columns followed by the sample fields.

    Keys are case-sensitive and unknown ones are ignored. A missing or mistyped field is null, and
    a malformed message produces null in every field.
    """
    return with_json_object(messages, payload_text(payload), schema, "sample").select(
        *keep, "sample.*"
    )


def decode_leniently(
    messages: DataFrame, payload: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``decode_messages``, but accept quoted numbers and legacy field names."""
    field_names = (*SAMPLE_FIELDS, *LEGACY_FIELD_NAMES.values())
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )

    def parse_field(field: StructField) -> Column:
        text = col("fields")[field.name]
        if field.name in LEGACY_FIELD_NAMES:
            text = coalesce(text, col("fields")[LEGACY_FIELD_NAMES[field.name]])
        if field.name not in SAMPLE_KEY:
            # Spark adds quotes to an unquoted NaN or Infinity when parsing it as a string.
            text = btrim(text, lit('"'))
        return text.try_cast(field.dataType).alias(field.name)

    parsed = with_json_object(messages, payload_text(payload), string_schema, "fields")
    return parsed.select(*keep, *map(parse_field, SAMPLE_SCHEMA))


def decode_json_lines(
    lines: DataFrame, schema: StructType = SAMPLE_SCHEMA
) -> DataFrame:
    """Decode each non-blank ``line`` into a sample."""
    non_blank_lines = lines.filter(~col("line").rlike(r"\A *\r?\z"))
    return decode_messages(non_blank_lines, "line", schema=schema)


def decode_json_files(
    files: DataFrame, schema: StructType = SAMPLE_SCHEMA
) -> DataFrame:
    """Parse samples from JSON Lines files, given one row per file with its text in ``content``."""
    lines = files.select(explode(split("content", "\n")).alias("line"))
    return decode_json_lines(lines, schema)


def extract_payload_keys(
    messages: DataFrame, payload: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each message into one row per top-level JSON key.

    Rows contain the ``keep`` columns, ``key_name`` and the value's JSON type as ``value_kind``.
    Duplicate keys within a message are deduplicated, keeping the last value.
    """
    # In a map of strings, "1" and 1 are indistinguishable, so prefix every string with a space.
    # If the text has no escapes, inserting a space after every quote does this much more cheaply.
    text = payload_text(payload)
    prefixed = when(
        text.contains("\\"), regexp_replace(text, _JSON_STRING_PATTERN, '" $1"')
    )
    prefixed = prefixed.otherwise(replace(text, lit('"'), lit('" ')))
    parsed = with_json_object(
        messages.select(*keep, prefixed.alias("marked")),
        col("marked"),
        MapType(StringType(), StringType()),
        "fields",
    )
    keys = map_keys("fields")
    entries = map_entries("fields")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    deduped = when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
    first_char = substring("value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return parsed.select(*keep, inline(deduped)).select(
        *keep, substr("key", lit(2)).alias("key_name"), json_type.alias("value_kind")
    )


def encode_messages(samples: DataFrame) -> DataFrame:
    """Return each sample's key, non-null field count (``fields``) and JSON message (``raw``)."""
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in SAMPLE_FIELDS)
    )
    raw_json = to_json(struct(*SAMPLE_FIELDS), {"ignoreNullFields": "true"})
    return samples.select(
        *SAMPLE_KEY, non_null_count.alias("fields"), raw_json.alias("raw")
    )


def run_encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize a dataset's samples as JSON messages for replay through ingestion."""
    return encode_messages(read_telemetry(spark, data_dir))
