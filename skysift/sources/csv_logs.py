"""Parse telemetry samples from CSV log files.

Spark's CSV reader applies one column order to all files. Columns and their order vary by firmware
version, so this module parses each file using its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from skysift.schema import SAMPLE_SCHEMA

# Matches a comma and the following cell, either quoted (with "" as an escaped quote) or unquoted.
_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN))
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )


def decode_csv_files(files: DataFrame, schema: StructType = SAMPLE_SCHEMA) -> DataFrame:
    """Parse samples from CSV files, given one row per file with its text in ``content``.

    Each non-empty line after the header produces a sample. Unknown columns and extra cells are
    ignored; a field is null if its cell is missing, empty or cannot be cast to the field's type.
    """

    def parse_field(index: int, field: StructField) -> Column:
        cell = expr(f"get(cells, positions[{index}])")
        is_string = isinstance(field.dataType, StringType)
        value = nullif(cell, lit("")) if is_string else cell.try_cast(field.dataType)
        return value.alias(field.name)

    positions = [
        array_position("header", name).cast("int") - 1 for name in schema.names
    ]
    return (
        files.select(split("content", r"\r?\n").alias("lines"))
        .withColumn("header", split_cells(col("lines")[0]))
        .select("lines", array(*positions).alias("positions"))
        # For an inner explode, Spark would add a filter that splits each file twice more.
        .select("positions", posexplode_outer("lines").alias("number", "line"))
        .filter("number > 0 AND line != ''")
        .select("positions", split_cells(col("line")).alias("cells"))
        .select(*(parse_field(index, field) for index, field in enumerate(schema)))
    )
