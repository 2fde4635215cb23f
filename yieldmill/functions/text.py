"""Lossless string formatting of column values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    replace,
    rpad,
    split_part,
)
from pyspark.sql.types import BinaryType, DataType, TimestampNTZType, TimestampType

NULL_MARKER = "\\N"

# TSV special characters and their escape sequences. The backslash must come first to avoid double escaping.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def format_as_string(column: Column, data_type: DataType) -> Column:
    """Format a column as a string. Timestamps always have six fractional digits, and binary is hex-encoded."""
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    text = column.cast("string")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        seconds, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
        return concat(seconds, lit("."), rpad(fraction, 6, "0"))
    return text


def format_rows_as_strings(df: DataFrame) -> DataFrame:
    """Format each row as a string array, `cells`. Columns are read by position, so duplicate names are allowed."""
    renamed_df = df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
    string_columns = (
        format_as_string(col(field.name), field.dataType) for field in renamed_df.schema
    )
    return renamed_df.select(array(*string_columns).alias("cells"))


def escaped(text: Column) -> Column:
    """Escape a string for TSV output. Nulls become `NULL_MARKER`, which no escaped string can equal."""
    for character, replacement in ESCAPES:
        text = replace(text, lit(character), lit(replacement))
    return coalesce(text, lit(NULL_MARKER))
