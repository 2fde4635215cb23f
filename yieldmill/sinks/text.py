"""Read and write tables as plain UTF-8 text, one line per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, format_string

from yieldmill.functions.text import format_as_string, escaped
from yieldmill.plans.files import literal, validate_folder


def format_as_tsv(df: DataFrame) -> DataFrame:
    """Format each row as a tab-separated `line`, escaped so that nulls, tabs and line breaks round-trip."""
    escaped_columns = (
        escaped(format_as_string(df[i], field.dataType))
        for i, field in enumerate(df.schema)
    )
    return df.select(concat_ws("\t", *escaped_columns).alias("line"))


def format_as_tuples(df: DataFrame) -> DataFrame:
    """Format each row as a `line` like `(1,3)`."""
    return df.select(
        format_string(f"({','.join(['%s'] * len(df.columns))})", *df.columns).alias(
            "line"
        )
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a column of lines to a folder that does not exist yet, one file per partition."""
    lines_df.write.text(validate_folder(folder), lineSep="\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder into a single `line` column."""
    return spark.read.text(literal(validate_folder(folder)), lineSep="\n").toDF("line")
