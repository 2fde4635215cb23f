"""Corpus table readers and column helpers shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from yieldmill.plans import files
from yieldmill.plans.columns import unique_column_name


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return _read(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which marks a subset of documents as good (`quality` 1) or bad (0)."""
    return _read(spark, data_dir, "labels")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null text with an empty string."""
    return text_or_empty(make_valid_utf8(text))


def document_key() -> Column:
    """Build a key that identifies documents and sorts by ID (nulls last), breaking ties by text hash."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct only once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(
        files.literal(f"{files.validate_folder(data_dir)}/{table}.parquet")
    )
