"""Map scanned rows to typed records."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, struct, udf


def map_rows(
    df: DataFrame, mapper: Callable[[Column], Column], schema: str
) -> DataFrame:
    """Map each row, passed as a struct, to a struct with the fields of `schema`, matched by position.

    Rows for which `mapper` returns null are dropped.
    """
    record = mapper(struct("*")).cast(f"struct<{schema}>")
    # The explode blocks filter pushdown, which would otherwise evaluate the mapper twice.
    mapped_df = df.select(explode(array(record)).alias("record"))
    return mapped_df.filter(col("record").isNotNull()).select("record.*")


def map_rows_in_python(
    df: DataFrame, mapper: Callable[[Row], Any], schema: str
) -> DataFrame:
    """Apply `map_rows` with a Python UDF from `Row` to a tuple or `None`, when column expressions are not enough."""
    return map_rows(df, udf(mapper, f"struct<{schema}>", useArrow=True), schema)
