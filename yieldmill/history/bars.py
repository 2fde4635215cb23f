"""Open, high, low and close (OHLC) bars, built by pairwise merging."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from yieldmill.functions.dates import first_day
from yieldmill.history.series import CODE_KEY, filter_valid_values
from yieldmill.operators.reduce import combine_by_key
from yieldmill.sources.schemas import TIMESTAMP, UNIT_VALUE
from yieldmill.sources.tables import read_table

BAR_TIMESTAMP_COLUMNS = ("opened_at", "closed_at")
BAR_VALUE_COLUMNS = ("open_value", "high_value", "low_value", "close_value")
BAR_SCHEMA = StructType(
    [
        *(StructField(name, TIMESTAMP) for name in BAR_TIMESTAMP_COLUMNS),
        *(StructField(name, UNIT_VALUE) for name in BAR_VALUE_COLUMNS),
        StructField("n_rows", LongType()),
    ]
)


def single_bars(values: pa.RecordBatch) -> pa.RecordBatch:
    """Create an initial OHLC bar from each input row."""
    timestamps = dict.fromkeys(BAR_TIMESTAMP_COLUMNS, values["end_date"])
    prices = dict.fromkeys(BAR_VALUE_COLUMNS, values["unit_nv"])
    return pa.record_batch(
        {**timestamps, **prices, "n_rows": pa.repeat(1, len(values))}
    )


def merge_bars(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    """Merge two batches of bars row by row. Ties on the open or close timestamp resolve to the greater value."""

    def select_by_timestamp(
        timestamp_column: str,
        value_column: str,
        prefer_left: Callable[[pa.Array, pa.Array], pa.Array],
    ) -> pa.Array:
        selected_value = pc.if_else(
            prefer_left(left[timestamp_column], right[timestamp_column]),
            left[value_column],
            right[value_column],
        )
        max_value = pc.max_element_wise(left[value_column], right[value_column])
        return pc.if_else(
            pc.equal(left[timestamp_column], right[timestamp_column]),
            max_value,
            selected_value,
        )

    return pa.record_batch(
        {
            "opened_at": pc.min_element_wise(left["opened_at"], right["opened_at"]),
            "closed_at": pc.max_element_wise(left["closed_at"], right["closed_at"]),
            "open_value": select_by_timestamp("opened_at", "open_value", pc.less),
            "high_value": pc.max_element_wise(left["high_value"], right["high_value"]),
            "low_value": pc.min_element_wise(left["low_value"], right["low_value"]),
            "close_value": select_by_timestamp("closed_at", "close_value", pc.greater),
            "n_rows": pc.add(left["n_rows"], right["n_rows"]),
        }
    )


def compute_ohlc_bars(net_value: DataFrame, grain: str = "week") -> DataFrame:
    """Compute one OHLC bar per code and week, month, quarter or year from all rows with a date and a value."""
    period_column = f"{grain}_start"
    period_start = first_day(col("end_date"), grain).alias(period_column)
    values = filter_valid_values(net_value).select(
        *CODE_KEY, period_start, "end_date", "unit_nv"
    )
    return combine_by_key(
        values, [*CODE_KEY, period_column], single_bars, merge_bars, BAR_SCHEMA
    ).drop(*BAR_TIMESTAMP_COLUMNS)


def keyed_reduce_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly OHLC bars of each code's unit values."""
    return compute_ohlc_bars(read_table(spark, data_dir, "net_value"))
