"""Trading calendar lookups and daily resampling. Dates missing from the calendar are non-trading days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from yieldmill.functions.dates import EPOCH, to_calendar_date
from yieldmill.history.series import (
    CODE_KEY,
    plan_code_lanes,
    code_date_window,
    filter_valid_values,
)
from yieldmill.operators.latest import last_per_period, latest_per_key
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables


class TradingCalendar:
    """Counts trading days with a running total, so any date range needs two lookups instead of a range join."""

    def __init__(self, trading_calendar: DataFrame):
        self.open_days = trading_calendar.filter("is_open").select("calendar_date")
        first_day, last_day = self.open_days.agg(
            F.min("calendar_date"), F.max("calendar_date")
        ).first()
        self.eve: date = first_day - timedelta(days=1) if first_day else EPOCH.date()
        self.last: date = last_day or self.eve

    def count_through(self, day: date) -> Column:
        """Count the trading days up to and including `day`."""
        return (
            self.open_days.filter(col("calendar_date") <= day).agg(count("*")).scalar()
        )

    def locate(self, df: DataFrame, day: Column, output_column: str) -> DataFrame:
        """Add a struct column with `n_open` (trading days through `day`, inclusive) and `next_open` (next trading day)."""
        clamped = df.withColumn(
            "_day", greatest(least(day, lit(self.last)), lit(self.eve))
        )
        day_range = df.sparkSession.range((self.last - self.eve).days + 1)
        return lookup_join(
            clamped,
            self._index().toDF("_day", output_column),
            ["_day"],
            sized_by=day_range,
        ).drop("_day")

    def spread(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into one row per trading day (`calendar_date`) from `start` to `end`, inclusive."""
        start = greatest(start, lit(self.eve))
        end = least(end, lit(self.last))
        exploded = df.withColumn(
            "calendar_date", explode(when(start <= end, sequence(start, end)))
        )
        return exploded.join(self.open_days, "calendar_date", "semi")

    def _index(self) -> DataFrame:
        """Build a lookup table of all dates from the day before the first trading day to the last trading day.

        Its size is independent of the other tables.
        """
        sorted_days = self.open_days.agg(
            sort_array(collect_set("calendar_date")).alias("next_open")
        )
        starts = array_prepend("next_open", lit(self.eve)).alias("start")
        intervals = sorted_days.select(
            posexplode(arrays_zip(starts, "next_open")).alias("n_open", "stretch")
        )
        days = sequence(
            "stretch.start", coalesce(date_sub("stretch.next_open", 1), "stretch.start")
        )
        return intervals.select(explode(days), struct("n_open", "stretch.next_open"))


def get_last_daily_values(net_value: DataFrame) -> DataFrame:
    """Return the latest `end_date` and its `unit_nv` per code and `value_day`, breaking ties by highest value.

    Hot keys are pre-aggregated before the single shuffle by code, which later uses of `code_date_window` reuse.
    """
    values = filter_valid_values(net_value).select(
        *CODE_KEY,
        to_calendar_date(col("end_date")).alias("value_day"),
        "end_date",
        "unit_nv",
    )
    order_columns = ["end_date", "unit_nv"]
    pre_aggregated = union_all(
        (
            latest_per_key(lane.take(values), [*CODE_KEY, "value_day"], order_columns)
            if lane.is_hot
            else lane.take(values)
        )
        for lane in plan_code_lanes(net_value)
    )
    return last_per_period(pre_aggregated, CODE_KEY, "value_day", order_columns)


def forward_fill_trading_days(
    net_value: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Forward-fill each code over the trading days from its first value to its last, adding the value's age in days."""
    next_day = lead("value_day").over(code_date_window())
    intervals = get_last_daily_values(net_value).withColumn(
        "last_day", coalesce(date_sub(next_day, 1), "value_day")
    )
    return calendar.spread(intervals, col("value_day"), col("last_day")).select(
        *CODE_KEY,
        "calendar_date",
        col("end_date").alias("value_date"),
        "unit_nv",
        datediff("calendar_date", "value_day").alias("age_days"),
    )


def daily_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily, weekly and monthly series to one trading calendar by forward-filling."""
    net_value, trading_calendar = read_tables(
        spark, data_dir, "net_value", "trading_calendar"
    )
    return forward_fill_trading_days(net_value, TradingCalendar(trading_calendar))
