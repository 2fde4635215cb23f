"""Data quality and timeliness metrics for unit value providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from yieldmill.functions.dates import first_day
from yieldmill.history.series import is_late
from yieldmill.ingest.load import classify_values
from yieldmill.sources.tables import read_table


def score_providers(net_value: DataFrame) -> DataFrame:
    """Count rows by load status, along with late-arriving rows, per provider and delivery quarter.

    `fault_share` is the fraction of rows that are unusable or superseded by another value for the same date.
    """
    status = col("status")
    quarter = first_day(col("update_time"), "quarter").alias("quarter_start")
    counts = (
        classify_values(net_value.withColumn("late", is_late()))
        .groupBy("provider", quarter)
        .agg(
            count("*").alias("n_rows"),
            count_if(status.isin("no_date", "no_value")).alias("n_unusable"),
            count_if(status == "repeated").alias("n_repeated"),
            count_if(status == "overruled").alias("n_overruled"),
            count_if("late").alias("n_late"),
        )
    )
    return counts.withColumn(
        "fault_share", (col("n_unusable") + col("n_overruled")) / col("n_rows")
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly counts of unusable, duplicate, superseded and late rows for each provider."""
    return score_providers(read_table(spark, data_dir, "net_value"))
