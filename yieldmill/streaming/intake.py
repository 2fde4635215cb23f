"""Ingestion metrics for the value feed: counts of rows, codes, late rows and invalid rows per provider and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from yieldmill.functions.dates import to_calendar_date
from yieldmill.history.series import CODE_KEY, is_late
from yieldmill.sinks.table import StoredTable
from yieldmill.streaming.feeds import start_foreach_batch
from yieldmill.streaming.partitions import month_partition_expr

GROUP = ("intake_day", "provider")


class DailyIntake:
    """Tracks daily metrics. Each batch stores its counts per day, provider and code to keep distinct counts exact."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.arrivals = StoredTable(
            spark, f"{folder}/arrivals", partition_by=month_partition_expr("intake_day")
        )
        self.counts = StoredTable(spark, f"{folder}/counts", GROUP)

    def start(self, values: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over `net_value` rows."""
        arrivals = values.select(
            to_calendar_date(col("update_time")).alias("intake_day"),
            "provider",
            *CODE_KEY,
            (col("end_date").isNull() | col("unit_nv").isNull()).alias("unusable"),
            is_late().alias("late"),
        )
        return start_foreach_batch(arrivals, self.process, self.folder, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's counts unless it is a replay, then reaggregate its days from their month partitions."""
        if self.arrivals.note().get("batch_id") != batch_id:
            counts_by_code = batch_df.groupBy(*GROUP, *CODE_KEY).agg(
                count("*").alias("n_rows"),
                count_if("unusable").alias("n_unusable"),
                count_if("late").alias("n_late"),
            )
            self.arrivals.merge(counts_by_code, note={"batch_id": batch_id})
        # Safe to collect: at most one row per calendar day. Predicate pushdown requires a literal filter.
        month_by_day = dict(
            batch_df.selectExpr("intake_day", self.arrivals.partition_by)
            .distinct()
            .collect()
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in month_by_day) or "NULL"
        affected_rows = self.arrivals.read(
            partitions=set(month_by_day.values())
        ).filter(f"intake_day IN ({date_literals})")
        self.counts.merge(
            affected_rows.groupBy(*GROUP).agg(
                F.sum("n_rows").alias("n_rows"),
                count_distinct(*CODE_KEY).alias("n_codes"),
                F.sum("n_unusable").alias("n_unusable"),
                F.sum("n_late").alias("n_late"),
            )
        )

    def read(self) -> DataFrame:
        """Return the counts per ingestion date and provider."""
        return self.counts.read()
