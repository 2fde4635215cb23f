"""Run the main returns job continuously on a stream of unit values."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from yieldmill.functions.dates import first_day
from yieldmill.history.closes import get_latest_candidates
from yieldmill.history.series import CODE_KEY, VALUE_KEY, filter_valid_values
from yieldmill.operators.latest import latest_per_key
from yieldmill.plans.joins import prefilter_facts
from yieldmill.plans.lineage import materialize
from yieldmill.returns.period import compute_look_back_periods
from yieldmill.returns.refresh import PublishedReturns
from yieldmill.returns.universe import resolve_fund_codes
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.tables import FundTables
from yieldmill.streaming.feeds import start_foreach_batch
from yieldmill.streaming.partitions import BY_CODE, month_partition_expr, read_codes


class LiveReturns:
    """Incrementally refreshes `published`. Ignores `tables.net_value` and treats the other seven tables as static.

    Stores all values partitioned by month, plus each code's monthly closing values. The closes cover a period's end
    and everything before its first month, so a batch reads only the month partitions in which its periods start.
    These are scanned once and filtered to each code's own period start month.
    """

    def __init__(self, folder: str, tables: FundTables, published: PublishedReturns):
        spark = published.table.spark
        self.folder = folder
        self.tables = tables
        self.funds = materialize(resolve_fund_codes(tables))
        self.published = published
        self.values = StoredTable(
            spark, f"{folder}/values", partition_by=month_partition_expr("end_date")
        )
        self.closes = StoredTable(
            spark,
            f"{folder}/closes",
            [*CODE_KEY, "month"],
            ["end_date", "unit_nv"],
            BY_CODE,
        )

    def start(self, values: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over `net_value` rows, first recomputing all returns if the look-back has changed."""
        if self.closes.exists() and self.closes.note() != vars(
            self.published.look_back
        ):
            closes = self.closes.read()
            # Clear the look-back metadata until the recompute finishes, so an interrupted run is not seen as current.
            self.closes.merge(closes.limit(0))
            self.published.refresh(
                replace(self.tables, net_value=self.values.read()), closes, self.funds
            )
            self.closes.merge(closes.limit(0), note=vars(self.published.look_back))
        return start_foreach_batch(
            filter_valid_values(values).select(*VALUE_KEY, "unit_nv"),
            self.process,
            self.folder,
            interval,
        )

    def process(self, values: DataFrame, _batch_id: int) -> None:
        """Store the batch and recompute returns for its codes. A replay duplicates rows but does not affect returns."""
        look_back = self.published.look_back
        self.values.merge(values)
        month = expr(self.values.partition_by).alias("month")
        close_candidates = get_latest_candidates(
            values, first_day(col("end_date"), "month"), col("unit_nv") < 0
        )
        monthly_values = materialize(close_candidates.select("*", month))
        self.closes.merge(
            latest_per_key(monthly_values, self.closes.keys, self.closes.precedence),
            note=vars(look_back),
        )

        closes = materialize(read_codes(self.closes, monthly_values).drop("month"))
        periods = compute_look_back_periods(
            closes, self.tables.fund_archives, look_back
        )
        period_starts = materialize(
            periods.selectExpr(*CODE_KEY, "period_start AS end_date")
        )
        stored_values = self.values.read(
            partitions=self.values.partitions_of(period_starts)
        ).select(*closes.columns, month)
        start_month_values = materialize(
            prefilter_facts(stored_values, period_starts.select(*CODE_KEY, month)).drop(
                "month"
            )
        )
        self.published.refresh(
            replace(self.tables, net_value=closes.unionByName(start_month_values)),
            monthly_values,
            self.funds,
        )

    def read(self) -> DataFrame:
        """Read the currently published returns."""
        return self.published.table.read()
