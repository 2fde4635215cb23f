"""Respond to a stream of return requests, with exactly-once semantics across retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from yieldmill.history.series import CODE_KEY, build_factor_series, build_value_series
from yieldmill.operators.asof import AsOfIndex
from yieldmill.plans.lineage import materialize
from yieldmill.returns.requests import build_responses, get_codes_with_values
from yieldmill.sinks.table import StoredTable
from yieldmill.streaming.feeds import start_foreach_batch


class RequestResponder:
    """Responds to requests, deduplicating them against the stored responses with no time limit.

    The static tables are indexed in the job's folder and reindexed on restart only if they have changed. Each batch
    reads the index partitions covering its requests and shuffles only the as-of states near those requests.
    """

    def __init__(
        self,
        folder: str,
        net_value: DataFrame,
        adjusting_factor: DataFrame,
        fund_archives: DataFrame,
        issue_listing: DataFrame,
    ):
        self.folder = folder
        self.answers = StoredTable(net_value.sparkSession, f"{folder}/answers")
        self.history = AsOfIndex(
            CODE_KEY,
            [build_value_series(net_value), build_factor_series(adjusting_factor)],
            f"{folder}/index",
        )
        self.codes = get_codes_with_values(net_value, fund_archives, issue_listing)

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over `return_request` rows."""
        return start_foreach_batch(requests, self.process, self.folder, interval)

    def process(self, requests: DataFrame, _batch_id: int) -> None:
        """Append a response for each request in the batch that does not already have one."""
        if self.answers.exists():
            min_id, max_id = requests.agg(
                F.min("request_id"), F.max("request_id")
            ).first()
            existing_responses = self.answers.read().filter(
                col("request_id").between(min_id, max_id)
            )
            requests = requests.distinct().join(
                existing_responses, "request_id", "anti"
            )
        self.answers.merge(
            build_responses(materialize(requests), self.codes, self.history.join)
        )

    def read(self) -> DataFrame:
        """Return all stored responses."""
        return self.answers.read()
