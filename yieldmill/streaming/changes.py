"""Track the latest state of each value from CDC events, handling late, duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldmill.history.series import VALUE_KEY
from yieldmill.ingest.changes import CHANGE_ORDER_COLUMNS, get_latest_changes
from yieldmill.sinks.table import StoredTable
from yieldmill.streaming.feeds import start_foreach_batch


class ChangeStates:
    """Upserts by change order, not write order. Deletes are kept as tombstones so stale inserts cannot restore rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.states = StoredTable(
            spark, f"{folder}/states", VALUE_KEY, precedence=CHANGE_ORDER_COLUMNS
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over `net_value_change` rows."""
        return start_foreach_batch(changes, self.process, self.folder, interval)

    def process(self, changes: DataFrame, _batch_id: int) -> None:
        """Upsert one micro-batch. The cost is independent of the table size."""
        self.states.merge(get_latest_changes(changes))

    def read(self) -> DataFrame:
        """Return the latest valid change per code and date."""
        return self.states.read()
