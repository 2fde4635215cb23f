"""Publish the latest unit value for each code to a hash store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split_part
from pyspark.sql.streaming import StreamingQuery

from yieldmill.history.series import CODE_KEY, filter_valid_values
from yieldmill.operators.latest import latest_per_key
from yieldmill.sinks.hashes import HashStore, publish
from yieldmill.sources.schemas import TIMESTAMP, UNIT_VALUE
from yieldmill.streaming.feeds import start_foreach_batch

SEPARATOR = "|"


@dataclass(frozen=True)
class LatestValues:
    """Maintains one hash field per code, encoded as `<end_date>|<unit_nv>`. Streaming state is one row per code."""

    store: HashStore
    folder: str
    hash_name: str = "nv:latest"

    def start(self, values: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over `net_value` rows."""
        valid_values = filter_valid_values(values).select(
            *CODE_KEY, "end_date", "unit_nv"
        )
        latest_values = latest_per_key(valid_values, CODE_KEY, ["end_date", "unit_nv"])
        return start_foreach_batch(latest_values, self.process, self.folder, interval)

    def process(self, latest_values: DataFrame, _batch_id: int) -> None:
        """Publish the latest value for each code updated in the batch."""
        encoded_value = concat_ws(
            SEPARATOR, col("end_date").cast("string"), col("unit_nv").cast("string")
        )
        fields = latest_values.select(
            col("inner_code").alias("field"), encoded_value.alias("value")
        )
        publish(fields.withColumn("hash_name", lit(self.hash_name)), self.store)

    def read(self) -> DataFrame:
        """Read the hash and decode it into typed columns."""
        end_date, unit_nv = (
            split_part("value", lit(SEPARATOR), lit(part)) for part in (1, 2)
        )
        return self.store.read(self.hash_name).select(
            col("field").cast("bigint").alias("inner_code"),
            end_date.cast(TIMESTAMP).alias("end_date"),
            unit_nv.cast(UNIT_VALUE).alias("unit_nv"),
        )
