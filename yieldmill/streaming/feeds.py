"""Helpers for streaming Parquet files from landing directories and processing each micro-batch."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldmill.plans.files import validate_folder
from yieldmill.plans.lineage import scratch_scope
from yieldmill.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from `folder` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(validate_folder(folder))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch, resuming from the checkpoint in `folder`.

    With an `interval` such as '1 minute', the query runs until stopped. Otherwise it stops after all available data.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)
        logger.info("%s has taken in batch %d", folder, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{validate_folder(folder)}/progress"
    ).start()
