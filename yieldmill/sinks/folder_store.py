"""A hash store backed by a shared folder, for batch consumers and for running without a key-value server."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from yieldmill.plans import files
from yieldmill.sinks.hashes import (
    FIELD_ARROW_SCHEMA,
    FIELD_SCHEMA,
    Connector,
    HashClient,
)


class FolderStore:
    """Stores each publication as a numbered partition with one Parquet file per task. Fields are last-write-wins."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.validate_folder(folder)

    def connector(self) -> Connector:
        folder = f"{self.folder}/publication={self._last_publication() + 1:010d}"
        return partial(_open_file_client, files.qualify_path(self.spark, folder))

    def read(self, hash_name: str | None = None) -> DataFrame:
        last_publication = self._last_publication()
        if not last_publication:
            return self.spark.createDataFrame([], FIELD_SCHEMA)
        fields = self.spark.read.schema(f"{FIELD_SCHEMA}, publication bigint").parquet(
            files.literal(self.folder)
        )
        if hash_name is not None:
            fields = fields.filter(col("hash_name") == hash_name)
        if last_publication > 1:
            fields = fields.groupBy("hash_name", "field").agg(
                max_by("value", "publication").alias("value")
            )
        return fields.filter(col("value").isNotNull()).select(*FIELD_ARROW_SCHEMA.names)

    def _last_publication(self) -> int:
        last_partition = files.find_last_match(self.spark, self.folder, "publication=*")
        return int(last_partition.rpartition("=")[2]) if last_partition else 0


@contextmanager
def _open_file_client(folder_uri: str) -> Iterator[HashClient]:
    """Yield a client that writes to a temporary file, which is renamed to the task's part file on success.

    Spark readers skip the temporary file, so failed attempts are never read. The part file is named by
    partition ID, so a retry overwrites the output of an earlier attempt.
    """
    # Hadoop and Arrow use different URI schemes for S3.
    file_system, folder = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", folder_uri)
    )
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with pq.ParquetWriter(
        temp_path, FIELD_ARROW_SCHEMA, filesystem=file_system
    ) as writer:
        yield writer.write_batch
    file_system.move(
        temp_path, f"{folder}/part-{TaskContext.get().partitionId():06d}.parquet"
    )
