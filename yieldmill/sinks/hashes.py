"""Publish to key-value hashes. Executors write directly to the store through a pluggable client."""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

FIELD_SCHEMA = "hash_name string, field string, value string"
FIELD_ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("hash_name", "field", "value")]
)

# Upserts the fields in a batch and leaves all others unchanged. A null value deletes its field.
HashClient = Callable[[pa.RecordBatch], None]
Connector = Callable[[], AbstractContextManager[HashClient]]


class HashStore(Protocol):
    """A store of named hashes, each mapping fields to string values."""

    def connector(self) -> Connector:
        """Return a factory that is sent to the executors, where each task opens a client. Called once per `publish`."""

    def read(self, hash_name: str | None = None) -> DataFrame:
        """Read the given hash, or all hashes by default, as rows of `hash_name`, `field` and `value`."""


def publish(fields: DataFrame, store: HashStore) -> None:
    """Write rows of `hash_name`, `field` and `value` to the store. A null value deletes the field.

    `fields` must have at most one row per hash field. Writes are idempotent, so task retries and job reruns are safe.
    """
    connect = store.connector()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_fields = 0
        with connect() as write_batch:
            for batch in batches:
                write_batch(batch.cast(FIELD_ARROW_SCHEMA))
                n_fields += len(batch)
        yield pa.record_batch({"n_fields": [n_fields]})

    string_fields = fields.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in FIELD_ARROW_SCHEMA.names)
    )
    partition_counts = string_fields.mapInArrow(
        write_partition, "n_fields bigint"
    ).collect()
    logger.info(
        "published %d fields", sum(n_fields for (n_fields,) in partition_counts)
    )
