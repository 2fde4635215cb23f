"""A hash store backed by Redis. The `redis` package is only required where a connection is opened."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yieldmill.sinks.hashes import (
    FIELD_ARROW_SCHEMA,
    FIELD_SCHEMA,
    Connector,
    HashClient,
)
from yieldmill.sources.settings import get_required_settings

# Spark config keys for the Redis connection. Only the host is required.
HOST = "spark.redis.host"
PORT = "spark.redis.port"
PASSWORD = "spark.redis.auth"
DATABASE = "spark.redis.db"

SCAN_BATCH_SIZE = 5_000


class RedisStore:
    """A Redis `HashStore`. `connect` must return a client compatible with `redis.Redis(decode_responses=True)`."""

    def __init__(self, spark: SparkSession, connect: Callable[[], Any]):
        self.spark = spark
        self.connect = connect

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RedisStore":
        """Create a store from the session's `spark.redis.*` settings."""
        [host] = get_required_settings(spark, HOST)
        port = int(spark.conf.get(PORT, "6379"))
        database = int(spark.conf.get(DATABASE, "0"))
        return cls(
            spark,
            partial(
                _open_connection,
                host=host,
                port=port,
                db=database,
                password=spark.conf.get(PASSWORD, None),
            ),
        )

    def connector(self) -> Connector:
        return partial(_open_pipelined_client, self.connect)

    def read(self, hash_name: str | None = None) -> DataFrame:
        """Read one or all hashes. SCAN and HSCAN each use a single cursor, so reads only parallelize across hashes."""
        connect = self.connect
        single_partition = self.spark.range(1, numPartitions=1)
        if hash_name is None:
            scanned_names = single_partition.mapInArrow(
                lambda _: _list_hashes(connect), "hash_name string"
            )
            hash_names = scanned_names.repartition(
                self.spark.sparkContext.defaultParallelism, "hash_name"
            ).distinct()
        else:
            hash_names = single_partition.select(lit(hash_name).alias("hash_name"))
        fields = hash_names.mapInArrow(
            lambda batches: _read_hashes(connect, batches), FIELD_SCHEMA
        )
        # Deduplicate, because a Redis scan may return an element more than once.
        return fields.dropDuplicates(["hash_name", "field"])


def _open_connection(**address: Any) -> Any:
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "publishing to Redis needs the 'redis' package on every executor"
        ) from error
    return redis.Redis(decode_responses=True, **address)


@contextmanager
def _open_pipelined_client(connect: Callable[[], Any]) -> Iterator[HashClient]:
    def write_batch(batch: pa.RecordBatch) -> None:
        upserts = defaultdict(dict)
        deletes = defaultdict(list)
        for hash_name, field, value in zip(*batch.to_pydict().values()):
            if value is None:
                deletes[hash_name].append(field)
            else:
                upserts[hash_name][field] = value
        pipeline = connection.pipeline(transaction=False)
        for hash_name, values in upserts.items():
            pipeline.hset(hash_name, mapping=values)
        for hash_name, fields in deletes.items():
            pipeline.hdel(hash_name, *fields)
        pipeline.execute()

    with closing(connect()) as connection:
        yield write_batch


def _list_hashes(connect: Callable[[], Any]) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as connection:
        hash_names = (
            (name,)
            for name in connection.scan_iter(count=SCAN_BATCH_SIZE, _type="hash")
        )
        yield from _to_record_batches(
            hash_names, pa.schema([("hash_name", pa.string())])
        )


def _read_hashes(
    connect: Callable[[], Any], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as connection:
        hash_names = (
            name for batch in batches for name in batch["hash_name"].to_pylist()
        )
        fields = (
            (name, *entry)
            for name in hash_names
            for entry in connection.hscan_iter(name, count=SCAN_BATCH_SIZE)
        )
        yield from _to_record_batches(fields, FIELD_ARROW_SCHEMA)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, SCAN_BATCH_SIZE)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
