"""Intermediate tables materialized in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from yieldmill.plans import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yieldmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder, deleted when the `scratch_scope` or the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    cleanup = files.create_temporary_folder(spark, folder)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so long jobs don't fill the disk."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each query ends instead of waiting for garbage collection.

    Peak shuffle disk usage for a job with many materialized steps is then that of its largest step, not their sum.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once.

    Unlike a checkpoint, a Parquet table gives Catalyst accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(files.literal(folder))


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and, in the same pass, count all rows or those matching `condition`."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(df.observe(observation, count_expr.alias("n")))
    return materialized, observation.get["n"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
