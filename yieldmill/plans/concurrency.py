"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool.
    """

    def run_job(item: Item) -> Result:
        # Spark resolves Python data sources through the active session, which a new thread does not inherit.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives every thread its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
        return [future.result() for future in futures]
