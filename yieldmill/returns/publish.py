"""The main job end to end: extract from the SQL database, compute returns and publish them to a key-value hash."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, when

from yieldmill.ingest.extract import extract_return_inputs
from yieldmill.returns.period import ONE_MONTH, LookBack, fund_returns
from yieldmill.sinks.hashes import HashStore, publish
from yieldmill.sources.database import Database

# Existing consumers depend on this name, so it stays the same regardless of the look-back period.
DEFAULT_HASH_NAME = "oneYearLJSYL"


@dataclass(frozen=True)
class ReturnHash:
    """A hash that maps each fund code to its return as a string. Null returns are stored as empty strings."""

    store: HashStore
    name: str = DEFAULT_HASH_NAME

    def write(self, returns: DataFrame, funds: DataFrame | None = None) -> None:
        """Publish the return of each fund's smallest code, and delete the fields of any `funds` not in `returns`."""
        values = _published_values(returns)
        if funds is not None:
            values = values.join(funds, "fund_code", "full")
        self._set(values.withColumnRenamed("fund_code", "field"))

    def read(self) -> DataFrame:
        """Read the hash fields and parse each value into a numeric `ret` column."""
        return self.store.read(self.name).withColumn("ret", _parse_double("value"))

    def drift(self, returns: DataFrame) -> DataFrame:
        """Find the fields whose `published` value differs from the value expected from `returns` (`due`).

        `fault` is 'missing' if the field is not in the hash, 'orphaned' if it matches no fund, and otherwise 'stale'.
        """
        expected = _published_values(returns).selectExpr(
            "CAST(fund_code AS string) AS field", "value AS due"
        )
        published = self.store.read(self.name).selectExpr("field", "value AS published")
        drift_type = when(col("published").isNull(), "missing").when(
            col("due").isNull(), "orphaned"
        )
        mismatches = expected.join(published, "field", "full").filter(
            "published IS DISTINCT FROM due"
        )
        return mismatches.select(
            "field", drift_type.otherwise("stale").alias("fault"), "published", "due"
        )

    def repair(self, drift: DataFrame) -> None:
        """Correct only the fields listed in a materialized `drift` result. Orphaned fields are deleted."""
        self._set(drift.withColumnRenamed("due", "value"))

    def _set(self, fields: DataFrame) -> None:
        publish(fields.withColumn("hash_name", lit(self.name)), self.store)


def publish_from_database(
    database: Database,
    target: ReturnHash,
    look_back: LookBack = ONE_MONTH,
    queries: Mapping[str, str] | None = None,
) -> None:
    """Read the eight input tables once each, then compute and publish the returns. See `scan_table` for `queries`."""
    target.write(fund_returns(extract_return_inputs(database, queries), look_back))


def format_drift_report(drift: DataFrame) -> DataFrame:
    """Parse the string values of a `ReturnHash.drift` result into numeric `published_ret` and `due_ret` columns."""
    return drift.select(
        "field",
        "fault",
        *(_parse_double(name).alias(f"{name}_ret") for name in ("published", "due")),
    )


def _parse_double(column_name: str) -> Column:
    return nullif(column_name, lit("")).cast("double")


def _published_values(returns: DataFrame) -> DataFrame:
    value = coalesce(min_by("ret", "code").cast("string"), lit(""))
    return returns.groupBy("fund_code").agg(value.alias("value"))
