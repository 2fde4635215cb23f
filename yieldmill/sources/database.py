"""Driver-independent interface for scanning SQL databases."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_INDEX = "slice_index"
ALL_ROWS = "1 = 1"
NO_ROWS = "1 = 0"


def as_subquery(sql: str) -> str:
    """Wrap a query as an aliased subquery that can be used in place of a table name."""
    return f"({sql.strip().rstrip(';')}\n) scanned"


class Database(ABC):
    """A database that every executor can connect to."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def scan(
        self,
        source: str,
        predicates: Sequence[str],
        schema: StructType | None = None,
        labelled: bool = False,
    ) -> DataFrame:
        """Read a table or subquery (see `as_subquery`) with one task and one database query per SQL predicate.

        A row is returned once for each predicate it matches. `schema` is used for databases that report no column
        types. If `labelled`, a leading `slice_index` column holds the index of the predicate that selected the row;
        downstream filters are then no longer pushed down to the database.
        """

    @abstractmethod
    def fetch(self, sql: str) -> list[tuple]:
        """Collect a query result that is known to be small, such as a count or a pair of bounds."""

    @abstractmethod
    def column_names(self, source: str) -> list[str]:
        """Return the column names of a table or subquery (see `as_subquery`)."""

    def query(self, sql: str, schema: StructType | None = None) -> DataFrame:
        """Run an arbitrary query in the database and stream its result through a single task."""
        database, source = self.prepare(sql)
        return database.scan(source, [ALL_ROWS], schema)

    def prepare(self, sql: str) -> tuple["Database", str]:
        """Return the database and source to use for a partitioned scan of an arbitrary query."""
        return self, as_subquery(sql)

    def timestamp(self, value: datetime) -> str:
        """Format a timestamp as a SQL literal."""
        return f"'{value.isoformat(sep=' ')}'"
