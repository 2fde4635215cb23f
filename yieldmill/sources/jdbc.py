"""Read SQL databases through Spark's built-in JDBC source. Rows never leave the JVM, and filters are pushed down."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from yieldmill.sources.database import NO_ROWS, SLICE_INDEX, Database, as_subquery

FETCH_SIZE = 10_000

# MySQL's connector buffers the entire result in memory unless the fetch size is Integer.MIN_VALUE.
MYSQL_PREFIX = "jdbc:mysql:"
MYSQL_STREAMING_FETCH_SIZE = -(2**31)
SQL_SERVER_PREFIX = "jdbc:sqlserver:"

# Skips over comments, string literals and quoted identifiers; captures parentheses and words.
_TOKEN = re.compile(
    r"""--.*|/\*(?s:.*?)\*/|'[^']*'|"[^"]*"|`[^`]*`|\[[^]]*]|([()]|[\w@#$]+)"""
)


class JdbcDatabase(Database):
    """A JDBC database. `options` are Spark JDBC options, such as `user`, `password` and `connectionProvider`."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        fetch_size = (
            MYSQL_STREAMING_FETCH_SIZE if url.startswith(MYSQL_PREFIX) else FETCH_SIZE
        )
        self.url = url
        self.options = {
            "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    def scan(
        self,
        source: str,
        predicates: Sequence[str],
        schema: StructType | None = None,
        labelled: bool = False,
    ) -> DataFrame:
        jdbc_predicates = list(predicates) or [NO_ROWS]
        df = self.spark.read.jdbc(
            self.url, source, predicates=jdbc_predicates, properties=self.options
        )
        return (
            df.select(spark_partition_id().alias(SLICE_INDEX), "*") if labelled else df
        )

    def prepare(self, sql: str) -> tuple[Database, str]:
        """Rewrite a query so that Spark can use it as a subquery, where SQL Server rejects WITH and a bare ORDER BY.

        A WITH clause is moved ahead of Spark's SELECT via `prepareQuery`. On SQL Server, a bare ORDER BY gets OFFSET 0.
        """
        sql = sql.strip().strip(";")
        tokens = _find_top_level_tokens(sql)
        if (
            self.url.startswith(SQL_SERVER_PREFIX)
            and "ORDER" in tokens
            and not tokens.keys() & {"TOP", "OFFSET"}
        ):
            sql += "\nOFFSET 0 ROWS"
        if next(iter(tokens), None) != "WITH" or "SELECT" not in tokens:
            return self, as_subquery(sql)
        cte_clause = sql[: tokens["SELECT"]]
        main_query = sql[tokens["SELECT"] :]
        return JdbcDatabase(
            self.spark, self.url, {**self.options, "prepareQuery": cte_clause}
        ), as_subquery(main_query)

    def fetch(self, sql: str) -> list[tuple]:
        return [tuple(row) for row in self.query(sql).collect()]

    def column_names(self, source: str) -> list[str]:
        return self.scan(source, [NO_ROWS]).columns

    def timestamp(self, value: datetime) -> str:
        return f"{{ts {super().timestamp(value)}}}"


def _find_top_level_tokens(sql: str) -> dict[str, int]:
    """Map each upper-cased token outside parentheses to the offset of its first occurrence, in order of appearance."""
    depth, offsets = 0, {}
    for token in _TOKEN.finditer(sql):
        if token[1] in ("(", ")"):
            depth += 1 if token[1] == "(" else -1
        elif token[1] and not depth:
            offsets.setdefault(token[1].upper(), token.start())
    return offsets
