"""Incremental refresh of stored and published returns, recomputing only the codes whose values changed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from yieldmill.history.series import CODE_KEY
from yieldmill.ingest.changes import apply_changes, filter_valid_changes
from yieldmill.plans.joins import lookup_join, prefilter_facts
from yieldmill.plans.lineage import materialize, create_scratch_folder
from yieldmill.returns.period import (
    ONE_MONTH,
    RETURN_KEY,
    LookBack,
    fund_returns,
    returns_table,
)
from yieldmill.returns.publish import ReturnHash
from yieldmill.returns.universe import resolve_fund_codes
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.tables import FundTables, read_table


@dataclass(frozen=True)
class PublishedReturns:
    """A returns table and its published hash, kept in sync."""

    table: StoredTable
    hash: ReturnHash
    look_back: LookBack = ONE_MONTH

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "PublishedReturns":
        """Create an instance that stores both the table and the hash under `folder`."""
        return cls(
            returns_table(spark, f"{folder}/returns"),
            ReturnHash(FolderStore(spark, f"{folder}/hashes")),
        )

    def rebuild(self, tables: FundTables) -> None:
        """Compute, publish and store all returns. The table commits last, so a commit implies the hash was written."""
        self.table.replace(
            fund_returns(tables, self.look_back), before_commit=self.hash.write
        )

    def apply(self, tables: FundTables, changes: DataFrame) -> None:
        """Apply a pending change log to the unit values in `tables`, then `refresh` the affected codes."""
        updated_tables = tables.derived(
            net_value=apply_changes(tables.net_value, changes)
        )
        self.refresh(updated_tables, filter_valid_changes(changes))

    def refresh(
        self, tables: FundTables, changes: DataFrame, funds: DataFrame | None = None
    ) -> None:
        """Recompute the returns of the codes in `changes`. `tables` must already contain their new values.

        The rows to rewrite are selected by code, not by diffing against the stored rows, so a refresh that
        fails between the table write and the hash write is completed by rerunning it. Callers that refresh
        often can pass the materialized result of `resolve_fund_codes` as `funds`.
        """
        changed_codes = changes.select(col("inner_code").alias("code")).distinct()
        funds = materialize(resolve_fund_codes(tables)) if funds is None else funds
        affected_funds = materialize(
            lookup_join(funds, changed_codes, ["code"], "semi")
        )
        affected_codes = materialize(
            affected_funds.select(col("code").alias("inner_code")).distinct()
        )
        # Only codes in `issue_listing` get a period, so an approximate filter is enough for the two large fact tables.
        filtered_tables = tables.derived(
            net_value=prefilter_facts(tables.net_value, affected_codes),
            adjusting_factor=prefilter_facts(tables.adjusting_factor, affected_codes),
            issue_listing=materialize(
                tables.issue_listing.join(affected_codes, list(CODE_KEY), "semi")
            ),
        )
        self.table.merge(
            fund_returns(filtered_tables, self.look_back, affected_funds),
            delete=affected_funds,
        )

        fund_codes = affected_funds.select("fund_code").distinct()
        self.hash.write(
            self.table.read(lambda df: df.join(fund_codes, "fund_code", "semi")),
            fund_codes,
        )


def compare_returns(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Classify the outcome of a refresh for each fund and code as 'added', 'removed', 'refreshed' or 'kept'."""
    old_returns = before.select(
        *RETURN_KEY, col("ret").alias("old_ret"), lit(True).alias("existed")
    )
    changed_codes = changes.select(
        col("inner_code").alias("code"), lit(True).alias("changed")
    ).distinct()
    action = (
        when(col("existed").isNull(), "added")
        .when(col("period_end").isNull(), "removed")
        .when(col("changed"), "refreshed")
        .otherwise("kept")
    )
    joined = lookup_join(
        old_returns.join(after, list(RETURN_KEY), "full"),
        changed_codes,
        ["code"],
        "left",
        skewed_like=before,
    )
    return joined.select(
        *RETURN_KEY, action.alias("action"), "old_ret", "period_end", "ret"
    )


def period_return_refresh(
    spark: SparkSession, data_dir: str, target: PublishedReturns | None = None
) -> DataFrame:
    """Publish all returns, apply the change log incrementally, and report the outcome for each return."""
    target = target or PublishedReturns.in_folder(
        spark, create_scratch_folder(spark, "refresh")
    )
    tables = FundTables.from_folder(spark, data_dir)
    changes = read_table(spark, data_dir, "net_value_change")
    target.rebuild(tables)
    before = target.table.read()
    target.apply(tables, changes)
    return compare_returns(before, target.table.read(), filter_valid_changes(changes))
