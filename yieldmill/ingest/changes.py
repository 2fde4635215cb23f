"""Change data capture (CDC) for unit values: validate the change log and apply it to the stored values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from yieldmill.history.series import VALUE_KEY, filter_valid_values
from yieldmill.operators.latest import latest_per_key
from yieldmill.plans.joins import lookup_join, sparse_join
from yieldmill.plans.lineage import materialize, create_scratch_folder
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.tables import read_tables

# Operation codes in the change log, matched exactly.
INSERT, UPDATE, DELETE = "I", "U", "D"

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes that have an `end_date` and are either deletes or upserts with a non-null value."""
    change_kind = col("change_kind")
    is_valid_upsert = change_kind.isin(INSERT, UPDATE) & col("unit_nv").isNotNull()
    return changes.filter(
        col("end_date").isNotNull() & ((change_kind == DELETE) | is_valid_upsert)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per code and date, with a `deleted` flag and `unit_nv` (null for deletes)."""
    is_delete = col("change_kind") == DELETE
    value = when(~is_delete, col("unit_nv"))
    valid_changes = filter_valid_changes(changes).select(
        *VALUE_KEY,
        is_delete.alias("deleted"),
        value.alias("unit_nv"),
        "change_id",
        "changed_at",
    )
    return latest_per_key(valid_changes, VALUE_KEY, CHANGE_ORDER_COLUMNS)


def apply_changes(net_value: DataFrame, changes: DataFrame) -> DataFrame:
    """Return code, date and value after applying the changes. Valid rows with no matching change pass through."""
    latest_changes = materialize(
        get_latest_changes(changes).drop(*CHANGE_ORDER_COLUMNS)
    )
    changed_keys = latest_changes.select(*VALUE_KEY)
    unchanged = sparse_join(
        filter_valid_values(net_value),
        changed_keys,
        VALUE_KEY,
        "anti",
        skewed_like=net_value,
    )
    columns = [*VALUE_KEY, "unit_nv"]
    return unchanged.select(*columns).unionByName(
        latest_changes.filter(~col("deleted")).select(*columns)
    )


def get_values_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the unit value table: one `unit_nv` per code and date, with the `change_id` that set it, if any."""
    return StoredTable(spark, folder, VALUE_KEY)


def initialize_values_table(table: StoredTable, net_value: DataFrame) -> None:
    """Overwrite the table with the highest source value per code and date."""
    max_values = (
        filter_valid_values(net_value)
        .groupBy(*VALUE_KEY)
        .agg(F.max("unit_nv").alias("unit_nv"))
    )
    table.replace(max_values.withColumn("change_id", lit(None).cast("bigint")))


def merge_changes(table: StoredTable, changes: DataFrame) -> None:
    """Merge a change log into the table. The merge is atomic and idempotent."""
    latest_changes = get_latest_changes(changes)
    table.merge(
        latest_changes.filter(~col("deleted")).select(
            *VALUE_KEY, "unit_nv", "change_id"
        ),
        delete=latest_changes.filter("deleted"),
    )


def match_changes(changes: DataFrame, net_value: DataFrame) -> DataFrame:
    """Count the stored rows matching each change's code and date, and flag whether any has the same value.

    All joins are null-safe.
    """
    value_match_keys = [*VALUE_KEY, "unit_nv"]
    candidates = lookup_join(
        net_value,
        changes.select(*VALUE_KEY).distinct(),
        VALUE_KEY,
        "semi",
        null_safe=True,
    )
    counts_by_value = materialize(
        candidates.groupBy(*value_match_keys).agg(
            count("*").alias("n"), F.max("row_id").alias("last")
        )
    )
    counts_by_date = counts_by_value.groupBy(*VALUE_KEY).agg(
        F.sum("n").alias("n_matches"), F.max("last").alias("last_row_id")
    )

    matched = changes.select("change_id", *value_match_keys).distinct()
    for counts, join_keys in (
        (counts_by_date, VALUE_KEY),
        (counts_by_value.drop("last"), value_match_keys),
    ):
        matched = lookup_join(
            matched, counts, join_keys, "left", skewed_like=changes, null_safe=True
        )
    return matched.select(
        "change_id",
        *VALUE_KEY,
        coalesce("n_matches", lit(0)).alias("n_matches"),
        "last_row_id",
        col("n").isNotNull().alias("value_stored"),
    )


def net_value_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Initialize the unit value table, merge the change log into it and return the result."""
    net_value, changes = read_tables(spark, data_dir, "net_value", "net_value_change")
    table = get_values_table(
        spark, create_scratch_folder(spark, "values") if folder is None else folder
    )
    initialize_values_table(table, net_value)
    merge_changes(table, changes)
    return table.read()


def null_safe_change_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged change to the stored values, treating null dates as equal."""
    return match_changes(*read_tables(spark, data_dir, "net_value_change", "net_value"))
