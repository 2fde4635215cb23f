"""Validate and deduplicate incoming unit values into clean and quarantine tables."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from yieldmill.history.series import VALUE_KEY, filter_valid_values
from yieldmill.plans.files import validate_folder
from yieldmill.plans.lanes import highest, plan_lanes, whole
from yieldmill.plans.lineage import create_scratch_folder, union_all
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.tables import read_table


def classify_values(net_value: DataFrame) -> DataFrame:
    """Add each row's `status` and the ID of the row retained for its code and date.

    The row with the highest value is retained as 'loaded', with ties broken by lowest ID. Duplicates are
    'repeated' if they have the same value and 'overruled' otherwise. Invalid rows are 'no_date' or 'no_value'.
    """
    # Bitwise NOT reverses the ID order and, unlike negation, cannot overflow.
    valid_rows = filter_valid_values(net_value).withColumn(
        "claim", struct("unit_nv", bitwise_not("row_id").alias("rank"))
    )

    def compute_max_priority(window: WindowSpec) -> dict[str, Column]:
        return {"claim": F.max("claim").over(whole(window))}

    with_max_priority = union_all(
        lane.window(
            lane.take(valid_rows),
            ["row_id"],
            compute_max_priority,
            before={"claim": highest},
            after={"claim": highest},
        )
        for lane in plan_lanes(valid_rows, VALUE_KEY)
    )
    invalid_rows = net_value.filter("end_date IS NULL OR unit_nv IS NULL")
    kept_row_id = bitwise_not("claim.rank")
    status = (
        when(col("end_date").isNull(), "no_date")
        .when(col("unit_nv").isNull(), "no_value")
        .when(col("row_id") == kept_row_id, "loaded")
        .when(col("unit_nv") == col("claim.unit_nv"), "repeated")
        .otherwise("overruled")
    )
    return (
        union_all([with_max_priority, invalid_rows])
        .withColumns({"status": status, "kept_row_id": kept_row_id})
        .drop("claim")
    )


def load_values(net_value: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the `clean` and `quarantine` tables in `folder` and return them in that order.

    The clean table is an anti join against the small quarantine table, so most rows are written only once.
    """
    spark, folder = net_value.sparkSession, validate_folder(folder)
    clean, quarantine = (
        StoredTable(spark, f"{folder}/{name}", keys=["row_id"])
        for name in ("clean", "quarantine")
    )
    raw_values = net_value.select("row_id", *VALUE_KEY, "unit_nv")

    def write_clean_table(rejected: DataFrame) -> None:
        accepted = raw_values.join(rejected, "row_id", "anti")
        clean.replace(
            accepted.withColumns(
                {"status": lit("loaded"), "kept_row_id": col("row_id")}
            )
        )

    quarantine.replace(
        classify_values(raw_values).filter(col("status") != "loaded"),
        before_commit=write_clean_table,
    )
    return clean.read(), quarantine.read()


def net_value_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the raw unit values and return the union of the clean and quarantine tables."""
    folder = create_scratch_folder(spark, "load") if folder is None else folder
    return union_all(load_values(read_table(spark, data_dir, "net_value"), folder))
