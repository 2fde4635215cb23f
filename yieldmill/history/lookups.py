"""Latest, as-of and point-in-time (bitemporal) lookups of unit values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from yieldmill.history.series import CODE_KEY, plan_code_lanes, build_value_series
from yieldmill.operators.asof import asof_join
from yieldmill.operators.known_asof import bitemporal_asof_join
from yieldmill.operators.latest import latest_per_key
from yieldmill.plans.joins import lookup_join
from yieldmill.sources.tables import read_table, read_tables


def get_values_as_of_end_date(
    requests: DataFrame, net_value: DataFrame, issue_listing: DataFrame
) -> DataFrame:
    """Return the unit value as of each request's `end_date`, falling back to par value.

    `basis` records which was used: 'value', 'par' or 'none'.
    """
    distinct_requests = requests.select("request_id", *CODE_KEY, "end_date").distinct()
    with_par = lookup_join(
        distinct_requests,
        issue_listing.select(*CODE_KEY, "par_value"),
        CODE_KEY,
        "left",
        skewed_like=requests,
    )
    value_series = build_value_series(net_value).named("value_date", "unit_nv")
    joined = asof_join(
        with_par,
        CODE_KEY,
        col("end_date"),
        [value_series],
        plan_code_lanes(requests, net_value),
    )
    basis = (
        when(col("unit_nv").isNotNull(), "value")
        .when(col("par_value").isNotNull(), "par")
        .otherwise("none")
    )
    unit_value = coalesce("unit_nv", "par_value").cast("double")
    return joined.select(
        "request_id",
        *CODE_KEY,
        "value_date",
        unit_value.alias("unit_value"),
        basis.alias("basis")
    )


def get_point_in_time_values(requests: DataFrame, net_value: DataFrame) -> DataFrame:
    """Return each request's as-of value as known at `requested_at`, and its final value based on all rows."""
    joined = bitemporal_asof_join(
        requests.select("request_id", *CODE_KEY, "end_date", "requested_at").distinct(),
        "request_id",
        CODE_KEY,
        at="end_date",
        known_at="requested_at",
        series=build_value_series(net_value),
        written_at="update_time",
        lanes=plan_code_lanes(requests, net_value),
    )
    return joined.selectExpr(
        "request_id",
        "known.end_date AS known_date",
        "known.unit_nv AS known_nv",
        "final.end_date AS final_date",
        "final.unit_nv AS final_nv",
        "known IS DISTINCT FROM final AS revised",
    )


def latest_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valuation per code, breaking ties by highest value, then highest `row_id`."""
    latest = latest_per_key(
        read_table(spark, data_dir, "net_value"),
        CODE_KEY,
        ["end_date", "unit_nv", "row_id"],
    )
    return latest.select(
        *CODE_KEY, "row_id", "end_date", "unit_nv", "provider", "update_time"
    )


def value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unit value at or before each request's `end_date`, falling back to par value."""
    return get_values_as_of_end_date(
        *read_tables(spark, data_dir, "return_request", "net_value", "issue_listing")
    )


def value_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value known at the time of each request and whether later data revised it."""
    return get_point_in_time_values(
        *read_tables(spark, data_dir, "return_request", "net_value")
    )
