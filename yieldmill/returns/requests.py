"""Returns for user-specified periods, using the main job's calculation without code substitution."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import (
    CODE_KEY,
    plan_code_lanes,
    build_factor_series,
    filter_valid_values,
    build_value_series,
)
from yieldmill.operators.asof import asof_join
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize
from yieldmill.returns.period import (
    adjusted_or_par,
    get_code_terms,
    clamp_to_establishment_date,
)
from yieldmill.sources.tables import read_tables

LOOKUP_INPUTS = ("net_value", "adjusting_factor", "fund_archives", "issue_listing")

# Adds the `unit_nv` and `factor` of each row's code as of the given timestamp column.
LookupFunction = Callable[[DataFrame, Column], DataFrame]


def get_codes_with_values(
    net_value: DataFrame, fund_archives: DataFrame, issue_listing: DataFrame
) -> DataFrame:
    """Materialize the codes that have a valid unit value, left-joined to their terms from `get_code_terms`."""
    codes = (
        filter_valid_values(net_value)
        .select(*CODE_KEY, lit(True).alias("has_value"))
        .distinct()
    )
    return materialize(
        codes.join(get_code_terms(fund_archives, issue_listing), list(CODE_KEY), "left")
    )


def build_responses(
    requests: DataFrame, codes: DataFrame, asof_lookup: LookupFunction
) -> DataFrame:
    """Build one response per request ID, using `codes` from `get_codes_with_values`.

    The numeric columns are null unless `status` is 'ok'. The other statuses are:

    - 'bad_request': the code or a date is null, or the start date is after the end date.
    - 'no_value': the code has no unit value on any date.
    - 'no_par': the code has no par value.
    """
    unique_requests = requests.select(
        "request_id", *CODE_KEY, "start_date", "end_date"
    ).distinct()
    is_well_formed = col("inner_code").isNotNull() & (
        col("start_date") <= col("end_date")
    )
    status = (
        when(~coalesce(is_well_formed, lit(False)), "bad_request")
        .when(col("has_value").isNull(), "no_value")
        .when(col("par_value").isNull(), "no_par")
        .otherwise("ok")
    )
    period_bounds = array(clamp_to_establishment_date(col("start_date")), "end_date")
    lookups = lookup_join(
        unique_requests, codes, CODE_KEY, "left", skewed_like=requests
    ).select(
        "request_id",
        *CODE_KEY,
        status.alias("status"),
        "par_value",
        posexplode(period_bounds).alias("side", "moment")
    )
    lookup_results = asof_lookup(lookups, col("moment"))
    adjusted_value = when(
        col("status") == "ok", adjusted_or_par(col("unit_nv"), col("factor"))
    )
    responses = lookup_results.groupBy("request_id", "status").agg(
        min_by(adjusted_value, "side").alias("adj_start"),
        max_by(adjusted_value, "side").alias("adj_end"),
    )
    return responses.withColumn("ret", simple_return(col("adj_start"), col("adj_end")))


def request_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a response for every request in the `return_request` table."""
    requests, net_value, factors, archives, listing = read_tables(
        spark, data_dir, "return_request", *LOOKUP_INPUTS
    )
    series = [build_value_series(net_value), build_factor_series(factors)]

    def asof_lookup(lookups: DataFrame, timestamp: Column) -> DataFrame:
        return asof_join(
            lookups,
            CODE_KEY,
            timestamp,
            series,
            plan_code_lanes(requests, net_value, factors),
        )

    return build_responses(
        requests, get_codes_with_values(net_value, archives, listing), asof_lookup
    )
