"""The main job: compute each eligible fund's cumulative return up to its latest valuation.

A period ends at the code's latest valuation and starts no earlier than its establishment date. At each boundary,
the as-of unit value (defaulting to par) is multiplied by the as-of adjustment factor (defaulting to 1).

Periods depend only on the code, so returns are computed per code and joined to funds last. The value history is
scanned twice and never fully shuffled. The first pass aggregates it to each month's last valuation date. The second
keeps only the values on the few such dates that lookups need, plus those in the months in which periods start.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from yieldmill.functions.dates import first_day, clamp_to_min, add_days, add_months
from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import (
    CODE_KEY,
    build_factor_series,
    filter_valid_values,
    build_value_series,
)
from yieldmill.operators.asof import Landmarks, asof_lookup_per_key
from yieldmill.plans.joins import fits_broadcast, lookup_join
from yieldmill.plans.lineage import materialize, create_scratch_folder
from yieldmill.returns.universe import resolve_fund_codes
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.schemas import TIMESTAMP
from yieldmill.sources.tables import FundTables, read_tables

RETURN_KEY = ("fund_code", "code")
RETURN_COLUMNS = ("period_start", "period_end", "adj_start", "adj_end", "ret")


@dataclass(frozen=True)
class LookBack:
    """A period whose start is `months` calendar months before its end, shifted by `day_offset` days."""

    months: int = 1
    day_offset: int = 0

    def __post_init__(self):
        if self.months < 0:
            raise ValueError(f"a look-back cannot have {self.months} months")

    def start(self) -> Column:
        """Return the nominal period start, relative to the `period_end` column."""
        return add_days(add_months(col("period_end"), -self.months), self.day_offset)


ONE_MONTH = LookBack()


def get_code_terms(fund_archives: DataFrame, issue_listing: DataFrame) -> DataFrame:
    """Return `par_value` and `establishment_date` for every code that has a par value."""
    codes_with_par = issue_listing.filter(col("par_value").isNotNull()).select(
        *CODE_KEY, "par_value"
    )
    return codes_with_par.join(
        fund_archives.select(*CODE_KEY, "establishment_date"), list(CODE_KEY), "left"
    )


def clamp_to_establishment_date(nominal_start: Column) -> Column:
    """Clamp a period start so it is no earlier than the `establishment_date` column."""
    return clamp_to_min(nominal_start, col("establishment_date"))


def adjusted_or_par(unit_nv: Column, factor: Column) -> Column:
    """Compute the adjusted value, defaulting a null `unit_nv` to the `par_value` column and a null `factor` to 1."""
    return coalesce(unit_nv, "par_value").cast("double") * coalesce(factor, lit(1.0))


def compute_code_returns(
    tables: FundTables, period_starts: Mapping[str | int, Column]
) -> DataFrame:
    """Compute one return per `period` label in `period_starts` for each code with a unit value and a par value.

    Start expressions may reference `period_end`, `first_value_date` and `establishment_date`. In addition to
    `RETURN_COLUMNS`, `clamped` flags starts clamped to the establishment date, and the `at_start` and `at_end`
    structs hold the matched value and factor with their dates. `par_value` is included as the fallback value.
    """
    terms = get_code_terms(tables.fund_archives, tables.issue_listing)
    periods = _summarize_valuation_dates(tables.net_value).join(terms, list(CODE_KEY))
    periods = periods.select(
        *CODE_KEY,
        "par_value",
        "period_end",
        "month_ends",
        *(
            clamp_to_establishment_date(start).alias(f"start_{label}")
            for label, start in period_starts.items()
        ),
        *(
            (clamp_to_establishment_date(start) != start).alias(f"clamped_{label}")
            for label, start in period_starts.items()
        ),
    )
    boundary_values = asof_lookup_per_key(
        periods,
        CODE_KEY,
        {
            "at_end": "period_end",
            **{f"at_start_{label}": f"start_{label}" for label in period_starts},
        },
        [
            build_value_series(tables.net_value),
            build_factor_series(tables.adjusting_factor),
        ],
        landmarks=Landmarks(
            "month_ends",
            lambda timestamp: first_day(timestamp, "month").cast(TIMESTAMP),
        ),
        sized_by=tables.issue_listing,
        skewed_like=[tables.stored.net_value, tables.stored.adjusting_factor],
    )

    def build_period_struct(label: str | int) -> Column:
        columns = {
            "period_start": f"start_{label}",
            "clamped": f"clamped_{label}",
            "at_start": f"at_start_{label}",
        }
        return struct(
            lit(label).alias("period"),
            *(col(source).alias(name) for name, source in columns.items()),
        )

    adjusted_cols = {
        f"adj_{boundary}": adjusted_or_par(
            col(f"at_{boundary}.unit_nv"), col(f"at_{boundary}.factor")
        )
        for boundary in ("start", "end")
    }
    per_period = boundary_values.select(
        *CODE_KEY,
        "par_value",
        "period_end",
        "at_end",
        inline(array(*map(build_period_struct, period_starts))),
    )
    return per_period.withColumns(
        {
            **adjusted_cols,
            "ret": simple_return(adjusted_cols["adj_start"], adjusted_cols["adj_end"]),
        }
    )


def compute_look_back_returns(
    tables: FundTables, look_back: LookBack = ONE_MONTH
) -> DataFrame:
    """Run `compute_code_returns` for a single look-back period, returning one row per code."""
    return compute_code_returns(tables, {look_back.months: look_back.start()})


def join_to_funds(
    tables: FundTables,
    per_code: DataFrame,
    funds: DataFrame | None = None,
    n_periods: int = 1,
) -> DataFrame:
    """Join each code's rows (one per period) to `funds` (default: all eligible), keyed by `fund_code` and `code`."""
    funds = resolve_fund_codes(tables) if funds is None else funds
    code_metrics = per_code.withColumnRenamed("inner_code", "code")
    if not fits_broadcast(code_metrics, tables.issue_listing, n_periods):
        # Substitution can create a hot key that no input shows, so materialize the funds and sample them directly.
        funds = materialize(funds)
    joined = lookup_join(
        funds, code_metrics, ["code"], sized_by=tables.issue_listing, times=n_periods
    )
    return joined.select(*RETURN_KEY, *code_metrics.drop("code").columns)


def fund_returns(
    tables: FundTables, look_back: LookBack = ONE_MONTH, funds: DataFrame | None = None
) -> DataFrame:
    """Compute `RETURN_COLUMNS` per fund and code. `ret` is null where the start value is zero."""
    return join_to_funds(
        tables,
        compute_look_back_returns(tables, look_back).select(*CODE_KEY, *RETURN_COLUMNS),
        funds,
    )


def returns_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores the output of `fund_returns`."""
    return StoredTable(spark, folder, RETURN_KEY)


def compute_look_back_periods(
    net_value: DataFrame, fund_archives: DataFrame, look_back: LookBack
) -> DataFrame:
    """Compute the period for each code in `net_value`, ending at its latest date even if that value is null."""
    period_ends = net_value.groupBy(*CODE_KEY).agg(
        F.max("end_date").alias("period_end")
    )
    nominal_start = look_back.start()
    clamped_start = clamp_to_establishment_date(look_back.start())
    return period_ends.join(fund_archives, list(CODE_KEY), "left").select(
        *CODE_KEY,
        "period_end",
        nominal_start.alias("nominal_start"),
        clamped_start.alias("period_start"),
        (~clamped_start.eqNullSafe(nominal_start)).alias("clamped"),
    )


def period_return(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: int = 1,
    day_offset: int = 0,
) -> DataFrame:
    """Run the main job on `data_dir`, overwrite the table at `output` with the result, and return its contents."""
    table = returns_table(
        spark, create_scratch_folder(spark, "returns") if output is None else output
    )
    table.replace(
        fund_returns(
            FundTables.from_folder(spark, data_dir), LookBack(months, day_offset)
        )
    )
    return table.read()


def period_bounds(
    spark: SparkSession, data_dir: str, months: int = 12, day_offset: int = -1
) -> DataFrame:
    """Report each code's look-back period, which by default starts one year and one day before its end."""
    net_value, fund_archives = read_tables(
        spark, data_dir, "net_value", "fund_archives"
    )
    return compute_look_back_periods(
        net_value, fund_archives, LookBack(months, day_offset)
    )


def _summarize_valuation_dates(net_value: DataFrame) -> DataFrame:
    """Return each code's first and latest valuation dates, plus its last valuation date in each calendar month."""
    monthly_bounds = (
        filter_valid_values(net_value)
        .groupBy(*CODE_KEY, first_day(col("end_date"), "month"))
        .agg(
            F.min("end_date").alias("first_date"), F.max("end_date").alias("last_date")
        )
    )
    return monthly_bounds.groupBy(*CODE_KEY).agg(
        F.min("first_date").alias("first_value_date"),
        F.max("last_date").alias("period_end"),
        collect_list("last_date").alias("month_ends"),
    )
