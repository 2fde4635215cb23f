"""Rankings and summaries within fund types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    when,
)

from yieldmill.analytics.benchmarks import (
    TYPE_MONTH_KEYS,
    read_returns_with_fund_type,
    with_fund_type,
)
from yieldmill.functions.dates import first_day
from yieldmill.functions.numbers import round_for_ranking
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.latest import top_per_key
from yieldmill.operators.ranking import (
    median_of_positions,
    quantile_of_rank,
    compute_value_positions,
    with_rank,
)
from yieldmill.plans.lineage import materialize
from yieldmill.returns.period import (
    ONE_MONTH,
    RETURN_KEY,
    LookBack,
    join_to_funds,
    compute_look_back_returns,
)
from yieldmill.returns.universe import resolve_fund_codes
from yieldmill.sources.tables import FundTables, read_table

# A return must exceed this to count as a gain rather than as noise.
GAIN_THRESHOLD = 1e-9

SUMMARY_GROUPS = ("fund_type", "manager_id")
SUMMARY_LEVELS = {
    "type_manager": SUMMARY_GROUPS,
    "type": ("fund_type",),
    "manager": ("manager_id",),
    "all": (),
}


def rank_funds(tables: FundTables, look_back: LookBack = ONE_MONTH) -> DataFrame:
    """Rank fund returns within each fund type and period end month. Ties share a rank."""
    with_type_df = with_fund_type(
        compute_look_back_returns(tables, look_back), tables.fund_archives, "left"
    )
    returns_df = with_type_df.select(
        *CODE_KEY,
        "fund_type",
        first_day(col("period_end"), "month").alias("end_month"),
        "ret",
    )
    ranked_df = with_rank(
        materialize(join_to_funds(tables, returns_df)),
        ["fund_type", "end_month"],
        round_for_ranking(col("ret")),
    )
    return ranked_df.select(
        *RETURN_KEY,
        "fund_type",
        "end_month",
        "ret",
        (col("n_greater") + 1).alias("peer_rank"),
        col("n_total").alias("n_peers"),
        quantile_of_rank(4).alias("quartile"),
    )


def summarize_returns(returns_df: DataFrame) -> DataFrame:
    """Compute counts, mean, exact median, min and max of materialized returns at each of the `SUMMARY_LEVELS`."""
    grouping_sets = (
        struct(
            lit(level).alias("group_level"),
            *(
                when(lit(name in group_columns), col(name)).alias(name)
                for name in SUMMARY_GROUPS
            ),
        )
        for level, group_columns in SUMMARY_LEVELS.items()
    )
    keys = ["group_level", *SUMMARY_GROUPS]
    positions_df = compute_value_positions(
        returns_df.select("ret", inline(array(*grouping_sets))), keys, "ret"
    )
    n, ret = col("n"), col("ret")
    return positions_df.groupBy(*keys).agg(
        F.sum(n).alias("n_codes"),
        F.sum(when(ret > GAIN_THRESHOLD, n).otherwise(0)).alias("n_gains"),
        (F.sum(n * ret) / F.sum(n)).alias("mean_ret"),
        median_of_positions("ret").alias("median_ret"),
        F.min(ret).alias("min_ret"),
        F.max(ret).alias("max_ret"),
    )


def get_top_performers(returns_df: DataFrame, places: int = 10) -> DataFrame:
    """Select the top `places` returns per fund type and month, breaking ties by ascending code."""
    top_df = top_per_key(
        returns_df,
        TYPE_MONTH_KEYS,
        [round_for_ranking(col("ret")).desc(), col("inner_code")],
        places,
    )
    return top_df.select(*TYPE_MONTH_KEYS, "place", *CODE_KEY, "ret")


def count_quartile_transitions(returns_df: DataFrame) -> DataFrame:
    """Count month-over-month quartile transitions per fund type from materialized monthly returns."""
    quartiles_df = with_rank(
        returns_df, TYPE_MONTH_KEYS, round_for_ranking(col("ret"))
    ).withColumn("to_quartile", quantile_of_rank(4))
    month_window = Window.partitionBy(*CODE_KEY).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    counts_df = (
        quartiles_df.withColumn(
            "from_quartile", when(is_consecutive, lag("to_quartile").over(month_window))
        )
        .filter(col("from_quartile").isNotNull())
        .groupBy("fund_type", "from_quartile", "to_quartile")
        .agg(count("*").alias("n_moves"))
    )
    from_quartile_total = F.sum("n_moves").over(
        Window.partitionBy("fund_type", "from_quartile")
    )
    return counts_df.withColumn("move_share", col("n_moves") / from_quartile_total)


def peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer rank and quartile of each eligible fund's one-month return."""
    return rank_funds(FundTables.from_folder(spark, data_dir))


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main job's returns by fund type and manager, with subtotals. Codes shared by funds count once."""
    tables = FundTables.from_folder(spark, data_dir)
    reported_codes_df = (
        resolve_fund_codes(tables).select(col("code").alias("inner_code")).distinct()
    )
    returns_df = compute_look_back_returns(tables).join(
        reported_codes_df, list(CODE_KEY), "semi"
    )
    enriched_df = returns_df.join(
        read_table(spark, data_dir, "fund_archives"), list(CODE_KEY), "left"
    )
    return summarize_returns(materialize(enriched_df.select(*SUMMARY_GROUPS, "ret")))


def monthly_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List the top `places` codes by return for each fund type and calendar month."""
    return get_top_performers(read_returns_with_fund_type(spark, data_dir), places)


def quartile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure performance persistence as month-over-month transitions between return quartiles."""
    return count_quartile_transitions(
        materialize(read_returns_with_fund_type(spark, data_dir))
    )
