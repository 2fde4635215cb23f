"""Splice value histories across mergers and relaunches.

A code's own history starts on its opening day: that of its first daily close on or after establishment. Earlier
closes are ignored unless it has no others. Its predecessor is the smallest related code with an earlier opening
day, which rules out cycles. Before the opening day, the history is backfilled recursively with predecessor
closes, scaled to keep the series continuous at each splice point. A code without closes inherits the full
history of the first code with closes reached by following the smallest related code at each hop.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, min_by, when

from yieldmill.functions.dates import to_calendar_date
from yieldmill.functions.numbers import simple_return
from yieldmill.history.closes import compute_daily_closes
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.asof import Series, asof_join
from yieldmill.operators.graph import find_ancestors, resolve_terminal_nodes
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize, union_all
from yieldmill.plans.skew import get_shuffle_partitions
from yieldmill.sources.tables import read_tables


def splice_series(
    closes: DataFrame, fund_archives: DataFrame, code_relationship: DataFrame
) -> DataFrame:
    """Compute `spliced_value` and cumulative return per code and day from materialized `compute_daily_closes` output.

    `source_code` is the code that supplied the day's close, and `generation` is the number of splices since then.
    """
    opening_closes = materialize(_get_opening_closes(closes, fund_archives))
    edges = code_relationship.select(
        col("inner_code").alias("node"), col("related_inner_code").alias("next")
    )
    edges = edges.filter(col("node") != col("next")).distinct()
    spans = materialize(_build_source_spans(closes, opening_closes, edges))
    # Each span fans out to hundreds of rows in the join, so repartition even when there are few spans.
    spans = union_all([spans, _build_inherited_spans(spans, opening_closes, edges)])
    spans = spans.repartition(get_shuffle_partitions(closes.sparkSession), *CODE_KEY)

    day = col("value_day")
    source_closes = closes.select(
        col("inner_code").alias("source_code"), "value_day", "adj_close"
    )
    history = (
        lookup_join(spans, source_closes, ["source_code"])
        .filter((day >= col("from_day")) & coalesce(day < col("until_day"), lit(True)))
        .selectExpr(
            *CODE_KEY,
            "value_day",
            "adj_close * scale AS spliced_value",
            "source_code",
            "generation"
        )
    )
    first_value = first("spliced_value").over(
        Window.partitionBy(*CODE_KEY).orderBy("value_day")
    )
    return history.withColumn(
        "cumulative_ret", simple_return(first_value, col("spliced_value"))
    )


def spliced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's daily adjusted closes spliced onto those of its predecessors."""
    net_value, factors, archives, code_relationship = read_tables(
        spark,
        data_dir,
        "net_value",
        "adjusting_factor",
        "fund_archives",
        "code_relationship",
    )
    closes = compute_daily_closes(net_value, factors).select(
        *CODE_KEY, "value_day", "adj_close"
    )
    return splice_series(materialize(closes), archives, code_relationship)


def _get_opening_closes(closes: DataFrame, fund_archives: DataFrame) -> DataFrame:
    """Return the first day and adjusted close of each node's own history."""
    day = col("value_day")
    day_if_established = when(day >= to_calendar_date(col("establishment_date")), day)
    enriched_closes = closes.join(
        fund_archives.select(*CODE_KEY, "establishment_date"), list(CODE_KEY), "left"
    )
    return enriched_closes.groupBy(col("inner_code").alias("node")).agg(
        coalesce(F.min(day_if_established), F.min(day)).alias("opening_day"),
        coalesce(
            min_by("adj_close", day_if_established), min_by("adj_close", day)
        ).alias("opening_close"),
    )


def _build_source_spans(
    closes: DataFrame, opening_closes: DataFrame, edges: DataFrame
) -> DataFrame:
    """For each code with closes, build the date range and scale factor for its own history and each ancestor's."""

    def join_opening_day(df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        return lookup_join(
            df,
            opening_closes.select("node", "opening_day").toDF(join_key, output_col),
            [join_key],
        )

    candidates = join_opening_day(edges, "next", "next_day")
    candidates = lookup_join(
        candidates, opening_closes, ["node"], skewed_like=edges
    ).filter(col("next_day") < col("opening_day"))
    splice_points = materialize(
        candidates.groupBy(*opening_closes.columns).agg(
            F.min("next").alias("inner_code")
        )
    )
    predecessor_closes = Series(
        closes.join(splice_points.select(*CODE_KEY).distinct(), list(CODE_KEY), "semi"),
        "value_day",
        "adj_close",
    )
    weighted_edges = asof_join(
        splice_points, CODE_KEY, col("opening_day"), [predecessor_closes]
    ).select(
        "node",
        col("inner_code").alias("next"),
        (col("opening_close") / col("adj_close")).alias("weight"),
    )
    paths = join_opening_day(
        join_opening_day(find_ancestors(weighted_edges), "ancestor", "from_day"),
        "via",
        "until_day",
    )
    ancestor_spans = paths.drop("via").withColumnsRenamed(
        {
            "node": "inner_code",
            "ancestor": "source_code",
            "hops": "generation",
            "weight": "scale",
        }
    )
    own_spans = opening_closes.selectExpr(
        "node AS inner_code",
        "node AS source_code",
        "0 AS generation",
        "1D AS scale",
        "opening_day AS from_day",
    )
    return union_all([own_spans, ancestor_spans])


def _build_inherited_spans(
    spans: DataFrame, opening_closes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Build spans for codes without closes by copying those of the code they resolve to."""
    fallback_edges = (
        edges.groupBy("node")
        .agg(F.min("next").alias("next"))
        .join(opening_closes, "node", "anti")
    )
    resolved_codes = (
        resolve_terminal_nodes(fallback_edges)
        .dropna()
        .select("node", col("end").alias("inner_code"))
    )
    inherited_spans = lookup_join(resolved_codes, spans, CODE_KEY)
    return inherited_spans.withColumns(
        {"inner_code": col("node"), "generation": col("generation") + 1}
    ).drop("node")
