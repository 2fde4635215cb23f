"""Close-to-close log returns ("moves") of each code and of its peer group over the same period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    log1p,
    try_divide,
    when,
)

from yieldmill.functions.numbers import clip
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize

# Closes at most this many days apart count as consecutive trading days, allowing for a long weekend.
MAX_DAILY_GAP = 4

# Daily log returns are clipped to this magnitude in the peer index, so that mistyped values cannot distort it.
MAX_DAILY_MOVE = 0.05


def with_peer_moves(closes: DataFrame, group_col: str) -> DataFrame:
    """Add log-scale columns to `compute_daily_closes` output with a non-null `group_col`. The input is read twice.

    `move` is the code's log return over the `days` since its previous close. `peer_level` is an index of the
    group's daily-reporting codes, and `peer_move` is its change over the same days, so that codes that report
    daily, weekly and monthly can all be compared with it.
    """
    moves = closes.withColumns(
        {"move": log1p("ret"), "days": datediff("value_day", "prev_day")}
    )
    # Decimal sums are exact, so the index does not depend on how the rows are partitioned.
    daily_move = when(
        col("days") <= MAX_DAILY_GAP, clip(col("move"), MAX_DAILY_MOVE)
    ).cast("decimal(8,7)")
    mean_move = coalesce(
        try_divide(F.sum(daily_move).cast("double"), count(daily_move)), lit(0.0)
    )
    daily_means = moves.groupBy(group_col, "value_day").agg(mean_move.alias("step"))
    level = F.sum("step").over(Window.partitionBy(group_col).orderBy("value_day"))
    peer_index = materialize(
        daily_means.select(group_col, "value_day", level.alias("peer_level"))
    )
    with_level = lookup_join(moves, peer_index, [group_col, "value_day"])
    with_prev_level = lookup_join(
        with_level,
        peer_index.toDF(group_col, "prev_day", "prev_level"),
        [group_col, "prev_day"],
        "left",
    )
    return with_prev_level.withColumn(
        "peer_move", col("peer_level") - col("prev_level")
    ).drop("prev_level")
