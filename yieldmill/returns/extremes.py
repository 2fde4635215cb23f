"""Low, high and maximum drawdown within each requested period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    posexplode,
    shiftleft,
    size,
    struct,
    when,
)

from yieldmill.history.closes import get_positive_adjusted_values
from yieldmill.history.series import CODE_KEY, plan_code_lanes
from yieldmill.operators.asof import Series, asof_join
from yieldmill.operators.spans import (
    BLOCK_BITS,
    BlockedSeries,
    fold_spans,
    group_into_blocks,
)
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lanes import Lane, cumulative_frame, total
from yieldmill.plans.lineage import materialize, union_all
from yieldmill.sources.tables import read_tables


def compute_period_extremes(
    requests: DataFrame, net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Summarize each request's path: the positive adjusted values from the one as of its start through its end.

    Ties for the low or high resolve to the earliest date. `worst_fall` is the maximum drawdown along the path.
    If the code or a date is missing, or the start is after the end, `n_values` is 0 and the other metrics are null.

    The history is shuffled at row level only once. Later shuffles move blocks containing only dates and values.
    """
    lanes = plan_code_lanes(requests, net_value, adjusting_factor)
    blocks = materialize(
        union_all(
            group_into_blocks(
                _index_adjusted_values(lane, net_value, adjusting_factor), CODE_KEY
            )
            for lane in lanes
        )
    )
    periods = (
        requests.filter("start_date <= end_date")
        .select("request_id", *CODE_KEY, "start_date", "end_date")
        .distinct()
    )
    boundaries = periods.select(
        "request_id",
        *CODE_KEY,
        posexplode(array("start_date", "end_date")).alias("side", "moment")
    )
    boundary_positions = _lookup_positions(
        boundaries, blocks, plan_code_lanes(requests, blocks)
    )
    spans = boundary_positions.groupBy(col("request_id").alias("id"), *CODE_KEY).agg(
        coalesce(min_by("position", "side"), lit(0)).alias("start"),
        (F.max("position") + 1).alias("stop"),
    )
    path_summaries = fold_spans(
        materialize(spans),
        BlockedSeries(blocks, _summarize_point),
        CODE_KEY,
        _merge_path_summaries,
    )
    results = (
        requests.select("request_id")
        .distinct()
        .join(path_summaries.toDF("request_id", "path"), "request_id", "left")
    )
    return results.select("request_id", "path.*").fillna({"n_values": 0})


def request_period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the low, high and maximum drawdown for every requested period."""
    return compute_period_extremes(
        *read_tables(spark, data_dir, "return_request", "net_value", "adjusting_factor")
    )


def _index_adjusted_values(
    lane: Lane, net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    def compute_position(window: WindowSpec) -> dict[str, Column]:
        return {"position": F.sum("one").over(cumulative_frame(window)) - 1}

    values = lane.keep(
        get_positive_adjusted_values(net_value, adjusting_factor, [lane])
    ).withColumn("one", lit(1))
    indexed_values = lane.window(
        values, ["end_date"], compute_position, before={"one": total}
    )
    return indexed_values.select(
        *CODE_KEY, "position", struct("end_date", "adjusted").alias("summary")
    )


def _lookup_positions(
    boundaries: DataFrame, blocks: DataFrame, lanes: Sequence[Lane]
) -> DataFrame:
    """Add the `position` of the value as of each `moment` by finding its block, then its offset within the block."""
    dates = col("members.end_date")
    as_of_time = col("moment")
    block_starts = Series(
        blocks.select(*CODE_KEY, "block", dates[0].alias("since")), "since", "block"
    )
    with_block = materialize(
        asof_join(boundaries, CODE_KEY, as_of_time, [block_starts], lanes).drop("since")
    )
    with_block_dates = lookup_join(
        with_block,
        blocks.select(*CODE_KEY, "block", dates.alias("dates")),
        [*CODE_KEY, "block"],
        "left",
    )
    n_at_or_before = size(F.filter("dates", lambda date: date <= as_of_time))
    return with_block_dates.withColumn(
        "position", shiftleft("block", BLOCK_BITS) + n_at_or_before - 1
    )


def _summarize_point(point: Column) -> Column:
    value, date = point["adjusted"], point["end_date"]
    return _build_path_summary(
        lit(1).cast("bigint"), value, date, value, date, lit(0.0)
    )


def _build_path_summary(*metrics: Column) -> Column:
    names = "n_values", "low_value", "low_date", "high_value", "high_date", "worst_fall"
    return struct(
        *(metric.alias(name) for metric, name in zip(metrics, names, strict=True))
    )


def _merge_path_summaries(first: Column, second: Column) -> Column:
    low_summary = when(second["low_value"] < first["low_value"], second).otherwise(
        first
    )
    high_summary = when(second["high_value"] > first["high_value"], second).otherwise(
        first
    )
    return _build_path_summary(
        first["n_values"] + second["n_values"],
        low_summary["low_value"],
        low_summary["low_date"],
        high_summary["high_value"],
        high_summary["high_date"],
        greatest(
            first["worst_fall"],
            second["worst_fall"],
            1 - second["low_value"] / first["high_value"],
        ),
    )
