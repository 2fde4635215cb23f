"""Tests for query plan scalability: skew handling, broadcast size checks and scan pruning."""

import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, spark_partition_id

from tests.compare import assert_same_rows, collect_sorted_rows
from yieldmill.history.closes import daily_returns
from yieldmill.ingest.changes import apply_changes
from yieldmill.operators.asof import Series, asof_join
from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.joins import fits_broadcast, lookup_join
from yieldmill.plans.lanes import plan_lanes, cumulative_frame, total
from yieldmill.plans.lineage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    union_all,
)
from yieldmill.plans.ordering import with_prefix_sums
from yieldmill.plans.skew import HotKeys
from yieldmill.returns.period import LookBack, compute_code_returns, fund_returns
from yieldmill.returns.refresh import period_return_refresh
from yieldmill.sources.tables import FundTables

N_ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(N_ROWS, numPartitions=16).withColumn(
        "k", col("id") % 2 * (col("id") % 200)
    )


def largest_task_share(df):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), *map(count, df.columns)
    )
    return max(row.n for row in partition_counts_df.collect()) / N_ROWS


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def exchange_metrics(df, metric):
    """Return the given metric for each shuffle in the executed plan. `df` must already have been collected."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_only_dominant_key_is_detected_as_hot(skewed):
    assert collect_sorted_rows(
        skewed.filter(HotKeys.find(skewed, ["k"]).holds()).select("k").distinct()
    ) == [(0,)]
    assert not HotKeys.find(skewed, ["id"])


def test_window_distributes_hot_key_and_preserves_results(skewed):
    def running_count(window):
        return {"n": F.sum("one").over(cumulative_frame(window))}

    ones_df = skewed.withColumn("one", lit(1))
    counts_df = union_all(
        lane.window(lane.take(ones_df), ["id"], running_count, before={"one": total})
        for lane in plan_lanes(ones_df, ["k"])
    )
    assert collect_sorted_rows(counts_df.filter("k = 0").select("id", "n")) == [
        (n, n // 2 + 1) for n in range(0, N_ROWS, 2)
    ]
    assert largest_task_share(counts_df) < 0.25


@pytest.mark.parametrize("moment", ["id", "4001L", "CAST(NULL AS bigint)"])
def test_asof_join_distributes_hot_key_even_with_identical_timestamps(skewed, moment):
    sparse_series = Series(
        skewed.filter("id % 1000 = 0").selectExpr("k", "id AS d", "-id AS v"), "d", "v"
    )
    joined_df = asof_join(
        skewed.coalesce(1).withColumn("at", expr(moment)),
        ["k"],
        col("at"),
        [sparse_series],
    )
    assert joined_df.filter(
        "d IS DISTINCT FROM if(k = 0, at - at % 1000, NULL)"
    ).isEmpty()
    assert largest_task_share(joined_df) < 0.25


def test_daily_returns_use_one_shuffle_and_one_sort(spark, small_dir, capsys):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_explain_output(daily_returns(spark, small_dir), capsys),
        re.MULTILINE,
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(100).selectExpr("id AS k", "id * 2 AS twice")
    joined_df = lookup_join(skewed, lookup_df, ["k"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "k", how)
    )
    assert largest_task_share(joined_df) < 0.35


def test_lookup_join_distributes_hot_key_from_single_input_partition(spark, skewed):
    assert (
        largest_task_share(
            lookup_join(skewed.coalesce(1), spark.range(200).toDF("k"), ["k"])
        )
        < 0.3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).selectExpr("nullif(id * 20, 0) AS k")
    filtered_df = (
        spark.range(100_000)
        .selectExpr("nullif(id, 0) AS k")
        .filter(bloom_might_contain(keys_df, 5000, "k"))
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(filtered_df))
        and filtered_df.count() < 6000
    )
    assert (
        spark.range(100)
        .filter(bloom_might_contain(keys_df.limit(0), 0, "id"))
        .isEmpty()
    )


@pytest.mark.parametrize("n_periods", [6, 36])
def test_broadcast_size_estimate_is_within_factor_of_two(
    spark, medium_dir, configure, n_periods
):
    tables = FundTables.from_folder(spark, medium_dir)
    code_returns_df = compute_code_returns(
        tables, {months: LookBack(months).start() for months in range(n_periods)}
    )
    returns_df = materialize(
        code_returns_df.select(
            "inner_code", "period", "period_start", "period_end", "clamped", "ret"
        )
    )
    shuffled_df = returns_df.repartition(2)
    shuffled_df.collect()
    [actual_bytes] = exchange_metrics(shuffled_df, "dataSize")
    for threshold, should_fit in ((actual_bytes // 2, False), (actual_bytes * 2, True)):
        configure({"spark.sql.autoBroadcastJoinThreshold": str(threshold)})
        assert fits_broadcast(returns_df, tables.issue_listing, n_periods) == should_fit


def test_hot_key_detection_samples_only_stored_tables_once_each(
    spark, small_dir, as_if_large, monkeypatch
):
    original_sample = HotKeys._sample
    sample_counts = Counter()

    def sample_spy(df, keys):
        assert not re.search(
            "Join|Aggregate", df._jdf.queryExecution().optimizedPlan().toString()
        )
        sample_counts[*df.inputFiles(), *keys] += 1
        return original_sample(df, keys)

    monkeypatch.setattr(HotKeys, "_sample", sample_spy)
    period_return_refresh(spark, small_dir)
    assert set(sample_counts.values()) == {1}


def test_apply_changes_does_not_shuffle_unchanged_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    value_exprs = (
        "id AS inner_code",
        "TIMESTAMP_NTZ '2024-01-02' AS end_date",
        "1.5 AS unit_nv",
    )
    delete_exprs = (
        "'D' AS change_kind",
        "id AS change_id",
        "TIMESTAMP_NTZ '2024-02-01' AS changed_at",
    )
    remaining_df = apply_changes(
        spark.range(N_ROWS).selectExpr(*value_exprs),
        spark.range(100).selectExpr(*value_exprs, *delete_exprs),
    )
    assert sorted(row.inner_code for row in remaining_df.collect()) == list(
        range(100, N_ROWS)
    )
    assert sum(exchange_metrics(remaining_df, "shuffleRecordsWritten")) < N_ROWS / 10


def test_null_join_keys_match_only_when_null_safe(spark):
    df = spark.createDataFrame([(None,), (1,)], "k int")
    assert collect_sorted_rows(lookup_join(df, df, ["k"])) == [(1,)]
    assert collect_sorted_rows(lookup_join(df, df, ["k"], null_safe=True)) == [
        (None,),
        (1,),
    ]


def test_lookup_table_is_broadcast_only_when_small(spark, capsys):
    facts_df = spark.range(10**4).join(spark.range(10**4).hint("merge"), "id")
    assert "BroadcastExchange" in get_explain_output(
        lookup_join(facts_df, spark.range(1000), ["id"], "left"), capsys
    )
    assert "BroadcastExchange" not in get_explain_output(
        lookup_join(facts_df, spark.range(10**9), ["id"], "left"), capsys
    )


def test_fund_returns_shuffles_only_period_start_months_without_broadcast(
    spark, small_dir, configure
):
    tables = FundTables.from_folder(spark, small_dir)
    n_days = 1200
    days = explode(
        expr(f"sequence(DATE '2021-01-01', DATE '2021-01-01' + {n_days - 1})")
    )
    daily_values_df = tables.issue_listing.select(
        "inner_code", days.alias("day")
    ).selectExpr(
        "inner_code",
        "CAST(day AS timestamp_ntz) AS end_date",
        "CAST(unix_date(day) AS decimal(18, 6)) AS unit_nv",
    )
    tables = replace(tables, net_value=materialize(daily_values_df))
    broadcast_result = fund_returns(tables).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    returns_df = fund_returns(tables)
    returns_df.collect()
    assert (
        0.02
        < sum(exchange_metrics(returns_df, "shuffleRecordsWritten"))
        / tables.net_value.count()
        < 0.05
    )
    assert_same_rows(returns_df, broadcast_result)


def test_fund_returns_scans_net_value_twice_with_column_pruning(
    spark, small_dir, capsys
):
    plan = get_explain_output(
        fund_returns(FundTables.from_folder(spark, small_dir)), capsys
    )
    scans = re.findall(
        r"net_value\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert [schema for _, schema in scans] == [
        "struct<inner_code:bigint,end_date:timestamp_ntz,unit_nv:decimal(18,6)>"
    ] * 2
    assert all("IsNotNull(end_date)" in filters for filters, _ in scans)
    assert not re.search(
        "Window|Python|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_materialize_truncates_lineage_in_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "inner"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "format_string('%03d', 499 - id) AS name", "id % 7 AS n"
    )
    prefix_sums_df, totals = with_prefix_sums(df, ["name"], {"before": col("n")})
    rows = collect_sorted_rows(prefix_sums_df)
    assert [*(row[2] for row in rows), totals["before"]] == list(
        accumulate((row[1] for row in rows), initial=0)
    )
