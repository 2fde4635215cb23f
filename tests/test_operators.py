"""Tests for the generic operators against brute-force results, using random rows with nulls, ties and key skew."""

import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, pmod, when

from tests.compare import sort_rows, collect_sorted_rows
from yieldmill.operators.asof import (
    AsOfIndex,
    Landmarks,
    Series,
    align,
    asof_lookup_per_key,
    asof_join,
)
from yieldmill.operators.graph import (
    find_ancestors,
    connected_components,
    resolve_terminal_nodes,
)
from yieldmill.operators.known_asof import bitemporal_asof_join
from yieldmill.operators.latest import latest_per_key
from yieldmill.operators.ranking import exact_median, with_rank, with_slice
from yieldmill.operators.reduce import (
    aggregate_slices,
    fold_slices,
    make_batch_merger,
    reduce_by_key,
)
from yieldmill.operators.spans import fold_spans
from yieldmill.plans.lineage import get_shared_folder

KEYS = [0] * 6 + [1, 2, 3, 4, 5, None]


def generate_random_rows(seed, n_rows, *choices):
    rng = random.Random(seed)
    return [tuple(rng.choice(options) for options in choices) for _ in range(n_rows)]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


OBSERVATIONS = generate_random_rows(
    1, 600, KEYS, [None, *range(5, 200), *[50] * 60], [None, *range(-3, 9)], range(220)
)
LOOKUPS = [
    (n, *row)
    for n, row in enumerate(
        generate_random_rows(
            2, 400, [*KEYS, 77], [None, *range(220), *[50] * 90], range(220)
        )
    )
]


def latest(key, as_of, known_at=1000):
    if key is None or as_of is None:
        return None
    candidates = (
        (d, v, w) for k, d, v, w in OBSERVATIONS if k == key and None not in (d, v)
    )
    return max(
        ((d, v) for d, v, w in candidates if d <= as_of and w <= known_at), default=None
    )


@pytest.fixture
def series(spark):
    return Series(
        spark.createDataFrame(OBSERVATIONS, "k int, d int, v int, written int"),
        "d",
        "v",
    )


@pytest.fixture
def lookups(spark):
    return spark.createDataFrame(LOOKUPS, "id int, k int, moment int, asked int")


def test_asof_join(series, lookups, at_either_size):
    actual = asof_join(lookups, ["k"], col("moment"), [series]).select("id", "d", "v")
    assert collect_sorted_rows(actual) == [
        (n, *(latest(key, as_of) or (None, None))) for n, key, as_of, _ in LOOKUPS
    ]


def test_asof_index(series, lookups, at_either_size):
    actual = (
        AsOfIndex(["k"], [series]).join(lookups, col("moment")).select("id", "d", "v")
    )
    assert collect_sorted_rows(actual) == [
        (n, *(latest(key, as_of) or (None, None))) for n, key, as_of, _ in LOOKUPS
    ]


@pytest.mark.parametrize(
    "landmarks", [None, Landmarks("some_dates", lambda as_of: as_of - pmod(as_of, 25))]
)
def test_asof_lookup_per_key(spark, series, landmarks, at_either_size):
    def get_last_date_per_bucket(key):
        dates = sorted(
            d for k, d, v, _ in OBSERVATIONS if k == key and None not in (d, v)
        )
        return list({d // 25: d for d in dates}.values())

    rows = [
        (key, 2 + 30 * key, 190, get_last_date_per_bucket(key))
        for key in (0, 1, 2, 3, 77)
    ]
    targets = spark.createDataFrame(
        rows, "k int, early int, late int, some_dates array<int>"
    )
    actual = asof_lookup_per_key(
        targets, ["k"], {"a": "early", "b": "late"}, [series], landmarks=landmarks
    )
    expected = [
        (k, latest(k, early) or (None, None), latest(k, late))
        for k, early, late, _ in rows[:-1]
    ]
    assert collect_sorted_rows(actual.select("k", "a", "b")) == expected


def test_align(spark, series, at_either_size):
    rows = generate_random_rows(3, 300, KEYS, [None, *range(220)], [None, 1, 2])
    base_series = Series(
        spark.createDataFrame(rows, "k int, day int, x int"), "day", "x"
    )
    groups = group_by_key(
        ((k, day), x) for k, day, x in rows if None not in (k, day, x)
    )
    expected = [
        (k, day, max(xs), *(latest(k, day) or (None, None)))
        for (k, day), xs in groups.items()
    ]
    assert collect_sorted_rows(align(base_series, ["k"], [series])) == sort_rows(
        expected
    )


@pytest.mark.parametrize("block_bits", [3, 9])
def test_bitemporal_asof_join(series, lookups, block_bits, at_either_size):
    actual = bitemporal_asof_join(
        lookups,
        "id",
        ["k"],
        "moment",
        "asked",
        series,
        "written",
        block_bits=block_bits,
    )
    expected = [
        (n, latest(key, as_of), latest(key, as_of, known_at))
        for n, key, as_of, known_at in LOOKUPS
    ]
    assert collect_sorted_rows(actual.select("id", "final", "known")) == expected


def test_bitemporal_asof_join_distributes_skewed_date_across_tasks(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    n_values = 20_000
    shared_dir = Path(get_shared_folder(spark))
    revisions = spark.range(n_values).selectExpr(
        "0 AS k", "50 AS d", "id AS v", "2 * id AS written"
    )
    rows = [(0, 0, 49, 90_000), (1, 0, 50, -1), (2, 0, 50, 15_001), (3, 0, 51, 90_000)]
    lookups = spark.createDataFrame(rows, "id int, k int, moment int, asked long")
    existing_files = set(shared_dir.rglob("*.parquet"))
    actual = bitemporal_asof_join(
        lookups, "id", ["k"], "moment", "asked", Series(revisions, "d", "v"), "written"
    )
    final = (50, n_values - 1)
    assert collect_sorted_rows(actual) == [
        (0, None, None),
        (1, final, None),
        (2, final, (50, 7_500)),
        (3, final, final),
    ]
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    ]
    assert max(rows_per_task) < 0.6 * n_values


def test_latest_per_key_ranks_null_last(series):
    groups = group_by_key((k, rest) for k, *rest in OBSERVATIONS)
    expected = [(k, *sort_rows(rows)[-1]) for k, rows in groups.items()]
    assert collect_sorted_rows(
        latest_per_key(series.rows, ["k"], ["d", "v"])
    ) == sort_rows(expected)


def test_median_and_rank(series, at_either_size):
    groups = group_by_key((k, d) for k, d, *_ in OBSERVATIONS if d is not None)
    medians = [
        (k, len(values), statistics.median(values)) for k, values in groups.items()
    ]
    ranks = [
        (k, d, sum(other > d for other in values), len(values))
        for k, values in groups.items()
        for d in values
    ]
    assert collect_sorted_rows(exact_median(series.rows, ["k"], "d")) == sort_rows(
        medians
    )
    assert collect_sorted_rows(
        with_rank(series.rows.select("k", "d"), ["k"], col("d"))
    ) == sort_rows(ranks)


@pytest.mark.parametrize("n_slices", [1, 7, 1000])
def test_slices_follow_sort_order_regardless_of_partitioning(lookups, n_slices):
    n = len(LOOKUPS)
    expected = [
        (row_id, i)
        for i in range(n_slices)
        for row_id in range(i * n // n_slices, (i + 1) * n // n_slices)
    ]
    assert (
        collect_sorted_rows(
            with_slice(lookups.repartition(5), "id", n_slices).select("id", "slice")
        )
        == expected
    )


@pytest.mark.parametrize(
    "key",
    ["k", "CAST(nullif(k, 1) AS double) * double('nan')", "struct(k % 2, array(k))"],
)
def test_reduce_by_key_handles_null_nan_and_nested_keys(series, key, as_if_large):
    df = series.rows.selectExpr(f"{key} AS key", "1L AS n", "written AS low")
    reducer = make_batch_merger(
        lambda a, b: {"n": a["n"] + b["n"], "low": min(a["low"], b["low"])}
    )
    expected = df.groupBy("key").agg(F.sum("n"), F.min("low"))
    assert collect_sorted_rows(
        reduce_by_key(df, ["key"], reducer).drop("key")
    ) == collect_sorted_rows(expected.drop("key"))


def test_reduce_without_key(series):
    reducer = make_batch_merger(lambda a, b: {"written": a["written"] + b["written"]})
    assert collect_sorted_rows(
        reduce_by_key(series.rows.select("written"), [], reducer)
    ) == [(sum(w for *_, w in OBSERVATIONS),)]


def test_two_stage_aggregation_matches_between_jvm_and_python(series, as_if_large):
    slices = group_by_key(((k, w % 4), w) for k, _, _, w in OBSERVATIONS)
    expected = sort_rows(
        (k, sum(v))
        for k, v in group_by_key(
            (k, max(215, *ws)) for (k, _), ws in slices.items()
        ).items()
    )
    value = col("written")
    jvm_result = aggregate_slices(
        series.rows,
        ["k"],
        value % 4,
        215,
        lambda init: greatest(init, F.max(value)),
        F.sum,
    )
    python_result = fold_slices(
        series.rows, ["k"], value % 4, value, 215, max, int.__add__, "bigint"
    )
    assert (
        collect_sorted_rows(jvm_result.select("k", "result"))
        == collect_sorted_rows(python_result)
        == expected
    )


def test_mergeable_slices_are_partially_aggregated_before_shuffle(spark, as_if_large):
    value = col("id")
    df = spark.range(1000, numPartitions=4).withColumn("k", when(value < 900, 1))
    actual = fold_slices(
        df, ["k"], value % 3, value, 898, max, int.__add__, "bigint", merge_parts=max
    )
    pre_shuffle_plan = (
        actual._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    )
    assert "MapInArrow fold(" in pre_shuffle_plan
    assert dict(actual.collect()) == {1: 898 + 898 + 899, None: 997 + 998 + 999}


def test_fold_accumulator_type_can_differ_from_value_type(spark):
    sums = fold_slices(
        spark.range(1, 6),
        [],
        col("id") % 2,
        col("id"),
        [0, 0],
        lambda acc, value: [acc[0] + value, acc[1] + 1],
        lambda a, b: [a[0] + b[0], a[1] + b[1]],
        "array<bigint>",
    )
    assert collect_sorted_rows(sums) == [([15, 5],)]


def test_resolve_terminal_nodes_handles_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(40)]
    cycles = [(100, 100), (101, 102), (102, 101), (103, 101)]
    actual = resolve_terminal_nodes(
        spark.createDataFrame(chain + cycles, "node long, next long")
    )
    assert collect_sorted_rows(actual) == [
        (node, 40, 40 - node) for node, _ in chain
    ] + [(node, None, None) for node, _ in cycles]


def test_find_ancestors_multiplies_edge_weights_and_rejects_cycles(spark):
    edges = spark.createDataFrame(
        [(node, node + 1, 2.0) for node in range(6)],
        "node long, next long, weight double",
    )
    expected = [
        (a, b, b - a, 2.0 ** (b - a), b - 1) for a in range(6) for b in range(a + 1, 7)
    ]
    assert collect_sorted_rows(find_ancestors(edges)) == expected
    with pytest.raises(ValueError, match="loop"):
        find_ancestors(edges.withColumn("next", col("next") % 3).filter("node < 3"))


def test_connected_components(spark):
    edges = generate_random_rows(
        4, 110, [None, *range(150)], [*[149] * 20, *range(150)]
    )
    roots = {node: node for node in range(150)}
    for a, b in edges:
        if a is not None:
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(actual) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.parametrize("bits", [1, 3])
def test_fold_spans_aggregates_rows_within_each_span_in_order(spark, as_if_large, bits):
    chars = "".join(map(chr, range(48, 48 + 70)))
    series = spark.createDataFrame(
        [(0, *pair) for pair in enumerate(chars)],
        "k int, position long, summary string",
    )
    bounds = [(start, stop) for start in range(71) for stop in range(71)]
    rows = [(n, 0, *span) for n, span in enumerate(bounds)]
    spans = spark.createDataFrame(rows, "id int, k int, start long, stop long")
    actual = fold_spans(
        spans, series, ["k"], lambda left, right: concat(left, right), bits
    )
    assert collect_sorted_rows(actual) == [
        (n, chars[start:stop]) for n, (start, stop) in enumerate(bounds) if start < stop
    ]


def compute_neighbour_precision(matches, vectors, k):
    """Return precision@k per point: the fraction of its returned neighbours that are in the exact top `k`."""
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -2)
    cutoffs = np.partition(similarity, -k, axis=1)[:, -k]
    assert Counter(row.id for row in matches) == dict.fromkeys(range(len(vectors)), k)
    assert [row.similarity for row in matches] == pytest.approx(
        [similarity[row.id, row.neighbour] for row in matches]
    )
    return (
        np.bincount(
            [row.id for row in matches],
            [row.similarity >= cutoffs[row.id] - 1e-9 for row in matches],
        )
        / k
    )
