"""Tests that evaluate models on held-out data and similarity searches against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.compare import collect_sorted_rows, run_duckdb_query
from tests.samples import FIRST_DAY, create_df, build_net_value_rows
from yieldmill.analytics.benchmarks import read_returns_with_fund_type
from yieldmill.history.plain_sql import MONTHLY_RETURNS
from yieldmill.models.anomalies import score_values, value_anomaly_scores
from yieldmill.models.classifier import (
    FEATURES,
    classify_codes,
    fund_type_classifier,
    predict_labels,
)
from yieldmill.models.clusters import risk_clusters
from yieldmill.models.estimate import estimate_returns, peer_return_estimate
from yieldmill.models.similar import manager_overlaps, similar_codes
from yieldmill.plans.lineage import materialize
from yieldmill.sources.tables import read_tables

JOBS = [
    fund_type_classifier,
    risk_clusters,
    peer_return_estimate,
    similar_codes,
    manager_overlaps,
    value_anomaly_scores,
]


def compute_correlations(data_dir):
    """Return the pairwise return correlations and the managers of codes eligible for similarity search."""
    sql = f"""
    SELECT inner_code, any_value(manager_id) AS manager, list(ret ORDER BY month_start) AS returns
    FROM ({MONTHLY_RETURNS}) LEFT JOIN fund_archives USING (inner_code)
    WHERE month_start BETWEEN DATE '2023-06-01' AND DATE '2024-05-01'
    GROUP BY ALL HAVING count(*) = 12 AND stddev_samp(ret) >= 1e-9
    """
    codes, managers, returns = run_duckdb_query(data_dir, sql).to_pydict().values()
    matrix = {
        code: dict(zip(codes, row)) for code, row in zip(codes, np.corrcoef(returns))
    }
    return matrix, dict(zip(codes, managers))


def compute_recall_at_k(matches, matrix, k, is_candidate):
    top_k = {
        a: sorted(r for b, r in row.items() if a != b and is_candidate(a, b))[-k:]
        for a, row in matrix.items()
    }
    for row in matches:
        assert row.inner_code != row.similar_code and is_candidate(
            row.inner_code, row.similar_code
        )
        assert row.correlation == pytest.approx(
            matrix[row.inner_code][row.similar_code], abs=1e-9
        )
    return sum(
        row.correlation >= top_k[row.inner_code][0] - 1e-9 for row in matches
    ) / sum(map(len, top_k.values()))


def test_similar_codes(spark, medium_dir):
    matrix, _ = compute_correlations(medium_dir)
    assert (
        0.9
        <= compute_recall_at_k(
            similar_codes(spark, medium_dir).collect(), matrix, 5, lambda a, b: True
        )
        <= 1
    )


def test_manager_overlaps(spark, odd_dir):
    matrix, managers = compute_correlations(odd_dir)
    matches = manager_overlaps(spark, odd_dir).collect()
    assert (
        compute_recall_at_k(
            matches,
            matrix,
            3,
            lambda a, b: managers[a] is not None and managers[a] == managers[b],
        )
        == 1
    )


def test_classifier_beats_majority_baseline_without_label_leakage(spark, medium_dir):
    net_value, factors, archives = read_tables(
        spark, medium_dir, "net_value", "adjusting_factor", "fund_archives"
    )
    rows = classify_codes(net_value, factors, archives).collect()
    labelled = [row for row in rows if row.fund_type is not None]
    [(majority_class, _)] = Counter(
        row.fund_type for row in labelled if not row.held_out
    ).most_common(1)
    held_out = [row for row in labelled if row.held_out]
    n_errors = sum(row.predicted_type != row.fund_type for row in held_out)
    assert len(held_out) >= 40 and n_errors <= 0.6 * sum(
        row.fund_type != majority_class for row in held_out
    )

    relabelled = archives.withColumn(
        "fund_type", expr("if(inner_code % 5 = 0, 'other', fund_type)")
    )
    new_predictions = classify_codes(net_value, factors, relabelled).select(
        "inner_code", "predicted_type"
    )
    assert collect_sorted_rows(new_predictions) == sorted(
        (row.inner_code, row.predicted_type) for row in rows
    )


def test_classifier_learns_classes_with_one_or_two_examples(spark):
    rng = random.Random(2)
    rows = [("common", *(rng.gauss(0, 1) for _ in FEATURES)) for _ in range(50)]
    rows += [
        ("pair", 9.0, 9.0, 9.0),
        ("pair", 9.0, 9.5, 9.0),
        ("single", -9.0, 0.0, 9.0),
    ]
    rows += [(None, 0.1, 0.2, None), (None, 8.5, 9.0, 9.5), (None, -8.0, 0.5, 9.0)]
    actual = predict_labels(
        spark.createDataFrame(rows, ["kind", *FEATURES]), "kind", lit(True)
    ).filter("kind IS NULL")
    assert collect_sorted_rows(actual.select(FEATURES[0], "predicted")) == [
        (-8.0, "single"),
        (0.1, "common"),
        (8.5, "pair"),
    ]


def test_clusters_are_compact_and_near_convergence(spark, medium_dir):
    _, *features, clusters = (
        risk_clusters(spark, medium_dir).toArrow().to_pydict().values()
    )
    points, clusters = np.array(features).T / np.std(features, axis=1), np.array(
        clusters
    )
    cluster_ids = np.unique(clusters)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, clusters)
    ]
    assert set(cluster_ids) <= set(range(8))
    assert assigned_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9


def test_estimates_beat_zero_baseline_without_target_leakage(spark, medium_dir):
    returns = materialize(read_returns_with_fund_type(spark, medium_dir, "left"))
    first_month = date(2024, 1, 1)
    rows = estimate_returns(returns, first_month).collect()
    errors, baseline_errors = zip(
        *((abs(row.ret - row.estimate), abs(row.ret)) for row in rows)
    )
    assert len(rows) >= 500 and np.median(errors) <= 0.9 * np.median(baseline_errors)

    is_target = (col("inner_code") == rows[0].inner_code) & (
        col("month_start") >= first_month
    )
    perturbed = estimate_returns(
        returns.withColumn("ret", when(is_target, 0.2).otherwise(col("ret"))),
        first_month,
    )
    expected = sorted(
        (row.month_start, row.estimate)
        for row in rows
        if row.inner_code == rows[0].inner_code
    )
    assert (
        collect_sorted_rows(
            perturbed.filter(is_target).select("month_start", "estimate")
        )
        == expected
    )


def test_flags_injected_errors_but_not_market_crash_or_recorded_split(spark):
    rng = random.Random(3)
    market_returns = [-0.045 if day == 40 else rng.gauss(0, 0.008) for day in range(90)]
    anomalies = {(2, 20): 10, (3, 55): 0.1, (4, 89): 1.2, (5, 0): 0.8}
    values = []
    for code in range(1, 13):
        log_nv = 0.0
        for day, market_return in enumerate(market_returns):
            log_nv += market_return + rng.gauss(0, 0.002)
            split = 0.5 if code == 1 and day >= 30 else 1
            values.append(
                (
                    code,
                    FIRST_DAY + timedelta(day),
                    math.exp(log_nv) * split * anomalies.get((code, day), 1),
                )
            )
    values += [(1, None, 1.0), (1, FIRST_DAY - timedelta(1), 0.0), (99, FIRST_DAY, 1.0)]
    scored = score_values(
        create_df(spark, "net_value", build_net_value_rows(values)),
        create_df(
            spark, "adjusting_factor", [(1, 2.0, FIRST_DAY + timedelta(30), FIRST_DAY)]
        ),
        create_df(
            spark,
            "fund_archives",
            [(code, "1101", None, None, None) for code in range(1, 13)],
        ),
    )
    keys_by_verdict = defaultdict(set)
    for row in scored.collect():
        keys_by_verdict[row.verdict].add(
            (row.inner_code, row.end_date and (row.end_date - FIRST_DAY).days)
        )
    assert len(keys_by_verdict.pop("normal")) == 12 * 90 - len(anomalies)
    assert keys_by_verdict == {
        "doubtful": set(anomalies),
        "unusable": {(1, None)},
        "not_positive": {(1, -1)},
        "unscored": {(99, 0)},
    }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_edge_case_tables_produce_finite_values(spark, odd_dir, as_if_large, job):
    rows = job(spark, odd_dir).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_scoring_materializes_peer_index_but_not_closes(spark):
    values = [
        (code, FIRST_DAY + timedelta(day), 1 + day / 100)
        for code in range(20)
        for day in range(30)
    ]
    factors = create_df(spark, "adjusting_factor", [])
    archives = create_df(spark, "fund_archives", [])
    scored = score_values(
        create_df(spark, "net_value", build_net_value_rows(values)), factors, archives
    )
    assert spark.read.parquet(*scored.inputFiles()).count() == 30
    assert [row.verdict for row in scored.collect()] == ["normal"] * len(values)
