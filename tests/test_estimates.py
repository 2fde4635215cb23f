"""Tests that sketches and numerical solvers match exact results within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.compare import run_duckdb_query
from yieldmill.aggregates.sketches import (
    PERCENTILES,
    approx_reporting_codes,
    approx_return_quantiles,
)
from yieldmill.analytics.plain_sql import BENCHMARKS
from yieldmill.analytics.savings import savings_plan_yield
from yieldmill.analytics.style import STYLE_FUND_TYPES, style_weights
from yieldmill.history.plain_sql import DAILY_RETURNS, MONTHLY_CLOSES, MONTHLY_RETURNS


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_duckdb_query(data_dir, sql).to_pylist()]


def group_returns_by_code(rows):
    series = defaultdict(dict)
    for code, month, value in sorted(rows):
        series[code][month] = value
    return {
        code: values_by_month
        for code, values_by_month in series.items()
        if len(values_by_month) >= 12
    }


def test_return_quantiles(spark, data_dir):
    sql = f"""
    SELECT fund_type, year(value_day), list(ret ORDER BY ret)
    FROM ({DAILY_RETURNS}) JOIN fund_archives USING (inner_code)
    WHERE ret IS NOT NULL AND fund_type IS NOT NULL GROUP BY ALL
    """
    groups = {
        (fund_type, year): returns
        for fund_type, year, returns in query_exact_rows(data_dir, sql)
    }
    actual = approx_return_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups) * len(PERCENTILES)
    for fund_type, year, pct, n, ret in actual:
        returns = groups[fund_type, year]
        ranks = np.flatnonzero(np.isclose(returns, ret, rtol=1e-12, atol=1e-15)) + 1
        assert n == len(returns)
        assert np.abs(ranks - pct / 100 * n).min() <= 0.001 * n + 1


def test_provider_coverage(spark, data_dir):
    sql = """
    SELECT ['provider_month', 'provider', 'month', 'all'][grouping(provider, month_start) + 1], provider, month_start,
           count(*), count(DISTINCT inner_code)
    FROM (SELECT *, date_trunc('month', end_date)::DATE AS month_start FROM net_value)
    WHERE month_start IS NOT NULL AND unit_nv IS NOT NULL GROUP BY CUBE (provider, month_start)
    """
    expected = {row[:3]: row[3:] for row in query_exact_rows(data_dir, sql)}
    actual = {
        row[:3]: row[3:] for row in approx_reporting_codes(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, (n_rows, n_codes) in expected.items():
        assert actual[group] == (n_rows, pytest.approx(n_codes, rel=0.05))


def test_savings_plan_payments_compound_to_final_value(spark, data_dir):
    closes = group_returns_by_code(query_exact_rows(data_dir, MONTHLY_CLOSES))
    plans = savings_plan_yield(spark, data_dir).collect()
    assert {plan.inner_code for plan in plans} == closes.keys()
    for code, n_payments, final_value, growth in plans:
        *payments, (last_month, last_close) = closes[code].items()
        months_held = [
            12 * (last_month.year - month.year) + last_month.month - month.month
            for month, _ in payments
        ]
        assert n_payments == len(payments)
        assert final_value == pytest.approx(
            sum(last_close / close for _, close in payments), rel=1e-12
        )
        assert sum(growth**months for months in months_held) == pytest.approx(
            final_value, rel=1e-10
        )


def test_style_weights_fit_at_least_as_well_as_grid_search(spark, data_dir):
    medians = {
        (fund_type, month): median
        for fund_type, month, _, median in query_exact_rows(data_dir, BENCHMARKS)
    }
    returns = group_returns_by_code(query_exact_rows(data_dir, MONTHLY_RETURNS))
    steps = np.indices([26] * 3).reshape(3, -1)
    grid = np.vstack([steps, 25 - steps.sum(axis=0)])[:, steps.sum(axis=0) <= 25] / 25
    fits = style_weights(spark, data_dir).collect()
    assert {fit.inner_code for fit in fits} == returns.keys()
    for code, n_months, weights, rmse in fits:
        styles = np.array(
            [
                [medians.get((style, month), 0.0) for style in STYLE_FUND_TYPES]
                for month in returns[code]
            ]
        )
        fund_returns = np.array(list(returns[code].values()))
        assert (n_months, sum(weights)) == (
            len(fund_returns),
            pytest.approx(1),
        ) and min(weights) >= 0
        assert rmse == pytest.approx(
            np.sqrt(np.mean((fund_returns - styles @ weights) ** 2)), rel=1e-6, abs=1e-8
        )
        assert (
            rmse
            <= np.sqrt(
                np.mean((fund_returns[:, None] - styles @ grid) ** 2, axis=0)
            ).min()
            * (1 + 1e-9)
            + 1e-8
        )


@pytest.mark.parametrize(
    "job",
    [
        approx_return_quantiles,
        approx_reporting_codes,
        savings_plan_yield,
        style_weights,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
