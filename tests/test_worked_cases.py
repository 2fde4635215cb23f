"""Check reports against hand-calculated results for short histories."""

import math
from datetime import date, timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import at, money, build_net_value_rows, write_tables
from yieldmill.analytics.holding import holding_period_outcomes
from yieldmill.analytics.ratings import assign_star_ratings, compute_risk_ratios
from yieldmill.quality.cadence import reporting_cadence
from yieldmill.quality.frozen import frozen_values
from yieldmill.quality.providers import provider_scorecard
from yieldmill.returns.attribution import return_attribution
from yieldmill.returns.restatements import return_restatements

MONDAY = at("2024-01-01")

# Fund 100 maps to code 1.
SINGLE_FUND_TABLES = {
    "fund_basic_info": [(100, "A fund")],
    "secu_map": [(100, 1)],
    "fund_archives": [(1, "1101", at("2020-01-01"), 1, None)],
    "fund_attach": [(1, "12", None)],
    "issue_listing": [(1, 1)],
}


def build_daily_values(code: int, values: dict[int, float]) -> list[tuple]:
    return [(code, MONDAY + timedelta(day), value) for day, value in values.items()]


def test_outlier_date_does_not_affect_holding_period_returns(spark, tmp_path):
    history = {0: 1.0, 30: 1.1, 35: 0.9, 62: 1.32, 120: 2.0}
    values = [
        *build_daily_values(1, history),
        *build_daily_values(2, history),
        (2, at("1900-01-01"), 0.01),
    ]
    result_df = holding_period_outcomes(
        spark, write_tables(tmp_path, {"net_value": build_net_value_rows(values)})
    )
    # Periods span days 0-30, 0-35 and 30-62. The one ending on day 120 is excluded: its start close (day 62) is stale.
    expected_stats = pytest.approx((2 / 3, 0.2 / 3, -0.1, 0.2))
    actual = [
        (*row[:4], row[4:])
        for row in collect_sorted_rows(result_df.filter("n_holdings > 0"))
    ]
    assert actual == [(1, 30, 3, 1, expected_stats), (2, 30, 3, 2, expected_stats)]


def test_attributes_gain_to_payout_when_net_value_falls(spark, tmp_path):
    tables = {
        "net_value": build_net_value_rows(
            [(1, at("2023-05-31"), 2.0), (1, at("2024-05-31"), 1.8)]
        ),
        "adjusting_factor": [(1, 1.25, MONDAY, MONDAY)],
    }
    [row] = return_attribution(
        spark, write_tables(tmp_path, SINGLE_FUND_TABLES | tables)
    ).collect()
    assert (row.fund_code, row.ret, row.price_ret, row.payout_ret) == pytest.approx(
        (100, 0.125, -0.1, 0.225)
    )


def test_late_arriving_value_restates_year_end_return(spark, tmp_path):
    values = build_net_value_rows(
        [
            (1, at("2023-11-28"), 1.0),
            (1, at("2023-12-28"), 1.1),
            (1, at("2024-01-02"), 9.0),
        ]
    )
    late_row = (9, 1, at("2023-12-29"), money(1.2), "bank", at("2024-01-05"))
    [row] = return_restatements(
        spark,
        write_tables(tmp_path, SINGLE_FUND_TABLES | {"net_value": [*values, late_row]}),
    ).collect()
    assert (row.known_end, row.final_end, row.restated) == (
        at("2023-12-28"),
        at("2023-12-29"),
        True,
    )
    assert (row.known_ret, row.final_ret) == pytest.approx((0.1, 0.2))


def test_reporting_cadence_counts_trading_days(spark, tmp_path):
    calendar = [(MONDAY.date() + timedelta(day), day % 7 < 5) for day in range(28)]
    days_by_code = {1: [2, 3, 4, 7, 8], 2: [4, 11, 18], 3: [0]}
    values = [
        row
        for code, days in days_by_code.items()
        for row in build_daily_values(code, dict.fromkeys(days, 1.0))
    ]
    data_dir = write_tables(
        tmp_path,
        {"net_value": build_net_value_rows(values), "trading_calendar": calendar},
    )
    assert collect_sorted_rows(
        reporting_cadence(spark, data_dir, date(2024, 1, 26))
    ) == [
        (1, "daily", 1, date(2024, 1, 9), 13, True),
        (2, "weekly", 5, date(2024, 1, 19), 5, False),
        (3, None, None, date(2024, 1, 1), 19, None),
    ]


def test_frozen_run_uses_daily_closes_and_ends_on_first_change(spark, tmp_path):
    closes = {
        0: 1.0,
        1: 1.0,
        5: 1.0,
        6: 1.1,
        7: 1.1,
        8: 1.0,
        9: 1.0,
        10: 1.0,
        11: 5.0,
        11.5: 1.0,
    }
    data_dir = write_tables(
        tmp_path, {"net_value": build_net_value_rows(build_daily_values(1, closes))}
    )
    assert collect_sorted_rows(frozen_values(spark, data_dir, min_days=3)) == [
        (1, date(2024, 1, 1), date(2024, 1, 6), 3, 1, False),
        (1, date(2024, 1, 9), date(2024, 1, 12), 4, 1, True),
    ]


def test_scorecard_attributes_issues_to_source_provider(spark, tmp_path):
    deliveries = [("bank", MONDAY, 1.5, 0), ("bank", MONDAY, 1.5, 4)]
    deliveries += [("agent", MONDAY, 1.4, 3), ("agent", None, 1.5, 9)]
    rows = [
        (row_id, 1, end_date, money(value), provider, MONDAY + timedelta(delay))
        for row_id, (provider, end_date, value, delay) in enumerate(deliveries)
    ]
    assert collect_sorted_rows(
        provider_scorecard(spark, write_tables(tmp_path, {"net_value": rows}))
    ) == [
        ("agent", MONDAY.date(), 2, 1, 0, 1, 0, 1.0),
        ("bank", MONDAY.date(), 2, 0, 1, 0, 1, 0.0),
    ]


def test_risk_ratios_for_alternating_returns(spark):
    months = [date(2023, month, 1) for month in range(1, 13)]
    rows = [(9, "1109", month, 0.01) for month in months]
    rows += [(1, "1101", month, 0.04 if month.month % 2 else 0.0) for month in months]
    returns_df = spark.createDataFrame(
        rows, "inner_code long, fund_type string, month_start date, ret double"
    )
    # In percent, excess returns are 3 or -1: mean 1, sample variance 4 * 12 / 11, mean squared shortfall 1 / 2.
    assert collect_sorted_rows(compute_risk_ratios(returns_df)) == [
        (1, "1101", 12, pytest.approx(math.sqrt(11) / 2), pytest.approx(math.sqrt(24))),
        (9, "1109", 12, None, None),
    ]


def test_star_rating_distribution_for_forty_codes(spark):
    ratios_df = spark.range(40).selectExpr(
        "id AS inner_code", "'1101' AS fund_type", "-id / 10 AS sharpe"
    )
    assert [row[-1] for row in collect_sorted_rows(assign_star_ratings(ratios_df))] == [
        5
    ] * 4 + [4] * 9 + [3] * 14 + [2] * 9 + [1] * 4
