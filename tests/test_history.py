"""Tests for monthly closes and jump diagnoses on small, hand-verifiable time series."""

from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import FIRST_DAY, at, create_df, build_net_value_rows
from yieldmill.history.closes import compute_monthly_closes
from yieldmill.plans.lineage import materialize
from yieldmill.quality.diagnoses import diagnose_jumps
from yieldmill.quality.jumps import find_unexplained_jumps


def test_monthly_close_uses_latest_timestamp_and_breaks_ties_by_max_value(spark):
    last_ts = at("1969-12-31 23:59:59.999999")
    previous_ts = at("1969-12-31 23:59:59.999998")
    values = [
        *[(1, previous_ts, 1.999999), (1, last_ts, 1.000001), (1, last_ts, 1.0)],
        *[(2, last_ts, 0.999999), (2, last_ts, 1.0), (2, previous_ts, 7.0)],
        *[(3, last_ts, Decimal("999999999999.999999")), (3, last_ts, 0.000001)],
        *[(4, previous_ts, 2.0), (4, last_ts, 0.0), (4, last_ts, -1.0)],
        *[(5, previous_ts, -0.25), (5, previous_ts, -0.5), (5, last_ts, 3.0)],
    ]
    negative_factor = [(5, -2.0, at("1969-01-01"), FIRST_DAY)]
    closes = compute_monthly_closes(
        create_df(spark, "net_value", build_net_value_rows(values)),
        create_df(spark, "adjusting_factor", negative_factor),
    )
    assert collect_sorted_rows(closes.drop("month_start")) == [
        (1, last_ts, 1.000001),
        (2, last_ts, 1.0),
        (3, last_ts, 1e12),
        (4, previous_ts, 2.0),
        (5, previous_ts, 0.5),
    ]


def collect_diagnoses(spark, history):
    rows = build_net_value_rows(
        [(1, FIRST_DAY.replace(day=day), value) for day, value in enumerate(history, 1)]
    )
    values = create_df(spark, "net_value", rows)
    diagnoses = diagnose_jumps(
        materialize(
            find_unexplained_jumps(values, create_df(spark, "adjusting_factor", []))
        ),
        values,
    )
    return collect_sorted_rows(
        diagnoses.selectExpr(
            "day(end_date)", "diagnosis", "suggested_nv", "suggested_step"
        )
    )


def test_persistent_ten_for_one_split_is_not_diagnosed_as_decimal_error(spark):
    assert collect_diagnoses(spark, [10.0, 10.1, 1.01, 1.02, 1.00, 1.03]) == [
        (3, "level_shift", None, pytest.approx(10))
    ]
    assert collect_diagnoses(spark, [10.0, 10.1, 1.01]) == [
        (3, "slipped_decimal", pytest.approx(10.1), None)
    ]


def test_jumps_are_classified_by_subsequent_values(spark):
    assert collect_diagnoses(
        spark, [1.0, 10.1, 1.02, 1.7, 1.0, 0.5, 0.51, 0.0, 0.5]
    ) == [
        (2, "slipped_decimal", pytest.approx(1.01), None),
        (3, "rebound", None, None),
        (4, "outlier", 1.02, None),
        (5, "rebound", None, None),
        (6, "level_shift", None, 2.0),
        (8, "outlier", 0.51, None),
    ]
