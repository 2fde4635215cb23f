"""Jobs that sort the full history scale by task count rather than task size, and shuffle the history only once."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.samples import FIRST_DAY, create_df, build_net_value_rows
from tests.test_plans import exchange_metrics
from yieldmill.analytics.risk import compute_max_drawdowns
from yieldmill.plans import skew
from yieldmill.returns.backfill import compute_rolling_returns

N_CODES, N_DAYS, TASK_ROWS = 100, 40, 200


@pytest.fixture
def history(spark, configure, monkeypatch):
    configure(
        {skew.HOT_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    values = [
        (code, FIRST_DAY + timedelta(day), 2.0 - day % 2)
        for code in range(N_CODES)
        for day in range(N_DAYS)
    ]
    return create_df(spark, "net_value", build_net_value_rows(values)), create_df(
        spark, "adjusting_factor", []
    )


def get_history_shuffle_task_counts(df):
    shuffles = zip(
        exchange_metrics(df, "shuffleRecordsWritten"),
        exchange_metrics(df, "numPartitions"),
    )
    return [n_tasks for n_rows, n_tasks in shuffles if n_rows >= N_CODES * N_DAYS]


def test_rolling_returns(spark, history):
    archives_df = create_df(
        spark,
        "fund_archives",
        [(code, "1101", None, None, None) for code in range(N_CODES)],
    )
    listing_df = create_df(
        spark, "issue_listing", [(code, Decimal(1)) for code in range(N_CODES)]
    )
    returns_df = compute_rolling_returns(*history, archives_df, listing_df)
    assert len(returns_df.collect()) == N_CODES * N_DAYS
    assert get_history_shuffle_task_counts(returns_df) == [
        N_CODES * N_DAYS // TASK_ROWS
    ]


def test_drawdowns(history):
    drawdowns_df = compute_max_drawdowns(*history)
    assert [row.max_drawdown for row in drawdowns_df.collect()] == [0.5] * N_CODES
    assert get_history_shuffle_task_counts(drawdowns_df) == [
        N_CODES * N_DAYS // TASK_ROWS
    ]


def test_detects_hot_key_near_task_size_despite_small_row_share(spark, history):
    df = spark.range(4000).selectExpr("if(id < 150, 0, id) AS k")
    assert skew.HotKeys.find(df, ["k"]).n_rows == 150
