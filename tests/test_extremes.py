"""Tests for the minimum and maximum values of requested periods over a multi-block history."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import collect_sorted_rows
from tests.samples import FIRST_DAY, create_df, build_net_value_rows
from yieldmill.plans.lineage import SHARED_FOLDER_SETTING
from yieldmill.returns.extremes import compute_period_extremes

N_DAYS = 3000


def test_history_is_materialized_once_with_only_dates_and_values(spark):
    days = [FIRST_DAY + timedelta(day) for day in range(N_DAYS)]
    values = create_df(
        spark,
        "net_value",
        build_net_value_rows([(1, day, 1.0 + n) for n, day in enumerate(days)]),
    )
    spans = [(0, N_DAYS - 1), (31, 32), (32, 63), (33, 33)]
    requests = [
        (n, 1, days[first], days[last], FIRST_DAY)
        for n, (first, last) in enumerate(spans)
    ]
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_files = set(shared_dir.glob("step-*/*.parquet"))
    actual = compute_period_extremes(
        create_df(spark, "return_request", requests),
        values,
        create_df(spark, "adjusting_factor", []),
    )
    expected = [
        (n, last - first + 1, 1.0 + first, 1.0 + last)
        for n, (first, last) in enumerate(spans)
    ]
    assert (
        collect_sorted_rows(
            actual.select("request_id", "n_values", "low_value", "high_value")
        )
        == expected
    )
    metadata = [
        pq.read_metadata(file).to_dict()
        for file in set(shared_dir.glob("step-*/*.parquet")) - existing_files
    ]
    n_cells = sum(
        col["num_values"]
        for file in metadata
        for group in file["row_groups"]
        for col in group["columns"]
    )
    assert 2 * N_DAYS < n_cells < 3 * N_DAYS
