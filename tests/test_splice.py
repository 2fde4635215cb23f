"""Tests for histories spliced across fund mergers, checked against a recursive traversal of predecessors."""

from collections import defaultdict
from datetime import date

import pytest

from tests.compare import collect_sorted_rows, run_duckdb_query
from tests.samples import at, build_net_value_rows, write_tables
from yieldmill.history.plain_sql import DAILY_RETURNS
from yieldmill.relations.splice import spliced_history


def compute_expected_splice(data_dir):
    """Return a mapping of (code, day) to (spliced value, source code, number of links to the source code)."""

    def fetch_rows(sql):
        return [
            tuple(row.values()) for row in run_duckdb_query(data_dir, sql).to_pylist()
        ]

    closes = defaultdict(dict)
    related_codes = defaultdict(list)
    for code, day, close in fetch_rows(
        f"SELECT inner_code, value_day, adj_close FROM ({DAILY_RETURNS}) ORDER BY ALL"
    ):
        closes[code][day] = close
    for code, related in fetch_rows(
        "SELECT * FROM code_relationship WHERE related_inner_code <> inner_code ORDER BY ALL"
    ):
        related_codes[code].append(related)
    establishment_dates = dict(
        fetch_rows("SELECT inner_code, establishment_date::DATE FROM fund_archives")
    )
    start_dates = {
        code: min(
            (day for day in days if day >= (establishment_dates.get(code) or date.min)),
            default=min(days),
        )
        for code, days in closes.items()
    }

    def build_history(code):
        own_history = {
            day: (close, code, 0)
            for day, close in closes[code].items()
            if day >= start_dates[code]
        }
        predecessor = next(
            (
                related
                for related in related_codes[code]
                if start_dates.get(related, date.max) < start_dates[code]
            ),
            None,
        )
        if predecessor is None:
            return own_history
        splice_date = max(
            day for day in closes[predecessor] if day <= start_dates[code]
        )
        scale = closes[code][start_dates[code]] / closes[predecessor][splice_date]
        predecessor_history = {
            day: (value * scale, source, depth + 1)
            for day, (value, source, depth) in build_history(predecessor).items()
        }
        return {
            **{
                day: row
                for day, row in predecessor_history.items()
                if day < start_dates[code]
            },
            **own_history,
        }

    def build_fallback_history(code):
        visited = set()
        while code not in start_dates and code not in visited and related_codes[code]:
            visited.add(code)
            code = related_codes[code][0]
        return (
            {
                day: (value, source, depth + 1)
                for day, (value, source, depth) in build_history(code).items()
            }
            if code in start_dates
            else {}
        )

    histories = {
        code: (
            build_history(code) if code in start_dates else build_fallback_history(code)
        )
        for code in {*start_dates, *related_codes}
    }
    return {
        (code, day): row
        for code, history in histories.items()
        for day, row in history.items()
    }


def test_spliced_history_matches_reference_on_edge_cases(spark, odd_dir):
    expected = compute_expected_splice(odd_dir)
    actual = {
        row[:2]: row[2:5]
        for row in collect_sorted_rows(spliced_history(spark, odd_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(row) for key, row in expected.items())


def test_cumulative_return_is_continuous_across_two_splices(spark, tmp_path):
    closes = {1: {1: 10.0, 2: 11.0}, 2: {2: 1.0, 3: 1.2}, 3: {4: 5.0, 5: 5.5}}
    net_values = [
        (code, at(f"2024-01-0{day}"), close)
        for code, series in closes.items()
        for day, close in series.items()
    ]
    tables = {
        "net_value": build_net_value_rows(net_values),
        "code_relationship": [(3, 2), (2, 1), (1, 3)],
    }
    history_df = (
        spliced_history(spark, write_tables(tmp_path, tables))
        .filter("inner_code = 3")
        .orderBy("value_day")
    )
    rows = history_df.collect()
    assert [(row.source_code, row.generation) for row in rows] == [
        (1, 2),
        (2, 1),
        (2, 1),
        (3, 0),
        (3, 0),
    ]
    assert [row.cumulative_ret for row in rows] == pytest.approx(
        [0, 0.1, 0.32, 0.32, 0.452]
    )
