"""Tests for the period return job, with one code per rule and hand-calculated expected values."""

from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.samples import at, build_net_value_rows, write_tables
from yieldmill.returns import refresh
from yieldmill.returns.period import LookBack, period_return, returns_table
from yieldmill.sources.schemas import SchemaError
from yieldmill.sources.tables import FundTables

VALUES = {
    1: {"2020-05-30": 2.0, "2020-06-30": 2.2},
    2: {"2020-05-10": 1.0, "2020-06-01": 1.4, "2020-06-15": 1.5},
    3: {"2020-05-01": 1.0, "2020-05-20": 1.25, "2020-06-10": 1.5},
    4: {"2020-05-25": 1.3, "2020-06-10": 1.5},
    5: {"2020-06-30": 1.2},
    7: {"2020-05-01": 0.0, "2020-06-30": 1.0},
    8: {"2020-05-01": 1.0, "2020-06-30": 1.1},
    9: {"2020-02-28": 0.9, "2020-02-29": 1.0, "2020-03-31": 1.1},
    10: {"2020-05-30": 1.0, "2020-06-30": 1.1},
    11: {"2020-05-30": 1.0, "2020-06-30": 1.1},
    12: {"2020-06-30": 1.0},
    13: {"2020-06-30": 1.0},
    14: {"2020-05-30": 1.0, "2020-06-30": 1.1, None: 9.9, "2020-07-31": None},
    16: {"2020-05-30": 2.0, "2020-06-30": 2.5},
}
FACTORS = [
    (2, 1.5, "2020-05-12"),
    (2, 2.0, "2020-06-10"),
    (10, 3.0, "2020-07-15"),
    (11, 2.0, "2020-05-30"),
    (11, 2.5, "2020-06-30"),
]
ESTABLISHMENT_DATES = {3: "2020-05-20", 4: "2020-05-20", 6: None, 14: None, 15: None}

# Maps each rule to (fund code, expected), where expected is (code, adjusted start, adjusted end, return),
# or None if the fund has no output row.
EXPECTED = {
    "values on the exact dates, link of a dated code ignored": (
        101,
        (1, 2.0, 2.2, 0.1),
    ),
    "second fund on the same code": (201, (1, 2.0, 2.2, 0.1)),
    "search backward for values and factors": (102, (2, 1.5, 3.0, 1.0)),
    "start held back to the establishment": (103, (3, 1.25, 1.5, 0.2)),
    "par where no value is early enough": (104, (4, 1.0, 1.5, 0.5)),
    "single value": (105, (5, 1.0, 1.2, 0.2)),
    "undated code replaced by its smallest link": (106, (2, 1.5, 3.0, 1.0)),
    "zero start": (107, (7, 0.0, 1.0, None)),
    "no par value": (108, None),
    "start clamped to the end of February": (109, (9, 1.0, 1.1, 0.1)),
    "only factor is later than both dates": (110, (10, 1.0, 1.1, 0.1)),
    "factors on the exact dates": (111, (11, 2.0, 2.75, 0.375)),
    "money market": (112, None),
    "excluded class only": (113, None),
    "no establishment, rows without date or value": (114, (14, 1.0, 1.1, 0.1)),
    "substitute without master data": (115, (16, 2.0, 2.5, 0.25)),
}


def tables() -> dict[str, list[tuple]]:
    codes = range(1, 16)
    fund_code_pairs = [(100 + code, code) for code in codes] + [(201, 1)]
    return {
        "fund_basic_info": [(fund_code, None) for fund_code, _ in fund_code_pairs],
        "secu_map": fund_code_pairs,
        "fund_archives": [
            (
                code,
                "1109" if code == 12 else "1101",
                at(ESTABLISHMENT_DATES.get(code, "2015-01-01")),
                None,
                None,
            )
            for code in codes
        ],
        "fund_attach": [(code, "55" if code == 13 else "12", None) for code in codes],
        "net_value": build_net_value_rows(
            [
                (code, at(day), nv)
                for code, series in VALUES.items()
                for day, nv in series.items()
            ]
        ),
        "adjusting_factor": [
            (code, factor, at(day), at(day)) for code, factor, day in FACTORS
        ],
        "code_relationship": [(1, 2), (6, 3), (6, 2), (6, None), (15, 16)],
        "issue_listing": [(code, Decimal(1)) for code in range(1, 17) if code != 8],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rules"), tables())


@pytest.fixture(scope="module")
def returns(spark, data_dir):
    rows = period_return(spark, data_dir).collect()
    return {
        row.fund_code: (row.code, row.adj_start, row.adj_end, row.ret) for row in rows
    }


@pytest.mark.parametrize("rule", EXPECTED)
def test_period_return_follows_rule(returns, rule):
    fund_code, expected = EXPECTED[rule]
    assert returns.get(fund_code) == (expected and pytest.approx(expected))


def test_rerun_with_different_period_overwrites_table(spark, data_dir, tmp_path):
    period_return(spark, data_dir, str(tmp_path))
    period_return(spark, data_dir, str(tmp_path), months=0, day_offset=-14)
    stored_df = returns_table(spark, str(tmp_path)).read().filter("fund_code = 102")
    assert collect_sorted_rows(stored_df) == [
        (
            102,
            2,
            at("2020-06-01"),
            at("2020-06-15"),
            1.4 * 1.5,
            3.0,
            3.0 / (1.4 * 1.5) - 1,
        )
    ]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"inner_code": [1]}, "table issue_listing: missing column par_value"),
        (
            {"inner_code": ["1"], "par_value": [Decimal(1)]},
            "column inner_code is string but must be bigint",
        ),
    ],
)
def test_schema_mismatch_raises_schema_error(spark, tmp_path, columns, message):
    input_dir = write_tables(tmp_path, {})
    pq.write_table(
        pa.table(columns), tmp_path / "issue_listing.parquet" / "part-0.parquet"
    )
    with pytest.raises(SchemaError, match=message):
        period_return(spark, input_dir)


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="is missing from"):
        period_return(spark, str(tmp_path))


def test_lookback_rejects_negative_months():
    with pytest.raises(ValueError, match="-1 months"):
        LookBack(-1)


def test_refresh_filters_history_to_changed_codes_without_shuffle(
    spark, data_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(refresh, "fund_returns", mock_fund_returns := Mock())
    tables = FundTables.from_folder(spark, data_dir)
    refresh.PublishedReturns(Mock(), Mock()).refresh(
        tables, tables.net_value.filter("inner_code = 3")
    )
    filtered_tables = mock_fund_returns.call_args.args[0]
    assert (
        "Join"
        not in filtered_tables.net_value._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert collect_sorted_rows(filtered_tables.net_value.select("inner_code")) == [
        (3,)
    ] * len(VALUES[3])
    assert collect_sorted_rows(filtered_tables.issue_listing.select("inner_code")) == [
        (3,)
    ]
