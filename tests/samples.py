"""Small sample tables for tests. All data is synthetic, including the deliberately malformed text."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from yieldmill.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

HOT_CODE = 1
CODES = [*range(1, 41), -7, 2**62]
UNKNOWN_CODE = 999
FIRST_DAY = datetime(2022, 6, 1)
N_DAYS = 730

# Date arithmetic edge cases: pre-epoch timestamps, a DST transition, month ends and the far future.
EDGE_CASE_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999500),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 15),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2044, 5, 31),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "tab\tand\nbreak\r",
    "back\\slash \\N",
    "it's; 100%?",
    "基金 🙂",
    "long " * 5000,
]
PROVIDERS = ["bank", "bank", "bank", "Bank", " bank", "", None, "o'neil; 5%?", "托管行"]


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def money(number: float | None) -> Decimal | None:
    """Convert a number to a unit value with six decimal places, passing None through."""
    return None if number is None else Decimal(f"{number:.6f}")


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table with the named table's schema from tuples in column order."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema from tuples in column order."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write each table in `SCHEMAS` to `folder` as up to three Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                create_arrow_table(name, rows[part::3]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def build_net_value_rows(
    values: Sequence[tuple[int, datetime | None, float | None]],
) -> list[tuple]:
    """Build `net_value` rows from (code, date, value) tuples, using the date as the update time."""
    return [
        (row_id, code, end_date, money(value), "bank", end_date or FIRST_DAY)
        for row_id, (code, end_date, value) in enumerate(values)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all tables with every kind of data quality issue, skewed toward one hot key, partly by duplicates."""
    rng = random.Random(11)
    values = _generate_net_values(rng)
    return {
        **_generate_master_data(rng),
        "net_value": values,
        "adjusting_factor": _generate_factors(rng),
        "net_value_change": _generate_changes(rng, values),
        "return_request": _generate_requests(rng),
        "keyed_pairs": _generate_pairs(rng),
        "trading_calendar": [
            (day, day.weekday() < 5 and day.day != 2)
            for day in (date(2022, 7, 1) + timedelta(days=n) for n in range(N_DAYS))
            if day.month != 8
        ],
    }


def _random_code(rng: random.Random) -> int:
    return HOT_CODE if rng.random() < 0.4 else rng.choice([*CODES, UNKNOWN_CODE])


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.1:
        return rng.choice([None, *EDGE_CASE_TIMESTAMPS])
    return FIRST_DAY + timedelta(
        days=rng.randrange(N_DAYS), hours=rng.choice([0, 0, 0, 15])
    )


def _generate_master_data(rng: random.Random) -> dict[str, list[tuple]]:
    funds = list(range(30, 110))
    types = ["1101"] * 8 + ["1105", "1105", "1109", "1112", " 1109", "", None]
    inception_dates = (
        [datetime(2015, 1, 1)] * 4
        + [None] * 4
        + [datetime(2024, 5, 20), datetime(2050, 1, 1)]
    )
    archives = [
        (
            code,
            rng.choice(types),
            rng.choice(inception_dates),
            rng.choice([1, 1, 2, None]),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for code in CODES[1:]
        if code != 13
    ]
    classes = ["12", "12", "12", "55", "055", "", None]
    return {
        "fund_basic_info": [
            (fund, rng.choice(EDGE_CASE_STRINGS[:-1])) for fund in funds + funds[:5]
        ],
        "secu_map": [
            *((fund, _random_code(rng)) for fund in funds[3:] + funds[10:30] + [7]),
            *((funds[-1], code) for code in CODES[20:30]),
            (funds[0], None),
        ],
        "fund_archives": [
            (HOT_CODE, "1101", datetime(2022, 7, 1), 1, "the busiest code"),
            *archives,
        ],
        "fund_attach": [(HOT_CODE, "12", None)] * 40
        + [(code, rng.choice(classes), None) for code in CODES[:-3] * 2],
        "code_relationship": [
            *((code, code + 1) for code in range(2, 12)),
            *((code, HOT_CODE) for code in range(22, 36)),
            *[
                (14, 15),
                (15, 14),
                (16, 16),
                (17, None),
                (18, UNKNOWN_CODE),
                (19, 13),
                (19, 13),
                (19, 20),
            ],
        ],
        "issue_listing": [
            (code, {5: None, 6: Decimal(0), 7: Decimal(100)}.get(code, Decimal(1)))
            for code in CODES
            if code != 8
        ],
    }


def _generate_net_values(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.01) for _ in range(N_DAYS)]
    values = []
    for code in CODES[:2] + CODES[5:]:
        step, unit_value = rng.choice([3, 7, 7, 30]), 1.0
        for day in range(
            rng.choice([0, 0, 0, 300, 715]), rng.choice([N_DAYS, N_DAYS, 500]), step
        ):
            if code != 9:
                unit_value *= math.exp(
                    sum(market_returns[day : day + step]) * (code % 3)
                    + rng.gauss(0, 0.01)
                )
            values.append(
                (
                    code,
                    FIRST_DAY + timedelta(days=day, hours=15 * (code % 4 == 0)),
                    unit_value,
                )
            )
    for _ in range(900):
        seconds = rng.randrange(N_DAYS * 86_400_000) / 1000
        values.append(
            (HOT_CODE, FIRST_DAY + timedelta(seconds=seconds), rng.gauss(2, 0.1))
        )
    values += [
        (HOT_CODE, datetime(2023, 12, 29), rng.choice([1.9, 2.0, 2.1]))
        for _ in range(900)
    ]
    values += [
        (code, end_date, nv * rng.choice([1, 1, 0.9, 10]))
        for code, end_date, nv in rng.sample(values, 90)
    ]
    values += [
        (
            rng.choice(CODES[10:18]),
            _random_timestamp(rng),
            rng.choice([None, 0, -1.5, 1e9]),
        )
        for _ in range(40)
    ]
    values += [
        (rng.choice(CODES[18:22]), timestamp, 1.25)
        for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    values += [
        (3, None, 1.0),
        (4, datetime(2024, 5, 31), 1.2),
        (UNKNOWN_CODE, datetime(2024, 5, 2), 3.0),
    ]
    rng.shuffle(values)
    return [
        (
            row_id * row_id - 50,
            code,
            end_date,
            money(value),
            rng.choice(PROVIDERS),
            _random_update_time(rng, end_date),
        )
        for row_id, (code, end_date, value) in enumerate(values)
    ]


def _random_update_time(rng: random.Random, event_time: datetime | None) -> datetime:
    delay = timedelta(
        hours=rng.choice([1, 1, 1, 72, 73, 2000]),
        seconds=rng.choice([0, 0, rng.randrange(600)]),
    )
    return (event_time or FIRST_DAY) + delay


def _generate_factors(rng: random.Random) -> list[tuple]:
    factors = [
        (_random_code(rng), _random_timestamp(rng), round(rng.uniform(1, 1.05), 3))
        for _ in range(160)
    ]
    factors += [
        (code, timestamp, factor + 0.01) for code, timestamp, factor in factors[:10]
    ] + factors[:5]
    edge_cases = [None, 0.0, -2.0, math.nan, math.inf, -math.inf]
    factors += [
        (code, _random_timestamp(rng), factor)
        for code in (HOT_CODE, 10, 11)
        for factor in edge_cases
    ]
    return [
        (code, factor, timestamp, _random_update_time(rng, timestamp))
        for code, timestamp, factor in factors
    ]


def _generate_changes(rng: random.Random, values: Sequence[tuple]) -> list[tuple]:
    keys = [
        (code, end_date)
        for _, code, end_date, *_ in rng.sample(values, 60)
        if code < 30
    ]
    keys += [(_random_code(rng), _random_timestamp(rng)) for _ in range(30)] + [
        (3, None),
        (5, datetime(2024, 6, 3)),
    ]
    changes = [
        (
            change_id,
            rng.choice(["I", "U", "U", "D", "u", "?", None]),
            *rng.choice(keys),
            money(rng.choice([None, 0, 1.9, 2.0, 1.5])),
            datetime(2024, 6, 1) + timedelta(seconds=rng.randrange(40)),
        )
        for change_id in range(300)
    ]
    # The last change deletes the only value for code 4.
    return [
        *changes,
        *changes[:20],
        (300, "D", 4, datetime(2024, 5, 31), None, datetime(2024, 6, 2)),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def build_request(request_id: int) -> tuple:
        end_date = (
            datetime(2023, 12, 29) if request_id % 4 == 0 else _random_timestamp(rng)
        )
        code = None if request_id % 23 == 0 else _random_code(rng)
        return (
            request_id,
            code,
            _random_timestamp(rng),
            end_date,
            _random_update_time(rng, end_date),
        )

    requests = [build_request(request_id) for request_id in range(500)]
    return requests + requests[:30] + requests[4:5] * 100


def _generate_pairs(rng: random.Random) -> list[tuple]:
    ids = rng.sample(range(-500, 10**6), 730) + [2**63 - 1]
    return [
        (pair_id, _random_code(rng), rng.choice([0, -3, 4, 5, 70, 2**31 - 1, -(2**31)]))
        for pair_id in ids
    ]
