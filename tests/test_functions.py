"""Edge-case tests for column functions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from tests.samples import at
from yieldmill.functions.dates import (
    epoch_millis,
    first_day,
    previous_microsecond,
    moment,
    clamp_to_min,
    add_months,
)
from yieldmill.functions.numbers import clip, simple_return, is_finite, integer_divide
from yieldmill.functions.text import format_rows_as_strings, escaped


@pytest.fixture
def value_of(spark, as_if_large):
    return lambda column: spark.range(1).select(column).first()[0]


def timestamp_literal(text):
    return lit(None).cast("timestamp_ntz") if text is None else moment(at(text))


def test_add_months_preserves_time_and_clamps_day(value_of):
    assert value_of(add_months(timestamp_literal("2024-03-31 15:00"), -1)) == at(
        "2024-02-29 15:00"
    )
    assert value_of(add_months(timestamp_literal("2023-04-12 02:30"), -1)) == at(
        "2023-03-12 02:30"
    )


def test_clamp_to_min_ignores_null_bound_and_propagates_null_input(value_of):
    assert value_of(
        clamp_to_min(timestamp_literal("2024-01-01"), timestamp_literal("2024-02-01"))
    ) == at("2024-02-01")
    assert value_of(
        clamp_to_min(timestamp_literal("2024-01-01"), timestamp_literal(None))
    ) == at("2024-01-01")
    assert (
        value_of(clamp_to_min(timestamp_literal(None), timestamp_literal("2024-02-01")))
        is None
    )


def test_period_boundaries(value_of):
    assert value_of(
        first_day(timestamp_literal("2024-03-31 23:59:59"), "week")
    ) == date(2024, 3, 25)
    assert value_of(
        previous_microsecond(first_day(timestamp_literal("2024-05-05"), "quarter"))
    ) == at("2024-03-31 23:59:59.999999")


def test_milliseconds_round_down_before_1970(value_of):
    assert value_of(epoch_millis(timestamp_literal("1969-12-31 23:59:59.9995"))) == -1
    assert value_of(epoch_millis(timestamp_literal("1970-01-01 00:00:01.0019"))) == 1001


def test_numeric_functions_handle_edge_cases(value_of):
    assert value_of(simple_return(lit(0), lit(2))) is None
    assert value_of(simple_return(lit(2), lit(3))) == 0.5
    assert value_of(clip(lit(-7.0), 0.25)) == -0.25
    assert value_of(integer_divide(lit(2**62 + 3), 2)) == 2**61 + 1
    numbers = (0.0, math.nan, math.inf, -math.inf)
    assert value_of(array(*(is_finite(lit(number)) for number in numbers))) == [
        True,
        False,
        False,
        False,
    ]


def test_escaping_distinguishes_null_from_strings(value_of):
    literals = (lit(text).cast("string") for text in (None, "\\N", "", "a\tb\n"))
    assert value_of(array(*map(escaped, literals))) == ["\\N", "\\\\N", "", "a\\tb\\n"]


def test_row_formatting_resolves_columns_by_position(spark):
    df = spark.sql(
        "SELECT 1 AS a, timestamp_ntz'2020-01-31 00:00:00.5' AS a, X'0AFF' AS b, string(NULL) AS c"
    )
    assert format_rows_as_strings(df).first().cells == [
        "1",
        "2020-01-31 00:00:00.500000",
        "0AFF",
        None,
    ]
