"""Schema definitions and validation for the input tables.

A *fund* is the product that investors look up; a *code* is its underlying security, for which values are recorded.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
UNIT_VALUE = DecimalType(18, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "fund_basic_info": _build_schema(inner_code=ID, fund_name=TEXT),
    "secu_map": _build_schema(inner_code=ID, related_code=ID),
    "fund_archives": _build_schema(
        inner_code=ID,
        fund_type=TEXT,
        establishment_date=TIMESTAMP,
        manager_id=ID,
        objective=TEXT,
    ),
    "fund_attach": _build_schema(inner_code=ID, type_code=TEXT, remark=TEXT),
    "net_value": _build_schema(
        row_id=ID,
        inner_code=ID,
        end_date=TIMESTAMP,
        unit_nv=UNIT_VALUE,
        provider=TEXT,
        update_time=TIMESTAMP,
    ),
    "adjusting_factor": _build_schema(
        inner_code=ID,
        growth_rate_factor=DoubleType(),
        ex_divi_date=TIMESTAMP,
        update_time=TIMESTAMP,
    ),
    "code_relationship": _build_schema(inner_code=ID, related_inner_code=ID),
    "issue_listing": _build_schema(inner_code=ID, par_value=DecimalType(18, 4)),
    "net_value_change": _build_schema(
        change_id=ID,
        change_kind=TEXT,
        inner_code=ID,
        end_date=TIMESTAMP,
        unit_nv=UNIT_VALUE,
        changed_at=TIMESTAMP,
    ),
    "return_request": _build_schema(
        request_id=ID,
        inner_code=ID,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        requested_at=TIMESTAMP,
    ),
    "keyed_pairs": _build_schema(pair_id=ID, k=ID, v=IntegerType()),
    "trading_calendar": _build_schema(calendar_date=DateType(), is_open=BooleanType()),
}

# Maps each declared type to the input types that can be losslessly widened to it.
_WIDENINGS = {
    LongType(): (ShortType(), IntegerType()),
    IntegerType(): (ShortType(),),
    DoubleType(): (FloatType(),),
    TIMESTAMP: (DateType(),),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def require_columns(
    table: str, actual_columns: Collection[str], columns: Sequence[str] | None = None
) -> None:
    """Raise `SchemaError` if any of `columns` (by default, all declared columns of `table`) is missing."""
    missing = [
        name for name in columns or SCHEMAS[table].names if name not in actual_columns
    ]
    if missing:
        raise SchemaError(f"table {table}: missing column {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Validate and select the declared columns of `table`, or the given subset, cast to their declared types."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    require_columns(table, actual_types, columns)
    expected_types = {
        field.name: field.dataType
        for field in SCHEMAS[table]
        if not columns or field.name in columns
    }
    type_errors = [
        f"column {name} is {actual_types[name].simpleString()} but must be {data_type.simpleString()}"
        for name, data_type in expected_types.items()
        if not _is_compatible_type(actual_types[name], data_type)
    ]
    if type_errors:
        raise SchemaError(f"table {table}: {'; '.join(type_errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in expected_types.items()
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    return actual == expected or actual in _WIDENINGS.get(expected, ())
