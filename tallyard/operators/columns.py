"""Column naming, schema validation, casting and reshaping."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from tallyard.functions.text import parse_integer

_WORD_SEPARATOR_PATTERN = r"[()/ _?]+"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = list(missing)


def snake_case(heading: str) -> str:
    """Turn a heading such as ``Revenue (US Dollars)`` into ``revenue_us_dollars``."""
    return re.sub(_WORD_SEPARATOR_PATTERN, "_", heading).strip("_").lower()


def snake_case_column(heading: Column) -> Column:
    """Like :func:`snake_case`, for headers stored as column values."""
    return lower(btrim(regexp_replace(heading, _WORD_SEPARATOR_PATTERN, "_"), lit("_")))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a :class:`MissingColumnsError` that lists every missing column."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def _cast_to_field_type(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_value, field.dataType.simpleString())
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        return when(F.abs(value) < math.inf, value)
    return value


def conform_to_schema(
    df: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the types in ``schema``, passing through the ``keep`` columns.

    Values that fail to cast become null. ``unfit_cells`` lists the ``column`` and original
    ``text`` of each non-empty value that failed.
    """
    target_schema = StructType.fromDDL(schema)
    require_columns(df, target_schema.names)
    typed_cols = {
        field.name: _cast_to_field_type(df[field.name], field)
        for field in target_schema
    }

    def get_cast_error(name: str) -> Column:
        cell = struct(lit(name).alias("column"), df[name].alias("text"))
        return when(typed_cols[name].isNull() & (df[name] != ""), cell)

    cast_errors = array_compact(array(*map(get_cast_error, typed_cols))).alias(
        "unfit_cells"
    )
    return df.select(
        *[value.alias(name) for name, value in typed_cols.items()], *keep, cast_errors
    )


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and a double ``value``, dropping nulls.

    This lets one grouped operation process all columns in a single pass.
    """
    cast_exprs = ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    unpivoted = df.select(
        *keep, posexplode(expr(f"array({cast_exprs})")).alias("_no", "value")
    )
    name = get(lit(list(columns)), "_no").alias("column_name")
    return unpivoted.filter(col("value").isNotNull()).select(*keep, name, "value")
