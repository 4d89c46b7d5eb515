"""Infer the data type of a string column from all of its cells, and cast the cells to that type.

A cell matches a type only if the cast is lossless: codes such as ``007`` and integers too large for
the type remain strings. Counts are aggregated map-side, so each task shuffles one row per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    left,
    lit,
    when,
)

from tallyard.functions.evaluation import evaluate_once
from tallyard.functions.text import full_match

# Missing-value markers written by spreadsheets, databases and statistics software.
NULL_MARKERS = (
    "",
    "#N/A",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)

_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_NUMBER_PATTERN = (
    rf"(?:{_INTEGER_PATTERN}(?:\.[0-9]*+)?|-?\.[0-9]++)(?:[eE][-+]?[0-9]{{1,3}})?"
)
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?"
)
_MAX_EXACT_DOUBLE_INT = 2**53

# The cell kinds that each data type accepts, narrowest type first.
_KINDS_BY_TYPE = {
    "boolean": ["truth"],
    "bigint": ["whole", "long_whole"],
    "double": ["whole", "fraction"],
    "date": ["day"],
    "timestamp_ntz": ["day", "moment"],
}


def is_missing(text: Column) -> Column:
    """Check whether a cell is null, empty or a null marker such as ``N/A``."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def _classify_cell(text: Column) -> Column:
    is_exact = text.try_cast("bigint").between(
        -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
    )
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    is_valid_date = left(text, lit(10)).try_cast("date").isNotNull()
    kind = (
        when(
            full_match(text, _INTEGER_PATTERN),
            when(is_exact, "whole").when(~is_exact, "long_whole"),
        )
        .when(full_match(text, _NUMBER_PATTERN), when(is_finite, "fraction"))
        .when(full_match(text, _DATE_PATTERN), when(is_valid_date, "day"))
        .when(full_match(text, _TIMESTAMP_PATTERN), when(is_valid_date, "moment"))
        .when(text.isin("true", "True", "TRUE", "false", "False", "FALSE"), "truth")
    )
    return when(~is_missing(text), coalesce(kind, lit("text")))


def infer_types(
    cells: DataFrame, by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Infer each group's ``data_type`` from ``text`` and count populated, missing and invalid cells.

    Chooses the type that matches the most cells, preferring the narrowest on a tie. Falls back to
    ``string`` if the fraction of populated cells that do not match exceeds ``tolerance``, or if all
    cells are missing.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"The tolerance is a share from 0 to below 1, not {tolerance}")
    kind = col("kind")
    populated_count = col("filled_cells")
    max_matches = array_max("held")
    counts = (
        cells.select(*by, evaluate_once(_classify_cell(col("text"))).alias("kind"))
        .groupBy(*by)
        .agg(
            count(kind).alias("filled_cells"),
            count_if(kind.isNull()).alias("missing_cells"),
            array(
                *[count_if(kind.isin(kinds)) for kinds in _KINDS_BY_TYPE.values()]
            ).alias("held"),
        )
    )
    is_typed = (max_matches > 0) & (
        populated_count - max_matches <= tolerance * populated_count
    )
    best_type = element_at(
        lit(list(_KINDS_BY_TYPE)), array_position("held", max_matches).cast("int")
    )
    return counts.select(
        *by,
        when(is_typed, best_type).otherwise("string").alias("data_type"),
        populated_count,
        "missing_cells",
        when(is_typed, populated_count - max_matches).otherwise(0).alias("unfit_cells"),
    )


def cast_cell(text: Column, data_type: str) -> Column:
    """Cast a cell to a type returned by :func:`infer_types`; missing or invalid cells become null.

    ``string`` cells are returned unchanged, since ``NA`` may be a real value such as a region code.
    """
    if data_type == "string":
        return text
    return when(
        _classify_cell(text).isin(_KINDS_BY_TYPE[data_type]), text.try_cast(data_type)
    )
