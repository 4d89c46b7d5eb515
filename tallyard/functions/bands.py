"""Column expressions for banding, rounding and recoding values."""

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, least, lit, rint, when


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ``(condition, result)`` pairs; chain ``otherwise`` for a default."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def _assign_band(value: Column, edge_conditions: Sequence[Column]) -> Column:
    cases = [
        (condition, band)
        for band, condition in enumerate([value >= 0, *edge_conditions], 1)
    ]
    return case_when(reversed(cases))


def band_left_closed(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based left-closed band for ascending ``edges``; null for negative values."""
    return _assign_band(value, [value >= edge for edge in edges])


def band_right_closed(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based right-closed band for ascending ``edges``; null for negative values."""
    return _assign_band(value, [value > edge for edge in edges])


def range_label(
    value: Column, edges: Sequence[int], format_edge: Callable[[int], str]
) -> Column:
    """Return the label of a value's :func:`band_left_closed` band, e.g. ``25 to less than 100``."""
    edge_labels = list(map(format_edge, edges))
    inner_labels = [
        f"{low} to less than {high}" for low, high in itertools.pairwise(edge_labels)
    ]
    labels = [
        f"Less than {edge_labels[0]}",
        *inner_labels,
        f"{edge_labels[-1]} and above",
    ]
    return get(lit(labels), band_left_closed(value, edges) - 1)


def recode(value: Column, mapping: Mapping) -> Column:
    """Recode values using ``mapping``; unmapped values become null."""
    return case_when((value == code, result) for code, result in mapping.items())


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 0-based bin index; the last bin includes ``high``, and an empty range is bin 0."""
    bin_index = floor((value - low) / (high - low) * num_bins)
    return (
        when(high > low, least(bin_index, lit(num_bins - 1))).otherwise(0).cast("int")
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round after scaling, as NumPy does; ``bround`` rounds the decimal form and can differ."""
    return rint(value * 10**decimals) / 10**decimals
