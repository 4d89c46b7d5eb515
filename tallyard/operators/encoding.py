"""Feature encoding for categorical and numeric columns: imputation, one-hot encoding and scaling.

MLlib's imputer does not support strings and its scaler uses the sample standard deviation, so the
encoding is fitted here in two aggregations and applied as plain column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    stddev_pop,
    transform,
    when,
)

# Each category adds an element to every row, so higher cardinality is treated as an input error.
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Encoding:
    """Encoding parameters fitted on the training data. Categories are sorted by code point."""

    values: dict[str, list[str]]
    modes: dict[str, str | None]
    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def learn(
        cls, df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> "Encoding":
        """Fit categories and mode per categorical column, and mean and population stddev per numeric one."""
        unpivoted = df.unpivot([], list(categorical_cols), "name", "value").dropna()
        counts = unpivoted.groupBy("name", "value").count().take(MAX_CATEGORIES + 1)
        if len(counts) > MAX_CATEGORIES:
            raise ValueError(
                f"{', '.join(categorical_cols)} hold more than {MAX_CATEGORIES} categories"
            )
        frequencies = {name: {} for name in categorical_cols}
        for name, value, count in sorted(counts):
            frequencies[name][value] = count
        moments = df.agg(
            *[array(avg(name), stddev_pop(name)) for name in numeric_cols]
        ).first()
        return cls(
            values={name: list(freq) for name, freq in frequencies.items()},
            modes={
                name: max(freq, key=freq.get, default=None)
                for name, freq in frequencies.items()
            },
            moments=dict(zip(numeric_cols, map(tuple, moments))),
        )

    def _listed(self, name: str) -> Column:
        return lit(self.values[name]).cast("array<string>")

    def filled(self, name: str) -> Column:
        """Impute nulls with the mode, breaking ties by sort order."""
        return coalesce(name, lit(self.modes[name]))

    def one_hot(self, names: Sequence[str]) -> Column:
        """One-hot encode the columns into a single array. Unseen values encode as all zeros."""

        def encode_column(name: str) -> Column:
            return transform(
                self._listed(name), lambda v: (v == self.filled(name)).cast("int")
            )

        return concat(*map(encode_column, names))

    def standardized(self, name: str) -> Column:
        """Return the z-score, or 0 for a constant column. Nulls stay null."""
        mean, stddev = self.moments[name]
        if not stddev:
            return when(col(name).isNotNull(), 0.0)
        return (col(name) - mean) / stddev

    def number_of(self, name: str) -> Column:
        """Return the 0-based category index, or null for an unseen value."""
        position = array_position(self._listed(name), col(name))
        return (nullifzero(position) - 1).cast("int")

    def value_at(self, name: str, index: Column) -> Column:
        """Return the category at ``index``; the inverse of :meth:`number_of`."""
        return get(self._listed(name), index)
