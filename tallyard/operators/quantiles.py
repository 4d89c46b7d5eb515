"""Quantiles and quartile scores.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. These
operators pre-aggregate to value counts, then sort only the value ranges around each quartile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    when,
)

from tallyard.operators.columns import melt
from tallyard.operators.ordering import with_position, with_running_sum
from tallyard.operators.sampling import seeded_uniform
from tallyard.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# At this sample size, the standard error of each quartile's share is below 0.2 percentage points.
SAMPLE_ROWS = 50_000


def value_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Materialize and return each group's distinct non-null ``value`` and its count, ``weight``."""
    values = df.select(*by, col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    return materialize(values.groupBy(*by, "value").agg(count("*").alias("weight")))


def exact_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute linearly interpolated ``q1``, ``median`` and ``q3`` from :func:`value_counts`."""

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = F.max(when(col("before") <= floor(position), col("value")))
        upper = F.max(when(col("before") <= ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    ranked_df = with_running_sum(
        counts, col("weight"), ["value"], by, near=[*QUARTILES.values()]
    )
    return ranked_df.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in QUARTILES.items()]
    )


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate quartiles in one pass with rank error ``1 / accuracy``; other stats are exact."""
    summary = df.groupBy(*by).agg(
        count(column).alias("n"),
        F.min(column).alias("min_value"),
        percentile_approx(column, list(QUARTILES.values()), accuracy).alias(
            "estimates"
        ),
        F.max(column).alias("max_value"),
    )
    estimates = [col("estimates")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return summary.select(*by, "n", "min_value", *estimates, "max_value")


class QuartileCuts:
    """Quartile cut points: the last row of the first, second and third quartile of each measure.

    Once these are known, scoring a row is a simple comparison that needs no shuffle.
    """

    def __init__(self, cuts: Mapping[str, list[Row]], key: str):
        self._cuts = cuts
        self._key = key

    @classmethod
    def exact(cls, df: DataFrame, measures: Sequence[str], key: str) -> "QuartileCuts":
        """Compute exact cut points for each measure, breaking ties by the unique ``key``."""
        melted_df = melt(df, measures, [key])
        ranked_df = with_position(
            melted_df, ["value", key], ["column_name"], near=[*QUARTILES.values()]
        )
        cut_positions = array(
            *[floor((col("total") - 1) * p) for p in QUARTILES.values()]
        )
        cuts_df = ranked_df.withColumn("end", explode(cut_positions)).filter(
            col("position") == col("end")
        )
        rows = cuts_df.select("column_name", "value", key).collect()
        return cls(
            {name: [r for r in rows if r.column_name == name] for name in measures}, key
        )

    @classmethod
    def estimated(
        cls,
        df: DataFrame,
        measures: Sequence[str],
        key: str,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "QuartileCuts":
        """Estimate cut points from a deterministic sample of about ``sample_rows`` rows.

        The result is exact for tables smaller than the sample size.
        """
        is_sampled = seeded_uniform([key], 0, "quartiles") * df.count() < sample_rows
        return cls.exact(materialize(df.filter(is_sampled)), measures, key)

    def score(self, measure: str, *, split_ties: bool) -> Column:
        """Return a score from 1 for the lowest quartile to 4 for the highest.

        With ``split_ties``, ties are broken by the key, so the four buckets are equal in size.
        Without it, a score is 1 plus the number of interpolated quartiles strictly below the value.
        """
        value = col(measure).cast("double")
        score = lit(1)
        for cut in self._cuts[measure]:
            is_above_cut = value > cut.value
            if split_ties:
                is_above_cut |= (value == cut.value) & (col(self._key) > cut[self._key])
            score += is_above_cut.cast("int")
        return score
