"""Refit the segment model on all businesses using expectation-maximization (EM)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from tallyard.plans.companies.segment_model import (
    PRIOR_KEY,
    Likelihoods,
    load_likelihoods,
    get_priors,
)
from tallyard.plans.companies.segments import (
    WEIGHT_COLUMNS,
    band_businesses,
    with_segment_weights,
)
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import SCHEMAS, load, read_table

DEFAULT_ITERATIONS = 10
# Fitted probabilities below this threshold are set to 0.
MIN_PROBABILITY = 1e-100


def _sum_responsibilities(
    pattern_counts: DataFrame, model: Likelihoods
) -> dict[tuple[str, int], np.ndarray]:
    """Sum each segment's responsibilities over all businesses, by feature and band (E-step)."""
    map_entries = [
        f"'{PRIOR_KEY}', 0",
        *[f"'{name}', {name}" for name in pattern_counts.columns if name in model],
    ]
    with_band_map = pattern_counts.withColumn(
        "bands", expr(f"map({', '.join(map_entries)})")
    )
    total_weight = sum(map(col, WEIGHT_COLUMNS))
    responsibilities = [
        (col("count") * (col(name) / total_weight)).alias(name)
        for name in WEIGHT_COLUMNS
    ]
    exploded = (
        with_segment_weights(with_band_map, model)
        .filter(total_weight > 0)
        .select(explode("bands"), *responsibilities)
    )
    known_bands = exploded.filter(col("value").isin(list(set().union(*model.values()))))
    sums = known_bands.groupBy("key", "value").sum(*WEIGHT_COLUMNS)
    return {row[:2]: np.array(row[2:]) for row in sums.collect()}


def refit_model(
    businesses: DataFrame, model: Likelihoods, passes: int = DEFAULT_ITERATIONS
) -> Likelihoods:
    """Re-estimate the likelihoods and priors with ``passes`` EM iterations, starting from ``model``.

    Each ``duns`` counts once. The E-step computes every business's segment responsibilities under
    the current model. The M-step sets each prior to the segment's mean responsibility, and each
    likelihood to the band's fraction of the segment's responsibilities across the feature's known
    bands. Parameters with no supporting data are left unchanged. Businesses with identical bands
    are pre-aggregated, so the cost of an iteration does not grow with the row count.
    """
    banded = band_businesses(businesses).distinct()
    pattern_counts = materialize(banded.groupBy(banded.columns[1:]).count())
    model = model | {PRIOR_KEY: {0: get_priors(model)}}
    for _ in range(passes):
        sums, updated_model = _sum_responsibilities(pattern_counts, model), {}
        for feature, bands in model.items():
            band_sums = np.array(
                [
                    sums.get((feature, band), np.zeros(len(WEIGHT_COLUMNS)))
                    for band in bands
                ]
            )
            divisor = band_sums.sum(axis=None if feature == PRIOR_KEY else 0)
            estimates = np.array(list(bands.values()), float)
            np.divide(band_sums, divisor, out=estimates, where=divisor > 0)
            updated_model[feature] = dict(zip(bands, map(tuple, estimates.tolist())))
        model = updated_model
    return {
        feature: {
            band: tuple(p * (p >= MIN_PROBABILITY) for p in probs)
            for band, probs in bands.items()
        }
        for feature, bands in model.items()
    }


def segment_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band likelihoods and segment priors refitted on all businesses."""
    initial_model = load_likelihoods(load(spark, data_dir, "segment_model"))
    fitted_model = refit_model(load(spark, data_dir, "firmographics"), initial_model)
    rows = [
        (feature, band, segment, *values)
        for feature, bands in initial_model.items()
        for band in bands
        for segment, values in enumerate(
            zip(fitted_model[feature][band], get_priors(fitted_model)), 1
        )
    ]
    schema = "feature string, band int, segment int, likelihood double, prior double"
    return spark.createDataFrame(rows, schema)


def run_segment_model_refit(
    spark: SparkSession,
    *,
    businesses: str,
    output: str,
    model: str | None = None,
    passes: int = DEFAULT_ITERATIONS,
) -> None:
    """Refit a model table, or the default model, and publish it as the table ``model``.

    The output table includes the fitted priors and can be passed to the scoring jobs as the model.
    """
    initial_model = load_likelihoods(
        read_table(spark, model, "segment_model") if model else None
    )
    fitted_model = refit_model(
        read_table(spark, businesses, "firmographics"), initial_model, passes
    )
    rows = [
        (feature, band, *probs)
        for feature, bands in fitted_model.items()
        for band, probs in bands.items()
    ]
    with publish(spark, output) as release:
        release.table("model", spark.createDataFrame(rows, SCHEMAS["segment_model"]))
