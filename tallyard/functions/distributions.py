"""Tail probabilities and quantiles as column expressions.

The special functions come from Commons Math, which ships with Spark, so statistical tests run in
the JVM for any number of groups. Tail probabilities are computed directly rather than as
``1 - cdf``, which loses precision when the CDF is near 1.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log, sequence, tan, try_reflect, when

# Probabilities and densities below this threshold are reported as 0.
FLUSH_TO_ZERO_THRESHOLD = 1e-100
# Above this z-score the normal tail approaches underflow, so an asymptotic series is used instead.
FAR_TAIL_Z_SCORE = 30


def _call_jvm_function(class_name: str, method: str, *args: Column) -> Column:
    """Call a static Commons Math method on doubles; return null if any argument is null."""
    qualified_name = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return try_reflect(qualified_name, lit(method), *double_args).cast("double")


def flush_to_zero(probability: Column) -> Column:
    """Replace values below ``FLUSH_TO_ZERO_THRESHOLD`` with 0."""
    return when(probability < FLUSH_TO_ZERO_THRESHOLD, 0.0).otherwise(probability)


def normal_sf(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``."""
    return _call_jvm_function("Erf", "erfc", z / math.sqrt(2)) / 2


def normal_log_sf(z: Column) -> Column:
    """Return the logarithm of :func:`normal_sf`, which stays finite even for very large ``z``."""
    w = 1 / (z * z)
    mills_series = 1 - w * (1 - 3 * w * (1 - 5 * w * (1 - 7 * w)))
    asymptotic_log_sf = -z * z / 2 + log(mills_series / (z * math.sqrt(2 * math.pi)))
    return when(z > FAR_TAIL_Z_SCORE, asymptotic_log_sf).otherwise(log(normal_sf(z)))


def f_sf(f: Column, df_between: Column, df_within: Column) -> Column:
    """Return the survival function of the F distribution, ``P(F > f)``."""
    x = df_within / (df_within + df_between * f)
    return _call_jvm_function(
        "Beta", "regularizedBeta", x, df_within / 2, df_between / 2
    )


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value, ``P(|T| > |t|)``, under Student's t distribution."""
    return f_sf(t * t, lit(1), dof)


def t_quantile(probability: float, dof: Column) -> Column:
    """Compute a Student's t quantile by bisection on its arctangent, whose range is bounded."""
    if not 0 < probability < 1:
        raise ValueError(
            f"A probability must lie strictly between 0 and 1, not {probability}"
        )
    alpha = 2 * min(probability, 1 - probability)

    def bisect_step(angle: Column, step: Column) -> Column:
        midpoint = angle + F.pow(0.5, step) * (math.pi / 2)
        return when(
            t_two_sided_p_value(tan(midpoint), dof) > alpha, midpoint
        ).otherwise(angle)

    magnitude = tan(aggregate(sequence(lit(1), lit(56)), lit(0.0), bisect_step))
    return when(dof > 0, magnitude if probability > 0.5 else -magnitude)
