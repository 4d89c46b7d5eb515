"""Hypothesis tests, each computed as one aggregation or ranking followed by column expressions.

Two-sample tests take ``is_sample_a``, a boolean column that is true for sample ``a``, false for
sample ``b`` and null for rows to exclude. If the data is insufficient for a test, its counts are
still returned and its statistics are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    avg,
    cbrt,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from tallyard.functions.bands import round_half_even
from tallyard.functions.distributions import (
    f_sf,
    flush_to_zero,
    normal_log_sf,
    normal_sf,
    t_quantile,
    t_two_sided_p_value,
)
from tallyard.operators.ordering import with_running_sum
from tallyard.operators.quantiles import value_counts
from tallyard.sources.scratch import materialize

ALPHA = 0.05
# Asymptotic Anderson-Darling critical values for normality, keyed by significance level in percent.
ANDERSON_DARLING_LIMITS = {15.0: 0.576, 10.0: 0.656, 5.0: 0.787, 2.5: 0.918, 1.0: 1.092}


def _flush_probabilities_to_zero(df: DataFrame, *probability_cols: str) -> DataFrame:
    return df.withColumns({name: flush_to_zero(col(name)) for name in probability_cols})


def t_test(
    df: DataFrame,
    column: str,
    is_sample_a: Column,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the means of samples ``a`` and ``b`` without assuming equal variances.

    The same ``t`` statistic is evaluated with both ``n_a + n_b - 2`` and Welch's degrees of freedom.
    """
    a = when(is_sample_a, col(column))
    b = when(~is_sample_a, col(column))
    moments = (
        df.filter(is_sample_a.isNotNull())
        .groupBy(*by)
        .agg(
            count(a).alias("n_a"),
            count(b).alias("n_b"),
            avg(a).alias("mean_a"),
            avg(b).alias("mean_b"),
            var_samp(a).alias("var_a"),
            var_samp(b).alias("var_b"),
        )
    )
    n_a = col("n_a")
    n_b = col("n_b")
    t = col("t")
    is_testable = col("var_a") + col("var_b") > 0
    moment_cols = ("mean_a", "mean_b", "var_a", "var_b")
    se2_a = try_divide("var_a", n_a)
    se2_b = try_divide("var_b", n_b)
    std_error = sqrt(se2_a + se2_b)
    welch_df = (se2_a + se2_b) ** 2 / (se2_a**2 / (n_a - 1) + se2_b**2 / (n_b - 1))
    statistics = {
        **{name: col(name) for name in moment_cols},
        "std_error": std_error,
        "t": (col("mean_a") - col("mean_b")) / std_error,
        "df": n_a + n_b - 2,
        "welch_df": welch_df,
    }
    results = moments.withColumns(
        {name: when(is_testable, value) for name, value in statistics.items()}
    ).withColumns(
        {
            "critical_t": t_quantile(1 - alpha, col("df")),
            "p_one_sided": t_two_sided_p_value(t, col("df")) / 2,
            "p_two_sided": t_two_sided_p_value(t, col("df")),
            "welch_p": t_two_sided_p_value(t, col("welch_df")),
        }
    )
    return _flush_probabilities_to_zero(
        results, "p_one_sided", "p_two_sided", "welch_p"
    ).select(
        *by,
        "n_a",
        "n_b",
        *moment_cols,
        "std_error",
        "t",
        "df",
        "critical_t",
        "p_one_sided",
        "p_two_sided",
        "welch_df",
        "welch_p",
        (col("p_one_sided") <= alpha).alias("reject_one_sided"),
        (col("p_two_sided") <= alpha).alias("reject_two_sided"),
    )


def one_way_anova(
    df: DataFrame, column: str, group_col: str, levels: Sequence, alpha: float = ALPHA
) -> DataFrame:
    """Test whether the ``levels`` of ``group_col`` have equal means; each needs a non-null value."""
    samples = (
        df.filter(col(group_col).isin(list(levels)))
        .dropna(subset=column)
        .groupBy(group_col)
    )
    samples = samples.agg(
        count("*").alias("size"),
        avg(column).alias("mean"),
        var_pop(column).alias("variance"),
    )
    size, n = col("size"), col("n")
    totals = samples.agg(
        zeroifnull(F.sum(size)).alias("n"),
        (F.sum(size * col("mean")) / F.sum(size)).alias("grand_mean"),
        F.sum(size * col("variance")).alias("ss_within"),
        collect_list(struct(size, "mean")).alias("samples"),
    )
    ss_between = aggregate(
        "samples",
        lit(0.0),
        lambda acc, x: acc + x["size"] * (x["mean"] - col("grand_mean")) ** 2,
    )
    df_between = lit(len(levels) - 1).cast("bigint")
    df_within = n - len(levels)
    f = (ss_between / df_between) / (col("ss_within") / df_within)
    statistics = {
        "ss_between": ss_between,
        "ss_within": col("ss_within"),
        "df_between": df_between,
        "df_within": df_within,
        "f": f,
        "p_value": f_sf(f, df_between, df_within),
    }
    is_testable = (F.size("samples") == len(levels)) & (col("ss_within") > 0)
    results = totals.select(
        n, *[when(is_testable, v).alias(k) for k, v in statistics.items()]
    )
    return _flush_probabilities_to_zero(results, "p_value").withColumn(
        "same_distribution", col("p_value") > alpha
    )


def rank_sum(
    df: DataFrame, column: str, is_sample_a: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the U statistic ``u_a``: the number of pairs where ``a > b``, counting ties as half.

    To avoid a cross join, rows are counted per distinct value and each count is multiplied by the
    running count of the other sample. ``ties`` is the tie correction term: the sum of ``c**3 - c``,
    where ``c`` is the row count of each distinct value.
    """
    counts = (
        df.filter(is_sample_a.isNotNull() & col(column).isNotNull())
        .groupBy(*by, column)
        .agg(count_if(is_sample_a).alias("a"), count_if(~is_sample_a).alias("b"))
    )
    a, b = col("a"), col("b")
    ranked = with_running_sum(materialize(counts), b, [column], by)
    return ranked.groupBy(*by).agg(
        zeroifnull(F.sum(a)).alias("n_a"),
        zeroifnull(F.sum(b)).alias("n_b"),
        F.sum(a * (col("before") + b / 2)).alias("u_a"),
        F.sum((a + b) ** 3 - (a + b)).alias("ties"),
        count("*").alias("distinct_values"),
    )


def mann_whitney(
    df: DataFrame, column: str, is_sample_a: Column, alpha: float = ALPHA
) -> DataFrame:
    """Run a Mann-Whitney U test using the normal approximation with tie and continuity corrections."""
    n_a = col("n_a").cast("double")
    n_b = col("n_b").cast("double")
    u_a = col("u_a")
    n, n_pairs = n_a + n_b, n_a * n_b
    variance = n_pairs / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    is_testable = (n_pairs > 0) & (col("distinct_values") > 1)
    results = rank_sum(df, column, is_sample_a).select(
        "n_a",
        "n_b",
        when(is_testable, u_a).alias("u_a"),
        when(is_testable, n_pairs - u_a).alias("u_b"),
        when(is_testable, (F.abs(u_a - n_pairs / 2) - 0.5) / sqrt(variance)).alias("z"),
    )
    p_one_sided = col("p_one_sided")
    results = results.withColumn("p_one_sided", normal_sf(col("z"))).withColumn(
        "p_two_sided", when(p_one_sided > 0.5, 1.0).otherwise(2 * p_one_sided)
    )
    results = _flush_probabilities_to_zero(results, "p_one_sided", "p_two_sided")
    return results.withColumn("same_distribution", col("p_two_sided") > alpha)


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Convert skewness to a z-score using D'Agostino's (1970) transform.

    The formula is rearranged to avoid catastrophic cancellation for very large samples.
    """
    y = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess / (sqrt(4 + 2 * excess) + 2)
    return asinh(y * sqrt(w2_minus_1 / 2)) / sqrt(log1p(w2_minus_1) / 2)


def _kurtosis_z(kurtosis: Column, n: Column) -> Column:
    """Convert kurtosis to a z-score using the Anscombe-Glynn (1983) transform."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / skew**2))
    root = cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a))


def k_squared_test(df: DataFrame, column: str, alpha: float = ALPHA) -> DataFrame:
    """Run D'Agostino's K-squared normality test. Requires at least 8 values, not all equal."""
    is_testable = (count(column) >= 8) & (F.min(column) < F.max(column))
    moments = df.agg(
        count(column).alias("n"),
        when(is_testable, F.skewness(column)).alias("skewness"),
        when(is_testable, F.kurtosis(column) + 3).alias("kurtosis"),
    )
    n = col("n").cast("double")
    has_moments = col("skewness").isNotNull()
    return (
        moments.withColumn("z_skew", when(has_moments, _skewness_z(col("skewness"), n)))
        .withColumn("z_kurtosis", when(has_moments, _kurtosis_z(col("kurtosis"), n)))
        .withColumn("k2", col("z_skew") ** 2 + col("z_kurtosis") ** 2)
        .withColumn("p_value", flush_to_zero(exp(-col("k2") / 2)))
        .withColumn("gaussian", col("p_value") > alpha)
    )


def anderson_darling(df: DataFrame, column: str) -> DataFrame:
    """Run the Anderson-Darling normality test, returning one row per significance level.

    Requires at least 4 values, not all equal.
    """
    mean, stddev = df.agg(avg(column), stddev_samp(column)).first()
    z = try_divide(col("value") - mean, lit(stddev))
    weight = col("weight")
    # The mean of (2i - 1) / n over the ranks i occupied by a group of tied values.
    rank_coef = (2 * col("before") + weight) / col("total")
    term = -weight * (
        1 + rank_coef * normal_log_sf(-z) + (2 - rank_coef) * normal_log_sf(z)
    )
    ranked = with_running_sum(value_counts(df, column, []), weight, ["value"])
    totals = ranked.withColumn("term", term).agg(
        zeroifnull(F.sum(weight)).alias("n"),
        when(F.sum(weight) >= 4, F.sum("term")).alias("a2"),
    )

    limits = create_map(
        *[lit(x) for level in ANDERSON_DARLING_LIMITS.items() for x in level]
    )
    n, a2 = col("n"), col("a2")
    critical = when(
        a2.isNotNull(), round_half_even(col("limit") / (1 + 4 / n - 25 / n**2), 3)
    )
    return totals.select(
        "*", explode(limits).alias("significance_pct", "limit")
    ).select(
        "significance_pct",
        n,
        a2,
        critical.alias("critical_value"),
        (a2 < critical).alias("gaussian"),
    )
