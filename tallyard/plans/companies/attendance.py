"""Test whether event attendance is associated with higher revenue in the following six months.

The target variable is a company's combined Q3 and Q4 revenue. Only companies with a positive
target are included, and the two groups are those whose ``attended`` value is exactly YES or NO.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tallyard.functions.bands import recode
from tallyard.operators import significance
from tallyard.operators.significance import ALPHA
from tallyard.sources.files import read_csv
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

ATTENDANCE_GROUPS = ("YES", "NO")
EXTRACT_SCHEMA = (
    "attended string, qtr3_revenue double, qtr4_revenue double, geo_level_2 string"
)


def with_target_revenue(companies: DataFrame) -> DataFrame:
    """Compute ``target`` revenue, treating null quarters as 0, and keep only positive targets."""
    target = (zeroifnull("qtr3_revenue") + zeroifnull("qtr4_revenue")).alias("target")
    return companies.select("geo_level_2", "attended", target).filter(col("target") > 0)


def _has_attended() -> Column:
    return recode(col("attended"), dict(zip(ATTENDANCE_GROUPS, (True, False))))


def _rename_group_suffixes(result: DataFrame) -> DataFrame:
    return result.toDF(
        *[re.sub("_b$", "_no", re.sub("_a$", "_yes", c)) for c in result.columns]
    )


def compare_means(sample: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a t-test comparing attendees with non-attendees."""
    return _rename_group_suffixes(
        significance.t_test(sample, "target", _has_attended(), alpha=alpha)
    )


def compare_means_by_market(sample: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's t-test per market, without correcting for multiple comparisons."""
    sample_with_market = sample.dropna(subset="geo_level_2")
    results = significance.t_test(
        sample_with_market, "target", _has_attended(), ["geo_level_2"], alpha
    )
    return _rename_group_suffixes(results).select(
        "geo_level_2",
        "n_yes",
        "n_no",
        (col("mean_yes") - col("mean_no")).alias("mean_difference"),
        "t",
        "welch_df",
        "welch_p",
        (col("welch_p") <= alpha).alias("significant"),
    )


def compare_ranks(sample: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a Mann-Whitney U test comparing attendees with non-attendees."""
    return _rename_group_suffixes(
        significance.mann_whitney(sample, "target", _has_attended(), alpha)
    )


def compare_variances(sample: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a one-way ANOVA on the two attendance groups."""
    return significance.one_way_anova(
        sample, "target", "attended", ATTENDANCE_GROUPS, alpha
    )


def _load_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target_revenue(load(spark, data_dir, "company_master"))


def attendance_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean revenue differs between attendees and non-attendees."""
    return compare_means(_load_sample(spark, data_dir))


def attendance_t_test_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the effect of attendance on revenue in each market."""
    return compare_means_by_market(_load_sample(spark, data_dir))


def attendance_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of revenue by attendance."""
    return compare_variances(_load_sample(spark, data_dir))


def attendance_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test of revenue by attendance, which does not assume normality."""
    return compare_ranks(_load_sample(spark, data_dir))


def revenue_normality_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test half-year revenue for normality using the K-squared (skewness and kurtosis) test."""
    return significance.k_squared_test(_load_sample(spark, data_dir), "target")


def revenue_anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test half-year revenue for normality using Anderson-Darling at five significance levels."""
    return significance.anderson_darling(_load_sample(spark, data_dir), "target")


def run_attendance_t_test(
    spark: SparkSession,
    *,
    extract: str,
    output: str,
    alpha: float = ALPHA,
    multiline: bool = False
) -> None:
    """Run the t-test on a CSV attendance extract, along with assumption and robustness checks.

    Publishes the reports ``t_test``, ``t_test_by_market``, ``anova``, ``mann_whitney``,
    ``k_squared``, ``anderson_darling``, ``quarantined_records`` and ``unfit_cells``. With
    ``multiline``, quoted fields may contain newlines.
    """
    csv_records = read_csv(
        spark, extract, EXTRACT_SCHEMA, multiline=multiline, optional=("geo_level_2",)
    )
    sample = materialize(with_target_revenue(csv_records.rows))
    with publish(spark, output) as release:
        release.rejects(csv_records)
        release.csv("t_test", compare_means(sample, alpha))
        release.csv("t_test_by_market", compare_means_by_market(sample, alpha))
        release.csv("anova", compare_variances(sample, alpha))
        release.csv("mann_whitney", compare_ranks(sample, alpha))
        release.csv("k_squared", significance.k_squared_test(sample, "target", alpha))
        release.csv("anderson_darling", significance.anderson_darling(sample, "target"))
