"""Filter, summarize and clean the traders table."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tallyard.operators import charts, profiling
from tallyard.operators.bootstrap import bootstrap_interval
from tallyard.operators.columns import melt, get_numeric_columns
from tallyard.operators.ordering import with_position
from tallyard.sources.files import CsvRecords, read_csv
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import SCHEMAS, load

LEGACY_ENCODING = "ISO-8859-1"
MAX_SKEWNESS = 0.48
COLUMN_RENAMES = {
    "home_area": "area_name",
    "est_income": "income",
    "total_value_traded": "value_traded",
}


def measures(traders_df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding ``trader_id``."""
    return get_numeric_columns(traders_df, exclude=["trader_id"])


def read_profile_file(
    spark: SparkSession, path: str, multiline: bool = False
) -> CsvRecords:
    """Read traders from CSV files in the legacy encoding."""
    return read_csv(
        spark, path, SCHEMAS["traders"], encoding=LEGACY_ENCODING, multiline=multiline
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Rename and select the output columns, drop rows with missing values, and add ``source``."""
    df = profiles.withColumnsRenamed(COLUMN_RENAMES)
    df = df.select("trader_id", "area_name", "age", "income", "value_traded")
    return (
        df.dropna()
        .filter(col("area_name") != "")
        .withColumn("source", lit("profile_file"))
    )


def select_by_conditions(
    traders_df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Return a row per trader and matching condition, named in ``selection``, in a single pass."""
    matches = array(*[when(condition, name) for name, condition in conditions.items()])
    return traders_df.select(explode(matches).alias("selection"), "*").dropna(
        subset="selection"
    )


def slice_by_value_traded(
    traders_df: DataFrame,
    start: Fraction = Fraction(1, 4),
    stop: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Return the rows in the fractional range [``start``, ``stop``) when sorted by value traded.

    Nulls sort last and ``trader_id`` breaks ties. The first two input columns are kept.
    """

    def position_at(fraction: Fraction) -> Column:
        return expr(f"total * {fraction.numerator} div {fraction.denominator}")

    projected_df = traders_df.select(*traders_df.columns[:2], "total_value_traded")
    flagged_df = projected_df.withColumn("is_null", col("total_value_traded").isNull())
    ranked_df = with_position(
        flagged_df, ["is_null", "total_value_traded", "trader_id"]
    )
    in_range = (col("position") >= position_at(start)) & (
        col("position") < position_at(stop)
    )
    return ranked_df.filter(in_range).select(
        col("position").alias("row_position"), *projected_df.columns
    )


def trader_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: position, type, non-null and distinct counts, most frequent string."""
    return profiling.profile_columns(load(spark, data_dir, "traders"))


def trader_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and exact quartiles of each numeric column."""
    traders_df = load(spark, data_dir, "traders")
    return profiling.describe(traders_df, measures(traders_df))


def trader_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traders matching each of the age, homeowner, marital status and area filters."""
    is_older = col("age") > 39
    conditions = {
        "older": is_older,
        "older_owner": is_older & (col("homeowner") == "Y"),
        "unmarried": col("marital_status").isin("S", "D"),
        "area_range": col("home_area").between("Elwick", "Imwick"),
    }
    output_cols = ("trader_id", "age", "marital_status", "homeowner", "home_area")
    return select_by_conditions(
        load(spark, data_dir, "traders").select(*output_cols), conditions
    )


def trader_rows_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle 50% of traders by value traded, with their exact row positions."""
    return slice_by_value_traded(load(spark, data_dir, "traders"))


def trader_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traders with the minimum and maximum value of each numeric column."""
    traders_df = load(spark, data_dir, "traders")
    return profiling.find_extreme_rows(traders_df, measures(traders_df), "trader_id")


def trader_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader count and the mean of each numeric column per area."""
    traders_df = load(spark, data_dir, "traders")
    means_df = profiling.group_means(traders_df, ["home_area"], measures(traders_df))
    return means_df.withColumnRenamed("row_count", "trader_count")


def trader_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each numeric column by churn risk and marital status, and number the groups."""
    traders_df = load(spark, data_dir, "traders")
    keys = ["churn_risk", "marital_status"]
    sums_df = materialize(profiling.group_sums(traders_df, keys, measures(traders_df)))
    group_no = (col("position") + 1).cast("int").alias("group_no")
    return with_position(sums_df, keys).select(
        *keys, group_no, *sums_df.columns[len(keys) :]
    )


def trader_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of value traded per area."""
    return charts.box_plot_summary(
        load(spark, data_dir, "traders"), "total_value_traded", ["home_area"]
    )


def trader_histograms_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 15-bin histogram of each numeric column per churn class."""
    traders_df = load(spark, data_dir, "traders")
    unpivoted_df = melt(traders_df, measures(traders_df), ["churn_risk"])
    return charts.histogram(
        unpivoted_df, "value", ["churn_risk", "column_name"], bins=15
    )


def trader_density_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an income density estimate per churn class, as used in a violin plot."""
    traders_df = load(spark, data_dir, "traders")
    return charts.density_curve(traders_df, "est_income", ["churn_risk"], margin=2)


def trader_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean income per area with a bootstrapped 95% confidence interval.

    The bootstrap largely ignores the risk that the sample overrepresents extreme incomes. For
    areas with at least 100 incomes, each bound is therefore clamped to within ``MAX_SKEWNESS``
    standard errors of the normal-approximation bound.
    """
    traders_df = load(spark, data_dir, "traders")
    intervals_df = bootstrap_interval(
        traders_df, "est_income", ["home_area"], ["trader_id"]
    )
    mean = col("mean")
    std_error = col("std") / sqrt("n")

    def clamp_bound(name: str, z_score: float) -> Column:
        lower, upper = (
            mean + (z_score + sign * MAX_SKEWNESS) * std_error for sign in (-1, 1)
        )
        clamped = greatest(lower, least(upper, name))
        return when(col("n") >= 100, clamped).otherwise(col(name)).alias(name)

    bounds = clamp_bound("ci_low", -1.96), clamp_bound("ci_high", 1.96)
    return intervals_df.select("home_area", "n", mean.alias("mean_income"), *bounds)


def run_trader_table_cleanup(
    spark: SparkSession, *, profiles: str, output: str, multiline: bool = False
) -> None:
    """Clean ISO-8859-1 profile files and publish them as the ``traders`` table.

    The ``shape`` report has the row and column counts before and after cleaning. The
    ``quarantined_records`` and ``unfit_cells`` reports list input that could not be parsed. With
    ``multiline``, quoted cells may contain line breaks.
    """
    records = read_profile_file(spark, profiles, multiline)
    raw_df = records.rows
    with publish(spark, output) as release:
        release.rejects(records)
        cleaned_df = release.table("traders", clean_profiles(raw_df))
        before_df = profiling.table_shape(raw_df, "before")
        after_df = profiling.table_shape(cleaned_df, "after")
        release.csv("shape", before_df.unionByName(after_df))
