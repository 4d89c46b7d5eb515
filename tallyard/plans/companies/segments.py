"""Classify businesses into target segments using naive Bayes over banded firmographic features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyard.functions.bands import (
    band_right_closed,
    band_left_closed,
    case_when,
    range_label,
    recode,
    round_half_even,
)
from tallyard.functions.evaluation import evaluate_once
from tallyard.operators.joins import lookup_join
from tallyard.plans.companies.segment_model import (
    DEFAULT_PRIORS,
    Likelihoods,
    load_likelihoods,
    get_priors,
)
from tallyard.plans.revenue.rfm import compute_customer_measures, segment_customers
from tallyard.sources.files import CsvRecords, read_csv
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import SCHEMAS, load, read_table

# Band edges and category encodings that the model was trained with.
MODEL_YEAR = 2019
UNKNOWN_AGE_BAND = 999
EMPLOYEE_EDGES = (25, 100, 500, 1_000, 5_000, 25_000, 100_000)
PARENT_REVENUE_EDGES = tuple(
    m * 10**6 for m in (1, 5, 10, 25, 50, 100, 250, 500, 1_000)
)
REVENUE_EDGES = (5 * 10**6, 10**9)
STAFF_EDGES = (20, 1_000)
SIZE_EDGES = (1_000, 5_000)
REVENUE_PER_EMPLOYEE_EDGES = (70_000, 270_000)
AGE_EDGES = (3, 10, 25, 50)
POPULATION_BANDS = {0: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 6, 9: 7}
MINORITY_BANDS = {"N": 0, "Y": 1}

# Target segment labels by segment number, in tie-breaking order.
TARGET_SEGMENTS = {2: "Segment A", 1: "Segment B", 5: "Segment C"}
NON_TARGET_LABEL = "Non Target Segment"
WEIGHT_COLUMNS = tuple(
    f"seg{segment}_prob" for segment in range(1, len(DEFAULT_PRIORS) + 1)
)


def _band_expressions() -> dict[str, Column]:
    revenue = col("revenue_us_dollars")
    employees = col("employee_count_total")
    revenue_per_employee = when((employees == 0) & (revenue > 0), float("inf"))
    revenue_per_employee = revenue_per_employee.otherwise(
        try_divide(revenue, employees)
    )
    site_employees = col("employees_here")
    year_started = col("year_started").cast("bigint")
    parent_employees = col("domestic_ultimate_employee_size")
    age_band = band_right_closed(MODEL_YEAR - year_started, AGE_EDGES)
    return {
        "ult_employee_band": band_left_closed(parent_employees, EMPLOYEE_EDGES),
        # The model has no band for sites at or above the last edge.
        "here_band": when(
            site_employees < EMPLOYEE_EDGES[-1],
            band_left_closed(site_employees, EMPLOYEE_EDGES),
        ),
        "ult_revenue_band": band_left_closed(
            col("domestic_ultimate_revenue"), PARENT_REVENUE_EDGES
        ),
        "revenue_band": band_left_closed(revenue, REVENUE_EDGES),
        "staff_band": band_right_closed(employees, STAFF_EDGES),
        "size_band": band_left_closed(employees, SIZE_EDGES),
        "per_employee_band": when(
            revenue_per_employee > 0,
            band_right_closed(revenue_per_employee, REVENUE_PER_EMPLOYEE_EDGES),
        ),
        "age_band": when(year_started == 0, UNKNOWN_AGE_BAND).otherwise(age_band),
        "population_band": recode(col("population_code"), POPULATION_BANDS),
        "minority_band": recode(col("minority_owned_indicator"), MINORITY_BANDS),
        "manufacturing_band": col("manufacturing_indicator"),
        "industry_band": col("major_industry_category"),
    }


def band_businesses(businesses: DataFrame) -> DataFrame:
    """Return each row's ``duns`` and its twelve banded features."""
    return businesses.select(
        "duns", *[band.alias(name) for name, band in _band_expressions().items()]
    )


def label_businesses(businesses: DataFrame) -> DataFrame:
    """Return each row's ``duns`` with human-readable employee and revenue ranges for reporting."""

    def label_employees(column: str) -> Column:
        return range_label(col(column), EMPLOYEE_EDGES, "{:,}".format)

    def format_dollars(amount: int) -> str:
        return (
            f"${amount // 10**9} bil" if amount >= 10**9 else f"${amount // 10**6} mil"
        )

    def label_revenue(column: str) -> Column:
        return range_label(col(column), PARENT_REVENUE_EDGES, format_dollars)

    return businesses.select(
        "duns",
        label_employees("domestic_ultimate_employee_size").alias("ult_employee_range"),
        label_employees("employees_here").alias("here_range"),
        label_revenue("domestic_ultimate_revenue").alias("ult_revenue_range"),
        label_revenue("revenue_us_dollars").alias("revenue_range"),
    )


def _segment_weight(model: Likelihoods, prior: float, segment: int) -> Column:
    """Multiply a segment's prior by each feature's likelihood, looked up by band index."""
    factors = [f"{prior}D"]
    for feature, bands in model.items():
        literals = ", ".join(
            f"{likelihoods[segment - 1]}D" for likelihoods in bands.values()
        )
        factors.append(f"get(array(1D, {literals}), {feature})")
    return expr(" * ".join(factors))


def with_segment_weights(banded: DataFrame, model: Likelihoods) -> DataFrame:
    """Replace the model's band columns with unnormalized segment weights (``WEIGHT_COLUMNS``)."""
    features = {
        feature: model[feature] for feature in banded.columns if feature in model
    }
    # Index 0 represents a null or unknown band, which contributes a factor of 1 to every segment.
    band_indexes = {
        name: array_position(lit(list(bands)), banded[name])
        for name, bands in features.items()
    }
    df = banded.withColumns(
        {name: zeroifnull(index).cast("int") for name, index in band_indexes.items()}
    )
    # A single projection generates code too large for the JVM to compile and runs 6x slower.
    for segment, (name, prior) in enumerate(zip(WEIGHT_COLUMNS, get_priors(model)), 1):
        df = df.withColumn(
            name, evaluate_once(_segment_weight(features, prior, segment))
        )
    return df.drop(*features)


def score_businesses(businesses: DataFrame, model: Likelihoods) -> DataFrame:
    """Return each row's six segment probabilities and predicted label; null if all weights are 0.

    The model is inlined as literals, so scoring needs no shuffle and also works on streams.
    """
    weighted = with_segment_weights(band_businesses(businesses), model)
    total_weight = sum(map(col, WEIGHT_COLUMNS))
    probabilities = {
        name: round_half_even(try_divide(name, total_weight), 3)
        for name in WEIGHT_COLUMNS
    }

    max_prob = greatest(*probabilities).alias("pred_probability")
    cases = [
        (col(WEIGHT_COLUMNS[segment - 1]) == max_prob, label)
        for segment, label in TARGET_SEGMENTS.items()
    ]
    prediction = case_when([*cases, (max_prob.isNotNull(), NON_TARGET_LABEL)]).alias(
        "pred_segment"
    )
    return weighted.withColumns(probabilities).select(
        "duns", max_prob, prediction, *probabilities
    )


def count_segments(scores: DataFrame) -> DataFrame:
    """Count rows and distinct businesses per predicted segment."""
    return (
        scores.groupBy("pred_segment")
        .agg(
            count("pred_segment").alias("row_count"),
            count_distinct("duns").alias("businesses"),
        )
        .filter(col("row_count") > 0)
    )


def count_segments_by_level(
    master: DataFrame, scores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count companies and customer codes by target segment and RFM level."""
    predictions = scores.groupBy("duns").agg(
        F.max("pred_segment").alias("pred_segment")
    )
    # Pre-aggregate to one row per pair of join keys, however often a pair is duplicated.
    company_counts = master.groupBy("duns", "gb_gc_cn").count()
    per_customer = (
        lookup_join(company_counts, predictions, ["duns"], "left")
        .groupBy("gb_gc_cn", "pred_segment")
        .agg(F.sum("count").alias("count"))
    )
    return (
        per_customer.join(customers.select("gb_gc_cn", "rfm_level"), "gb_gc_cn", "left")
        .fillna({"pred_segment": "Unscored", "rfm_level": "Unrated"})
        .groupBy("pred_segment", "rfm_level")
        .agg(F.sum("count").alias("companies"), count("gb_gc_cn").alias("customers"))
    )


def firmographic_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue, age and categorical bands of each business."""
    return band_businesses(load(spark, data_dir, "firmographics"))


def firmographic_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee and revenue range labels for each business and its parent company."""
    return label_businesses(load(spark, data_dir, "firmographics"))


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's six segment probabilities and its predicted target segment."""
    model = load_likelihoods(load(spark, data_dir, "segment_model"))
    return score_businesses(load(spark, data_dir, "firmographics"), model)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses in each target segment."""
    return count_segments(segment_scores(spark, data_dir))


def segment_rfm_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments and RFM levels to find targets that are not yet good customers."""
    customers = segment_customers(
        compute_customer_measures(load(spark, data_dir, "revenue_lines"))
    )
    master = load(spark, data_dir, "company_master")
    return count_segments_by_level(master, segment_scores(spark, data_dir), customers)


def read_businesses(
    spark: SparkSession, path: str, multiline: bool = False
) -> CsvRecords:
    """Read vendor CSV files of businesses; integers may be formatted like ``30000.0``."""
    return read_csv(spark, path, SCHEMAS["firmographics"], multiline=multiline)


def with_invalid_cells(csv_records: CsvRecords) -> DataFrame:
    """Return each record's typed columns, with invalid values as an array of ``column=text``."""
    formatted_cells = transform(
        "unfit_cells", lambda cell: concat_ws("=", cell["column"], cell["text"])
    )
    return csv_records.lines.withColumn("unfit_cells", formatted_cells).drop("file")


def run_firmographic_file_load(
    spark: SparkSession, *, businesses: str, output: str, multiline: bool = False
) -> None:
    """Load CSV files of businesses into the table ``firmographics``.

    Also publishes the reports ``quarantined_records`` and ``unfit_cells``. With ``multiline``,
    quoted fields may contain newlines.
    """
    csv_records = read_businesses(spark, businesses, multiline)
    with publish(spark, output) as release:
        release.table("firmographics", with_invalid_cells(csv_records))
        release.rejects(csv_records)


def run_segment_scores(
    spark: SparkSession,
    *,
    businesses: str,
    output: str,
    model: str | None = None,
    multiline: bool = False,
) -> None:
    """Score a CSV file of businesses with a model table, or with the default model.

    Fails before writing any output if a column is missing. Publishes the CSV directories
    ``scores``, ``sizes``, ``quarantined_records`` and ``unfit_cells``. Invalid values are treated
    as missing when scoring. With ``multiline``, quoted fields may contain newlines.
    """
    csv_records = read_businesses(spark, businesses, multiline)
    likelihoods = load_likelihoods(
        read_table(spark, model, "segment_model") if model else None
    )
    scores = materialize(score_businesses(csv_records.rows, likelihoods))
    with publish(spark, output) as release:
        release.csv("scores", scores)
        release.csv("sizes", count_segments(scores))
        release.rejects(csv_records)
