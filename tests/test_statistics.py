import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from tallyard.functions import distributions
from tallyard.operators import charts, profiling, significance
from tallyard.operators.bootstrap import bootstrap_interval
from tallyard.plans.companies import attendance
from tallyard.plans.fraud import exploration
from tallyard.plans.revenue import rfm
from tallyard.plans.traders import profiles
from tallyard.sources.tables import load
from tests.support import (
    assert_rows,
    make_df,
    read_published_csv,
    read_stored_rows,
    write_table,
)


def t_tail_probability(t: float, df: float) -> float:
    """Return P(T > ``|t|``) by numerically integrating the Student's t density."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(df)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(
        math.pi
    )
    return scale * float(np.trapezoid(np.cos(angles) ** (df - 1), angles))


def welch_t_test(a: list[float], b: list[float]) -> tuple[float, float, float]:
    var_mean_a = statistics.variance(a) / len(a)
    var_mean_b = statistics.variance(b) / len(b)
    std_err = math.sqrt(var_mean_a + var_mean_b)
    dof = std_err**4 / (var_mean_a**2 / (len(a) - 1) + var_mean_b**2 / (len(b) - 1))
    return std_err, (statistics.fmean(a) - statistics.fmean(b)) / std_err, dof


@pytest.fixture(scope="module")
def targets(data_dir):
    """Return a function that lists the positive Q3 + Q4 revenues of companies matching filters."""
    rows = read_stored_rows(data_dir, "company_master")

    def get_targets(**filters) -> list[float]:
        matches = [row for row in rows if filters.items() <= row.items()]
        totals = [
            (row["qtr3_revenue"] or 0) + (row["qtr4_revenue"] or 0) for row in matches
        ]
        return [total for total in totals if total > 0]

    return get_targets


def sample(spark, yes, no):
    rows = [
        ("m", group, float(x))
        for group, values in (("YES", yes), ("NO", no))
        for x in values
    ]
    return make_df(spark, "geo_level_2 string, attended string, target double", rows)


def test_distributions_match_published_tables(spark):
    result = spark.range(1).select(
        distributions.t_quantile(0.95, lit(10)),
        distributions.t_quantile(0.025, lit(1)),
        distributions.t_quantile(0.975, lit(10**9)),
        distributions.f_sf(lit(3.098391), lit(3), lit(20)),
        distributions.normal_sf(lit(1.959964)),
        distributions.normal_log_sf(lit(35.0)),
    )
    log_sf = math.log(math.erfc(35 / math.sqrt(2)) / 2)
    assert_rows(
        result, [(1.812461, -12.706205, 1.959964, 0.05, 0.025, log_sf)], tolerance=1e-6
    )


def test_t_test_matches_reference_implementation(spark, data_dir, targets):
    yes = targets(attended="YES")
    no = targets(attended="NO")
    std_err, t, welch_dof = welch_t_test(yes, no)
    dof = len(yes) + len(no) - 2
    result = attendance.attendance_t_test(spark, data_dir).first()
    assert t_tail_probability(result.critical_t, dof) == pytest.approx(0.05)
    p = t_tail_probability(t, dof)
    expected = (
        len(yes),
        len(no),
        *map(statistics.fmean, (yes, no)),
        *map(statistics.variance, (yes, no)),
        std_err,
        t,
        dof,
        result.critical_t,
        p,
        2 * p,
        welch_dof,
        2 * t_tail_probability(t, welch_dof),
        p <= 0.05,
        p <= 0.025,
    )
    assert_rows([result], [expected], tolerance=1e-7)


def test_t_test_is_computed_per_market(spark, data_dir, targets):
    rows = attendance.attendance_t_test_by_market(spark, data_dir).collect()
    assert len(rows) > 1
    for row in rows:
        yes, no = (
            targets(attended=group, geo_level_2=row.geo_level_2)
            for group in ("YES", "NO")
        )
        std_err, t, dof = welch_t_test(yes, no)
        p = 2 * t_tail_probability(t, dof)
        assert_rows(
            [row[1:]], [(len(yes), len(no), t * std_err, t, dof, p, p <= 0.05)], 1e-7
        )


def test_two_group_anova_equals_squared_pooled_t_test(spark, data_dir, targets):
    yes = targets(attended="YES")
    no = targets(attended="NO")
    n = len(yes + no)
    ss_within = float(np.var(yes) * len(yes) + np.var(no) * len(no))
    ss_between = float(np.var(yes + no)) * n - ss_within
    f = ss_between / (ss_within / (n - 2))
    p = 2 * t_tail_probability(math.sqrt(f), n - 2)
    expected = (n, ss_between, ss_within, 1, n - 2, f, p, p > 0.05)
    assert_rows(
        attendance.attendance_anova(spark, data_dir), [expected], tolerance=1e-7
    )


def test_mann_whitney_matches_pairwise_comparison(
    spark, data_dir, targets, many_partitions
):
    yes = targets(attended="YES")
    no = targets(attended="NO")
    u = float((np.sign(np.subtract.outer(yes, no)) + 1).sum() / 2)
    n = len(yes + no)
    n_pairs = len(yes) * len(no)
    counts = np.unique_counts(yes + no).counts
    u_std = math.sqrt(
        n_pairs / 12 * (n + 1 - (counts**3 - counts).sum() / (n * (n - 1)))
    )
    z = (max(u, n_pairs - u) - n_pairs / 2 - 0.5) / u_std
    p = math.erfc(z / math.sqrt(2))
    expected = (len(yes), len(no), u, n_pairs - u, z, p / 2, min(p, 1.0), p > 0.05)
    assert_rows(attendance.attendance_mann_whitney(spark, data_dir), [expected])


def test_k_squared_matches_published_example(spark):
    # The weights of eleven men in Shapiro and Wilk (1965).
    weights = sample(spark, [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], [])
    result = significance.k_squared_test(weights, "target").select(
        "z_skew", "z_kurtosis", "k2"
    )
    assert_rows(result, [(2.778858, 2.304824, 13.034263)], tolerance=1e-6)


def test_revenue_normality_tests_match_reference(
    spark, data_dir, targets, many_partitions
):
    values = np.sort(targets())
    n = len(values)
    standardized = (values - values.mean()) / values.std()
    k2 = attendance.revenue_normality_k2(spark, data_dir).first()
    assert k2[:3] == pytest.approx(
        (n, np.mean(standardized**3), np.mean(standardized**4))
    )
    assert (k2.p_value, k2.gaussian) == (0, False)

    z = (values - values.mean()) / values.std(ddof=1)
    log_sf = np.vectorize(lambda x: math.log(math.erfc(x / math.sqrt(2)) / 2))
    a2 = float(-n - np.sum((2 * np.arange(n) + 1) / n * (log_sf(-z) + log_sf(z[::-1]))))
    expected = [
        (level, n, a2, round(critical_value / (1 + 4 / n - 25 / n**2), 3), False)
        for level, critical_value in significance.ANDERSON_DARLING_LIMITS.items()
    ]
    assert_rows(attendance.revenue_anderson_darling(spark, data_dir), expected)


@pytest.mark.parametrize("yes, no", [([], []), ([1, 2, 3], []), ([0.1] * 5, [0.1] * 7)])
def test_degenerate_samples_return_counts_and_null_statistics(spark, yes, no):
    df = sample(spark, yes, no)
    sizes = (len(yes), len(no))
    n = len(yes + no)
    assert_rows(attendance.compare_means(df), [(*sizes, *[None] * 14)])
    assert_rows(attendance.compare_ranks(df), [(*sizes, *[None] * 6)])
    assert_rows(attendance.compare_variances(df), [(n, *[None] * 7)])
    assert_rows(significance.k_squared_test(df, "target"), [(n, *[None] * 7)])
    anderson_df = significance.anderson_darling(df, "target").drop("significance_pct")
    assert_rows(anderson_df, [(n, None, None, None)] * 5)


def test_attendance_job_applies_significance_level(spark, tmp_path):
    lines = [
        "Qtr4 Revenue,ATTENDED?,Qtr3 Revenue",
        "4,YES,1",
        ",YES,7",
        "1,NO,",
        "3,NO,x",
        "9,no,9",
    ]
    (tmp_path / "extract.csv").write_text("\n".join(lines))
    attendance.run_attendance_t_test(
        spark, extract=str(tmp_path / "extract.csv"), output=str(tmp_path), alpha=0.1
    )
    result = read_published_csv(spark, tmp_path, "t_test").first()
    assert float(result.t) == pytest.approx(4 / math.sqrt(2))
    assert (result.reject_one_sided, result.reject_two_sided) == ("true", "false")


def test_mean_confidence_interval_uses_t_distribution(spark, data_dir):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), (None, 1.0)]
    actual = charts.mean_confidence_interval(
        make_df(spark, "g string, x double", rows), "x", ["g"]
    )
    assert_rows(
        actual, [("a", 2, 2.0, -10.706205, 14.706205), ("b", 1, 5.0, None, None)], 1e-6
    )

    areas = charts.mean_confidence_interval(
        load(spark, data_dir, "traders"), "est_income", ["home_area"]
    )
    area = areas.orderBy(desc("n")).first()
    area_rows = [
        row
        for row in read_stored_rows(data_dir, "traders")
        if row["home_area"] == area.home_area
    ]
    incomes = [row["est_income"] for row in area_rows if row["est_income"] is not None]
    std_err = statistics.stdev(incomes) / math.sqrt(len(incomes))
    assert area.ci_high - statistics.fmean(incomes) == pytest.approx(
        1.96 * std_err, rel=0.02
    )


@pytest.mark.parametrize(
    "size, replicates, noise", [(150, 20_000, 0.12), (9_000, 1_000, 0.25)]
)
def test_bootstrap_matches_naive_resampling_on_skewed_data(
    spark, size, replicates, noise
):
    rng = np.random.default_rng(4)
    values = rng.lognormal(0, 2, size)
    df = make_df(spark, "id bigint, x double", enumerate(values.tolist())).withColumn(
        "g", lit(0)
    )
    _, n, mean, std, *bounds = bootstrap_interval(
        df, "x", ["g"], ["id"], 0.95, replicates
    ).first()
    assert (n, mean, std) == pytest.approx((size, values.mean(), values.std(ddof=1)))

    means = [rng.choice(values, n).mean() for _ in range(20_000)]
    std_err = std / math.sqrt(n)
    expected_bounds = pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=noise * std_err
    )
    assert bounds == expected_bounds
    if size < 1_000:
        assert [mean - 1.96 * std_err, mean + 1.96 * std_err] != expected_bounds


def test_bootstrap_handles_degenerate_groups_regardless_of_partitioning(spark):
    rows = [("one", 5.0), ("one", None), (None, 1.0), ("flat", 2.0), ("flat", 2.0)]
    rows += [("some", float(i**2)) for i in range(50)]
    df = make_df(
        spark,
        "id bigint, g string, x double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    constant, single, varied = sorted(
        bootstrap_interval(df, "x", ["g"], ["id"]).collect()
    )
    assert (constant, single) == (
        ("flat", 2, 2.0, 0.0, 2.0, 2.0),
        ("one", 1, 5.0, None, None, None),
    )
    assert_rows(
        bootstrap_interval(df.repartition(5), "x", ["g"], ["id"]),
        [constant, single, varied],
    )


def test_income_intervals_stay_close_to_normal_approximation_with_outlier(
    spark, tmp_path
):
    incomes = {
        "rich": [*range(120), 10**9],
        "even": range(300),
        "small": [1, 2, 900],
        "one": [7],
    }
    pairs = [
        (area, float(income)) for area, values in incomes.items() for income in values
    ]
    rows = [
        dict(trader_id=i, home_area=a, est_income=x) for i, (a, x) in enumerate(pairs)
    ]
    write_table(tmp_path, "traders", rows)
    intervals = profiles.trader_mean_interval(spark, str(tmp_path))
    actual = {row.home_area: row[1:] for row in intervals.collect()}
    assert actual["one"] == (1, 7.0, None, None)
    assert actual["small"] == pytest.approx((3, 301, 1, 900))
    for area in ("rich", "even"):
        n, mean, *bounds = actual[area]
        std_err = statistics.stdev(incomes[area]) / math.sqrt(n)
        assert bounds == pytest.approx(
            [mean - 1.96 * std_err, mean + 1.96 * std_err], abs=std_err / 2
        )


def test_approximate_density_is_within_one_percent_of_exact_kde(spark, data_dir):
    customers = rfm.rfm_segments(spark, data_dir).toPandas()
    curves = rfm.rfm_density(spark, data_dir).toPandas().sort_values("point_no")
    for measure in rfm.MEASURES:
        values = customers[measure].to_numpy(float)
        curve = curves[curves.measure == measure]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 100)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert curve.x.tolist() == pytest.approx(x)
        assert curve.density.tolist() == pytest.approx(
            expected, abs=0.01 * expected.max()
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    transactions = (
        spark.read.parquet(f"{data_dir}/card_transactions.parquet")
        .toArrow()
        .to_pandas()
    )
    rows = exploration.fraud_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == 60
    for row in rows:
        values = transactions[row.column_name][transactions.is_fraud == row.is_fraud]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * row.n - 1


def test_describe_is_exact_for_large_offsets_ties_and_single_values(
    spark, many_partitions
):
    large_values = [1e15 + delta for delta in (0, 1, 1, 1, 2, 7, 7, 40)]
    rows = [(x, 3 if i == 0 else None, None) for i, x in enumerate(large_values)]
    df = make_df(spark, "huge double, single int, never double", rows)
    mean_and_std = statistics.fmean(large_values), statistics.stdev(large_values)
    expected = [
        (
            "huge",
            8,
            5,
            *mean_and_std,
            *np.quantile(large_values, [0, 0.25, 0.5, 0.75, 1]).tolist(),
        ),
        ("single", 1, 1, 3.0, None, *[3.0] * 5),
    ]
    assert_rows(profiling.describe(df, df.columns), expected, tolerance=1e-15)


def test_charts_handle_constant_and_small_groups(spark):
    rows = [
        ("flat", 2.0),
        ("flat", 2.0),
        ("none", None),
        *[("tail", x) for x in (0.0, 0, 0, 100)],
    ]
    df = make_df(spark, "g string, x double", rows)
    assert_rows(
        charts.histogram(df, "x", ["g"], bins=2),
        [
            ("flat", 0, 1.5, 2.0, 0),
            ("flat", 1, 2.0, 2.5, 2),
            ("tail", 0, 0.0, 50.0, 3),
            ("tail", 1, 50.0, 100.0, 1),
        ],
    )
    expected = [
        ("flat", 2, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
        ("tail", 4, 0.0, 0.0, 0.0, 25.0, 25.0, 1),
    ]
    assert_rows(charts.box_plot_summary(df, "x", ["g"]), expected)
    assert_rows(
        charts.density_curve(df, "x", ["g"], margin=2).groupBy("g").count(),
        [("tail", 100)],
    )
