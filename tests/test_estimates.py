"""Test that approximate reports stay within their error bounds on small synthetic edge cases."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyard.plans.audiences import sketches
from tallyard.plans.fraud import exploration
from tallyard.plans.fraud.datasets import FEATURES
from tallyard.plans.revenue import rfm
from tests.support import assert_rows, write_table


def test_approx_uniques_ignore_duplicates_and_nulls_and_count_returning_profile_once(
    spark, tmp_path
):
    january = datetime(2019, 1, 31, 23, 59, 59, 999_999)
    february = datetime(2019, 2, 1)
    hits = [
        (1, 7, january),
        (1, 7, january),
        (1, 7, february),
        (2, 7, february),
        (0, -1, january),
    ]
    hits += [(None, 7, january), (3, None, january), (3, 7, None)]
    hits += [(profile_id, 9, january) for profile_id in range(40_000)]
    write_table(tmp_path, "behavior_hits", [(i, *hit) for i, hit in enumerate(hits)])
    exact_counts = {(7, "2019-01"): 1, (7, "2019-02"): 2, (7, "all"): 2}
    exact_counts |= {
        (-1, "2019-01"): 1,
        (-1, "all"): 1,
        (9, "2019-01"): 40_000,
        (9, "all"): 40_000,
    }
    rows = sketches.behavior_uniques_approx(spark, str(tmp_path)).collect()
    assert {row[:2]: row[2] for row in rows} == pytest.approx(exact_counts, rel=0.05)


def test_approx_quartiles_handle_single_row_constant_column_and_outliers(
    spark, tmp_path
):
    amounts = [
        (1, 5.0),
        *[(0, amount) for amount in (-1e300, 1.0, 2.0, 2.0, 2.0, 3.0, 1e300)],
    ]
    rows = [
        dict.fromkeys(FEATURES, 0.5)
        | {"txn_id": i, "is_fraud": is_fraud, "amount": amount}
        for i, (is_fraud, amount) in enumerate(amounts)
    ]
    write_table(tmp_path, "card_transactions", rows)
    expected = [
        (1, "amount", 1, *[5.0] * 5),
        (0, "amount", 7, -1e300, 1.0, 2.0, 3.0, 1e300),
    ]
    expected += [
        (label, name, n, *[0.5] * 5)
        for label, n in ((1, 1), (0, 7))
        for name in FEATURES[:-1]
    ]
    assert_rows(exploration.fraud_quartiles_approx(spark, str(tmp_path)), expected)


@pytest.fixture
def tied_customers(tmp_path) -> list[float]:
    """Write 40 customers that differ only in revenue, plus rows that should be filtered out."""
    revenues = [10_000] * 30 + [20_000] * 9 + [10**9]
    rows = [(f"C{i}", "1", Decimal(revenue)) for i, revenue in enumerate(revenues)]
    rows += [
        (None, "2", Decimal(10**6)),
        ("C0", "13", Decimal(10**6)),
        ("small", "1", None),
    ]
    columns = ("gb_gc_cn", "rev_month", "revenue", "rev_year")
    write_table(
        tmp_path, "revenue_lines", [dict(zip(columns, (*row, "2019"))) for row in rows]
    )
    return revenues


def test_approx_quartile_scores_split_ties_evenly(spark, tmp_path, tied_customers):
    rows = rfm.rfm_segments_approx(spark, str(tmp_path)).collect()
    for score_col in "rfm":
        assert Counter(row[score_col] for row in rows) == dict.fromkeys(range(1, 5), 10)
    assert {row.m for row in rows if row.monetary > 10_000} == {4}


def test_density_skips_constant_measures_and_matches_exact_kde_with_outlier(
    spark, tmp_path, tied_customers
):
    rows = rfm.rfm_density(spark, str(tmp_path)).collect()
    assert {row.measure for row in rows} == {"monetary"} and len(rows) == 100
    values = np.array(tied_customers, float)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = np.subtract.outer([row.x for row in rows], values) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert [row.density for row in rows] == pytest.approx(
        expected, abs=0.01 * expected.max()
    )
