import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tallyard.operators.columns import MissingColumnsError
from tallyard.plans.companies import refit, segment_model, segments
from tallyard.plans.revenue import moves, reports, rfm, totals
from tallyard.sources.files import write_csv
from tallyard.sources.releases import (
    read_appended_table,
    get_current_path,
    read_current_table,
)
from tallyard.sources.tables import SCHEMAS, load, get_table_path
from tests.support import (
    assert_rows,
    make_df,
    payload,
    read_published_csv,
    read_stored_rows,
    write_table,
)

HEADER = "GB_GC_CN,GEO_LEVEL_2,BUSINESS_UNIT,UT_10,YEAR,MONTH,REVENUE"


def parse_csv_rows(file: dict) -> list[tuple]:
    """Parse a revenue file payload into expected rows using Python's csv module."""
    delimiter = "\t" if (file["request_arg"] or "").endswith(".tsv") else ","
    header_line, *lines = re.split("\r?\n", file["body"] or "")
    header = next(csv.reader([header_line.replace(" ", "")], delimiter=delimiter))
    rows = []
    for line_no, cells in enumerate(csv.reader(lines, delimiter=delimiter), 2):
        if set(header) >= set(reports.COLUMN_BY_HEADER) and 0 < len(cells) <= len(
            header
        ):
            *text_fields, year, month, revenue = (
                dict(zip(header, cells)).get(name, "")
                for name in reports.COLUMN_BY_HEADER
            )
            has_date = (
                re.fullmatch(r"\d{4} \d{1,2}", f"{year} {month}")
                and 1 <= int(month) <= 12
            )
            revenue_date = date(int(year), int(month), 28) if has_date else None
            amount = float(revenue) if re.fullmatch(r"-?\d+(\.\d+)?", revenue) else None
            rows.append(
                (
                    file["payload_id"],
                    line_no,
                    *[text or None for text in text_fields],
                    revenue_date,
                    amount,
                )
            )
    return rows


def test_revenue_file_load_matches_python_csv_module(spark, data_dir):
    payloads = read_stored_rows(data_dir, "landed_payloads")
    files = {
        row["payload_id"]: row for row in payloads if row["feed"] == "revenue_file"
    }
    expected = [row for file in files.values() for row in parse_csv_rows(file)]
    assert_rows(reports.revenue_file_load(spark, data_dir), expected)


def test_revenue_file_load_quarantines_malformed_lines_and_deduplicates_files(
    spark, tmp_path
):
    # The invalid cells and malformed lines are synthetic.
    csv_body = f'{HEADER}\r\n"A,""1""", m ,"",u,2020,03,-1.5\r\n\r\nB,m\nC,m,b,u,2020,13,1e3\nD,,,,,,,'
    tsv_body = "REVENUE\t MONTH\tYEAR\tUT_10\tBUSINESS_UNIT\tGEO_LEVEL_2\tGB_GC_CN\n"
    tsv_body += "7\t1\t2020\tu\tb\tm,n\tE"
    files = [
        payload(1, "revenue_file", csv_body, request_arg="a.csv"),
        payload(2, "revenue_file", "GB_GC_CN,UT_10,YEAR,MONTH,REVENUE\nA,u,2020,1,5"),
        payload(3, "revenue_file", tsv_body, request_arg="c.tsv"),
    ]
    payloads_path = write_table(tmp_path, "landed_payloads", files[:1] + files[:2])
    reports.run_revenue_file_load(spark, payloads=payloads_path, output=str(tmp_path))
    assert_rows(
        read_published_csv(spark, tmp_path, "quarantined_lines"),
        [("1", "a.csv", "6", "D,,,,,,,")],
    )
    missing_columns = "GEO_LEVEL_2 BUSINESS_UNIT"
    assert_rows(
        read_published_csv(spark, tmp_path, "incomplete_files"),
        [("2", None, missing_columns)],
    )
    expected_rejects = [
        (1, "a.csv", 6, "too many cells", "D,,,,,,,"),
        (2, None, 1, "missing columns", missing_columns),
    ]
    assert_rows(reports.revenue_file_rejects(spark, str(tmp_path)), expected_rejects)

    write_table(tmp_path, "landed_payloads", files, part=1)
    reports.run_revenue_file_load(spark, payloads=payloads_path, output=str(tmp_path))
    schema = reports.revenue_file_load(spark, str(tmp_path)).schema.toDDL()
    expected = [
        (1, 2, 'A,"1"', " m ", None, "u", date(2020, 3, 28), -1.5),
        (1, 4, "B", "m", None, None, None, None),
        (1, 5, "C", "m", "b", "u", None, None),
        (3, 2, "E", "m,n", "b", "u", date(2020, 1, 28), 7.0),
    ]
    assert_rows(read_appended_table(spark, str(tmp_path), "revenue", schema), expected)


def test_rfm_job_reads_mixed_layouts_and_reports_invalid_lines(spark, tmp_path):
    input_dir = tmp_path / "monthly reports"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{HEADER}\nA,,,,2019,1,60\nA,,,,2019,01,40\n,,,,2019,1,9\n"
    )
    malformed_lines = ["D,,,,2019,12,1,000", "B,,,,2019,1,20000,,junk"]
    (input_dir / "c.csv").write_text(
        "\n".join([HEADER, *malformed_lines, 'A,,,,2019,1,"20,000"'])
    )
    (input_dir / "b.txt").write_text(
        "REVENUE\t MONTH\tYEAR \tGB_GC_CN\n500\t2\t2019\tB\n1\t3\t2019\tC\n900\tQ3\t2019\tB\n"
    )
    rfm.run_rfm_segments(
        spark, reports=str(input_dir), output=str(tmp_path), floor=Decimal(100)
    )
    expected = [
        ("A", 59, 1, 100.0, 1, 1, 1, "111", 3, "Require Activation"),
        ("B", 28, 1, 500.0, 4, 4, 4, "444", 12, "Can't Loose Them"),
    ]
    assert_rows(read_current_table(spark, str(tmp_path), "customers"), expected)
    invalid_df = read_published_csv(spark, tmp_path, "unusable_lines").select(
        "revenue", "reason"
    )
    assert_rows(invalid_df, [("9.00", "no customer"), ("900.00", "no valid month")])
    assert_rows(
        read_published_csv(spark, tmp_path, "malformed_lines").select("line"),
        zip(malformed_lines),
    )
    assert_rows(
        read_published_csv(spark, tmp_path, "unfit_cells").drop("file"),
        [("revenue", "20,000")],
    )

    (input_dir / "d.csv").write_text("GB_GC_CN,REVENUE\nA,1\n")
    with pytest.raises(MissingColumnsError, match="YEAR, MONTH"):
        rfm.run_rfm_segments(spark, reports=str(input_dir), output=str(tmp_path))


def test_rfm_level_moves_apply_each_revenue_file_once(spark, tmp_path):
    amounts = {"A": "10000", "B": "20000", "C": "30000", "D": "9999.99"}
    history = [
        (customer, None, None, None, "2019", "1", Decimal(amount))
        for customer, amount in amounts.items()
    ]
    csv_lines = [
        HEADER,
        "A,,,,2019,2,50000",
        "B,,,,2019,01,-10000.005",
        "D,,,,2019,1,0.005",
        ",,,,2019,3,1",
    ]
    paths = {
        "lines": write_table(tmp_path, "revenue_lines", history),
        "payloads": write_table(
            tmp_path,
            "landed_payloads",
            [payload(1, "revenue_file", "\n".join(csv_lines))] * 2,
        ),
        "output": str(tmp_path),
    }
    expected = [
        ("A", 6, "Potential", 12, "Can't Loose Them", "up"),
        ("B", 7, "Loyal", None, None, "dropped"),
        ("C", 9, "Can't Loose Them", 6, "Potential", "down"),
        ("D", None, None, 4, "Needs Attention", "new"),
    ]
    assert_rows(moves.rfm_level_moves(spark, str(tmp_path)), expected)
    moves.run_rfm_level_moves(spark, **paths)
    assert_rows(read_current_table(spark, str(tmp_path), "moves"), expected)
    assert_rows(
        read_published_csv(spark, tmp_path, "unusable_lines").select("line_no"),
        [("5",)],
    )
    moves.run_rfm_level_moves(spark, **paths)
    expected_rerun = [
        (customer, *after, *after, "same")
        for customer, _, _, *after, _ in expected
        if customer != "B"
    ]
    assert_rows(read_current_table(spark, str(tmp_path), "moves"), expected_rerun)


def test_approximate_rfm_scores_are_monotonic_and_balanced(spark, data_dir):
    rows = rfm.rfm_segments_approx(spark, data_dir).collect()
    assert_rows(
        [row[:4] for row in rows],
        [row[:4] for row in rfm.rfm_segments(spark, data_dir).collect()],
    )
    for score_col, metric_col, sign in (
        ("r", "recency", -1),
        ("f", "frequency", 1),
        ("m", "monetary", 1),
    ):
        scores = [
            score
            for _, score in sorted(
                (sign * row[metric_col], row[score_col]) for row in rows
            )
        ]
        assert scores == sorted(scores)
        assert Counter(scores) == pytest.approx(
            dict.fromkeys(range(1, 5), len(rows) / 4), abs=2
        )


def test_export_jobs_write_reports(spark, tiny_dir, tmp_path):
    paths = {
        "lines": get_table_path(tiny_dir, "revenue_lines"),
        "output": str(tmp_path),
    }
    totals.run_revenue_month_summary(spark, **paths)
    summary = read_published_csv(spark, tmp_path, "summary").collect()
    expected = totals.revenue_month_summary(spark, tiny_dir).collect()
    assert_rows([(*row[:3], float(row.revenue)) for row in summary], expected)

    customer = max(row.gb_gc_cn for row in summary)
    totals.run_customer_extract(spark, **paths, customer=customer)
    customer_rows = [
        row
        for row in read_stored_rows(tiny_dir, "revenue_lines")
        if row["gb_gc_cn"] == customer
    ]
    assert read_published_csv(spark, tmp_path, "extract").count() == len(customer_rows)


@pytest.mark.parametrize(
    "column, band, cases",
    [
        (
            "employees_here",
            "here_band",
            {-1: None, 0: 1, 24: 1, 25: 2, 99_999: 7, 100_000: None},
        ),
        (
            "employee_count_total",
            "staff_band",
            {20: 1, 21: 2, 1_000: 2, 1_001: 3, None: None},
        ),
        ("employee_count_total", "size_band", {999: 1, 1_000: 2, 5_000: 3}),
        ("employee_count_total", "per_employee_band", {-1: None, 0: 3, 1: 2, 2: 1}),
        (
            "year_started",
            "age_band",
            {0: 999, 2020: None, 2019: 1, 2016: 1, 2015: 2, 1968: 5},
        ),
    ],
)
def test_boundary_values_map_to_expected_bands(spark, column, band, cases):
    rows = [
        {"duns": i, "revenue_us_dollars": 140_000, column: value}
        for i, value in enumerate(cases)
    ]
    banded_df = segments.band_businesses(make_df(spark, "firmographics", rows))
    assert_rows(banded_df.select("duns", band), enumerate(cases.values()))


def test_scoring_handles_ties_unknown_bands_and_zero_likelihoods(spark):
    tied_likelihoods = tuple(0.1 / prior for prior in segment_model.DEFAULT_PRIORS)
    model = {
        "industry_band": {1: tied_likelihoods, 2: (0.0,) * 6},
        "no_such_band": {1: (0.0,) * 6},
    }
    rows = [
        {"duns": category, "major_industry_category": category}
        for category in (1, 2, 3)
    ]
    scores_df = segments.score_businesses(make_df(spark, "firmographics", rows), model)
    expected = [
        (1, 0.167, "Segment A", *[0.167] * 6),
        (2, *[None] * 8),
        (3, 0.203, "Non Target Segment", 0.156, 0.132, 0.158, 0.203, 0.171, 0.18),
    ]
    assert_rows(scores_df, expected)


def test_refitted_model_matches_reference_em_and_can_score(spark, tiny_dir, tmp_path):
    banded_rows = set(segments.firmographic_bands(spark, tiny_dir).collect())
    model_rows = map(
        list, map(dict.values, read_stored_rows(tiny_dir, "segment_model"))
    )
    model, priors = {tuple(row[:2]): np.array(row[2:]) for row in model_rows}, np.array(
        segment_model.DEFAULT_PRIORS
    )
    for _ in range(refit.DEFAULT_ITERATIONS):
        posterior_sums, posteriors = {key: np.zeros(6) for key in model}, []
        for keys in (
            [key for key in row.asDict().items() if key in model] for row in banded_rows
        ):
            weights = np.prod([priors, *map(model.get, keys)], axis=0)
            if weights.any():
                posteriors.append(weights / weights.sum())
                for key in keys:
                    posterior_sums[key] += posteriors[-1]
        for key in model:
            feature_total = sum(
                posterior_sums[other_key]
                for other_key in model
                if other_key[0] == key[0]
            )
            np.divide(
                posterior_sums[key],
                feature_total,
                out=model[key],
                where=feature_total > 0,
            )
        priors = np.mean(posteriors, axis=0)
    expected = [
        (*key, i + 1, float(model[key][i]), float(priors[i]))
        for key in model
        for i in range(6)
    ]
    assert_rows(refit.segment_model_refit(spark, tiny_dir), expected)

    businesses_path = get_table_path(tiny_dir, "firmographics")
    refit.run_segment_model_refit(
        spark, businesses=businesses_path, output=str(tmp_path), passes=1
    )
    fitted_model = segment_model.load_likelihoods(
        spark.read.parquet(get_current_path(spark, str(tmp_path), "model"))
    )
    featureless_row = segments.score_businesses(
        make_df(spark, "firmographics", [(1,)]), fitted_model
    ).first()
    assert (
        featureless_row[3:]
        == pytest.approx(fitted_model["prior"][0], abs=5e-4)
        != segment_model.DEFAULT_PRIORS
    )


def test_default_likelihoods_sum_to_one_per_feature_and_segment():
    for bands in segment_model.DEFAULT_MODEL.values():
        assert list(map(sum, zip(*bands.values()))) == pytest.approx([1] * 6, abs=1e-3)


def test_integers_formatted_as_floats_get_same_scores(spark, tmp_path):
    cells = ["30000", "2000000000", "", "30000", "N", "", "9000000000", "", "1", ""]
    business = dict(
        zip(StructType.fromDDL(SCHEMAS["firmographics"]).names, ["1", *cells])
    )
    float_business = {
        name: f"{cell}.0" if cell.isdigit() else cell for name, cell in business.items()
    }
    invalid_business = business | {"duns": "2", "revenue_us_dollars": "9e7"}
    lines = [
        business,
        *[row.values() for row in (business, float_business, invalid_business)],
    ]
    (tmp_path / "in.csv").write_text("\n".join(map(",".join, lines)))
    paths = {"businesses": str(tmp_path / "in.csv"), "output": str(tmp_path)}

    segments.run_segment_scores(spark, **paths)
    int_scores, float_scores = (
        read_published_csv(spark, tmp_path, "scores").filter("duns = 1").collect()
    )
    assert int_scores == float_scores and int_scores.pred_segment is not None
    invalid_cells = [("revenue_us_dollars", "9e7")]
    assert_rows(
        read_published_csv(spark, tmp_path, "unfit_cells").drop("file"), invalid_cells
    )

    segments.run_firmographic_file_load(spark, **paths)
    loaded_df = read_current_table(spark, str(tmp_path), "firmographics")
    expected = [(9 * 10**9, []), (9 * 10**9, []), (None, ["revenue_us_dollars=9e7"])]
    assert_rows(loaded_df.select("revenue_us_dollars", "unfit_cells"), expected)
    assert_rows(
        read_published_csv(spark, tmp_path, "unfit_cells").drop("file"), invalid_cells
    )


def test_scoring_job_reads_vendor_headers_and_fails_on_missing_columns(
    spark, tiny_dir, tmp_path
):
    firmographics_df = load(spark, tiny_dir, "firmographics")
    vendor_df = firmographics_df.withColumnsRenamed(
        {"revenue_us_dollars": "Revenue (US Dollars)", "duns": "DUNS"}
    )
    write_csv(vendor_df, str(tmp_path / "whole"))
    write_csv(vendor_df.drop("DUNS", "year_started"), str(tmp_path / "short"))
    output = tmp_path / "out"
    with pytest.raises(MissingColumnsError, match="duns, year_started"):
        segments.run_segment_scores(
            spark, businesses=str(tmp_path / "short"), output=str(output)
        )
    assert not output.exists()

    for model_path, expected_df in [
        (
            get_table_path(tiny_dir, "segment_model"),
            segments.segment_scores(spark, tiny_dir),
        ),
        (
            None,
            segments.score_businesses(firmographics_df, segment_model.DEFAULT_MODEL),
        ),
    ]:
        segments.run_segment_scores(
            spark,
            businesses=str(tmp_path / "whole"),
            output=str(output),
            model=model_path,
        )
        string_df = expected_df.select(
            *[expected_df[name].cast("string") for name in expected_df.columns]
        )
        assert_rows(read_published_csv(spark, output, "scores"), string_df.collect())
