"""Test type inference and loading CSV files without a schema. All malformed input is synthetic."""

import csv
import random
from datetime import date, datetime

import pytest

from tallyard.operators.type_inference import infer_types
from tallyard.plans.feeds.transfers import run_csv_file_load
from tallyard.plans.revenue.reports import revenue_file_columns
from tallyard.sources import csv_inference
from tallyard.sources.csv_inference import read_inferred
from tallyard.sources.releases import read_current_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    payload,
    read_published_csv,
    write_table,
)

COLUMN_TYPE_CASES = [
    ("boolean", ["true", "FALSE", None]),
    ("bigint", ["0", "-7", "9223372036854775807", "N/A", ""]),
    ("double", ["1", "2.", "-.5", "1.0E7", "9007199254740992", "NaN"]),
    ("date", ["2020-02-29", "NULL"]),
    ("timestamp_ntz", ["2020-02-29", "2019-01-01T10:00:00.25", "2019-01-01 23:59:59"]),
    *[
        ("string", ["1", value])
        for value in ("007", "+49", " 2", "1d", "3\n", "true", "2020-01-01")
    ],
    *[
        ("string", ["1.5", value])
        for value in ("9007199254740993", "1e999", "Infinity", "1,5", ".")
    ],
    ("string", ["9223372036854775808"]),
    ("string", ["2019-02-29"]),
    ("string", ["2019-01-01 24:00:00"]),
    ("string", ["2019-01-01T10:00:00Z"]),
    ("string", [None, "NA"]),
]


def infer_column_types(spark, columns, tolerance=0.0):
    cells = [(i, value) for i, values in enumerate(columns) for value in values]
    return infer_types(
        make_df(spark, "number int, text string", cells), ["number"], tolerance
    )


def test_infers_narrowest_lossless_type(spark):
    expected_types, columns = zip(*COLUMN_TYPE_CASES)
    assert_rows(
        infer_column_types(spark, columns).select("number", "data_type"),
        enumerate(expected_types),
    )
    assert_rows(infer_column_types(spark, []), [])


def test_tolerance_allows_invalid_values_but_never_truncates_decimals(spark):
    columns = [["1"] * 9 + ["x", "NA"], ["1"] * 8 + ["x"], ["1"] * 99 + ["0.5"]]
    expected = [
        (0, "bigint", 10, 1, 1),
        (1, "string", 9, 0, 0),
        (2, "double", 100, 0, 0),
    ]
    assert_rows(infer_column_types(spark, columns, 0.1), expected)
    with pytest.raises(ValueError, match="tolerance"):
        infer_column_types(spark, columns, 1)


def test_schema_inference_includes_last_record_of_split_file(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "5000")
    rng = random.Random(0)
    fragments = ["\n", '"', ",", "|", "é", "word "]
    rows = [
        [
            i,
            i * 3,
            date(2020, 1, 1 + i % 31),
            i % 3 == 0,
            "".join(rng.sample(fragments, 3)),
        ]
        for i in range(400)
    ]
    rows.append([400, 0.1, datetime(2020, 2, 1, 12, 30), None, "NA"])
    with (tmp_path / "in.csv").open("w", newline="", encoding="latin-1") as file:
        header = ["Id", "Cost (USD)", "Seen", "Paid?", "Note"]
        csv.writer(file, delimiter="|").writerows([header, *rows])

    result = read_inferred(
        spark, str(tmp_path), separator="|", encoding="ISO-8859-1", multiline=True
    )
    assert result.rows.schema.simpleString() == (
        "struct<id:bigint,cost_usd:double,seen:timestamp_ntz,paid:boolean,note:string>"
    )
    for row in rows:
        row[1:3] = float(row[1]), datetime.fromisoformat(str(row[2]))
    assert_rows(result.rows, rows, 0)


def test_load_job_merges_files_with_irregular_headers_and_malformed_records(
    spark, tmp_path, either_join
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    extra_field_line = "9,Beta, Inc,x,y,z"
    open_quote_line = '8,"open,x,y,z'
    lines = [
        ",Status,File,a.b`,file",
        "0,new,1,N/A,5",
        "1,old,junk,2.5",
        extra_field_line,
        open_quote_line,
    ]
    (input_dir / "first.csv").write_text("\n".join(lines))
    (input_dir / "second.csv").write_text("file,status\n3,new\n3,new\nfile,status\n")
    (input_dir / "bare.csv").write_text("status,text\n")
    run_csv_file_load(
        spark, files=str(input_dir), output=str(output_dir), tolerance=0.25
    )

    loaded_df = read_current_table(spark, str(output_dir), "rows")
    assert loaded_df.columns == [
        "file",
        "status",
        "unnamed__1",
        "text",
        "a.b`",
        "file__5",
    ]
    rows = [(1, "new", 0, None, None, 5), (None, "old", 1, None, 2.5, None)]
    assert_rows(loaded_df, rows + [(3, "new", None, None, None, None)] * 2)
    assert_rows(
        read_published_csv(spark, output_dir, "unfit_cells").drop("file"),
        [("file", "junk")],
    )
    quarantined_df = read_published_csv(spark, output_dir, "quarantined_records").drop(
        "file"
    )
    assert_rows(
        quarantined_df,
        [(extra_field_line, "too_many_cells"), (open_quote_line, "open_quote")],
    )
    columns_df = read_published_csv(spark, output_dir, "columns").filter(
        "column_name IN ('file', 'text')"
    )
    assert_rows(
        columns_df, ["file 1 2 bigint 4 0 1".split(), "text 2 1 string 0 0 0".split()]
    )


def test_rejects_invalid_separator_and_headerless_files(spark, tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="cannot separate"):
        read_inferred(spark, str(tmp_path), separator='"')
    monkeypatch.setattr(csv_inference, "MAX_COLUMNS", 3)
    (tmp_path / "empty.csv").touch()
    with pytest.raises(ValueError, match="found 0"):
        read_inferred(spark, str(tmp_path))
    for i in range(2):
        (tmp_path / f"{i}.csv").write_text(f"{i},{i}.5\n")
    with pytest.raises(ValueError, match="found 4"):
        read_inferred(spark, str(tmp_path))


def test_columns_of_malformed_revenue_files_match_reference_sql(spark, tmp_path):
    bodies = [
        "\r\n".join(
            [f' C {i},,"Z"', *[f'"{value or ""}",x' for value in values], "", "1,2,3,4"]
        )
        for i, (_, values) in enumerate(COLUMN_TYPE_CASES)
    ]
    files = [
        *zip(bodies, ["a.csv"] * len(bodies)),
        ("Z\tC0\n1,5\ttrue", "b.tsv"),
        ("", "c.csv"),
    ]
    rows = [
        payload(i, "revenue_file", body, request_arg=f"{i}{name}", status_code=None)
        for i, (body, name) in enumerate([*files, (None, "d.csv")])
    ]
    write_table(tmp_path, "landed_payloads", rows + rows[:3])
    assert_matches_sql(
        revenue_file_columns(spark, str(tmp_path)), "revenue_file_columns", tmp_path
    )
