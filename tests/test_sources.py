import itertools
import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, unix_seconds

from tallyard import catalog, cli
from tallyard.functions import dates
from tallyard.operators.columns import MissingColumnsError
from tallyard.plans.feeds import transfers
from tallyard.plans.traders import profiles
from tallyard.sources import database, files, folders, releases, replies, scratch
from tallyard.sources.csv_records import read_cells
from tests.support import make_arrow_table, assert_rows, make_df, read_published_csv

# Synthetic edge-case strings for the round-trip tests.
STRING_FRAGMENTS = ["", " ", "\t", "\n", "\r\n", "\\", "t", "N", '"', ",", "#", "é😀"]
EDGE_CASE_STRINGS = [None, *map("".join, itertools.product(STRING_FRAGMENTS, repeat=3))]


def test_escaped_tsv_round_trip_is_lossless(spark, tmp_path):
    schema = "text string, key bigint, x double, at timestamp_ntz, last string"
    timestamp = datetime(2019, 3, 10, 2, 30)
    rows = [
        (text, key, 0.1 + key, timestamp, text)
        for key, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows += [("a\0b", None, None, None, " ")]
    df = make_df(spark, schema, rows)
    files.write_escaped_tsv(df, str(tmp_path / "tsv"))
    assert_rows(
        files.read_escaped_tsv(spark, str(tmp_path / "tsv"), df.schema),
        rows,
        tolerance=0,
    )
    lines = next((tmp_path / "tsv").glob("part-*")).read_text("utf-8").split("\n")[:-1]
    assert lines[0] == "text\tkey\tx\tat\tlast" and {
        line.count("\t") for line in lines
    } == {4}


def test_csv_round_trip_distinguishes_null_from_empty_string(spark, tmp_path):
    rows = [(text, key) for key, text in enumerate(EDGE_CASE_STRINGS)]
    files.write_csv(make_df(spark, "text string, key int", rows), str(tmp_path / "csv"))
    result = files.read_csv(
        spark, str(tmp_path / "csv"), "text string, key int", multiline=True
    )
    assert_rows(result.rows, rows)


def test_read_csv_matches_columns_by_name_and_reports_all_missing_columns(
    spark, tmp_path
):
    path = tmp_path / "in.csv"
    path.write_bytes(
        "Note,Revenue (US Dollars),Area/Name\nx,12,Lumé\ny,junk,\n".encode("latin-1")
    )
    result = files.read_csv(
        spark,
        str(path),
        "area_name string, revenue_us_dollars int",
        encoding="ISO-8859-1",
    )
    assert_rows(result.rows, [("Lumé", 12), (None, None)])
    with pytest.raises(MissingColumnsError, match="duns, year_started"):
        files.read_csv(spark, str(path), "duns bigint, note string, year_started int")


def test_read_csv_casts_cells_losslessly_or_reports_them_as_invalid(spark, tmp_path):
    # The invalid cells are synthetic.
    lines = [
        "30000.0,1e3,a",
        "-9007199254740993.00,,",
        '"20,000",NaN,',
        '7.5,"",',
        f"{2**63},x,",
    ]
    path = tmp_path / "in.csv"
    path.write_text("\n".join(["whole,real,File", *lines]))
    result = files.read_csv(spark, str(path), "whole bigint, real double")
    assert_rows(
        result.rows, [(30000, 1000.0), (-(2**53) - 1, None), *[(None, None)] * 3]
    )
    invalid_cells = [
        ("whole", "20,000"),
        ("real", "NaN"),
        ("whole", "7.5"),
        ("whole", str(2**63)),
    ]
    assert_rows(
        result.unfit_cells,
        [(f"file:{path}", *cell) for cell in [*invalid_cells, ("real", "x")]],
    )


def test_large_csv_is_split_into_partitions_and_preserves_line_order(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    path = tmp_path / "in.csv"
    path.write_text("\n".join(["number", *map(str, range(2000))]))
    numbers_df = files.read_csv(spark, str(path), "number int").rows
    assert numbers_df.rdd.getNumPartitions() > 3 and numbers_df.count() == 2000
    lines_df = read_cells(spark, str(path), {"text": 1}).select("line_order", "text")
    assert [int(text) for _, text in sorted(lines_df.collect())] == list(range(2000))


def test_legacy_profile_job_drops_only_rows_with_nulls_in_retained_columns(
    spark, tmp_path
):
    header = ",".join(make_arrow_table("traders", []).column_names)
    lines = [
        header,
        "1,Low,,,,Lumé ,30,,5.5,,7",
        "2,Low,F,S,Y,,30,1,5,2,7",
        "3,Low,,,,A,x,1,5,2,7",
    ]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).encode("latin-1"))
    paths = {"profiles": str(tmp_path / "in.csv"), "output": str(tmp_path)}
    profiles.run_trader_table_cleanup(spark, **paths)
    cleaned_df = releases.read_current_table(spark, str(tmp_path), "traders")
    assert_rows(cleaned_df, [(1, "Lumé ", 30, 5.5, 7.0, "profile_file")])
    expected_shapes = [("before", "3", "11"), ("after", "1", "6")]
    assert_rows(read_published_csv(spark, tmp_path, "shape"), expected_shapes)
    assert_rows(
        read_published_csv(spark, tmp_path, "unfit_cells").drop("file"), [("age", "x")]
    )


def test_read_whole_text_files_returns_relative_paths(spark, tmp_path):
    input_dir = tmp_path / "my texts+"
    (input_dir / "validation").mkdir(parents=True)
    (input_dir / "validation" / "a b%.txt").write_bytes(b"one\r\n\r\ntwo")
    assert_rows(
        files.read_whole_text_files(spark, str(input_dir)),
        [("validation/a b%.txt", "one\r\n\r\ntwo")],
    )


def test_parse_responses_requires_valid_json_and_status_200(spark):
    # The malformed response bodies are synthetic.
    cases = [
        (200, ' {"n": [1], "other": {}}\n', None),
        (200, "{}", None),
        (200, '{"n": [1]', "invalid JSON"),
        (200, '{"n": [1], "other": "cut', "invalid JSON"),
        (200, '{"n": [1]} <html>', "invalid JSON"),
        (200, '{"n": [1]}}', "invalid JSON"),
        (200, "{'n': [1]}", "invalid JSON"),
        (200, "", "invalid JSON"),
        (200, None, "no body"),
        (500, '{"n": [1]}', "status 500"),
        (None, None, "no answer"),
    ]
    df = make_df(spark, "status_code int, body string, expected string", cases)
    parsed = replies.parse_responses(
        df.withColumn("feed", lit("f")), "f", "n array<int>"
    ).collect()
    assert [row.failure for row in parsed] == [row.expected for row in parsed]


def test_timestamps_do_not_depend_on_session_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    # This local time does not exist in New York because it falls in the daylight saving gap.
    ntz_timestamp = lit("2019-03-10 02:30:00").cast("timestamp_ntz")
    iso_strings = [
        "2019-03-10T02:30:00.000Z",
        "2019-03-10T02:30:00",
        "2019-03-10T04:30:00+02:00",
    ]
    instants = [
        dates.ntz_to_instant(ntz_timestamp),
        *[dates.parse_instant(lit(text)) for text in iso_strings],
    ]
    result_df = spark.range(1).select(
        *map(unix_seconds, instants), dates.instant_to_ntz(instants[0]) == ntz_timestamp
    )
    assert_rows(result_df, [(*[1552185000] * 4, True)])
    invalid_instants = [
        dates.parse_instant(lit(text)) for text in ("", "12:00", "2019-13-01", "soon")
    ]
    assert_rows(spark.range(1).select(*invalid_instants), [(None,) * 4])


def test_month_labels_span_year_boundary():
    assert dates.list_month_labels("2018-12", "2019-01") == ["20181201", "20190101"]


def test_failed_publish_keeps_previous_release(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        releases.read_current_table(spark, output, "rows")
    with releases.publish(spark, output) as release:
        release.table("rows", spark.range(1))
    with pytest.raises(RuntimeError), releases.publish(spark, output) as release:
        release.table("rows", spark.range(5))
        raise RuntimeError("stopped for the test")
    assert releases.read_current_table(spark, output, "rows").count() == 1

    with releases.publish(spark, output) as release:
        release.table("rows", spark.range(2))
    assert releases.read_current_table(spark, output, "rows").count() == 2
    assert releases.read_appended_table(spark, output, "rows", "id bigint").count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_with_count(spark.range(3))
    assert count == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_deletes_only_tables_created_inside_context(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.temporary_tables(spark):
        inner_file = scratch.materialize(outer_df).inputFiles()[0]
    assert outer_df.count() == 2 and not folders.exists(spark, inner_file)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_creates_checkpoint_dir_deleted_on_exit(spark, tmp_path):
    checkpoint_dirs = []
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    context.setCheckpointDir = checkpoint_dirs.append
    stub_spark = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [
        scratch.ensure_checkpoint_folder(stub_spark)
    ] == checkpoint_dirs and folders.exists(spark, checkpoint_dirs[0])
    assert checkpoint_dirs[0].startswith(str(tmp_path))
    file_system, path = folders._resolve_path(spark, checkpoint_dirs[0])
    assert file_system.cancelDeleteOnExit(path) and file_system.deleteOnExit(path)


@pytest.fixture
def jdbc_url():
    """Return the JDBC URL of a fresh in-memory Derby database."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_database_replace_append_and_partitioned_extract(spark, tmp_path, jdbc_url):
    def prepare_job_args(name: str, rows: list[tuple]) -> dict:
        make_df(spark, "ID bigint, NAME string", rows).write.parquet(
            str(tmp_path / name)
        )
        return {"rows": str(tmp_path / name), "jdbc_url": jdbc_url, "table": "people"}

    transfers.run_database_replace(spark, **prepare_job_args("old", [(9, "old")]))
    transfers.run_database_replace(
        spark, **prepare_job_args("new", [(1, "a"), (None, "b")])
    )
    transfers.run_database_append(spark, **prepare_job_args("more", [(40, None)]))
    output = str(tmp_path / "out")
    transfers.run_database_extract(
        spark,
        jdbc_url=jdbc_url,
        query="SELECT * FROM people",
        split_by="ID",
        output=output,
    )
    extract_df = releases.read_current_table(spark, output, "extract")
    assert extract_df.columns == ["id", "name"]
    assert_rows(extract_df, [(1, "a"), (None, "b"), (40, "No Value")])


def test_failed_database_load_keeps_existing_rows(spark, jdbc_url):
    database.replace_table(
        make_df(spark, "CODE string", [("1P",)]), jdbc_url, "t", widths={"CODE": 2}
    )
    with pytest.raises(Exception, match="truncation"):
        database.replace_table(
            make_df(spark, "CODE string", [("too long",)]), jdbc_url, "t"
        )
    assert_rows(database.read_query(spark, jdbc_url, "SELECT * FROM t"), [("1P",)])


def test_cli_help_covers_every_job_and_report(capsys):
    parser = cli.build_parser()
    for name in [*catalog.discover_jobs(), "report"]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "rfm_segments: " in capsys.readouterr().out
    assert "audience_reach" in parser.format_help()
    cleanup_args = ["trader_table_cleanup", "--profiles", "in", "--output", "out"]
    assert parser.parse_args([*cleanup_args, "--multiline"]).multiline
    assert not parser.parse_args(cleanup_args).multiline


def test_cli_runs_job_and_report(spark, tiny_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    lines_path = f"{tiny_dir}/revenue_lines.parquet"
    cli.main(
        [
            "revenue_matrix",
            "--lines",
            lines_path,
            "--units",
            "cloud",
            "storage",
            *output_args,
        ]
    )
    matrix_df = read_published_csv(spark, tmp_path, "matrix")
    assert matrix_df.columns == ["gb_gc_cn", "cloud", "storage", "other_units"]
    cli.main(["report", "customers_per_market", "--data-dir", tiny_dir, *output_args])
    assert (
        releases.read_current_table(
            spark, str(tmp_path), "customers_per_market"
        ).count()
        == 10
    )
