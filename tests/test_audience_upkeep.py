import json
import re
from datetime import datetime

import pytest

from tallyard.plans.audiences import creation, listing, statistics, taxonomy, upkeep
from tallyard.sources.bucketed import write_bucketed
from tallyard.sources.releases import (
    read_appended_table,
    get_current_path,
    read_current_table,
)
from tallyard.sources.tables import load, get_table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    payload,
    get_query_plan,
    read_published_csv,
    read_stored_rows,
    write_table,
)

AUDIENCES = [
    (1, 50, "one", None, None),
    (2, 50, "two", "", "{}"),
    (3, 51, "three", "01/01/2030", None),
]


@pytest.fixture
def paths(tmp_path):
    return {
        "audiences": write_table(tmp_path, "audiences", AUDIENCES),
        "output": str(tmp_path),
    }


def write_text_file(tmp_path, text: str) -> str:
    path = tmp_path / "list.csv"
    path.write_text(text, "utf-8")
    return str(path)


def test_delete_job(spark, tmp_path, paths):
    ids_path = write_text_file(
        tmp_path, "Any heading,Remark\n2,old\n2\n99,gone,extra\n,blank\n"
    )
    upkeep.run_audience_delete(spark, ids=ids_path, **paths)
    assert_rows(read_current_table(spark, str(tmp_path), "audiences"), AUDIENCES[::2])
    assert_rows(read_published_csv(spark, tmp_path, "deleted"), [("2", "two")])
    assert_rows(read_published_csv(spark, tmp_path, "not_found"), [("99",)])


def test_delete_job_applies_or_rejects_every_input_line(spark, tmp_path, paths):
    ids_path = write_text_file(tmp_path, "Id,Remark\n3.0\n12x\n3\n,blank\n99\n1.5\n")
    upkeep.run_audience_delete(spark, ids=ids_path, **paths)
    assert_rows(read_current_table(spark, str(tmp_path), "audiences"), AUDIENCES[:2])
    rejected = [("12x", "unreadable_id"), ("3", "not_found"), (None, "missing_id")]
    rejected += [("99", "not_found"), ("1.5", "unreadable_id")]
    assert_rows(
        read_published_csv(spark, tmp_path, "rejected_lines").drop("file"), rejected
    )


def test_rename_job_uses_last_non_null_name(spark, tmp_path, paths):
    names_path = write_text_file(
        tmp_path, 'Id,Old,New\n1,x,z\n1,x," a, b"\n1,x,\n2,x,""\n99,x,y\n'
    )
    upkeep.run_audience_rename(spark, names=names_path, **paths)
    audiences_df = read_current_table(spark, str(tmp_path), "audiences")
    assert_rows(
        audiences_df.select("audience_id", "audience_name"),
        [(1, " a, b"), (2, ""), (3, "three")],
    )
    former_names_df = read_published_csv(spark, tmp_path, "former_names").drop(
        "audience_name"
    )
    assert_rows(former_names_df, [("1", "one"), ("2", "two")])
    rejected_df = read_published_csv(spark, tmp_path, "rejected_lines").drop("file")
    assert_rows(rejected_df, [("1", "missing_name"), ("99", "not_found")])
    assert_rows(read_published_csv(spark, tmp_path, "not_found"), [("99",)])


def test_expire_job_is_idempotent(spark, tmp_path, paths):
    ids_path = write_text_file(tmp_path, "Id\n1\n3\n")
    upkeep.run_audience_expire(spark, ids=ids_path, expiry="12/31/2020", **paths)
    assert_rows(
        read_published_csv(spark, tmp_path, "former_dates"),
        [("1", None), ("3", "01/01/2030")],
    )
    paths["audiences"] = get_current_path(spark, str(tmp_path), "audiences")
    upkeep.run_audience_expire(spark, ids=ids_path, expiry="12/31/2020", **paths)
    dates_df = read_current_table(spark, str(tmp_path), "audiences").select(
        "audience_id", "expiration_date"
    )
    assert_rows(dates_df, [(1, "12/31/2020"), (2, ""), (3, "12/31/2020")])


def test_requests_are_replayed_in_order(spark, tmp_path, paths, many_partitions):
    cases = [
        ("rename", 1, "", "applied", "one"),
        ("rename", 1, None, "skipped", ""),
        ("delete", 1, None, "applied", ""),
        ("rename", 1, "late", "not_found", None),
        ("delete", 1, None, "not_found", None),
        ("expire", 2, "ignored", "applied", "two"),
        ("rename", 2, "deux", "applied", "two"),
        ("expire", None, None, "not_found", None),
        ("delete", 99, None, "not_found", None),
    ]
    rows = [
        (i, action, key, None, name) for i, (action, key, name, *_) in enumerate(cases)
    ]
    requests_path = write_table(
        tmp_path, "audience_requests", [*rows, (20, "stats", 3)]
    )
    upkeep.run_audience_request_outcomes(spark, requests=requests_path, **paths)
    outcomes = [
        (i, action, key, *result) for i, (action, key, _, *result) in enumerate(cases)
    ]
    assert_rows(read_current_table(spark, str(tmp_path), "outcomes"), outcomes)
    remaining = [(2, 50, "deux", "06/01/2019", "{}"), AUDIENCES[2]]
    assert_rows(read_current_table(spark, str(tmp_path), "audiences"), remaining)


def test_create_job_creates_each_audience_once(spark, tmp_path, paths):
    def make_request(request_id: int, name="new", client=50, behaviors=(7,)) -> tuple:
        return request_id, "create", None, None, name, client, behaviors

    invalid = [
        make_request(1, name=""),
        make_request(2, client=None),
        make_request(3, behaviors=[]),
    ]
    invalid += [make_request(4, behaviors=[7, None])]
    requests_path = write_table(
        tmp_path, "audience_requests", [*invalid, make_request(8), make_request(9)]
    )
    creation.run_audience_create(spark, requests=requests_path, **paths)
    write_table(tmp_path, "audience_requests", [make_request(5)], part=1)
    creation.run_audience_create(spark, requests=requests_path, **paths)
    paths["audiences"] = get_current_path(spark, str(tmp_path), "audiences")
    creation.run_audience_create(spark, requests=requests_path, **paths)

    created_df = read_appended_table(
        spark, str(tmp_path), "created", "request_id bigint, audience_id bigint"
    )
    assert_rows(created_df, [(8, 4), (9, 5), (5, 6)])
    audiences_df = read_current_table(spark, str(tmp_path), "audiences")
    assert_rows(audiences_df.select("audience_id"), [(key,) for key in range(1, 7)])
    reasons = [
        ("1", "no name"),
        ("2", "no client"),
        ("3", "no behaviors"),
        ("4", "null behavior"),
    ]
    assert_rows(read_published_csv(spark, tmp_path, "rejected_requests"), reasons)


def test_deleted_audience_is_not_recreated(spark, tmp_path, paths):
    def create_audience(request_id: int) -> None:
        request = request_id, "create", None, None, "new", 50, [7]
        requests_path = write_table(
            tmp_path, "audience_requests", [request], part=request_id
        )
        creation.run_audience_create(spark, requests=requests_path, **paths)
        paths["audiences"] = get_current_path(spark, str(tmp_path), "audiences")

    create_audience(1)
    delete_paths = paths | {"output": str(tmp_path / "deleted")}
    upkeep.run_audience_delete(
        spark, ids=write_text_file(tmp_path, "Id\n4\n"), **delete_paths
    )
    paths["audiences"] = get_current_path(spark, delete_paths["output"], "audiences")
    create_audience(2)
    ids_df = spark.read.parquet(paths["audiences"]).select("audience_id")
    assert_rows(ids_df, [(1,), (2,), (3,), (5,)])


def test_created_rules_require_all_behaviors_in_order(spark, data_dir):
    def build_rule_json(behavior_ids: list[int]) -> str:
        components = [
            {
                "operator": "AND" if i else None,
                "complexAudienceBehavior": {"behavior": {"id": str(behavior_id)}},
            }
            for i, behavior_id in enumerate(behavior_ids)
        ]
        return json.dumps({"component": components}, separators=(",", ":"))

    expected = [
        (
            r["request_id"],
            r["client_id"],
            r["new_name"],
            True,
            False,
            build_rule_json(r["behavior_ids"]),
        )
        for r in read_stored_rows(data_dir, "audience_requests")
        if r["list_name"] == "create" and r["client_id"] is not None and r["new_name"]
        if r["behavior_ids"] and None not in r["behavior_ids"]
    ]
    created_df = creation.audience_create(spark, data_dir)
    assert_rows(created_df.drop("audience_id"), expected)
    existing_ids = {
        row["audience_id"] for row in read_stored_rows(data_dir, "audiences")
    }
    assert len({row.audience_id for row in created_df.collect()} - existing_ids) == len(
        expected
    )


def test_name_regex_dot_excludes_only_line_feed(spark):
    names = [
        "3p|Account|Company|a\rb|c|",
        "3p|Account|Company|a\nb|",
        "1p|a+b|GBT|x - B1234|",
        "1P",
    ]
    df = make_df(spark, "audience_id int, audience_name string", enumerate(names))
    actual_df = taxonomy.classify_audiences(df, site="a+b").select(
        "company", "gbt_lvl_10_cd", "audience_type"
    )
    assert_rows(
        actual_df,
        [("a\rb|c", "", "3P"), ("", "", "3P"), ("", "B1234", "1P"), ("", "", "1P")],
    )


def test_refreshed_map_matches_reference_sql(spark, data_dir):
    refreshed_df = listing.audience_map_refresh(spark, data_dir)
    assert_matches_sql(
        refreshed_df.drop("update_ts"), "refreshed_map_without_time", data_dir
    )
    ((run_time,),) = refreshed_df.select("update_ts").distinct().collect()
    assert run_time.microsecond == 0


@pytest.mark.parametrize("buckets", [3, 11])
def test_bucketed_map_is_not_shuffled_during_refresh_or_diff(
    spark, data_dir, tmp_path, settings, buckets
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    entries_df = listing.explode_listing_entries(
        listing.parse_listing_pages(load(spark, data_dir, "landed_payloads"))
    )
    path = f"{tmp_path}/it's a map"
    run_time = datetime(2019, 9, 1)
    unbucketed = listing.read_audience_map(
        spark, get_table_path(data_dir, "audience_map")
    )
    write_bucketed(unbucketed.rows, path, "audience_id", buckets)
    bucketed = listing.read_audience_map(spark, path)
    assert (unbucketed.buckets, bucketed.buckets) == (
        None,
        buckets,
    ) and not spark.catalog.listTables()

    expected_df, actual_df = (
        listing.refresh_audience_map(entries_df, old, run_time)
        for old in (unbucketed, bucketed)
    )
    shuffle_pattern = r"\) Exchange\nInput [^\n]*(?:vend_dscr|known)"
    assert re.search(shuffle_pattern, get_query_plan(expected_df)) and not re.search(
        shuffle_pattern, get_query_plan(actual_df)
    )
    assert_rows(actual_df, expected_df.collect())

    refreshed = write_bucketed(actual_df, str(tmp_path / "new"), "audience_id", buckets)
    changes_df = listing.diff_audience_maps(bucketed, refreshed)
    assert "Exchange" not in get_query_plan(changes_df)
    assert_matches_sql(changes_df, "audience_map_changes", data_dir)
    with pytest.raises(FileExistsError):
        write_bucketed(actual_df, path, "audience_id", buckets)


def test_refresh_job_publishes_map_from_staging_files(spark, tmp_path):
    entries = [
        {
            "id": "1",
            "name": "3p|Account|Company|Renamed|",
            "purchased": "N",
            "effectiveCPM": 9,
        },
        {"id": "2", "name": "replaced by the next entry"},
        {
            "id": "2",
            "name": '3p|Account|Company|A\t"B"\\|',
            "uniques": 5,
            "effectiveCPM": 1.5,
        },
        {"id": "3", "name": "x" * 256},
        {"id": "4"},
        {"id": "4.5", "name": "no whole number"},
    ]
    pages = [
        payload(1, "listing", {"Audience": entries}),
        payload(2, "listing", {}, status_code=500),
    ]
    stored_rows = [
        {"audience_id": key, "company": company, "update_ts": datetime(2019, month, 1)}
        for key, company, month in [
            (1, "stale", 1),
            (1, "Corrected", 2),
            (8, "gone", 1),
        ]
    ]
    payloads_path = write_table(tmp_path, "landed_payloads", pages)
    run_time = datetime(2019, 9, 1, 5, 0, 0)
    map_path = write_table(tmp_path, "audience_map", stored_rows)
    for _ in range(2):
        listing.run_audience_map_refresh(
            spark,
            payloads=payloads_path,
            stored_map=map_path,
            output=str(tmp_path),
            run_time=run_time,
        )
        map_path = get_current_path(spark, str(tmp_path), "audience_map")
        columns = (
            "audience_name",
            "cpm",
            "uniques_30d",
            "company",
            "audience_type",
            "update_ts",
        )
        expected = [
            ("3p|Account|Company|Renamed|", 0.0, None, "Corrected", "", run_time),
            ('3p|Account|Company|A "B"\\|', 1.5, 5.0, 'A\t"B"\\', "3P", run_time),
        ]
        assert_rows(spark.read.parquet(map_path).select(*columns), expected)
    rejected_df = read_published_csv(spark, tmp_path, "rejected_entries").select(
        "audience_id", "reason"
    )
    assert_rows(
        rejected_df, [("3", "name too long"), ("4", "no name"), (None, "no id")]
    )
    assert_rows(
        read_published_csv(spark, tmp_path, "failed_pages"),
        [("2", None, None, "status 500")],
    )


def test_uniques_job_reports_counts_and_missing_months(spark, tmp_path):
    def make_response(payload_id: int, month: str, *uniques: int) -> dict:
        body = {"audienceStatsReports": [{"uniques": count} for count in uniques]}
        return payload(payload_id, "stats", body, audience_id=7, request_arg=month)

    responses = [
        make_response(1, "20190201", 5),
        make_response(2, "20190201", 0),
        make_response(3, "20190301", 8, 9),
    ]
    job_args = {
        "ids": write_text_file(tmp_path, " 7\t\r\n\n7\nnot an id\n"),
        "payloads": write_table(tmp_path, "landed_payloads", responses),
        "output": str(tmp_path),
    }
    statistics.run_monthly_uniques_report(spark, **job_args, last_month="2019-03")
    report_df = read_published_csv(spark, tmp_path, "monthly_stats_20190301", "\t")
    assert report_df.columns == ["Audience ID", "Monthly Uniques", "Month"]
    assert_rows(report_df, [("7", "8", "20190301")])
    assert_rows(
        read_published_csv(spark, tmp_path, "missing_figures"), [("7", "20190201")]
    )
    assert_rows(
        read_published_csv(spark, tmp_path, "unreadable_ids").select("text"),
        [("not an id",)],
    )

    statistics.run_monthly_uniques_report(spark, **job_args, last_month="2019-02")
    assert not list(tmp_path.glob("*/monthly_stats_20190201"))
