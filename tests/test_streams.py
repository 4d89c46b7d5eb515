"""Test streaming jobs with out-of-order rows, multiple input batches and mid-batch failures."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tallyard.operators import circuits, joins, partitioning
from tallyard.plans.fraud.datasets import with_split
from tallyard.sources.tables import get_table_path
from tallyard.streaming import audiences, customers, planner, runtime
from tallyard.streaming.changelog import ChangeLog
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    payload,
    read_stored_rows,
    write_table,
)


def split_into_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_stored_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return [rows[::2], rows[1::2]]


@pytest.fixture
def deliver_and_interrupt(spark, tiny_dir, tmp_path):
    """Run a job on two input batches, failing the second run after its first write and retrying."""

    def run(job, input_param: str, table: str, **job_kwargs):
        first_batch, second_batch = split_into_batches(tiny_dir, table)
        paths = {
            input_param: write_table(tmp_path, table, first_batch),
            "output": str(tmp_path / "out"),
        }
        job(spark, **paths, **job_kwargs)
        write_table(tmp_path, table, second_batch, part=1)
        original_append = ChangeLog.append

        def append_then_fail(*args):
            original_append(*args)
            raise RuntimeError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(ChangeLog, "append", append_then_fail)
            job(spark, **paths, **job_kwargs)
        return job(spark, **paths, **job_kwargs)

    return run


def test_monthly_uniques_recover_from_failure(deliver_and_interrupt, tiny_dir):
    counts = deliver_and_interrupt(
        audiences.run_stream_monthly_uniques, "hits", "behavior_hits"
    )
    assert_matches_sql(counts, "stream_monthly_uniques", tiny_dir)


def test_audience_upsert_recovers_from_failure(deliver_and_interrupt, tiny_dir):
    table = deliver_and_interrupt(
        audiences.run_stream_audience_upsert, "payloads", "landed_payloads"
    )
    assert_matches_sql(table, "stream_audience_upsert", tiny_dir)


def test_planner_budget_recovers_from_failure(deliver_and_interrupt, tiny_dir):
    totals = deliver_and_interrupt(
        planner.run_stream_planner_budget, "payloads", "landed_payloads"
    )
    assert_matches_sql(totals, "stream_planner_budget", tiny_dir)


def test_rfm_measures_recover_from_failure(deliver_and_interrupt, tiny_dir):
    measures = deliver_and_interrupt(
        customers.run_stream_rfm_measures, "lines", "revenue_lines"
    )
    assert_matches_sql(measures, "stream_rfm_measures", tiny_dir)


def test_late_hits_backdate_audience_entries(
    spark, deliver_and_interrupt, tiny_dir, either_join, monkeypatch
):
    monkeypatch.setattr(audiences, "RULE_SET_LEAVES", 50)
    job = audiences.run_stream_audience_entries
    rules_path = get_table_path(tiny_dir, "audiences")
    rows = deliver_and_interrupt(
        job, "hits", "behavior_hits", audiences=rules_path
    ).collect()
    tables = read_stored_rows(tiny_dir, "audiences"), read_stored_rows(
        tiny_dir, "behavior_hits"
    )
    expected = [
        (audience_id, profile_id, entered_ts.replace(tzinfo=UTC))
        for audience_id, members in brute_force.compute_audience_entries(
            *tables, timed=True
        ).items()
        for profile_id, entered_ts in members.items()
    ]
    assert_rows([(*row[:2], row.entered_ts.astimezone(UTC)) for row in rows], expected)
    assert_rows(audiences.stream_audience_entries(spark, tiny_dir), rows)


def test_entry_times_are_independent_of_session_time_zone(spark, tmp_path, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    # This local time does not exist in New York: it falls in the daylight saving time gap.
    dst_gap_ts = datetime(2019, 3, 10, 2, 30, 0, 123_456)
    rule = {"component": [{"complexAudienceBehavior": {"behavior": {"id": "7"}}}]}
    (entry,) = audiences.run_stream_audience_entries(
        spark,
        audiences=write_table(
            tmp_path, "audiences", [(1, 9, "one", None, json.dumps(rule))]
        ),
        hits=write_table(tmp_path, "behavior_hits", [(1, 5, 7, dst_gap_ts)]),
        output=str(tmp_path / "out"),
    ).collect()
    assert entry.entered_ts.astimezone(UTC) == dst_gap_ts.replace(tzinfo=UTC)


def test_shared_state_emits_only_changed_profiles():
    state = SimpleNamespace(exists=False)
    state.update = lambda value: vars(state).update(exists=True, get=value)

    def process_hits(*hits: tuple) -> list[tuple]:
        batches = [pd.DataFrame([hit], columns=audiences._HIT_COLUMNS) for hit in hits]
        emitted = audiences._update_first_hits((0,), batches, state)
        return [
            row for pdf in emitted for row in pdf.itertuples(index=False, name=None)
        ]

    id_a, id_b = 2**62 + 1, -(2**63)
    first_output = process_hits(
        (id_a, 7, 50), (id_b, 7, 30), (id_a, 8, 60), (id_a, 7, 40)
    )
    assert first_output == [
        (id_b, 7, 30, True),
        (id_a, 7, 40, True),
        (id_a, 8, 60, True),
    ]
    assert process_hits((id_a, 7, 40), (id_b, 7, 31)) == []
    assert process_hits((id_a, 8, 10), (id_b, 7, 30)) == [
        (id_a, 7, 40, False),
        (id_a, 8, 10, True),
    ]


def test_profiles_are_bucketed_into_few_state_rows(spark, tmp_path):
    rule = {"complexAudienceBehavior": {"behavior": {"id": "7"}}}
    hit_ts = datetime(2019, 2, 3)
    rules = [(1, 9, "one", None, json.dumps({"component": [rule]}))]
    paths = {
        "audiences": write_table(tmp_path, "audiences", rules),
        "output": f"{tmp_path}/out",
    }
    profile_ids = range(2**62, 2**62 + 10_001)
    for part, ids in enumerate([profile_ids[:-1], profile_ids]):
        hits = write_table(
            tmp_path, "behavior_hits", [(pid, pid, 7, hit_ts) for pid in ids], part
        )
        entries = audiences.run_stream_audience_entries(spark, hits=hits, **paths)
    assert_rows(entries.select("profile_id"), zip(profile_ids))
    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")
    assert state_df.count() < len(profile_ids) / 5


@pytest.mark.parametrize("rows", [0, 20_000])
def test_hot_values_detects_hot_keys_in_multiple_columns(spark, rows):
    hits = spark.range(rows).selectExpr(
        "CASE WHEN id % 5 < 2 THEN id % 5 WHEN id % 5 = 2 THEN NULL ELSE id END AS behavior_id",
        "if(id % 7 = 0, -1, id) AS profile_id",
        "id AS hit_id",
    )
    with partitioning.hot_values(hits, hits.columns) as hot_df:
        assert hot_df.first()["rows"] == rows
        for column, hot_keys in {
            "behavior_id": [0, 1],
            "profile_id": [-1],
            "hit_id": [],
        }.items():
            for source in (hot_df, hits):
                actual = (
                    hits.where(partitioning.has_hot_key(source, [column]))
                    .select(column)
                    .dropna()
                )
                assert_rows(actual.distinct(), zip(hot_keys if rows else []))
    assert not hot_df.storageLevel.useMemory


def test_hot_key_checks_do_not_rescan_hits(spark, tmp_path, settings, monkeypatch):
    monkeypatch.setattr(joins, "TINY_BYTES", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    hit_scans = []

    def spy_has_hot_key(df, keys):
        if {"hit_ts", "first_ts"} & set(df.columns):
            hit_scans.append(keys)
        return partitioning.has_hot_key(df, keys)

    for module in (circuits, joins):
        monkeypatch.setattr(module, "has_hot_key", spy_has_hot_key)
    rule = {"component": [{"complexAudienceBehavior": {"behavior": {"id": "7"}}}]}
    rules = [(1, 9, "one", None, json.dumps(rule)), (2, 9, "none", None, None)]
    paths = {
        "audiences": write_table(tmp_path, "audiences", rules),
        "output": f"{tmp_path}/out",
    }
    hit_ts = datetime(2019, 2, 3)
    valid_hits = [(1, 5, 7, hit_ts), (1, 5, 7, hit_ts), (2, 6, 7, hit_ts)]
    invalid_hits = [(3, None, 7, hit_ts), (4, 8, None, hit_ts), (5, 9, 7, None)]
    for part, rows in enumerate([valid_hits + invalid_hits, invalid_hits]):
        hits = write_table(tmp_path, "behavior_hits", rows, part)
        entries = audiences.run_stream_audience_entries(spark, hits=hits, **paths)
        assert_rows(entries.select("audience_id", "profile_id"), [(1, 5), (1, 6)])
    assert hit_scans == []


def test_late_credit_removes_customer_and_new_month_updates_recency(spark, tmp_path):
    def make_line(customer: str, month: str, revenue: str) -> dict:
        return dict(
            gb_gc_cn=customer,
            rev_year="2019",
            rev_month=month,
            revenue=Decimal(revenue),
        )

    lines = write_table(
        tmp_path,
        "revenue_lines",
        [make_line("A", "1", "10000"), make_line("B", "1", "20000")],
    )
    run = partial(
        customers.run_stream_rfm_measures,
        spark,
        lines=lines,
        output=str(tmp_path / "out"),
    )
    assert_rows(run(), [("A", 0, 1, 10000.0), ("B", 0, 1, 20000.0)])
    write_table(
        tmp_path,
        "revenue_lines",
        [make_line("A", "01", "-0.01"), make_line("C", "2", "5")],
        part=1,
    )
    assert_rows(run(), [("B", 31, 1, 20000.0)])


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    hit = {
        "hit_id": 1,
        "profile_id": 5,
        "behavior_id": 7,
        "hit_ts": datetime(2019, 2, 3),
    }
    paths = {
        "hits": write_table(tmp_path, "behavior_hits", [hit]),
        "output": str(tmp_path / "out"),
    }
    staging_dir = write_table(
        tmp_path / "later", "behavior_hits", [hit, hit | {"hit_id": 2}], part=1
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            audiences.run_stream_monthly_uniques, spark, **paths, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(staging_dir, "part-1.parquet").rename(
                Path(paths["hits"], "part-1.parquet")
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [(7, "20190201", 2, 1)])


def test_updated_record_is_retracted_from_previous_status(spark, tmp_path):
    def ingest_record(day: int, status: str, cost: int):
        record = {"id": "r", "fields": {"Planning Status": status, "Total Cost": cost}}
        page = {
            "payload_id": day,
            "feed": "planner",
            "fetched_ts": datetime(2022, 1, day),
        }
        page |= {"status_code": 200, "body": json.dumps({"records": [record]})}
        payloads = write_table(tmp_path, "landed_payloads", [page], part=day)
        return planner.run_stream_planner_budget(
            spark, payloads=payloads, output=str(tmp_path / "o")
        )

    assert_rows(ingest_record(2, "Draft", 10), [("Draft", 1, 10)])
    assert_rows(ingest_record(3, "Confirmed", 12), [("Confirmed", 1, 12)])
    assert_rows(ingest_record(1, "Idea", 99), [("Confirmed", 1, 12)])


def make_planner_page(page_number: int, *records: tuple, **overrides) -> dict:
    """Build a planner payload from ``(id, status, cost)`` tuples."""
    api_records = [
        {"id": record_id, "fields": {"Planning Status": status, "Total Cost": cost}}
        for record_id, status, cost in records
    ]
    return payload(page_number, "planner", {"records": api_records}, **overrides)


def count_state_rows(spark, output: Path, operator: int = 0) -> int:
    reader = spark.read.format("statestore").option("operatorId", operator)
    return reader.load(str(output / "checkpoint")).count()


@pytest.fixture
def few_groups(monkeypatch, settings):
    """Bucket all keys into two state groups and send rows to Python in small Arrow batches."""
    monkeypatch.setattr(runtime, "LEAST_GROUPS", 2)
    monkeypatch.setattr(runtime, "GROUPS_PER_TASK", 0)
    settings("spark.sql.shuffle.partitions", "2")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")


def test_shared_state_keeps_totals_exact_with_edge_case_records(
    spark, tmp_path, few_groups
):
    def write_pages(part: int, *pages: dict) -> str:
        return write_table(tmp_path, "landed_payloads", pages, part)

    ids = ["", " ", "r", "R", "\U0001f4c5", "s"]
    large_cost = 10**17 + 1
    noon = datetime(2022, 1, 1, 12)
    drafts = [(record_id, "Draft", large_cost) for record_id in [*ids, None]]
    page = make_planner_page(1, *drafts, payload_id=2**62 + 1, fetched_ts=noon)
    undated = make_planner_page(
        2, *[(f"u{i}", None, None) for i in range(4)], fetched_ts=None
    )
    paths = {
        "payloads": write_pages(0, page, page, undated),
        "output": str(tmp_path / "out"),
    }
    run = partial(planner.run_stream_planner_budget, spark, **paths)
    assert_rows(run(), [("Draft", 6, 6 * large_cost), ("No Value", 4, 0)])

    # These payload IDs would be indistinguishable from the first page's if cast to float.
    write_pages(
        1,
        make_planner_page(1, ("r", "Idea", 1), payload_id=2**62, fetched_ts=noon),
        undated,
    )
    for part in range(2, 7):
        updates = [("R", f"Edit {part}", part), ("\U0001f4c5", "Done", part)]
        write_pages(
            part,
            make_planner_page(1, *updates, payload_id=2**62 + part, fetched_ts=noon),
            page,
        )
    updated_totals = [("Edit 6", 1, 6), ("Done", 1, 6)]
    assert_rows(
        run(), [("Draft", 4, 4 * large_cost), ("No Value", 4, 0), *updated_totals]
    )
    assert count_state_rows(spark, tmp_path / "out", operator=1) == 2


def test_state_group_count_is_pinned_by_first_run_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "BYTES_PER_GROUP", 10)
    input_dir = tmp_path / "landed"
    input_dir.mkdir()

    def get_group_count(output: str, path: Path = input_dir) -> int:
        return runtime.state_groups(spark, str(path), str(tmp_path / output))

    assert get_group_count("early") == runtime.LEAST_GROUPS
    # Only the size of these dummy files matters.
    for name in ("a", "b"):
        (input_dir / name).write_bytes(bytes(30_000))
    assert get_group_count("early") == runtime.LEAST_GROUPS
    assert (
        get_group_count("late") == get_group_count("pattern", input_dir / "*") == 6_000
    )
    assert get_group_count("file", input_dir / "a") == 3_000


def test_resumes_from_checkpoint_with_per_record_state(spark, tmp_path, few_groups):
    first_page = make_planner_page(
        1, *[(record_id, "Draft", 10) for record_id in "abc"]
    )
    paths = {"payloads": write_table(tmp_path, "landed_payloads", [first_page])}
    run = partial(
        planner.run_stream_planner_budget, spark, **paths, output=str(tmp_path / "out")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(planner, "state_groups", lambda *_: None)
        run()
    write_table(
        tmp_path, "landed_payloads", [make_planner_page(2, ("a", "Done", 12))], part=1
    )
    assert_rows(run(), [("Draft", 2, 20), ("Done", 1, 12)])


@pytest.mark.parametrize("shared", [True, False])
def test_customers_share_state_unless_checkpoint_is_per_key(
    spark, tmp_path, few_groups, shared
):
    def write_lines(part: int, *lines: tuple) -> str:
        rows = [
            dict(
                gb_gc_cn=code,
                rev_year="2019",
                rev_month=month,
                revenue=amount and Decimal(amount),
            )
            for code, month, amount in lines
        ]
        return write_table(tmp_path, "revenue_lines", rows, part)

    codes = ["", "a", "A", "A ", "\U0001f4c5"]
    output = tmp_path / "out"
    base_lines = [
        (code, str(month), "5000.01")
        for code in [*codes, None]
        for month in range(1, 6)
    ]
    edge_cases = [
        ("a", "13", "99999"),
        ("a", None, "99999"),
        ("A", "6", None),
        ("B", "1", None),
    ]
    paths = {
        "lines": write_lines(0, *base_lines, *base_lines, *edge_cases),
        "output": str(output),
    }
    run = partial(customers.run_stream_rfm_measures, spark, **paths)
    expected = {code: (code, 0 if code == "A" else 31, 5, 50_000.10) for code in codes}
    with pytest.MonkeyPatch.context() as patch:
        if not shared:
            patch.setattr(customers, "state_groups", lambda *_: None)
        assert_rows(run(), list(expected.values()))

    write_lines(1, ("", "01", "-0.03"), ("B", "1", "10000"), (None, "7", "10000"))
    expected |= {"": ("", 31, 4, 40_000.08), "B": ("B", 151, 1, 10_000.0)}
    assert_rows(run(), list(expected.values()))
    written_df = spark.read.parquet(str(output / "customers")).where("batch_id = 1")
    assert_rows(written_df.select("gb_gc_cn"), [("",), ("B",)])
    assert count_state_rows(spark, output) == (2 if shared else 6)


def test_segment_tags_deduplicate_businesses_across_batches(spark, tiny_dir, tmp_path):
    first_batch, second_batch = split_into_batches(tiny_dir, "firmographics")
    for part, rows in enumerate([first_batch, second_batch + first_batch[:20]]):
        tags = customers.run_stream_segment_tags(
            spark,
            businesses=write_table(tmp_path, "firmographics", rows, part),
            model=get_table_path(tiny_dir, "segment_model"),
            output=str(tmp_path / "out"),
        )
    assert_matches_sql(tags, "stream_segment_tags", tiny_dir)


def test_change_log_ignores_replayed_batches_and_uncommitted_writes(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path / "log"), "key int, value string", ["key"]
    )
    assert change_log.current().count() == 0
    batches = {
        0: [(1, "a"), (2, "a")],
        1: [(2, "b")],
        2: [(3, "c")],
        3: [],
        4: [(1, "e")],
    }
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        change_log.append(
            make_df(spark, change_log.schema, batches[batch_id]), batch_id
        )
    temp_dir = tmp_path / "log" / "_temporary"
    temp_dir.mkdir()
    # Simulate a corrupt file left behind by an interrupted write.
    (temp_dir / "part-0.parquet").write_text("cut off")
    assert_rows(change_log.current(), [(1, "e"), (2, "b"), (3, "c")])


def test_batch_writes_only_updated_keys_without_reading_previous_output(
    spark, tmp_path
):
    def ingest_hits(part: int, num_behaviors: int) -> None:
        hit = {"profile_id": 5, "hit_ts": datetime(2019, 2, 3)}
        rows = [
            hit | {"hit_id": 2 * i + part, "behavior_id": i}
            for i in range(num_behaviors)
        ]
        hits = write_table(tmp_path, "behavior_hits", rows, part)
        audiences.run_stream_monthly_uniques(
            spark, hits=hits, output=str(tmp_path / "out")
        )

    ingest_hits(0, 5_000)
    old_files = set(tmp_path.glob("out/monthly_counts/*.parquet"))
    for file in old_files:
        # Corrupt the existing files so that reading any of them would fail the next batch.
        file.write_text("unreadable")
    ingest_hits(1, 1_000)
    new_files = set(tmp_path.glob("out/monthly_counts/*.parquet")) - old_files
    expected = [(i, "20190201", 2, 1, 1) for i in range(1_000)]
    assert_rows(spark.read.parquet(*map(str, new_files)), expected)


def test_pre_aggregate_processes_wide_rows_in_bounded_chunks(spark):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "repeat('x', 1000) AS key", "1L AS copies"
    )
    partial_sums = [
        row.copies for row in runtime.pre_aggregate(df, ["key"], copies="sum").collect()
    ]
    assert sum(partial_sums) == 60_000 and max(partial_sums) <= 20_000
