"""Test line deduplication against a reference that maps each line to its first document."""

import math
import re

from tallyard.llm import tables
from tallyard.llm.lines import apply_bitmaps, compute_keep_bitmaps
from tallyard.llm.reports import deduplicated_lines
from tallyard.sources.scratch import materialize
from tests.llm.support import documents
from tests.support import assert_matches_sql, assert_rows, get_query_plan


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        first_doc_ids = {
            normalize(line): doc_id for line in lines if len(normalize(line)) >= 10
        } | first_doc_ids
        kept_lines = [
            line
            for line in lines
            if first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def test_edge_cases_and_skewed_lines_match_brute_force(
    spark, many_partitions, either_join, monkeypatch
):
    monkeypatch.setattr(tables, "TEXT_BROADCAST_BYTES", -1)
    hot_line = "All rights reserved"
    long_doc_lines = [
        hot_line if i in (0, 63, 64, 19_999) else f"{i}" for i in range(20_000)
    ]
    rows = [(100 + i, f"{hot_line}\nown line of {i}\n{hot_line}") for i in range(300)]
    rows += [
        (
            5,
            f"{hot_line}\n\t{hot_line.upper()}\v\r\nÉcole du soir\n😀😀😀😀😀😀😀😀😀\n0123456789",
        ),
        (
            6,
            f"école du soir\nÉCOLE DU SOIR\n😀😀😀😀😀😀😀😀😀\n 0123456789 \n\xa0{hot_line}\n",
        ),
        (7, "\n".join(long_doc_lines)),
        *[
            (8, hot_line),
            (8, hot_line),
            (8, "another text of eight"),
            (9, None),
            (10, ""),
            (-1, "\n\n"),
        ],
        *[
            (None, "another text of eight\nonly without an id"),
            (None, "only without an id"),
        ],
    ]
    docs = documents(spark, rows)
    bitmaps = materialize(compute_keep_bitmaps(docs))
    assert_rows(apply_bitmaps(docs, bitmaps), brute_force_deduplicate(rows))

    expected_bitmap = {0: 2**63 - 2, 1: ~1, 312: ~(1 << 31)}
    assert_rows(
        bitmaps.filter("doc_id = 7").select("n_lines", "keep"),
        [(20_000, expected_bitmap)],
    )
    assert bitmaps.count() == len(set(rows))
    modified_text = f"new first line\n{hot_line}"
    assert_rows(
        apply_bitmaps(documents(spark, [(8, modified_text)]), bitmaps),
        [(8, 2, 0, modified_text)],
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert_rows(apply_bitmaps(docs, compute_keep_bitmaps(docs)), [])


def test_report_matches_reference_sql_with_one_range_sort_and_no_python_udf(
    spark, data_dir
):
    report = deduplicated_lines(spark, data_dir)
    plan = get_query_plan(
        compute_keep_bitmaps(tables.load(spark, data_dir, "documents"))
    )
    assert (
        plan.count("rangepartitioning") == 1
        and "hashpartitioning(high_hash" not in plan
    )
    assert not re.search("Python|Arrow", plan + get_query_plan(report))
    assert "partitioning" not in get_query_plan(report)
    assert_matches_sql(report, "deduplicated_lines", data_dir)
