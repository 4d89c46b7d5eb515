"""Test each pipeline stage on a synthetic corpus with known bad records and edge cases."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyard.llm import reports
from tallyard.llm.tables import SCHEMAS
from tallyard.sources.scratch import materialize
from tests.llm.support import documents, replace_words, generate_text
from tests.support import make_arrow_table

# The slur is made up for the test.
SLUR, ITEM = " grubbler", generate_text(900, 30)
CLEAN_DOCS = [(i, generate_text(i, 100), f"source {i % 3}") for i in range(90)]
EDGE_CASE_DOCS = [
    (90, None, None),
    (91, "", "source 0"),
    (None, generate_text(91, 9), None),
    (92, generate_text(92, 50_000), "x"),
]
TOXIC_DOCS = [
    (100 + i, generate_text(100 + i, 100) + SLUR * 2, "source 0") for i in range(20)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[5][1], "source 1"),
    (201, replace_words(CLEAN_DOCS[6][1], 50), None),
    CLEAN_DOCS[7],
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 80)} {ITEM} {generate_text(301, 80)}", "source 2")
]
CORPUS = CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS


def write_data_folder(folder, corpus: list[tuple]) -> str:
    labels = [(row[0], 1, 0) for row in CLEAN_DOCS[:60]] + [
        (row[0], 1, 1) for row in TOXIC_DOCS[:15]
    ]
    for name, rows in {
        "documents": corpus,
        "labels": labels,
        "benchmark": [(1, ITEM)],
    }.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    folder = write_data_folder(tmp_path, CORPUS)
    docs = documents(spark, CORPUS)
    stage_outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = Counter(
            map(tuple, docs.select("doc_id", "text", "source").collect())
        )

    assert stage_outputs["toxicity"] == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert stage_outputs["near_duplicates"] == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
    )
    assert stage_outputs["decontamination"] == Counter(CLEAN_DOCS + EDGE_CASE_DOCS)
    # Three sources hit their cap; the source with weight 1 gets 1/6 of the remaining 40,982 words.
    low_weight_rows = [row for row in CLEAN_DOCS if row[2] == "source 2"]
    assert sum(stage_outputs["mixing"][row] for row in low_weight_rows) == 68
    other_counts = {
        row: copies
        for row, copies in stage_outputs["mixing"].items()
        if row not in low_weight_rows
    }
    assert other_counts == {
        row: 3 for row in CLEAN_DOCS + EDGE_CASE_DOCS if row not in low_weight_rows
    } | {EDGE_CASE_DOCS[-1]: 1}
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert docs.columns[-2:] == ["shard", "shard_bytes"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(tmp_path, []))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "shard_bytes",
    ]
    assert result.count() == 0


@pytest.mark.parametrize(
    "report",
    [
        reports.near_duplicate_classes,
        reports.benchmark_contamination,
        reports.source_mix,
    ],
)
def test_stage_reports_are_empty_for_empty_corpus(spark, tmp_path, report):
    assert report(spark, write_data_folder(tmp_path, [])).collect() == []
