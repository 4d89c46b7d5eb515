"""Test that corpus operators are deterministic under repartitioning and task retries."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm.decontamination import find_contaminated_passages
from tallyard.llm.descent import Descent
from tallyard.llm.embeddings import link_embeddings
from tallyard.llm.jaccard import jaccard_join
from tallyard.llm.lines import apply_bitmaps, compute_keep_bitmaps
from tallyard.llm.quality import fit_quality
from tallyard.llm.reports import plan_standard_mix
from tallyard.llm.sharding import assign_shards
from tallyard.llm.tables import SCHEMAS
from tallyard.llm.toxicity import fit_toxicity
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    inject_task_failures,
)
from tests.support import assert_rows, make_df


def fit_and_score(fit, docs: DataFrame, **options) -> DataFrame:
    labels = docs.selectExpr("doc_id", "int(doc_id % 20 < 5) AS label")
    return docs.select("doc_id", fit(docs, labels, **options).score(col("text")))


OPERATORS = {
    "lines": lambda docs: apply_bitmaps(docs, compute_keep_bitmaps(docs)),
    "near duplicates": jaccard_join,
    "mix": lambda docs: plan_standard_mix(docs).documents(),
    "shards": lambda docs: assign_shards(docs, 10_000),
    "toxicity": lambda docs: fit_and_score(fit_toxicity, docs, steps=20, mixings=2),
    "quality": lambda docs: fit_and_score(fit_quality, docs, cycles=5),
    "leaks": lambda docs: find_contaminated_passages(
        docs, docs.filter("doc_id < 3").selectExpr("doc_id AS item_id", "text")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_by_task_retries(spark, name):
    rows = [
        (i, replace_words(generate_text(i % 20, 100), i % 3), f"source {i % 4}")
        for i in range(100)
    ]
    docs = documents(spark, rows)
    operator = OPERATORS[name]
    assert_rows(
        operator(inject_task_failures(docs, "source")), operator(docs).collect()
    )


def test_low_recall_search_is_deterministic_under_task_retries(spark):
    vectors = np.float32(np.random.default_rng(0).normal(size=(900, 4)))
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    embeddings_df = make_df(spark, SCHEMAS["embeddings"], rows)
    low_recall_config = Descent(recall=0, tables=1, max_steps=0)
    expected = link_embeddings(embeddings_df, low_recall_config).collect()
    assert expected[0].audited_recall < 0.95
    assert_rows(
        link_embeddings(
            inject_task_failures(embeddings_df, "vec_id"), low_recall_config
        ),
        expected,
    )
