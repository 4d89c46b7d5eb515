import os
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tallyard.functions.text import words
from tallyard.operators import blocks, chains
from tallyard.plans.feeds import corpus, planner
from tallyard.sources.releases import (
    read_appended_table,
    get_current_path,
    read_current_table,
)
from tests.support import assert_rows, make_df, payload, read_published_csv, write_table


def page(payload_id: int, *records: dict, pull: int = 1) -> dict:
    return payload(payload_id, "planner", {"records": records}, pull_id=pull)


def test_records_job_casts_fields_and_rejects_invalid_input(spark, tmp_path):
    fields = {
        "Planning Status": None,
        "Levers": ["Email", 7],
        "Event Name": '["a text, not a list"] ',
        "Audience Role": [],
        "Total Cost": [120],
        "Expected Responses": 10**18,
        "Expected Size": 10**20,
        "Campaign Code": [-(10**40) - 1, f'"{10**40}', 10**38],
        "2022 EMB #": 10**40 + 1,
    }
    pages = [
        page(
            1, {"id": "a", "fields": {"Quarter": "replaced"}}, {"id": "b"}, {"id": None}
        ),
        page(
            2, {"id": "a", "createdTime": "2021-09-20T16:48:22.000Z", "fields": fields}
        ),
        page(3, {"id": "b", "fields": {"Objective": ["x" * 127] * 2}}),
        # Synthetic truncated response.
        payload(4, "planner", '{"records":[{"id":"a","fields":{}}', pull_id=1),
    ]
    payloads_path = write_table(tmp_path, "landed_payloads", pages + pages)
    planner.run_planner_records_load(
        spark, payloads=payloads_path, output=str(tmp_path)
    )

    (record,) = read_current_table(spark, str(tmp_path), "records").collect()
    assert record.createtime.astimezone(UTC) == datetime(
        2021, 9, 20, 16, 48, 22, tzinfo=UTC
    )
    assert record.asDict() == dict.fromkeys(planner.FIELD_BY_COLUMN, "") | {
        "record_id": "a",
        "createtime": record.createtime,
        "planning_status": "No Value",
        "levers": "Email, 7",
        "event_name": '["a text, not a list"] ',
        "total_cost": 120,
        "expected_responses": None,
        "expected_size": str(10**20),
        "campaign_code": f'{-(10**40) - 1}, "{10**40}, {10**38}',
        "evnt_brief_id": str(10**40 + 1),
    }
    assert read_published_csv(spark, tmp_path, "export").count() == 1
    assert_rows(read_published_csv(spark, tmp_path, "counts"), [("3", "5")])
    assert_rows(
        read_published_csv(spark, tmp_path, "failed_pages"),
        [("4", "1", None, "invalid JSON")],
    )
    assert_rows(
        read_published_csv(spark, tmp_path, "rejected_records"),
        [("b", "3", "objective too long")],
    )


def test_history_job_appends_each_record_once_per_pull(spark, tmp_path):
    for pull_id, status in enumerate(["Draft", "Confirmed"]):
        pages = [
            page(
                pull_id,
                {"id": "a", "fields": {"Planning Status": status}},
                pull=pull_id,
            )
        ]
        payloads_path = write_table(tmp_path, "landed_payloads", pages, part=pull_id)
        for _ in range(2):
            planner.run_planner_history_append(
                spark, payloads=payloads_path, output=str(tmp_path)
            )
    history_df = read_appended_table(
        spark, str(tmp_path), "history", "pull_id bigint, planning_status string"
    )
    assert_rows(history_df, [(0, "Draft"), (1, "Confirmed")])


def test_incremental_history_load_matches_full_load(spark, tmp_path):
    def make_records(status: str, *ids: str) -> list[dict]:
        return [{"id": key, "fields": {"Planning Status": status}} for key in ids]

    first_batch = [page(2, *make_records("old", "a", "b"))]
    late_batch = [
        page(3, *make_records("new", "a")),
        page(1, *make_records("oldest", "b", "c")),
    ]
    for part, pages in enumerate([first_batch, late_batch]):
        payloads_path = write_table(tmp_path, "landed_payloads", pages, part)
        planner.run_planner_history_append(
            spark, payloads=payloads_path, output=str(tmp_path)
        )
    expected = [(1, "a", "new", ""), (1, "b", "old", ""), (1, "c", "oldest", "")]
    assert_rows(planner.read_stored_history(spark, str(tmp_path)), expected)
    assert_rows(planner.planner_history_append(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "short_chain", [chains.SHORT_CHAIN, 1], ids=["in place", "by doubling"]
)
def test_classifies_pagination_as_complete_broken_or_loop(
    spark, monkeypatch, short_chain
):
    monkeypatch.setattr(chains, "SHORT_CHAIN", short_chain)
    chain = [(str(i), str(i + 1)) for i in range(20)]
    links_by_pull = {
        1: [*chain, ("20", None), ("stray", "3")],
        2: [*chain[:5], *chain[6:], ("20", None)],
        3: [*chain, ("20", "7")],
        4: [("0", "0")],
        5: [("1", None), (None, "0")],
        6: [("0", "superseded"), ("0", ""), ("", None)],
    }
    links = [
        (pull_id, *link)
        for pull_id, pull_links in links_by_pull.items()
        for link in pull_links
    ]
    pages = [
        payload(
            i,
            "planner",
            {"records": [{}, {}], "offset": next_token},
            pull_id=pull_id,
            request_arg=token,
        )
        for i, (pull_id, token, next_token) in enumerate(links)
    ]
    pages.append(
        payload(999, "planner", None, pull_id=7, request_arg="0", status_code=None)
    )
    expected = [(1, "complete", 21), (2, "broken", 5), (3, "loop", 21), (4, "loop", 1)]
    expected += [(5, "broken", 0), (6, "complete", 2), (7, "broken", 0)]
    outcomes_df = planner.classify_pulls(make_df(spark, "landed_payloads", pages))
    assert_rows(outcomes_df, [(*row, 2 * row[2]) for row in expected])


def test_per_row_packing_drops_trailing_partial_block(spark):
    texts = [(1, " a\vb\xa0c\r\nd\fe f"), (2, "one"), (3, None), (4, "")]
    actual_df = blocks.pack_blocks_per_row(
        make_df(spark, "id int, text string", texts), "id", words("text"), 2
    )
    assert_rows(actual_df, [(1, 0, ["a", "b\xa0c"]), (1, 1, ["d", "e"])])


def test_blocks_span_rows_but_not_groups(spark, many_partitions):
    lengths = {"a": [0, 1, 9, 2, 4, 0, 3, 1, 1], "b": [3], "c": [4]}
    rows = [
        (g, row_idx, [100 * row_idx + i for i in range(n)])
        for g in lengths
        for row_idx, n in enumerate(lengths[g])
    ]
    df = make_df(spark, "g string, at int, ids array<int>", [*rows, ("a", 99, None)])
    ids_by_group = {
        g: [i for row_group, _, ids in rows if row_group == g for i in ids]
        for g in lengths
    }
    expected = [
        (g, n, ids[4 * n : 4 * n + 4])
        for g, ids in ids_by_group.items()
        for n in range(len(ids) // 4)
    ]
    assert_rows(blocks.pack_blocks_across_rows(df, "ids", ["at"], ["g"], 4), expected)


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY_FILE)
    return pytest.importorskip("tokenizers").Tokenizer.from_file(path)


def test_subword_blocks_decode_to_original_corpus(spark, data_dir, tokenizer):
    text_rows = corpus.corpus_prepare(spark, data_dir).orderBy("payload_id").collect()
    block_rows = (
        corpus.corpus_subword_blocks(spark, data_dir).orderBy("block_no").collect()
    )
    for split in corpus.SPLITS:
        split_texts = [
            row.clean_text for row in text_rows if row.split == split and row.clean_text
        ]
        full_text = "".join(text + corpus.END_OF_TEXT for text in split_texts)
        token_ids = [
            token for row in block_rows if row.split == split for token in row.token_ids
        ]
        assert len(token_ids) == len(tokenizer.encode(full_text).ids) // 128 * 128 > 0
        assert full_text.startswith(
            tokenizer.decode(token_ids, skip_special_tokens=False)[:-1]
        )
    assert {len(row.token_ids) for row in block_rows} == {128}


def test_corpus_jobs_read_whole_files(spark, tmp_path, tokenizer):
    input_dir = tmp_path / "texts"
    output_dir = str(tmp_path / "out")
    for name, body in {
        "train/a.txt": "\r\n a\r\n\r\n \nb c  \n",
        "validation/b.txt": "d",
    }.items():
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_bytes(body.encode())
    corpus.run_corpus_prepare(
        spark, texts=str(input_dir), output=output_dir, block_size=2
    )
    train_df = spark.read.text(
        get_current_path(spark, output_dir, "train"), wholetext=True
    )
    assert_rows(train_df.filter(col("value") != ""), [("a\n \nb c \n",)])
    assert_rows(
        read_published_csv(spark, output_dir, "block_counts"),
        [("train", "1"), ("validation", "0")],
    )

    corpus.run_corpus_subword_blocks(
        spark, texts=str(input_dir), output=output_dir, block_size=2
    )
    validation_df = read_current_table(spark, output_dir, "blocks").filter(
        "split = 'validation'"
    )
    assert_rows(
        validation_df,
        [("validation", 0, tokenizer.encode("d" + corpus.END_OF_TEXT).ids)],
    )
