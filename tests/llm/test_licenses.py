"""Test license automata against equivalent regular expressions and on realistic notices."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.arrays import find_row_indices
from tallyard.llm.license_templates import TEMPLATES
from tallyard.llm.licenses import Automaton, scan_licenses
from tallyard.llm.reports import license_findings
from tallyard.llm.words import Words
from tests.llm.support import documents, generate_text
from tests.support import assert_matches_sql, assert_rows, get_query_plan


def build_markup(shorthand: str) -> str:
    tags = {
        "[": "<<beginOptional>>",
        "]": "<<endOptional>>",
        "*": '<<var;name="x";words="1-2">>',
    }
    return " ".join(tags.get(char, char) for char in shorthand)


def render_license_template(name: str, *, with_optional: bool = True) -> str:
    markup = next(template.markup for template in TEMPLATES if template.name == name)
    markup = re.sub("<<var.*?>>", "Nobody", markup)
    while not with_optional and "<<" in markup:
        markup = re.sub("<<beginOptional>>[^<]*<<endOptional>>", " ", markup)
    return re.sub("<<.*?>>", " ", markup)


@pytest.mark.parametrize(
    "sketch", ["ab", "a[b]c", "[a]b[c[a]]", "a*b", "[a*]b[c]*a", "[a][b]aa"]
)
def test_automaton_accepts_same_texts_as_regex(sketch):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    ]
    words = Words.of(pa.array(map(" ".join, texts)), ascii_rules=True)
    automaton = Automaton(build_markup(sketch))
    matches = automaton.run(
        words, np.flatnonzero(np.isin(words.hashes, automaton.first_words))
    )

    pattern = sketch.translate(str.maketrans({"[": "(", "]": ")?", "*": ".{1,2}"}))
    expected_indices = {i for i, text in enumerate(texts) if re.search(pattern, text)}
    assert set(find_row_indices(words.bounds, matches[:, 0])) == expected_indices
    letters = "".join(texts)
    assert all(re.fullmatch(pattern, letters[start:end]) for start, end, *_ in matches)


@pytest.mark.parametrize("sketch", ["a[b", "a]b", "[a]*", ""])
def test_rejects_malformed_templates(sketch):
    with pytest.raises(ValueError, match="A template"):
        Automaton(build_markup(sketch))


def test_templates_allow_optional_text_but_not_altered_wording(spark):
    cases = [
        (
            template.name,
            render_license_template(template.name, with_optional=with_optional),
            True,
        )
        for template in TEMPLATES
        for with_optional in (True, False)
    ]
    mit = render_license_template("mit-text")
    cases += [
        ("mit-text", " * " + mit.upper().replace("\n", "\r\n * "), True),
        ("mit-text", mit.replace("without restriction", "with restriction"), False),
        ("mit-text", mit.replace("free of charge", "free of any charge"), False),
        (
            "mit-text",
            mit.replace("SHALL Nobody", "SHALL " + generate_text(0, 13)),
            False,
        ),
        ("bsd-2-text", render_license_template("bsd-3-text"), False),
    ]
    docs = documents(spark, [(i, text) for i, (_, text, _) in enumerate(cases)])
    templates_by_id = dict(
        scan_licenses(docs).select("doc_id", "matches.template").collect()
    )
    assert [name in templates_by_id[i] for i, (name, *_) in enumerate(cases)] == [
        case[2] for case in cases
    ]


def test_match_offsets_for_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "É😀 mit\nLICENSE; cc-by cc by"),
        (2, "mit"),
        (3, "license"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (None, "Apache License 2.0"),
        (6, f"{long_text} MIT License"),
        (7, "émit license"),
        rows[1],
    ]
    docs = documents(spark, rows)

    def make_mention(label: str, *offsets: int) -> tuple:
        return f"{label}-mention", label, *offsets, 1.0

    expected = [
        (
            1,
            7,
            [
                make_mention("mit", 1, 3, 14),
                make_mention("cc-by", 3, 16, 21),
                make_mention("cc-by", 5, 22, 27),
            ],
        ),
        *[
            (doc_id, n_words, [])
            for doc_id, n_words in [(2, 1), (2, 1), (3, 1), (4, 0), (5, 0), (7, 2)]
        ],
        (
            None,
            4,
            [
                make_mention("apache", 0, 0, 14),
                ("apache-2.0-notice", "apache-2.0", 0, 0, 18, 4 / 78),
            ],
        ),
        (
            6,
            100_002,
            [make_mention("mit", 100_000, len(long_text) + 1, len(long_text) + 12)],
        ),
    ]
    assert_rows(scan_licenses(docs.coalesce(1)), expected)
    assert_rows(scan_licenses(docs.limit(0)), [])


def test_findings_match_reference_sql_in_single_pass(spark, data_dir):
    findings = license_findings(spark, data_dir)
    plan = get_query_plan(findings)
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert_matches_sql(findings.drop("labels", "score"), "license_mentions", data_dir)
    for row in findings.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
