"""Test secret scanning against reference regexes and entropy recomputed for each window."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tallyard.llm.reports import secret_findings
from tallyard.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, scan_secrets
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, get_query_plan, read_stored_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def generate_fake_key(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_secret_spans(text: str | None) -> list[tuple]:
    text, allow_patterns = text or "", [
        regex.replace(r"\p{XDigit}", "[0-9a-fA-F]") for regex in ALLOW_LIST
    ]
    spans = [
        (kind, *match.span(), None)
        for kind, (regex, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            starts = range(run.start(), run.end() - char_class.window + 1)
            entropies = {
                start: entropy(text[start : start + char_class.window])
                for start in starts
            }
            high_entropy_starts = [
                start for start in starts if entropies[start] >= char_class.min_entropy
            ]
            if high_entropy_starts and not any(
                re.search(regex, run[0]) for regex in allow_patterns
            ):
                max_entropy = pytest.approx(max(entropies.values()))
                spans.append(
                    (
                        char_class.kind,
                        high_entropy_starts[0],
                        high_entropy_starts[-1] + char_class.window,
                        max_entropy,
                    )
                )
    return sorted(spans, key=lambda span: span[1])


def test_edge_case_spans_match_brute_force(spark):
    # All keys and passwords here are fake test data.
    hex_key = generate_fake_key(1, 40, "0123456789abcdef")
    key = generate_fake_key(2, 32)
    texts = [
        f'😀é "API_KEY" = "{hex_key}" and Passwd:{key}',
        "token=secret: abcdefghij, token=short, toKen=abcdefghij, token\t=abcdefghij",
        f"AKIA{'Q' * 11} AKIAAKIA{'Q' * 8} akia{'q' * 16} {hex_key[:31]} {hex_key.upper()}",
        f"{'q' * 50}{key}{'q' * 50}",
        " ".join(f"é{generate_fake_key(i, 32 + i % 3, 'ab')}" for i in range(1025)),
        f"{generate_text(3, 100_000)} {generate_fake_key(4, 5000)}",
        *[None, "", key],
    ]
    rows = [*enumerate(texts), (None, key), (0, texts[0])]
    docs = documents(spark, rows)
    actual = sorted(scan_secrets(docs).collect(), key=lambda row: str(row[0]))
    expected = [
        (doc_id, find_secret_spans(text))
        for doc_id, text in sorted(rows, key=lambda row: str(row[0]))
    ]
    assert actual == expected
    assert_rows(scan_secrets(docs.limit(0)), [])


def test_allow_list_suppresses_entropy_candidates_but_not_pattern_matches(spark):
    # These strings resemble keys but are fake test data.
    false_positives = [
        "3f2b8c1d-9e4a-47b6-a05c-d81e6f7a2b93",
        "src/main/QuickBrownFoxJumpsOverLazyDog_v2",
        "90817263545362718090",
        "Zq8Wm3Kd7EXAMPLEx5Tb1Vn",
        string.ascii_letters,
    ]
    docs = documents(
        spark, enumerate([*false_positives, "token: Zq8Wm3Kd7EXAMPLEx5Tb1Vn"])
    )
    assert_rows(scan_secrets(docs).select("spans.kind"), [([],)] * 5 + [(["assign"],)])
    unsuppressed = scan_secrets(docs, patterns=(), allow_list=()).collect()
    assert all(row.spans for row in unsuppressed)


def test_findings_match_brute_force_without_python_udf_or_shuffle(spark, data_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)

    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        spans = find_secret_spans(row["text"])
        digest = hashlib.sha256(
            format_spans(
                [span for span in spans if span[0] in REFERENCE_PATTERNS]
            ).encode()
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (row["doc_id"], *counts, digest.hexdigest(), format_spans(spans))
        )
    findings = secret_findings(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(findings))
    assert_rows(findings, expected)
