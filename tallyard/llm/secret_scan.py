"""Secret detection using known regex patterns and Shannon entropy per character class.

The scan uses only column expressions, so it runs no Python on the executors and needs no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyard.llm.tables import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match's capture ``group`` must be at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with a sliding ``window`` size and a ``min_entropy`` threshold in bits."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
# High-entropy false positives: numbers and dates, UUIDs, words and the identifiers or paths built
# from them, placeholders, and alphabet sequences.
ALLOW_LIST = (
    r"^[0-9/_+-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+(?![a-z])|[/_-](?:v?[0-9]{1,4}+|[A-Za-z](?![a-z]))?+)++$",
    r"(?i)example|sample|placeholder|changeme|redacted|x{6}",
    r"(?i)abcdefgh|01234567",
)

# Sums of c * log2(c) are stored as fixed-point integers so that rounding error does not accumulate.
_FIXED_POINT_SCALE = 2**32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute the prefix sums of an array of ``count`` numbers, doubling the stride each pass."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    passes = sequence(lit(0), log2(count).cast("int"))
    return aggregate(
        transform(passes, lambda n: F.pow(2, n).cast("int")), values, add_shifted
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of all leftmost, non-overlapping matches."""

    def make_match(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(values, _prefix_sums(lengths, size(values)), make_match)
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _sliding_window_entropy(symbols: Column, char_class: CharacterClass) -> Column:
    """Compute sliding-window entropy over a candidate, updating symbol counts incrementally.

    The entropy is ``log2(window) - total / window``, where ``total`` sums ``c * log2(c)`` over the
    counts. The result holds the minimum total (``least``) among the high-entropy windows, the
    ``start`` of the first such window and the ``end`` of the last; all three are null if no window
    reaches the threshold.

    The counts are bit-packed into a few 64-bit words to minimize copying at each step.
    """
    window = char_class.window
    bits = (char_class.window + 1).bit_length()
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])
    max_total = (
        (math.log2(window) - char_class.min_entropy) * window * _FIXED_POINT_SCALE
    )

    def get_bit_offset(symbol: Column) -> Column:
        return (
            64 * floor(symbol / (63 // bits)) + pmod(symbol, 63 // bits) * bits
        ).cast("int")

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]

        def get_count(bit: Column) -> Column:
            shifted = call_function("shiftright", counts[shiftright(bit, 6)], bit % 64)
            return (shifted % 2**bits).cast("int")

        def update_counts(word: Column, i: Column) -> Column:
            increment, decrement = (
                call_function(
                    "shiftleft", (shiftright(bit, 6) == i).cast("bigint"), bit % 64
                )
                for bit in (entering, leaving)
            )
            return word + increment - decrement

        removed = when(leaving >= 0, term_deltas[get_count(leaving) - 1]).otherwise(0)
        delta = when(
            entering != leaving, term_deltas[get_count(entering)] - removed
        ).otherwise(0)

        def build_next_state(total: Column) -> Column:
            is_high_entropy = (step["end"] >= window) & (total <= max_total)
            return struct(
                transform(counts, update_counts).alias("counts"),
                total.alias("total"),
                least(state["least"], when(is_high_entropy, total)).alias("least"),
                least(
                    state["start"], when(is_high_entropy, step["end"] - window)
                ).alias("start"),
                greatest(state["end"], when(is_high_entropy, step["end"])).alias("end"),
            )

        return _let(state["total"] + delta, build_next_state)

    def make_step(symbol: Column, i: Column) -> Column:
        entering = get_bit_offset(symbol).alias("entering")
        leaving = get_bit_offset(coalesce(get(symbols, i - window), lit(-1))).alias(
            "leaving"
        )
        return struct(entering, leaving, (i + 1).alias("end"))

    n_words = math.ceil(len(char_class.alphabet) / (63 // bits))
    initial_state = struct(
        array_repeat(lit(0).cast("bigint"), n_words).alias("counts"),
        lit(0).cast("bigint").alias("total"),
        lit(None).cast("bigint").alias("least"),
        lit(None).cast("int").alias("start"),
        lit(None).cast("int").alias("end"),
    )
    return aggregate(transform(symbols, make_step), initial_state, slide_window)


def _make_span(kind: str, start: Column, end: Column, entropy: Column) -> Column:
    fields = {
        "kind": lit(kind),
        "start": start,
        "end": end,
        "entropy": entropy.cast("double"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _find_pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = match["value"]
        if pattern.group:
            value = regexp_extract(value, pattern.regex, pattern.group)
        return length(value) >= pattern.min_length

    matches = F.filter(_find_matches(text, pattern.regex), meets_min_length)
    return transform(
        matches, lambda m: _make_span(pattern.kind, m["start"], m["end"], lit(None))
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def score_candidate(candidate: Column) -> Column:
        def to_span(result: Column) -> Column:
            entropy = math.log2(char_class.window) - result["least"] / (
                char_class.window * _FIXED_POINT_SCALE
            )
            start, end = (
                candidate["start"] + result[field] for field in ("start", "end")
            )
            return _make_span(char_class.kind, start, end, entropy)

        chars = split(candidate["value"], "")
        symbols = transform(
            chars, lambda char: instr(lit(char_class.alphabet), char) - 1
        )
        return _let(
            _let(symbols, lambda x: _sliding_window_entropy(x, char_class)), to_span
        )

    runs = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    candidates = F.filter(runs, lambda run: ~run["value"].rlike(allow_regex))
    return F.filter(
        transform(candidates, score_candidate), lambda span: span["start"].isNotNull()
    )


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of suspected secrets in its text.

    A span has a ``kind``, a zero-based ``start`` and an exclusive ``end`` in code points, and an
    ``entropy``. Each pattern match produces a span with null entropy. In addition, each maximal run
    of characters from a class is a candidate, unless it contains a match for an ``allow_list``
    regex. If any of its windows reach the entropy threshold, its span extends from the first such
    window to the last and reports their maximum entropy. Spans may overlap. They are sorted by
    start, with ties broken by the order of ``patterns`` and then ``classes``.

    Long texts and candidates are never truncated. Null or empty text has no spans. Rows are scanned
    independently, including duplicates and rows with null ids. Other columns are ignored, and empty
    input returns no rows.
    """

    def add_sort_keys(rank: int, spans: Column) -> Column:
        def with_key(span: Column) -> Column:
            return struct(
                array(span["start"], lit(rank)).alias("key"), span.alias("span")
            )

        return transform(spans, with_key)

    span_arrays = [
        _find_pattern_spans(text_or_empty(), pattern) for pattern in patterns
    ]
    span_arrays += [
        _find_entropy_spans(text_or_empty(), char_class, allow_list)
        for char_class in classes
    ]
    sorted_spans = sort_array(
        concat(*[add_sort_keys(rank, spans) for rank, spans in enumerate(span_arrays)])
    )
    return docs.select(
        "doc_id", transform(sorted_spans, lambda x: x["span"]).alias("spans")
    )
