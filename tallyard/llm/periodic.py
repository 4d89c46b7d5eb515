"""Detect and collapse periodic runs (tandem repeats) of words in text.

A run is a maximal span of words that repeats its smallest period several times. Short periods are
found by comparing the text with itself at each lag. Longer periods are searched at doubling
scales: within a run, a window's minimum hash recurs one period later, so matching window minima
(minimizers) identify a seed position and a period, from which the run is extended word by word.
The search finds every run and needs about ``log n`` scales for a text of ``n`` words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyard.functions.text import WHITESPACE
from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    argmin_per_key,
    to_list_array,
    mix,
    concat_ranges,
    find_row_indices,
    find_run_offsets,
    to_struct_array,
)
from tallyard.llm.words import Words, apply_text_kernel, texts_to_bytes

# Periods below this value are checked by direct comparison at each lag. Must be a power of two.
DIRECT_LAGS = 8

_IS_WORD_BYTE = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
_SCAN_SCHEMA = """struct<
    n_words: bigint,
    runs: array<struct<
        start: bigint, length: bigint, period: bigint, start_char: bigint, end_char: bigint>>,
    collapsed: string>"""


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "Minimizers are certain to find a run only from three repeats on"
            )


def _encode_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode the words to avoid hash collisions."""
    data, data_bounds = texts_to_bytes(texts)
    edges = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))
    buffers = [None, pa.py_buffer(np.append(edges, len(data))), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(edges), buffers)
    word_ids = (
        words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode().indices
    )
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.searchsorted(starts, data_bounds)
    return Words(word_ids.to_numpy(), bounds, starts, ends, data, data, data_bounds)


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the leftmost window minima. ``window`` must be a power of two."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return (minima[find_run_offsets(minima)[:-1]] & 0xFFFFFFFF).astype(np.intp)


def _around_seeds(
    seeds: np.ndarray, periods: np.ndarray, before: int, after: int, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (position, period) pairs near the seeds, sorted by period and position."""
    order = np.lexsort((seeds, periods))
    seeds, periods = seeds[order], periods[order]
    low = np.maximum(seeds - before, 0)
    high = np.minimum(seeds + after, total - periods)
    low[1:] = np.where(
        periods[1:] == periods[:-1], np.maximum(low[1:], high[:-1]), low[1:]
    )
    return concat_ranges(low, high - low), np.repeat(periods, high - low)


def _iter_repeat_candidates(
    ids: np.ndarray, text_lengths: np.ndarray, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions whose word recurs one period later, including all such positions in runs.

    Each scale covers the periods in ``[p, 2p)``. It hashes n-grams of ``2p`` words, which recur
    within a run only at multiples of the period. A window of ``p`` n-grams spans fewer than three
    periods, so a run of four repeats contains it twice, and the two minimizers are consecutive
    occurrences of the same n-gram.
    """
    for lag in range(1, DIRECT_LAGS):
        positions = np.flatnonzero(ids[:-lag] == ids[lag:])
        yield positions, np.full(len(positions), lag)

    ngrams = mix(ids.astype(np.uint64) + GOLDEN_RATIO_64)
    active = np.arange(len(ids))
    min_period = 1
    while (
        eligible := text_lengths >= min_repeats * max(min_period, DIRECT_LAGS)
    ).any():
        if not eligible.all():
            ngrams = ngrams[eligible]
            active = active[eligible]
            text_lengths = text_lengths[eligible]
        ngrams[:-min_period] = mix(
            ngrams[:-min_period] * GOLDEN_RATIO_64 + ngrams[min_period:]
        )
        if min_period >= DIRECT_LAGS:
            window = min_period if min_repeats >= 4 else 1
            minimizers = find_minimizers(ngrams, window)
            minimizers = minimizers[np.argsort(ngrams[minimizers], kind="stable")]
            seeds = active[minimizers[:-1]]
            gaps = np.diff(active[minimizers])
            is_seed = (
                (np.diff(ngrams[minimizers]) == 0)
                & (gaps >= min_period)
                & (gaps < 2 * min_period)
            )
            margins = window, window + 2 * min_period
            positions, periods = _around_seeds(
                seeds[is_seed], gaps[is_seed], *margins, len(ids)
            )
            is_match = ids[positions] == ids[positions + periods]
            yield positions[is_match], periods[is_match]
        min_period *= 2


def _detect_runs(words: Words, rule: RepetitionRule) -> np.ndarray:
    """Return a 3 x N array of run starts, lengths and periods, sorted by start and period."""
    # Insert unique sentinels before, between and after the texts so that runs cannot span texts.
    sentinels = words.bounds + np.arange(len(words.bounds))
    ids = np.insert(words.hashes.astype(np.int64), words.bounds, -1 - sentinels)
    text_lengths = np.append(0, np.repeat(words.counts, words.counts + 1))
    candidates = []
    for positions, periods in _iter_repeat_candidates(
        ids, text_lengths, rule.min_repeats
    ):
        run_offsets = find_run_offsets(positions - np.arange(len(positions)), periods)
        start = positions[run_offsets[:-1]]
        period = periods[run_offsets[:-1]]
        end = start + np.diff(run_offsets) + period
        is_long_enough = end - start >= np.maximum(
            rule.min_words, rule.min_repeats * period
        )
        candidates.append(np.stack([start, end, period])[:, is_long_enough])

    start, end, period = runs = np.hstack(candidates)
    is_maximal = (ids[start - 1] != ids[start - 1 + period]) & (
        ids[end] != ids[end - period]
    )
    start, end, period = runs = runs[:, is_maximal]
    # Multiples of a run's period produce the same span, so deduplicate to the smallest period.
    start, end, period = runs[:, argmin_per_key(start * len(ids) + end, period)]
    runs = np.stack([start - np.searchsorted(sentinels, start), end - start, period])
    return runs[:, np.lexsort((period, start))]


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given byte spans removed. Spans may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    removed = np.sort(
        np.append(concat_ranges(starts, ends - starts), words.data_bounds[1:] - 1)
    )
    offsets = words.data_bounds - np.searchsorted(removed, words.data_bounds)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        np.delete(words.data, removed)
    )
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def scan_texts(texts: pa.Array, rule: RepetitionRule = RepetitionRule()) -> pa.Array:
    """Return ``n_words``, ``runs`` and the ``collapsed`` text for each text in a batch."""
    words = _encode_words(texts)
    first, length, period = _detect_runs(words, rule)
    row_indices = find_row_indices(words.bounds, first)
    last = first + length - 1
    start_char, end_char = words.char_spans(first, last)
    runs = to_struct_array(
        start=first - words.bounds[row_indices],
        length=length,
        period=period,
        start_char=start_char,
        end_char=end_char,
    )
    return to_struct_array(
        n_words=words.counts,
        runs=to_list_array(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))), runs
        ),
        collapsed=_remove_spans(
            words, words.ends[first + period - 1], words.ends[last]
        ),
    )


def _scan(text: Column, rule: RepetitionRule) -> Column:
    return apply_text_kernel(lambda texts: scan_texts(texts, rule), _SCAN_SCHEMA, text)


def find_runs(docs: DataFrame, rule: RepetitionRule = RepetitionRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based ``start``,
    a ``length`` and a ``period`` in words, plus its span in code points. Runs may overlap or nest,
    and are sorted by start, then period. The collapsed text omits every word that follows the
    first period within a run, along with the whitespace before that word; everything else is
    unchanged.

    Null text is treated as empty and has no runs. Long texts are never truncated. Rows are scanned
    independently, so null ids and duplicate rows are preserved. Other columns are ignored, and
    empty input returns no rows.
    """
    scanned = docs.select("doc_id", _scan(col("text"), rule).alias("scan"))
    return scanned.select("doc_id", "scan.*")


def collapse_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Collapse runs in ``text`` as in :func:`find_runs`, preserving all rows and columns."""
    return docs.withColumn("text", _scan(docs["text"], rule)["collapsed"])
