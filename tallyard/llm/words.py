"""Vectorized tokenization of texts into 64-bit word and shingle hashes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    iter_weighted_slices,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
)

# Texts are processed in batches of about this size so that all arrays fit in the CPU cache.
BATCH_BYTES = 2**18

# Translation table: lowercases letters, keeps digits and non-ASCII bytes, and zeroes the rest.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalnum() else 0
    for byte in range(256)
)
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply a vectorized function to a text column, passing nulls as empty strings."""

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + 64
        return pa.concat_arrays(
            [kernel(texts[part]) for part in iter_weighted_slices(sizes, BATCH_BYTES)]
        )

    return apply_in_batches(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each newline-terminated, and their offsets."""
    empty, line_feed = (pa.scalar(value, texts.type) for value in ("", "\n"))
    terminated = pc.binary_join_element_wise(texts, empty, line_feed)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of a byte array, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        uint64_view[starts[span_idx] + offset]
        & _BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    tail_hashes = mix(tail_blocks + offset.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix(hashes)


def _mask_multibyte_punctuation(word_bytes: np.ndarray) -> None:
    """Zero out the symbols and spaces in U+0080-00BF, U+2000-203F and U+3000-303F in place."""
    two_byte = np.flatnonzero(word_bytes == 0xC2)
    three_byte = np.flatnonzero(word_bytes | 1 == 0xE3)
    three_byte = three_byte[word_bytes[three_byte + 1] == 0x80]
    word_bytes[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = 0


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a ragged array with one row per text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    data: np.ndarray
    data_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, ascii_rules: bool = False) -> "Words":
        """Tokenize texts on whitespace and punctuation, ignoring case.

        With ``ascii_rules``, only A-Z are lowercased and only ASCII characters act as delimiters.
        """
        data, data_bounds = texts_to_bytes(
            texts if ascii_rules else pc.utf8_lower(texts)
        )
        letters = np.frombuffer(bytearray(data).translate(_WORD_BYTES), np.uint8)
        if not ascii_rules:
            _mask_multibyte_punctuation(letters)
        word_boundaries = np.flatnonzero(np.diff(letters != 0, prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        hashes = hash_spans(letters, starts, ends - starts)
        bounds = np.searchsorted(starts, data_bounds)
        return cls(hashes, bounds, starts, ends, letters, data, data_bounds)

    @property
    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def stems(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first ``prefix_bytes`` bytes of every word."""
        return hash_spans(
            self.letters, self.starts, np.minimum(self.ends - self.starts, prefix_bytes)
        )

    def char_spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to start and end code point offsets in each text."""
        if not len(first_word):
            return first_word, last_word
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start = self.data_bounds[find_row_indices(self.bounds, first_word)]
        byte_offsets = np.stack(
            [text_start, self.starts[first_word], self.ends[last_word]]
        )
        origin, start, end = byte_offsets - np.searchsorted(continuations, byte_offsets)
        return start - origin, end - origin

    def shingles(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash every n-gram of ``size`` words in each text; return the hashes and per-text offsets.

        With ``keep_short``, a text with at least one but fewer than ``size`` words is one shingle.
        """
        hashes, counts = self.hashes, self.counts
        if keep_short:
            padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
            hashes = np.insert(hashes, np.repeat(self.bounds[1:], padding), 0)
            counts = counts + padding
        rolling_hashes = hashes.copy()
        for shift in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes[:-shift] += hashes[shift:]
        shingle_counts = np.maximum(counts - size + 1, 0)
        return mix(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(counts)[:-1], shingle_counts)
            ]
        ), lengths_to_offsets(shingle_counts)


def count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count each text's hashes by their upper 32 bits; return text indices, prefixes and counts."""
    keys = offsets_to_row_indices(offsets).astype(np.uint64) << 32 | hashes >> 32
    unique_keys, counts = np.unique(keys, return_counts=True)
    return (unique_keys >> 32).astype(np.intp), unique_keys.astype(np.uint32), counts
