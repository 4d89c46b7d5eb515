"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi, 2012)."""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyard.llm.arrays import lengths_to_offsets, iter_weighted_slices, concat_ranges

# Batch sizes for fingerprinting windows and for comparing candidates.
WINDOWS_AT_ONCE, CANDIDATES_AT_ONCE = 2**16, 2**20

_BLOCKS, _BLOCK_VALUES = 4, 2**16


def _unpack_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def _cumulative_bit_counts(hashes: np.ndarray, counter_dtype: np.dtype) -> np.ndarray:
    """Compute prefix sums for each bit position, packing several counters into each 64-bit word.

    Counters overflow into their neighbors, but the difference between two rows is exact as long as
    each count fits in ``counter_dtype``.
    """
    bits = np.zeros((len(hashes) + 1, 64), counter_dtype)
    bits[1:] = _unpack_bits(hashes)
    return np.cumsum(bits.view(np.uint64), axis=0)


def window_simhashes(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprint all sliding windows, yielding ``(window size, start, fingerprints)`` batches."""
    dtypes = {size: np.min_scalar_type(size) for size in window_sizes}
    for start in range(0, len(hashes), WINDOWS_AT_ONCE):
        batch = hashes[start : start + WINDOWS_AT_ONCE + max(window_sizes) - 1]
        prefix_sums = {
            dtype: _cumulative_bit_counts(batch, dtype)
            for dtype in set(dtypes.values())
        }
        for size, dtype in dtypes.items():
            end_sums = prefix_sums[dtype][size : size + WINDOWS_AT_ONCE]
            counts = (end_sums - prefix_sums[dtype][: len(end_sums)]).view(dtype)
            yield size, start, np.packbits(counts > size // 2).view(np.uint64)


def span_simhashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each span. Spans may vary in length but must be non-empty."""
    bits = _unpack_bits(hashes[concat_ranges(starts, lengths)])
    counts = np.add.reduceat(bits, lengths_to_offsets(lengths)[:-1], dtype=np.int32)
    return np.packbits(counts > lengths[:, None] // 2).view(np.uint64)


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS].astype(np.intp)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype that fits, since search time is dominated by CPU cache misses."""
    return values.astype(np.min_scalar_type(values.max()))


class HammingIndex:
    """Index for finding every fingerprint within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in one of its four blocks, so
    each block is indexed under all values within that distance. Most slightly more distant
    fingerprints also have such a block, and those within ``max_distance`` are returned as well.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, max_distance: int = 0):
        self.fingerprints = fingerprints
        self.reach = max(radius, max_distance)
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        for block in range(_BLOCKS):
            keys = (
                (_extract_block(fingerprints, block)[:, None] ^ flip_masks)
                .ravel()
                .astype(np.uint16)
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (counts > 0, _downcast(lengths_to_offsets(counts)), _downcast(postings))
            )

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matches as two-row arrays of query and fingerprint indices; pairs may repeat."""
        matches = []
        for block, (is_occupied, offsets, postings) in enumerate(self._tables):
            keys = _extract_block(queries, block)
            hits = np.flatnonzero(is_occupied[keys])
            keys = keys[hits]
            starts = offsets[keys].astype(np.intp)
            counts = offsets[1:][keys] - starts
            for batch in iter_weighted_slices(counts, CANDIDATES_AT_ONCE):
                query_idx = np.repeat(hits[batch], counts[batch])
                candidate_idx = postings[
                    concat_ranges(starts[batch], counts[batch])
                ].astype(np.intp)
                distances = np.bitwise_count(
                    queries[query_idx] ^ self.fingerprints[candidate_idx]
                )
                match_idx = np.flatnonzero(distances <= self.reach)
                if len(match_idx):
                    matches.append([query_idx[match_idx], candidate_idx[match_idx]])
                if len(matches) == _BLOCKS:
                    yield np.hstack(matches)
                    matches = []
        if matches:
            yield np.hstack(matches)
