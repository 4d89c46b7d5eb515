"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash with full avalanche, to uint64 values."""
    mixed = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argmin_per_key(key: np.ndarray, *order_by: np.ndarray) -> np.ndarray:
    """Return the index of the minimum by ``order_by`` for each distinct key, in key order."""
    sorted_indices = np.lexsort((*reversed(order_by), key))
    return sorted_indices[find_run_offsets(key[sorted_indices])[:-1]]


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    if 0 < weights.sum() < limit:
        return iter([slice(0, len(weights))])
    boundaries = find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array without nulls to its flat values and offsets."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(list_array.value_lengths().to_numpy())


class HashSet:
    """Sorted set of uniform hashes, with a prefilter that rejects most non-members in one lookup."""

    _FILTER_SIZE = 2**18

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._filter = np.zeros(self._FILTER_SIZE, bool)
        self._filter[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (self._FILTER_SIZE - 1)).astype(np.intp)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are members, and their indices in the set."""
        candidates = np.flatnonzero(self._filter[self._slots(hashes)])
        set_indices = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_member = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_member], set_indices[is_member]
