"""Blocking signatures for fuzzy name matching, computed on a batch of names inside a task.

Two matching names are guaranteed to share a signature. They differ by at most ``k`` insertions or
deletions, where ``k`` depends on their length. This allows two kinds of signature.

*Reductions.* Partition the alphabet into ``k + m`` classes. At least ``m`` classes are unaffected
by the edits, so both names are identical when reduced to the letters in those classes. A reduction
samples the whole name, so frequent words such as "group" do not cause bucket skew.

*Subsequences.* Reduce both names to any set of letters, such as the digits. The remainder of their
common subsequence has the same prefix in both, which is found by deleting a few letters. This
distinguishes names that differ only within a small alphabet, which reductions cannot do.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyard.functions.similarity import Texts

# Latin letters by descending frequency. The order only balances the classes; any order is correct.
LETTERS_BY_FREQUENCY = " earinlotscmudpghvbfkywzjxq"
# Limit on signatures per name and edit budget when using finer classes or wider windows.
MAX_SIGNATURES = 512


def _count_retained_classes(edits: int, max_extra: int) -> int:
    """Return how many classes to retain: a baseline with few signatures, plus up to ``max_extra``."""
    if edits > 4:
        baseline = 2 if edits < len(LETTERS_BY_FREQUENCY) else 1
    else:
        baseline = max(m for m in range(1, 6) if math.comb(edits + m, m) <= 9 * edits)
    larger_counts = range(baseline + 1, baseline + max_extra + 1)
    return baseline + sum(
        math.comb(edits + m, m) <= MAX_SIGNATURES for m in larger_counts
    )


def _retained_letter_positions(texts: Texts, is_retained: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each retained letter among those of its text."""
    running_count = np.cumsum(is_retained)
    return running_count - np.repeat(
        (running_count - is_retained)[texts.starts], texts.lengths
    )


class SignatureScheme(NamedTuple):
    """Signature scheme for non-empty normalized names of length ``shortest`` to ``longest``.

    If ``window`` is 0, the signatures are reductions: ``letters`` are assigned to classes first,
    and up to ``finer`` extra classes are retained. Otherwise they are subsequences of
    ``abs(window)`` characters in ``letters``, taken from the start of a name, or from its end if
    ``window`` is negative.
    """

    threshold: int
    shortest: int = 1
    longest: int = 2**31 - 1
    letters: str = LETTERS_BY_FREQUENCY
    finer: int = 0
    window: int = 0

    def of(self, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures of ``names`` as parallel arrays of name indices and signatures."""
        names = np.array(
            [name[::-1] for name in names] if self.window < 0 else names, object
        )
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        if self.window:
            min_edits = max_edits = self.deletions(lengths)
        else:
            min_edits, max_edits = self._budgets(lengths)
        signature_fn = self._subsequences if self.window else self._reductions
        results = [np.zeros((2, 0), np.int64)]
        for edits in set().union(
            *map(range, min_edits.tolist(), (max_edits + 1).tolist())
        ):
            name_indices = np.flatnonzero((min_edits <= edits) & (edits <= max_edits))
            hashes = np.sort(
                np.column_stack([*signature_fn(Texts(names[name_indices]), edits)])
            )
            rows, cols = np.nonzero(np.diff(hashes, prepend=~hashes[:, :1]))
            results.append(
                np.stack([name_indices[rows], hashes[rows, cols].view(np.int64)])
            )
        return tuple(np.hstack(results))

    def deletions(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each name length, the maximum number of letters not shared with a match."""
        min_match_lengths = np.maximum(
            -(-lengths * self.threshold // (200 - self.threshold)), self.shortest
        )
        return (200 * lengths - self.threshold * (lengths + min_match_lengths)) // 200

    def _budgets(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit budgets of each name and of its longest possible match.

        A name's own budget is at least 1, since distinct names differ by at least one edit.
        """
        max_match_lengths = np.minimum(
            lengths * (200 - self.threshold) // self.threshold, self.longest
        )
        min_edits, max_edits = (
            2 * np.stack([lengths, max_match_lengths]) * (100 - self.threshold) // 100
        )
        return np.maximum(min_edits, 1), max_edits

    def _reductions(self, texts: Texts, edits: int) -> Iterator[np.ndarray]:
        """For each combination of classes, yield a hash of each name's letters in those classes."""
        num_retained = _count_retained_classes(edits, self.finer)
        priority_points = list(map(ord, self.letters))
        num_classes = edits + num_retained
        rank = np.arange(max([texts.points.max(), *priority_points]) + 1)
        rank[priority_points] = range(len(priority_points))
        cycle_pos = rank[texts.points] % (2 * num_classes)
        class_ids = np.minimum(cycle_pos, 2 * num_classes - 1 - cycle_pos)
        weights = np.random.PCG64(edits).random_raw(texts.lengths.max() + 1)
        for subset_id, subset in enumerate(
            itertools.combinations(range(num_classes), num_retained)
        ):
            is_retained = np.isin(class_ids, subset)
            terms = (
                weights[_retained_letter_positions(texts, is_retained)]
                * texts.points
                * is_retained
            )
            # Single-class signatures share buckets, so the many empty ones don't repeat a comparison.
            yield np.add.reduceat(terms, texts.starts) + weights[0] + (
                subset_id if num_retained > 1 else 0
            )

    def _subsequences(self, texts: Texts, deletions: int) -> Iterator[np.ndarray]:
        """For each combination of deletions, yield a hash of each name's resulting prefix window."""
        window = abs(self.window)
        is_retained = np.isin(texts.points, list(map(ord, self.letters)))
        positions = _retained_letter_positions(texts, is_retained)
        is_retained &= positions <= window + deletions
        name_indices = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
        padded = np.zeros((len(texts.lengths), window + deletions), np.uint64)
        padded[name_indices[is_retained], positions[is_retained] - 1] = texts.points[
            is_retained
        ]
        weights = np.random.PCG64(0).random_raw(window)
        for subset in itertools.combinations(range(window + deletions), window):
            yield padded[:, subset] @ weights


def compute_letter_dispersion(names: Sequence[str]) -> tuple[str, np.ndarray]:
    """Return the letters by descending variance of their counts, and their variance-to-mean ratios.

    The ratio is near 1 for a letter that occurs at random, and near 0 for one common to all names.
    """
    texts = Texts(names)
    name_indices = np.repeat(np.arange(len(names)), texts.lengths)
    packed_keys, counts = np.unique_counts(name_indices << 21 | texts.points)
    code_points, letter_indices = np.unique_inverse(packed_keys & (2**21 - 1))
    mean, mean_square = (
        np.bincount(letter_indices, counts**power) / len(names) for power in (1, 2)
    )
    variance = mean_square - mean**2
    order = np.argsort(-variance, kind="stable")
    return "".join(map(chr, code_points[order])), (variance / mean)[order]
