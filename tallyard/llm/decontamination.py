"""Detect exact and near-duplicate benchmark items in a corpus using sliding-window SimHash.

Every window of a text is fingerprinted at the items' window sizes. A multi-index lookup returns
all items with a fingerprint within the Hamming radius, and each candidate is then verified against
the text by computing its exact similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyard.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    iter_weighted_slices,
    flatten_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
    find_run_offsets,
    to_struct_array,
)
from tallyard.llm.simhash import HammingIndex, span_simhashes, window_simhashes
from tallyard.llm.tables import TextLookup, row_key
from tallyard.llm.words import Words, apply_text_kernel
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of benchmark shingles per corpus scan, or about 14,000 items of 40 words. This
# is an 8 MB broadcast, from which each task builds an index of roughly 60 MB.
SHINGLES_PER_PASS = 2**19
# Candidates are verified in batches of about this many shingles.
SHINGLES_PER_BATCH = 2**19

_PASSAGES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, similarity: double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters: shingle size in words, Hamming distance limits and minimum similarity.

    Every window within ``radius`` bits of an item's window is verified. Windows within ``reach``
    bits are also verified if the search happens to encounter them.
    """

    shingle_words: int = 2
    radius: int = 11
    reach: int = 15
    threshold: float = 0.6


def quantize_window_size(shingles: int) -> int:
    """Round an item's length down to a shared window size, by under 20% except for tiny items.

    All windows of that size within the item are indexed. Sizes are odd to avoid SimHash bit ties.
    """
    size = 1
    while (next_size := size + 2 * max(size // 8, 1)) <= shingles:
        size = next_size
    return size


class _ItemIndex:
    """Shingles and weights for a group of benchmark items, with a Hamming index per window size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        self.ids = items["item_id"].combine_chunks().cast(pa.int64())
        self.shingles = flatten_list_array(items["shingles"])[0].view(np.uint64)
        self.weights, self.bounds = flatten_list_array(items["weights"])
        self.lengths = np.diff(self.bounds)
        self.by_size = {}

    def _index_windows(self) -> None:
        """Build the Hamming index for each window size; called lazily inside the task."""
        sizes = np.array([quantize_window_size(length) for length in self.lengths])
        distance_limits = self.matching.radius, self.matching.reach
        for size in np.unique(sizes).tolist():
            lengths = self.lengths[sizes == size]
            positions = concat_ranges(self.bounds[:-1][sizes == size], lengths)
            valid_starts = concat_ranges(
                lengths_to_offsets(lengths)[:-1], lengths - size + 1
            )
            fingerprints = [
                batch
                for *_, batch in window_simhashes(self.shingles[positions], [size])
            ]
            self.by_size[size] = (
                HammingIndex(
                    np.concatenate(fingerprints)[valid_starts], *distance_limits
                ),
                positions[valid_starts],
            )

    def _near(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start positions of text and item window pairs within the Hamming radius."""
        for size, batch_start, fingerprints in window_simhashes(
            shingles, list(self.by_size)
        ):
            index, item_starts = self.by_size[size]
            for query_idx, match_idx in index.search(fingerprints):
                starts = batch_start + query_idx
                is_within_text = (
                    starts + size <= offsets[find_row_indices(offsets, starts) + 1]
                )
                yield starts[is_within_text], item_starts[match_idx[is_within_text]]

        lengths = np.diff(offsets)
        short_rows = np.flatnonzero((lengths > 0) & (lengths < max(self.by_size)))
        short_fingerprints = span_simhashes(
            shingles, offsets[short_rows], lengths[short_rows]
        )
        for size, (index, item_starts) in self.by_size.items():
            is_shorter = lengths[short_rows] < size
            if is_shorter.any():
                for query_idx, match_idx in index.search(
                    short_fingerprints[is_shorter]
                ):
                    yield offsets[short_rows[is_shorter][query_idx]], item_starts[
                        match_idx
                    ]

    def _similarities(
        self,
        shingles: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each pair of item and text span."""
        item_positions = concat_ranges(self.bounds[item_idx], self.lengths[item_idx])
        text_positions = concat_ranges(start, end - start)
        pair_ids = np.append(
            *[
                offsets_to_row_indices(lengths_to_offsets(n))
                for n in (self.lengths[item_idx], end - start)
            ]
        )
        hashes = np.append(self.shingles[item_positions], shingles[text_positions])
        weights = np.append(self.weights[item_positions], np.zeros(len(text_positions)))
        order = np.lexsort((hashes, pair_ids))
        run_offsets = find_run_offsets(pair_ids[order], hashes[order])
        item_counts = np.add.reduceat(
            order < len(item_positions), run_offsets[:-1], dtype=int
        )
        text_counts = np.diff(run_offsets) - item_counts
        run_weights = np.where(item_counts, weights[order[run_offsets[:-1]]], 1)
        intersection, union = (
            np.bincount(
                pair_ids[order[run_offsets[:-1]]],
                run_weights * combine(item_counts, text_counts),
            )
            for combine in (np.minimum, np.maximum)
        )
        return intersection / union

    def _verified(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Align and verify candidates; yield ``(similarity, item index, start, end)`` per match."""
        for text_start, item_start in self._near(shingles, offsets):
            text_idx = find_row_indices(offsets, text_start)
            item_idx = find_row_indices(self.bounds, item_start)
            aligned_start = text_start - (item_start - self.bounds[item_idx])
            spans = np.clip(
                [aligned_start, aligned_start + self.lengths[item_idx]],
                offsets[text_idx],
                offsets[text_idx + 1],
            )
            candidates = np.unique([item_idx, *spans], axis=1)
            for batch in iter_weighted_slices(
                self.lengths[candidates[0]], SHINGLES_PER_BATCH
            ):
                similarities = self._similarities(shingles, *candidates[:, batch])
                matches = zip(similarities.tolist(), *candidates[:, batch].tolist())
                yield from (
                    match for match in matches if match[0] >= self.matching.threshold
                )

    def passages(self, texts: pa.Array) -> pa.Array:
        """Return each text's matching passages, keeping the best of any overlaps for one item."""
        if not self.by_size:
            self._index_windows()
        words = Words.of(texts)
        shingles, offsets = words.shingles(self.matching.shingle_words)
        best_matches = []
        for match in sorted(
            self._verified(shingles, offsets), key=lambda match: match[1:]
        ):
            if (
                not best_matches
                or best_matches[-1][1] != match[1]
                or best_matches[-1][3] <= match[2]
            ):
                best_matches.append(match)
            elif match[0] > best_matches[-1][0]:
                best_matches[-1] = match
        best_matches.sort(key=lambda match: match[2])

        item_idx, shingle_start, shingle_end = (
            np.array([match[1:] for match in best_matches], int).reshape(-1, 3).T
        )
        text_idx = find_row_indices(offsets, shingle_start)
        word_shift = words.bounds[text_idx] - offsets[text_idx]
        last_word = shingle_end + word_shift + self.matching.shingle_words - 2
        start, end = words.char_spans(shingle_start + word_shift, last_word)
        item_ids = self.ids.take(item_idx)
        similarity = np.array([match[0] for match in best_matches], float)
        passage_structs = to_struct_array(
            item_id=item_ids, start=start, end=end, similarity=similarity
        )
        return to_list_array(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            passage_structs,
        )


def _compute_item_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``shingles`` and their IDF ``weights``, normalized to at most 1."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = Words.of(texts).shingles(shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    shingles = apply_text_kernel(hash_shingles, "array<bigint>", col("text")).alias(
        "shingles"
    )
    items_df, num_items = materialize_with_count(
        benchmark.select("item_id", shingles).distinct()
    )
    frequencies_df = (
        items_df.select(explode(array_distinct("shingles"))).groupBy("col").count()
    )
    exploded_df = items_df.select(
        "item_id", xxhash64("shingles").alias("text"), posexplode("shingles")
    )
    weight = (log1p(num_items / col("count")) / log1p(lit(num_items))).alias("weight")
    ordered_shingles = sort_array(collect_list(struct("pos", "col", weight))).alias(
        "all"
    )
    weighted_df = (
        exploded_df.join(frequencies_df, "col")
        .groupBy("item_id", "text")
        .agg(ordered_shingles)
    )
    return weighted_df.selectExpr(
        "item_id", "all.col AS shingles", "all.weight AS weights"
    )


def _partition_items(items_df: DataFrame) -> Iterator[pa.Table]:
    """Hash-partition the items into groups small enough to broadcast, sized by shingle count."""
    items_df, metrics = materialize_with_metrics(
        items_df, shingles=zeroifnull(F.sum(F.size("shingles")))
    )
    num_passes = math.ceil(metrics["shingles"] / SHINGLES_PER_PASS)
    pass_id = pmod(xxhash64("item_id", "shingles"), num_passes)
    return filter(
        len, (items_df.filter(pass_id == i).toArrow() for i in range(num_passes))
    )


def _scan(docs: DataFrame, index: _ItemIndex) -> DataFrame:
    passages = apply_text_kernel(index.passages, _PASSAGES_SCHEMA, col("text"))
    return materialize(docs.select("doc_id", row_key(), inline(passages)))


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the passages in ``docs`` that match an item (``item_id``, ``text``) in ``benchmark``.

    Each output row has ``doc_id``, ``row_key``, ``item_id``, ``start`` and exclusive ``end`` in
    code points, and ``similarity``: the weighted Jaccard index of the item's shingles and a text
    span of equal length. Shingles common to many items are down-weighted. Case and punctuation are
    ignored. Exact copies are always found, and recall exceeds 90% for modified copies that meet
    the threshold. Among overlapping passages that match the same item, the most similar is kept,
    with ties going to the first. The cost per window grows with the number of items, and a
    benchmark larger than ``SHINGLES_PER_PASS`` requires multiple scans of the corpus.

    Texts are never truncated, and a text shorter than a window is treated as a single window.
    Texts and items that are null, empty or shorter than a shingle never match. Null ids are passed
    through. Duplicate documents produce duplicate passages; duplicate items are deduplicated. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    items_df = _compute_item_weights(benchmark, config.shingle_words)
    scan_dfs = [
        _scan(docs, _ItemIndex(group, config)) for group in _partition_items(items_df)
    ]
    empty_df = docs.limit(0).select(
        "doc_id", row_key(), inline(lit(None).cast(_PASSAGES_SCHEMA))
    )
    return reduce(DataFrame.union, scan_dfs, empty_df)


def drop_contaminated(docs: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`find_contaminated_passages`, preserving all columns.

    Rows are keyed by id and full text, so different texts that share an id, even a null one, are
    evaluated independently, and exact duplicates get the same outcome. Rows with null or empty
    text are kept. Empty input returns an empty result.
    """
    contaminated_keys = TextLookup(
        passages_df.select("row_key").distinct().withColumn("is_found", lit(True))
    )
    keyed_df = docs.select(struct("*").alias("row"), row_key())
    return (
        contaminated_keys.join_to(keyed_df, ["row_key"], "left")
        .filter("is_found IS NULL")
        .select("row.*")
    )
