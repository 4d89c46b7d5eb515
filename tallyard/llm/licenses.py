"""License detection using word-level NFAs built from templates with optional and variable text."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    argmin_per_key,
    to_list_array,
    concat_ranges,
    find_row_indices,
    to_struct_array,
)
from tallyard.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyard.llm.words import Words, apply_text_kernel

_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_GAP_WIDTH_PATTERN = re.compile(r'words="(\d+)-(\d+)"')
# Minimum and maximum word count for a variable region that does not specify a range.
DEFAULT_GAP_WIDTH = 0, 20

_RESULT_SCHEMA = """struct<n_words: bigint, matches: array<struct<
    template: string, label: string, first_word: bigint, start: bigint, end: bigint,
    completeness: double>>>"""

# Columns of an NFA thread: first word index, next word index, fixed words matched, end of text.
_FIRST, _NEXT, _FIXED, _LIMIT = range(4)


@dataclass(frozen=True)
class _WordTransition:
    """Advance to the next state by consuming the word with this hash."""

    hash: np.uint64


@dataclass(frozen=True)
class _GapTransition:
    """Advance to the next state by consuming between ``least`` and ``most`` arbitrary words."""

    least: int
    most: int


@dataclass(frozen=True)
class _EpsilonTransition:
    """Branch to both the next state and ``target`` without consuming a word."""

    target: int


def _parse_transitions(
    markup: str,
) -> list[_WordTransition | _GapTransition | _EpsilonTransition]:
    transitions = []
    open_regions = []
    has_required_words = False
    parts = [*_TAG_PATTERN.split(markup), None, None]
    for literal, tag, attributes in zip(parts[0::3], parts[1::3], parts[2::3]):
        hashes = Words.of(pa.array([literal]), ascii_rules=True).hashes
        transitions += map(_WordTransition, hashes)
        has_required_words |= len(hashes) > 0 and not open_regions
        if tag == "var":
            width = _GAP_WIDTH_PATTERN.search(attributes)
            transitions.append(
                _GapTransition(
                    *map(int, width.groups() if width else DEFAULT_GAP_WIDTH)
                )
            )
        elif tag == "beginOptional":
            open_regions.append(len(transitions))
            transitions.append(None)
        elif tag == "endOptional":
            if not open_regions:
                raise ValueError(
                    "A template ends an optional region that it did not begin"
                )
            transitions[open_regions.pop()] = _EpsilonTransition(len(transitions))
    if open_regions:
        raise ValueError("A template leaves an optional region open")
    if not has_required_words:
        raise ValueError("A template has no mandatory wording")
    return transitions


class Automaton:
    """A template compiled to an NFA. It is acyclic, so each state is visited once per batch."""

    def __init__(self, markup: str):
        self.steps = _parse_transitions(markup)
        self.fixed_words = sum(isinstance(step, _WordTransition) for step in self.steps)
        self.first_words, reachable = [], {0}
        for state, step in enumerate(self.steps):
            if state not in reachable:
                continue
            if isinstance(step, _WordTransition):
                self.first_words.append(step.hash)
            else:
                reachable |= (
                    {state + 1, step.target}
                    if isinstance(step, _EpsilonTransition)
                    else {state + 1}
                )

    def run(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Start a thread at each word index in ``starts`` and return the accepted threads.

        When threads converge or share a start, keep the one that matched the most fixed words,
        breaking ties by shortest match.
        """
        limits = words.bounds[find_row_indices(words.bounds, starts) + 1]
        pending = defaultdict(list)
        pending[0].append(
            np.stack([starts, starts, np.zeros_like(starts), limits], axis=1)
        )
        while pending:
            state = min(pending)
            threads = np.concatenate(pending.pop(state))
            if not len(threads):
                continue
            if state == len(self.steps):
                return _select_best_threads(
                    _select_best_threads(threads, _NEXT), _FIRST
                )
            step = self.steps[state]
            if isinstance(step, _WordTransition):
                threads = threads[threads[:, _NEXT] < threads[:, _LIMIT]]
                threads = threads[words.hashes[threads[:, _NEXT]] == step.hash] + (
                    0,
                    1,
                    1,
                    0,
                )
            elif isinstance(step, _GapTransition):
                threads = _select_best_threads(
                    _advance_through_gap(threads, step), _NEXT
                )
            else:
                threads = _select_best_threads(threads, _NEXT)
                pending[step.target].append(threads)
            pending[state + 1].append(threads)
        return np.empty((0, 4), np.int64)


def _select_best_threads(threads: np.ndarray, column: int) -> np.ndarray:
    lengths = threads[:, _NEXT] - threads[:, _FIRST]
    # A text's end offset equals the next text's start, so add the limit to keep their keys apart.
    keys = threads[:, column] + threads[:, _LIMIT]
    return threads[argmin_per_key(keys, -threads[:, _FIXED], lengths)]


def _advance_through_gap(threads: np.ndarray, gap: _GapTransition) -> np.ndarray:
    """Fork a thread per gap width. Gaps before the first fixed word are excluded from the match."""
    has_started = threads[:, _FIXED] > 0
    min_next = threads[:, _NEXT] + has_started * gap.least
    max_next = np.minimum(
        threads[:, _NEXT] + has_started * gap.most, threads[:, _LIMIT]
    )
    n_forks = np.maximum(max_next - min_next + 1, 0)
    threads = np.repeat(threads, n_forks, axis=0)
    threads[:, _NEXT] = concat_ranges(min_next, n_forks)
    return threads


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find the spans of each text that match all the required words of a license template.

    Words are runs of digits, letters and non-ASCII characters, matched case-insensitively for A-Z
    only. Returns one row per input row with ``doc_id``, ``n_words`` and ``matches`` in text order.
    Each match has a ``template`` and ``label``, a zero-based ``first_word`` index, ``start`` and
    exclusive ``end`` offsets in code points, and ``completeness``: the fraction of the template's
    fixed words that matched, including optional ones.

    Texts are never truncated and no shuffle is needed. A null or empty text has no words and no
    matches. Rows are scanned independently, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    automata = [Automaton(template.markup) for template in templates]
    start_words = HashSet(
        np.concatenate([automaton.first_words for automaton in automata])
    )
    start_masks = np.stack(
        [np.isin(start_words.hashes, nfa.first_words) for nfa in automata]
    )
    fixed_words = np.array([automaton.fixed_words for automaton in automata])
    names, labels = zip(*[(template.name, template.label) for template in templates])

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ascii_rules=True)
        starts, word_ids = start_words.find(words.hashes)
        accepted = [
            nfa.run(words, starts[mask[word_ids]])
            for nfa, mask in zip(automata, start_masks)
        ]
        threads = np.concatenate(accepted)
        order = np.argsort(threads[:, _FIRST], kind="stable")
        template_ids = np.repeat(np.arange(len(accepted)), list(map(len, accepted)))[
            order
        ]
        first_word, end_word, n_fixed, _ = threads[order].T
        rows, (start, end) = find_row_indices(
            words.bounds, first_word
        ), words.char_spans(first_word, end_word - 1)
        matches = to_struct_array(
            template=pa.array(names).take(template_ids),
            label=pa.array(labels).take(template_ids),
            first_word=first_word - words.bounds[rows],
            start=start,
            end=end,
            completeness=n_fixed / fixed_words[template_ids],
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return to_struct_array(
            n_words=words.counts, matches=to_list_array(offsets, matches)
        )

    scanned = docs.select(
        "doc_id",
        apply_text_kernel(scan_batch, _RESULT_SCHEMA, docs["text"]).alias("scan"),
    )
    return scanned.select("doc_id", "scan.*")
