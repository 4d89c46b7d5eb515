"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for training on infilling.

Each text is split at two random positions, and the middle span is moved to the end. Splits fall on
unit boundaries, where a unit is a run of ASCII letters or any other single code point. A skip list
over the units maps a unit index to its code point offset in the text.
"""

import itertools
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from tallyard.llm.arrays import (
    lengths_to_offsets,
    iter_weighted_slices,
    to_struct_array,
)
from tallyard.llm.skip_list import SkipList
from tallyard.llm.tables import text_or_empty
from tallyard.llm.words import BATCH_BYTES, texts_to_bytes

_UNITS, _CODE_POINTS = range(2)


@dataclass(frozen=True)
class FimSentinels:
    """Sentinel tokens that start the three spans. None may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        sentinels = astuple(self)
        proper_suffixes = tuple(
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        )
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(sentinels, 2)
        )
        if is_nested or any(
            sentinel.startswith(proper_suffixes) for sentinel in sentinels
        ):
            raise ValueError(
                f"The markers {sentinels} overlap, so no text could be restored"
            )


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transformation.

    ``percent`` is the percentage of texts to transform, and ``suffix_first_percent`` the percentage
    of those that use suffix-prefix-middle (SPM) order. Change ``seed`` to get different split
    points and formats, for example for another epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    markers: FimSentinels = FimSentinels()


def _build_unit_skip_list(texts: pa.Array) -> SkipList:
    """Build a skip list over the units of all texts, with one extra terminator unit per text."""
    data, _ = texts_to_bytes(texts)
    lead_bytes = data[data & 0xC0 != 0x80]
    is_letter = (lead_bytes | 0x20) - ord("a") < 26
    is_unit_start = np.ones(len(lead_bytes) + 1, bool)
    is_unit_start[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    unit_lengths = np.diff(np.flatnonzero(is_unit_start))
    return SkipList(np.stack([np.ones_like(unit_lengths), unit_lengths]))


def _cuts(texts: pa.Array, random_values: np.ndarray) -> pa.Array:
    """Return each text's unit count and prefix and middle lengths, given two random values each."""
    skip_list = _build_unit_skip_list(texts)
    text_offsets = skip_list.descend(
        _CODE_POINTS, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )
    n_units = np.diff(text_offsets[_UNITS]) - 1
    split_indices = text_offsets[_UNITS, :-1] + np.sort(
        random_values % (n_units + 1), axis=0
    )
    middle_start, middle_end = skip_list.descend(_UNITS, split_indices.ravel())[
        _CODE_POINTS
    ].reshape(2, -1)
    prefix_chars = middle_start - text_offsets[_CODE_POINTS, :-1]
    return to_struct_array(
        n_units=n_units,
        prefix_chars=prefix_chars,
        middle_chars=middle_end - middle_start,
    )


def _compute_cuts_batched(
    texts: pa.Array, one_lot: pa.Array, other_lot: pa.Array
) -> pa.Array:
    random_values = np.stack([one_lot.to_numpy(), other_lot.to_numpy()])
    chunks = iter_weighted_slices(pc.binary_length(texts).to_numpy() + 64, BATCH_BYTES)
    return pa.concat_arrays(
        [_cuts(texts[chunk], random_values[:, chunk]) for chunk in chunks]
    )


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, ``n_units``, ``form`` and transformed ``text``.

    Form ``psm`` orders the spans prefix, suffix, middle, each preceded by its sentinel, and ``spm``
    puts the suffix first. ``prefix_chars`` and ``middle_chars`` are span lengths in code points. A
    ``plain`` text is unchanged and has null lengths. Random choices depend only on the seed and id.

    A text that is empty or contains a sentinel stays plain. A null text is treated as empty, and a
    text of any length can be split at any unit boundary. Equal split points give an empty middle. A
    null id is hashed as an empty string, and duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    text, sentinels = col("text"), config.markers
    hash_key = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    random_values = [
        conv(substring("hash", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    has_sentinel = greatest(
        *[text.contains(sentinel) for sentinel in astuple(sentinels)]
    )
    form = (
        when(
            (text == "") | has_sentinel | (random_values[2] % 100 >= config.percent),
            "plain",
        )
        .when(random_values[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts_udf = arrow_udf(
        _compute_cuts_batched,
        "struct<n_units: bigint, prefix_chars: bigint, middle_chars: bigint>",
    )
    hashed_docs = docs.select(
        "doc_id",
        make_valid_utf8(text_or_empty()).alias("text"),
        sha2(hash_key, 256).alias("hash"),
    )
    with_cuts = hashed_docs.select(
        "doc_id",
        text,
        form.alias("form"),
        cuts_udf(text, *random_values[:2]).alias("cuts"),
    )

    prefix_chars, middle_chars = (
        col(f"cuts.{name}") for name in ("prefix_chars", "middle_chars")
    )
    prefix = concat(lit(sentinels.prefix), left(text, prefix_chars))
    middle = concat(lit(sentinels.middle), substr(text, prefix_chars + 1, middle_chars))
    suffix = concat(
        lit(sentinels.suffix), substr(text, prefix_chars + middle_chars + 1)
    )
    fim_text = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return with_cuts.select(
        "doc_id",
        "cuts.n_units",
        "form",
        when(col("form") != "plain", prefix_chars).alias("prefix_chars"),
        when(col("form") != "plain", middle_chars).alias("middle_chars"),
        fim_text.alias("text"),
    )


def restored(
    text: Column, form: Column, sentinels: FimSentinels = FimSentinels()
) -> Column:
    """Invert :func:`fill_in_middle` using only the transformed text and its form."""

    def extract_between(start: str, end: str) -> Column:
        return substring_index(substring_index(text, end, 1), start, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(text, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )
