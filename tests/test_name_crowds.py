"""Test that re-blocking large groups of similar names loses no matches and leaves few pairs."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyard.functions.name_signatures import (
    SignatureScheme,
    compute_letter_dispersion,
)
from tallyard.operators import name_crowds
from tests import brute_force


def branches(
    template: str, count: int, length_range: tuple, alphabet: str = "0123456789"
) -> list[str]:
    """Generate branch names for a retail chain, each containing two random codes."""
    rng = random.Random(template)
    codes = (
        "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
        for _ in itertools.count()
    )
    return [template.format(next(codes), next(codes)) for _ in range(count)]


def compute_signatures(
    scheme: SignatureScheme, normalized_names: list[str]
) -> list[set[int]]:
    row_indices, signatures = scheme.of(normalized_names)
    return [
        set(signatures[row_indices == i].tolist()) for i in range(len(normalized_names))
    ]


@examples(max_examples=400, deadline=None)
@given(
    form=st.text("ab 019é森", min_size=8, max_size=36),
    edits=st.lists(
        st.tuples(st.integers(0, 40), st.sampled_from(["", "a", "0", "𝒜"])), max_size=5
    ),
    letters=st.sampled_from(["", "019", "森𝒜b", "ab 019é森𝒜"]),
    finer=st.integers(0, 3),
    window=st.sampled_from([0, 0, 3, -3, 6, -6]),
)
def test_names_at_similarity_threshold_share_a_signature(
    form, edits, letters, finer, window
):
    variant = form
    for position, letter in edits:
        i = position % len(variant)
        variant = variant[:i] + letter + variant[i + (not letter) :]
    threshold = (
        200 * brute_force.lcs_length(form, variant) // (len(form) + len(variant))
    )
    scheme = SignatureScheme(
        threshold, *sorted([len(form), len(variant)]), letters, finer, window
    )
    # Compute each name's signatures in a separate batch, as could happen on a cluster.
    (form_sigs,), (variant_sigs,) = compute_signatures(
        scheme, [form]
    ), compute_signatures(scheme, [variant])
    assert form == variant or form_sigs & variant_sigs
    assert compute_signatures(scheme, [form, variant]) == [form_sigs, variant_sigs]


def test_only_branch_code_characters_have_high_dispersion():
    letters, dispersion = compute_letter_dispersion(
        branches("acme store {} unit {}", 200, (5, 5))
    )
    assert set(letters[:10]) == set("0123456789")
    assert (dispersion >= name_crowds.DIFFERING_FRACTION).tolist() == [
        letter.isdigit() for letter in letters
    ]


@pytest.mark.parametrize("alphabet", ["0123456789", "0123456789abcdef", "bfgjkpqvwxyz"])
def test_matching_cost_grows_subquadratically_with_group_size(alphabet):
    def estimate_cost(count: int) -> int:
        names = branches(
            "Acme Retail Holdings Store {} Unit {}", count, (6, 6), alphabet
        )
        normalized_names = [brute_force.form(name) for name in names]
        default_scheme = SignatureScheme(
            95, len(normalized_names[0]), len(normalized_names[0])
        )
        scheme = name_crowds.choose_signature_scheme(
            normalized_names[:1024], count, default_scheme
        ) or SignatureScheme(95)
        block_sizes = np.unique_counts(scheme.of(normalized_names)[1]).counts
        return (
            name_crowds.PAIRS_PER_SIGNATURE * block_sizes.sum()
            + (block_sizes * (block_sizes - 1)).sum() // 2
        )

    assert estimate_cost(64_000) < 6**2 * estimate_cost(4_000)
