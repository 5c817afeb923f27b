"""Check that pruning candidate groups never drops a pair that meets the Jaccard threshold."""

from fractions import Fraction
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.token_groups import Member, compare, form_groups, select_probe_tokens

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=12)
THRESHOLDS = st.sampled_from(
    [Fraction(3, 4), Fraction(1, 2), Fraction(1, 10), Fraction(1)]
)


@settings(max_examples=200, deadline=None, database=None)
@given(SETS, THRESHOLDS)
def test_similar_pairs_are_found_and_counted(sets, threshold):
    members = [
        Member(node, 1, np.array(sorted(tokens))) for node, tokens in enumerate(sets)
    ]
    groups = list(form_groups(members, max_members=3))
    groups_per_token = np.bincount(np.concatenate([group.tokens for group in groups]))
    lookups = [
        select_probe_tokens(g, g.tokens, groups_per_token[g.tokens], threshold)
        for g in groups
    ]

    for (left, (probes, _)), (right, (_, postings)) in product(
        zip(groups, lookups), repeat=2
    ):
        if left is right:
            continue
        pairs = [(sets[a], sets[b]) for a, b in product(left.nodes, right.nodes)]
        similar_pairs = [
            (a, b) for a, b in pairs if Fraction(len(a & b), len(a | b)) >= threshold
        ]
        assert sum(compare(left, right, threshold)["links"].to_pylist()) == 2 * len(
            similar_pairs
        )
        if any(len(a) >= len(b) for a, b in similar_pairs):
            assert set(probes) & set(postings)
