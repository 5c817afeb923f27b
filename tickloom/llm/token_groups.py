"""Groups of similar token sets, each stored as a token union plus one bitmap per member."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import list_array
from tickloom.llm.links import Block, summarize_links
from tickloom.llm.shingles import sorted_distinct

GROUP_SCHEMA = "nodes array<long>, copies array<long>, sizes array<long>, tokens array<long>, bits binary"

# Maximum membership matrix size (members x tokens). Single-member groups may exceed it.
_MAX_CELLS = 4 << 20


class Member(NamedTuple):
    node: int
    copies: int
    tokens: np.ndarray


class TokenGroup(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: bytes

    def holds(self) -> np.ndarray:
        """Return the boolean membership matrix, with a row per member and a column per token."""
        shape = len(self.nodes), len(self.tokens)
        flags = np.unpackbits(
            np.frombuffer(self.bits, np.uint8), count=shape[0] * shape[1]
        )
        return flags.view(bool).reshape(shape)


def _min_required_overlap(
    sizes: np.ndarray, other_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap each set needs to match a set of size ``other_size`` or more."""
    num = threshold.numerator
    denom = threshold.denominator
    return -np.minimum(
        -sizes * num // denom, -(sizes + other_size) * num // (num + denom)
    )


def _build_group(members: list[Member]) -> TokenGroup:
    nodes, copies, token_sets = zip(*members)
    union = sorted_distinct(np.concatenate(token_sets))
    membership = np.zeros((len(token_sets), len(union)), bool)
    for row, tokens in zip(membership, token_sets):
        row[np.searchsorted(union, tokens)] = True
    bits = np.packbits(membership).tobytes()
    return TokenGroup(
        np.array(nodes), np.array(copies), membership.sum(axis=1), union, bits
    )


def form_groups(members: Iterable[Member], max_members: int) -> Iterator[TokenGroup]:
    """Group consecutive token sets by their overlap with the group's first member.

    A set starts a new group if the current one is full or fewer than half of its tokens overlap.
    """
    group: list[Member] = []
    union_bound = 0
    for member in members:
        if group:
            n_new = np.isin(
                member.tokens, group[0].tokens, assume_unique=True, invert=True
            ).sum()
            union_bound += int(n_new)
            is_full = (
                len(group) == max_members or (len(group) + 1) * union_bound > _MAX_CELLS
            )
            if not is_full and 2 * n_new <= len(member.tokens):
                group.append(member)
                continue
            yield _build_group(group)
        group, union_bound = [member], len(member.tokens)
    if group:
        yield _build_group(group)


def to_batch(groups: list[TokenGroup]) -> pa.RecordBatch:
    *arrays, bits = zip(*groups)
    return pa.record_batch(
        [*map(list_array, arrays), pa.array(bits)], list(TokenGroup._fields)
    )


def from_struct(group: pa.StructScalar) -> TokenGroup:
    *arrays, bits = group.values()
    return TokenGroup(*(array.values.to_numpy() for array in arrays), bits.as_py())


def select_probe_tokens(
    group: TokenGroup,
    shared_tokens: np.ndarray,
    group_counts: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared prefix tokens for matching any set, and those for matching larger sets.

    Uses prefix filtering (Xiao et al., 2008): with tokens ordered by the number of groups that
    contain them, two matching sets must share a token in their prefixes. The prefix length is the
    set size minus the required overlap, plus one.
    """
    frequency = np.ones(len(group.tokens), np.int64)
    frequency[np.searchsorted(group.tokens, shared_tokens)] = group_counts
    rarest_first = np.argsort(frequency, kind="stable")
    membership = group.holds()[:, rarest_first]
    rank = membership.cumsum(axis=1, dtype=np.int32)

    def get_prefix_tokens(other_size: np.ndarray | int) -> np.ndarray:
        max_unmatched = group.sizes - _min_required_overlap(
            group.sizes, other_size, threshold
        )
        columns = rarest_first[
            (membership & (rank <= max_unmatched[:, None] + 1)).any(axis=0)
        ]
        return group.tokens[columns[frequency[columns] > 1]]

    return get_prefix_tokens(0), get_prefix_tokens(group.sizes)


def _filter_candidate_members(
    group: TokenGroup, other: TokenGroup, columns: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find the members that overlap the other group's union enough to be match candidates.

    Returns their indices and their membership matrix, restricted to ``columns``.
    """
    membership = group.holds()[:, columns]
    min_overlap = _min_required_overlap(group.sizes, other.sizes.min(), threshold)
    indices = np.flatnonzero(membership.sum(axis=1) >= min_overlap)
    return indices, membership[indices].astype(
        np.float32 if len(columns) < 1 << 24 else np.float64
    )


def compare(left: TokenGroup, right: TokenGroup, threshold: Fraction) -> pa.RecordBatch:
    """Return all links between two groups, or within one, in :func:`summarize_links` format.

    A set's overlap with a group's union is an upper bound on its overlap with any member, so
    pairwise Jaccard similarity is only checked for sets that pass that bound.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.tokens, right.tokens, assume_unique=True, return_indices=True
    )
    rows, left_membership = _filter_candidate_members(
        left, right, left_indices, threshold
    )
    columns, right_membership = _filter_candidate_members(
        right, left, right_indices, threshold
    )
    overlaps = (left_membership @ right_membership.T).astype(np.int64)
    union_sizes = left.sizes[rows, None] + right.sizes[columns] - overlaps
    is_linked = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    if left.nodes[0] == right.nodes[0]:
        is_linked = np.triu(is_linked, 1)
    return summarize_links(
        is_linked,
        Block(left.nodes[rows], left.copies[rows]),
        Block(right.nodes[columns], right.copies[columns]),
    )
