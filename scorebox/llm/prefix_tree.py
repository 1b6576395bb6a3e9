"""Prefix tree over sorted sets, probed locally within each task of the Jaccard join.

Sets with a common prefix share a path, so that prefix's overlap with a probe is computed once.
A subtree is pruned for a probe as soon as the remaining elements on both sides cannot reach the
required overlap. Traversal is vectorized, with each probe stored as a column of a bit matrix.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

_MATRIX_WORDS = 1 << 21


@dataclass
class _Node:
    """A tree node whose incoming edge is encoded as `masks` over the bit matrix rows `words`."""

    words: np.ndarray
    masks: np.ndarray
    last_bit: int
    most_left: int  # Maximum number of elements remaining in any set below this node
    least_size: int  # Size of the smallest set in this subtree
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed prefix tree (radix tree) of the sets indexed by `members`.

    Each entry of `sets` is a non-empty ascending array of small integers. `sizes` holds the
    original set sizes, including elements that were dropped because they occur in no other set.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, members: Sequence[int]
    ):
        self._sets, self._sizes = sets, sizes
        self._words = max(int(elements[-1]) for elements in sets) // 64 + 1
        self._roots: list[_Node] = []
        sorted_members = sorted(
            members, key=lambda member: sets[member].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_members, 0)]
        while stack:
            siblings, subtree_members, depth = stack.pop()
            for _, branch in itertools.groupby(
                subtree_members, key=lambda member: sets[member][depth]
            ):
                branch = list(branch)
                prefix_len = _common_prefix_length(sets[branch[0]], sets[branch[-1]])
                max_len = max(len(sets[member]) for member in branch)
                node = _make_node(
                    sets[branch[0]][depth:prefix_len],
                    max_len - prefix_len,
                    sizes[branch].min(),
                )
                node.ending = [
                    member for member in branch if len(sets[member]) == prefix_len
                ]
                siblings.append(node)
                stack.append((node.children, branch[len(node.ending) :], prefix_len))

    def matches(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (member, matching probes) where the Jaccard similarity is at least `percent`%.

        Each matching pair is reported once. Probes are batched to limit the size of the bit
        matrix, so a member may be yielded more than once.
        """
        batch_size = max(1, _MATRIX_WORDS // self._words)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(probes[start : start + batch_size], percent)

    def _descend(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        bit_matrix = np.zeros((self._words, len(probes)), np.uint64)
        for column, probe in enumerate(probes):
            words, masks = _to_bitmasks(self._sets[probe])
            bit_matrix[words, column] = masks
        cumulative_counts = np.bitwise_count(bit_matrix).cumsum(axis=0, dtype=np.int32)
        probe_sizes = self._sizes[probes]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + percent) * overlap >= percent * (probe_sizes[active] + size)

        all_columns = np.arange(len(probes))
        initial_overlap = np.zeros(len(probes), np.int64)
        stack = [(root, all_columns, initial_overlap) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            rows = bit_matrix[node.words].take(active, axis=1)
            edge_overlap = np.bitwise_count(rows & node.masks[:, None])
            overlap = overlap + edge_overlap.sum(axis=0, dtype=np.int64)
            remaining = (
                cumulative_counts[-1, active]
                - cumulative_counts[node.words[-1], active]
            )
            remaining += np.bitwise_count(
                rows[-1] >> np.uint64(node.last_bit) >> np.uint64(1)
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.most_left), active, node.least_size
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for member in node.ending:
                    yield member, probes[
                        active[meets_threshold(overlap, active, self._sizes[member])]
                    ]
                stack.extend((child, active, overlap) for child in node.children)


def _make_node(edge: np.ndarray, max_remaining: int, min_size: int) -> _Node:
    return _Node(*_to_bitmasks(edge), int(edge[-1]) % 64, max_remaining, min_size)


def _to_bitmasks(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending `elements` as 64-bit word indices and a bitmask for each word."""
    words = elements >> 6
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    single_bits = np.uint64(1) << (elements & 63).astype(np.uint64)
    return words[starts], np.bitwise_or.reduceat(single_bits, starts)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
