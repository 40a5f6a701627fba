"""Set similarity search within a bounded group, using dual-tree traversal of signature trees.

A leaf represents one set as a bitmap, with one bit per token that occurs in at least two sets of the group. An internal
node stores the OR of its children's bitmaps and their range of set sizes. The number of bits two nodes share is an
upper bound on the overlap of any pair of sets below them, and is the exact overlap for two leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(slots=True, eq=False)
class Node:
    """A signature tree node. `member` indexes a representative set; `united` means all its sets are known to be connected."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    leaves: int = 1
    children: tuple["Node", ...] = ()
    united: bool = True


def make_leaves(sets: Sequence[np.ndarray]) -> list[Node]:
    """Create a leaf node for each set of distinct tokens."""
    _, token_idx, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Tokens that occur in only one set cannot add to an overlap. Map them all to bit 0, which is dropped.
    token_bits = np.cumsum(token_counts > 1) * (token_counts > 1)
    width = token_bits.max(initial=0) + 1
    leaves = []
    for member, member_bits in enumerate(
        np.split(
            token_bits[token_idx],
            np.cumsum([len(tokens) for tokens in sets[:-1]], dtype=int),
        )
    ):
        bits = np.zeros(width, bool)
        bits[member_bits] = True
        leaves.append(
            Node(
                int.from_bytes(np.packbits(bits[1:]).tobytes()),
                len(member_bits),
                len(member_bits),
                member,
            )
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a tree bottom-up by pairing adjacent nodes. Sorting by bitmap groups sets with the same leading tokens."""
    level = sorted(leaves, key=lambda leaf: (leaf.bitmap, leaf.smallest))
    while len(level) > 1:
        unpaired = level[len(level) // 2 * 2 :]
        level = [*map(_parent, level[::2], level[1::2]), *unpaired]
    return level[0]


def _parent(a: Node, b: Node) -> Node:
    min_size = min(a.smallest, b.smallest)
    max_size = max(a.largest, b.largest)
    return Node(
        a.bitmap | b.bitmap,
        min_size,
        max_size,
        a.member,
        a.leaves + b.leaves,
        (a, b),
        united=False,
    )


class Components:
    """A union-find structure that tracks connected components. Members with equal `labels` start out connected."""

    def __init__(self, labels: Sequence[int]) -> None:
        root_by_label: dict[int, int] = {}
        self._parent = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]

    def connect(self, a: Node, b: Node) -> None:
        """Merge the components of two leaves."""
        self._parent[self._root(a.member)] = self._root(b.member)

    def hold_together(self, a: Node, b: Node) -> bool:
        """Return whether all sets under both nodes are in the same component."""
        return (
            self._root(a.member) == self._root(b.member)
            and self._is_united(a)
            and self._is_united(b)
        )

    def _is_united(self, node: Node) -> bool:
        node.united = node.united or self.hold_together(*node.children)
        return node.united

    def _root(self, member: int) -> int:
        while (parent := self._parent[member]) != member:
            self._parent[member] = self._parent[parent]
            member = parent
        return member


def find_similar_leaves(
    left: Node, right: Node, threshold: Fraction, components: Components | None = None
) -> Iterator[tuple[int, int, float]]:
    """Yield member pairs whose Jaccard similarity is at least `threshold`, along with that similarity.

    Pass the same tree twice for a self-join. If `components` is given, pairs that are already connected are skipped,
    so a group of near-duplicates costs about one comparison per member.
    """
    numerator, denominator = threshold.as_integer_ratio()
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if components is not None and components.hold_together(a, b):
            continue
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.largest, b.largest)
        min_union = (
            max(a.smallest, max_overlap) + max(b.smallest, max_overlap) - max_overlap
        )
        if not max_overlap or max_overlap * denominator < min_union * numerator:
            continue
        if a.leaves < b.leaves:
            a, b = b, a
        if a.children:
            low, high = a.children
            stack += (
                [(low, high), (high, high), (low, low)]
                if a is b
                else [(high, b), (low, b)]
            )
        elif a.member != b.member:
            if components is not None:
                components.connect(a, b)
            yield a.member, b.member, max_overlap / min_union
