"""A per-document segment tree of character and token counts over spans of whole pre-tokens."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedpulse.llm.edits import Edit

CHARS, TOKENS = 0, 1


@dataclass
class EditRegion:
    """Leaves ``first`` to ``last``, spanning characters ``start`` to ``stop``, and their edits."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[Edit]


class SegmentTree:
    """An array-backed complete binary tree: node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (character count, token count) rows, padded with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        tree = cls(nodes)
        tree._update_sums(width, 2 * width - 1)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialise a tree from the bytes of its node array."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def width(self) -> int:
        """The number of leaves, including empty ones."""
        return len(self.nodes) // 2

    def regions(self, edits: Sequence[Edit]) -> list[EditRegion]:
        """Return the leaf ranges affected by sorted ``edits``, with one context character per side.

        A pre-token boundary depends only on the two adjacent characters. Those at a region's ends
        lie outside all edits, so its ends remain boundaries after the edits are applied.
        """
        regions = []
        for edit in edits:
            first, start, _ = self._leaf_at(edit.start - 1)
            last, _, stop = self._leaf_at(edit.stop)
            if not regions or first > regions[-1].last:
                regions.append(EditRegion(first, last, start, stop, []))
            regions[-1].last, regions[-1].stop = last, stop
            regions[-1].edits.append(edit)
        return regions

    def replace(self, changes: Sequence[tuple[EditRegion, np.ndarray]]) -> None:
        """Replace each region's leaves and update only their ancestors' sums.

        If the new leaves do not fit a region, rebuild the tree without re-encoding the other leaves.
        """
        if any(
            len(leaves) > region.last - region.first + 1 for region, leaves in changes
        ):
            old_leaves = self.nodes[self.width :]
            parts = []
            offset = 0
            for region, leaves in changes:
                parts += [old_leaves[offset : region.first], leaves]
                offset = region.last + 1
            merged = np.concatenate([*parts, old_leaves[offset:]])
            self.nodes = SegmentTree.over(merged[merged[:, CHARS] > 0]).nodes
            return
        for region, leaves in changes:
            first = self.width + region.first
            last = self.width + region.last
            self.nodes[first : last + 1] = 0
            self.nodes[first : first + len(leaves)] = leaves
            self._update_sums(first, last)

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and span of the leaf at character ``position``, clamped to the text."""
        position = max(min(position, int(self.nodes[1, CHARS]) - 1), 0)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= (middle := start + int(self.nodes[node, CHARS])):
                node, start = node + 1, middle
        return node - self.width, start, start + int(self.nodes[node, CHARS])

    def _update_sums(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = self.nodes[2 * first : 2 * last + 2]
            self.nodes[first : last + 1] = children[::2] + children[1::2]
