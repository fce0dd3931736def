"""Union-find for tracking the connected components of the lines in one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class SpanningForest:
    """Disjoint sets of lines, indexed by position in the tile. Lines in the same component have equal `labels`."""

    def __init__(self, num_lines: int) -> None:
        self.labels = np.arange(num_lines)
        self._members: dict[int, list[int]] = {}

    def connect(self, left: int, right: int) -> None:
        """Merge the components of two lines, which must not be connected yet."""
        labels = self.labels[left], self.labels[right]
        smaller, larger = sorted(
            (self._members.pop(label, [label]) for label in labels), key=len
        )
        larger += smaller
        self.labels[smaller], self._members[larger[0]] = larger[0], larger

    def links(self, nodes: np.ndarray) -> pa.Table:
        """Given the node at each position, link each non-root `node` to its component's smallest node (`parent`)."""
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self.labels, nodes)
        return pa.table({"node": nodes, "parent": min_nodes[self.labels]}).filter(
            nodes != min_nodes[self.labels]
        )
