"""An ordered set backed by an AVL tree, with O(log n) ceiling lookups."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class OrderedSet:
    """A sorted set of distinct, mutually comparable keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The tree height, which is the maximum number of nodes visited by a search."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key, which must not already be in the set."""
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: Any) -> Any | None:
        """Remove and return the smallest key greater than or equal to `bound`, or None if there is none."""
        node, ceiling = self._root, None
        while node:
            node, ceiling = (
                (node.right, ceiling) if node.key < bound else (node.left, node.key)
            )
        if ceiling is not None:
            self._root = _remove(self._root, ceiling)
        return ceiling


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, applying a single or double rotation if unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _remove(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _rebalance(_remove(node.left, key), node.key, node.right)
    if node.key < key:
        return _rebalance(node.left, node.key, _remove(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _remove(node.right, successor.key))
