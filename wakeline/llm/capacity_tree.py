"""A balanced search tree of bins with remaining capacity, for best-fit bin packing."""

from dataclasses import dataclass

# (remaining capacity, bin id). Bins sort by capacity, then by id.
Bin = tuple[int, int]


@dataclass(frozen=True, slots=True)
class _Node:
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


class CapacityTree:
    """An AVL tree that finds the best-fit bin for an item size in O(log n) time."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, capacity: int, bin_id: int) -> None:
        self._root = _insert(self._root, (capacity, bin_id))

    def take_tightest(self, size: int) -> Bin | None:
        """Remove and return the bin with the least remaining capacity that fits ``size``. Ties go to the lowest id."""
        best_fit, self._root = _pop_best_fit(self._root, size)
        return best_fit


def _insert(node: _Node | None, new_bin: Bin) -> _Node:
    if node is None:
        return _make_node(None, new_bin, None)
    if new_bin < node.bin:
        return _rebalance(_insert(node.left, new_bin), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, new_bin))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[Bin | None, _Node | None]:
    if node is None:
        return None, None
    if node.bin[0] < size:
        best_fit, right = _pop_best_fit(node.right, size)
        return best_fit, _rebalance(node.left, node.bin, right)
    best_fit, left = _pop_best_fit(node.left, size)
    if best_fit:
        return best_fit, _rebalance(left, node.bin, node.right)
    successor, right = _pop_best_fit(node.right, size)
    return node.bin, _rebalance(left, successor, right) if successor else left


def _rebalance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most 2, rotating if needed to restore the AVL invariant."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.left, left.bin, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.bin, inner.left),
            inner.bin,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(_make_node(left, key, inner), right.bin, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.bin,
            _make_node(inner.right, right.bin, right.right),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
