"""A compressed radix (Patricia) trie of byte strings that spills whole subtrees when it exceeds its memory budget."""

from collections.abc import Iterator

# Memory overhead per stored string: two nodes, their child dicts and a terminal.
_OVERHEAD_BYTES = 700


class Terminal:
    """The group of rows that share a string: the smallest identifier, the other identifiers, and the total weight."""

    __slots__ = ("owner", "others", "weight")

    def __init__(self, identifier: int, weight: int):
        self.owner = identifier
        self.others = []
        self.weight = weight

    def add(self, identifier: int, weight: int) -> None:
        self.others.append(max(identifier, self.owner))
        self.owner = min(identifier, self.owner)
        self.weight += weight


class _Node:
    __slots__ = ("label", "children", "terminal", "size", "spilled")

    def __init__(self, label: bytes, size: int = 0):
        self.label, self.size = label, size
        self.children: dict[int, _Node] = {}
        self.terminal: Terminal | None = None
        self.spilled = False


class RadixTrie:
    """Groups identical strings using exact byte comparison.

    Once a subtree is spilled, later strings with its prefix are spilled on insert. As a result, the rows for a given
    string are either all in memory or all spilled.
    """

    def __init__(self, memory_bytes: int):
        self._root = _Node(b"")
        self._memory_bytes = memory_bytes

    def insert(
        self, key: bytes, identifier: int, weight: int = 1
    ) -> list[tuple[bytes, Terminal]]:
        """Insert one row and return any spilled entries."""
        path = self._path_to(key)
        last_node = path[-1]
        if last_node.spilled:
            return [(key, Terminal(identifier, weight))]
        if last_node.terminal:
            last_node.terminal.add(identifier, weight)
            return []
        last_node.terminal = Terminal(identifier, weight)
        for node in path:
            node.size += len(key) + _OVERHEAD_BYTES
        return self._spill() if self._root.size > self._memory_bytes else []

    def size(self) -> int:
        """Return the estimated memory usage in bytes."""
        return self._root.size

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        """Iterate over the in-memory ``(key, terminal)`` entries."""
        return _entries(self._root, b"")

    def _path_to(self, key: bytes) -> list[_Node]:
        """Return the path from the root to ``key``, creating nodes as needed and stopping early at a spilled node."""
        path, depth = [self._root], 0
        while depth < len(key) and not path[-1].spilled:
            children, byte = path[-1].children, key[depth]
            node = children.get(byte)
            if node is None:
                node = children[byte] = _Node(key[depth:])
            elif not key.startswith(node.label, depth):
                prefix_length = _common_prefix_length(
                    node.label, key[depth : depth + len(node.label)]
                )
                split_node = children[byte] = _Node(
                    node.label[:prefix_length], node.size
                )
                node.label = node.label[prefix_length:]
                split_node.children[node.label[0]] = node
                node = split_node
            path.append(node)
            depth += len(node.label)
        return path

    def _spill(self) -> list[tuple[bytes, Terminal]]:
        """Spill the subtrees that branch off the heavy path, top-down, until half of the memory budget is free.

        The key at the end of that path is never spilled, so every trie fully groups at least one key.
        """
        spilled, path, prefix = [], [self._root], b""
        while children := sorted(
            (node for node in path[-1].children.values() if node.size),
            key=lambda node: node.size,
        ):
            heavy_child = children.pop()
            for node in reversed(children):
                spilled += _entries(node, prefix)
                for ancestor in path:
                    ancestor.size -= node.size
                node.label, node.children, node.terminal, node.size, node.spilled = (
                    node.label[:1],
                    {},
                    None,
                    0,
                    True,
                )
                if 2 * self._root.size <= self._memory_bytes:
                    return spilled
            path.append(heavy_child)
            prefix += heavy_child.label
        return spilled


def _entries(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.terminal:
            yield key, node.terminal
        stack += [(child, key) for child in node.children.values()]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
