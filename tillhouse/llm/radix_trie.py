"""A compressed radix trie (Patricia trie) of byte strings that supports spilling whole subtrees."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import Any


class _Node:
    """A trie node whose keys all start with `prefix`. Leaves have a value and no children."""

    __slots__ = ("prefix", "children", "value")

    def __init__(
        self, prefix: bytes, children: dict[int, _Node] | None, value: Any = None
    ):
        self.prefix = prefix
        self.children = children
        self.value = value


class RadixTrie:
    """Maps byte strings to values. No key may be empty or a proper prefix of another."""

    def __init__(self) -> None:
        self._root = _Node(b"", {})
        self.key_bytes = 0
        self.keys = 0

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for `key`, first inserting `value` if the key is missing."""
        parent = self._root
        while node := parent.children.get(key[len(parent.prefix)]):
            if not key.startswith(node.prefix):
                shared_prefix = commonprefix([key, node.prefix])
                node = _Node(shared_prefix, {node.prefix[len(shared_prefix)]: node})
                parent.children[key[len(parent.prefix)]] = node
            elif node.children is None:
                return node.value
            parent = node
        parent.children[key[len(parent.prefix)]] = _Node(key, None, value)
        self.key_bytes += len(key)
        self.keys += 1
        return value

    def spill(self, keep: bytes | None = None) -> Iterator[tuple[bytes, Any]]:
        """Remove and yield all entries except those whose key starts with `keep`, if given."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            for byte, child in list(node.children.items()):
                if keep is not None and child.prefix.startswith(keep):
                    continue
                if (
                    keep is None
                    or not keep.startswith(child.prefix)
                    or child.children is None
                ):
                    del node.children[byte]
                if child.children is None:
                    self.key_bytes -= len(child.prefix)
                    self.keys -= 1
                    yield child.prefix, child.value
                else:
                    stack.append(child)
