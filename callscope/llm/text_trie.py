"""A compressed trie of whole texts that keeps the smallest identifier of each."""

from __future__ import annotations

from collections.abc import Iterator


class _Node:
    """An edge's label, as a stretch of a text that runs through it, and what lies below."""

    __slots__ = ("text", "start", "end", "below", "holder")

    def __init__(self, text: str, start: int, end: int, holder=None):
        self.text, self.start, self.end, self.holder = text, start, end, holder
        self.below: dict[str, _Node] = {}


def _shared(text: str, at: int, node: _Node) -> int:
    """How many characters of the node's label continue ``text`` from ``at`` on."""
    length = min(node.end - node.start, len(text) - at)
    if text[at : at + length] == node.text[node.start : node.start + length]:
        return length
    low = 1  # The first character agreed when the node was chosen.
    while low < length:
        middle = (low + length) // 2
        if text[at + low : at + middle + 1] == node.text[node.start + low : node.start + middle + 1]:
            low = middle + 1
        else:
            length = middle
    return low


class TextTrie:
    """Texts by their characters; stretches without a branch are one edge.

    A terminal holds (identifier, mark) of the smallest identifier that was inserted with its text.
    """

    def __init__(self):
        self.root = _Node("", 0, 0)
        self.characters = 0

    def insert(self, text: str, identifier: int, mark: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = _Node(text, at, len(text), (identifier, mark))
                self.characters += len(text)
                return
            shared = _shared(text, at, child)
            if shared < child.end - child.start:
                upper = _Node(child.text, child.start, child.start + shared)
                child.start += shared
                upper.below[child.text[child.start]] = child
                node.below[text[at]] = child = upper
            at += shared
            node = child
        if node.holder is None or identifier < node.holder[0]:
            node.holder = (identifier, mark)

    def terminals(self) -> Iterator[tuple[str, int, int]]:
        """Each text with the smallest identifier and its mark."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.holder is not None:
                yield node.text[: node.end], *node.holder
            waiting.extend(node.below.values())
