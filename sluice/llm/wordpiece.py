"""Number of greedy word pieces of a text, in time linear in its length.

Greedy tokenizers cut the longest known piece from the front of a word, again
and again.  Here a trie of the vocabulary gets failure links: where no piece
goes on, the link leads to what remains after the pieces that the greedy rule
must now have cut, and the link carries how many those are.  One walk over the
bytes of a word then gives its number of pieces, without going back and
without building any piece.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.common import annotated
from sluice.llm.vocabulary import WORDS, Memory, byte_characters

END = b"\xff"  # marks the end of a word; no UTF-8 text holds this byte


class Automaton:
    """Longest-match automaton over pieces given as bytes."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole.add(node)
        # By level: where to go on after a dead end, and how many pieces that completes.
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if node in whole:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at is not None and byte not in self.next[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at is not None:
                        self.link[node], self.popped[node] = self.next[at][byte], count
            level = below

    def count(self, word: bytes) -> int | None:
        """Number of pieces of ``word``; None if the greedy rule gets stuck."""
        node, total = 0, 0
        for byte in word:
            while byte not in self.next[node]:
                if self.link[node] is None:
                    return None
                total += self.popped[node]
                node = self.link[node]
            node = self.next[node][byte]
        while node:
            if self.link[node] is None:
                return None
            total += self.popped[node]
            node = self.link[node]
        return total


class Counter:
    """Counts the pieces of texts by a vocabulary of word pieces."""

    def __init__(self, pieces: list[bytes]):
        import regex

        self.pieces_given = pieces
        automaton, find = Automaton(pieces), regex.compile(WORDS).findall

        def count(part: str) -> int:
            words = find(unicodedata.normalize("NFC", part).lower())
            # A word that can't be cut is one unknown piece.
            return sum(1 if (n := automaton.count(w.encode() + END)) is None else n for w in words)

        self.parts = Memory(count)

    def __reduce__(self):
        return Counter, (self.pieces_given,)

    def count(self, text: str) -> int:
        self.parts.trim()
        return sum(map(self.parts.__getitem__, text.split(" ")))


def load(path: str, word_end: str = "</w>") -> Counter:
    """Take the pieces of a tokenizer file whose vocabulary marks word ends with ``word_end``."""
    names = byte_characters()
    pieces = []
    for token in json.loads(Path(path).read_bytes())["model"]["vocab"]:
        body = token.removesuffix(word_end)
        if all(c in names for c in body):
            pieces.append(bytes(names[c] for c in body) + END * (body != token))
    return Counter(pieces)


def count_pieces(docs: DataFrame, counter: Counter, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``; a null or empty text has none.  ``keep``: columns to carry along (all)."""
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    return annotated(docs, ["text"], lambda texts: [pa.array([shared.value.count(t or "") for t in texts], pa.int64())],
                     "n_tokens bigint", keep)
