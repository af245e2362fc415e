"""Byte-level BPE: texts to token ids and back.

The ranks say which neighbouring pieces join first.  Distinct parts of words
are encoded once per worker by folding ranked merges over their bytes; a text
is then a row of known results.  Decoding concatenates the bytes of each id.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.common import annotated
from sluice.llm.vocabulary import BETWEEN, Memory, parse_ranks

#: The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 60  # rank of a pair that doesn't join


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until none is in ``ranks``."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < NEVER:
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap and linked neighbours, for pieces of any length."""
    from heapq import heapify, heappop, heappush

    end = len(piece)
    size = [1] * end
    before = list(range(-1, end - 1))
    heap = [(r, i, 2) for i in range(end - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, length = heappop(heap)
        j = i + size[i]
        if not size[i] or j >= end or size[i] + size[j] != length:
            continue  # one of the two has joined another piece since
        size[i], size[j] = length, 0
        after = i + length
        if after < end:
            before[after] = i
            if (r := ranks.get(piece[i:after + size[after]])) is not None:
                heappush(heap, (r, i, length + size[after]))
        if (p := before[i]) >= 0 and (r := ranks.get(piece[p:after])) is not None:
            heappush(heap, (r, p, after - p))
    out, i = [], 0
    while i < end:
        out.append(ranks[piece[i:i + size[i]]])
        i += size[i]
    return out


class Codec:
    """Encodes texts and decodes ids by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.bytes = {i: b for b, i in ranks.items()}
        self.find = regex.compile(PATTERN).findall
        self.pieces = Memory(lambda p: np.array(merge(p.encode(), ranks), "<u4").tobytes())
        self.parts = Memory(lambda part: b"".join(map(self.pieces.__getitem__, self.find(part))))

    def __reduce__(self):
        return Codec, (self.ranks,)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        self.pieces.trim()
        self.parts.trim()
        first, *rest = BETWEEN.split(text)
        return b"".join([self.parts[first], *map(self.parts.__getitem__, [" " + r for r in rest])])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(path: str) -> Codec:
    """Read a file of ``base64 rank`` lines."""
    return Codec(parse_ranks(Path(path).read_bytes()))


def encode(docs: DataFrame, codec: Codec, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``ids``: its tokens as little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text; a null text counts as empty.
    ``keep`` names the columns to carry along (all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    return annotated(docs, ["text"], lambda texts: [pa.array([shared.value.encode(t or "") for t in texts], pa.binary())],
                     "ids binary", keep)


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Every row with ``data``: the bytes that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)
    return annotated(encoded, ["ids"], lambda ids: [pa.array([shared.value.decode(i) for i in ids], pa.binary())],
                     "data binary")
