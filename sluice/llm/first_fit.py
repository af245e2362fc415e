"""Packing tokenized documents first fit, longest first, in random groups.

Documents are tokenized once and cut into pieces of at most one sequence.  Every
piece draws a random number with its tokens, and the numbers deal the pieces
into groups of a set size, so a group is a fair sample of all lengths whatever
their source.  Each group is packed on its own: the longest piece first, each into the
first sequence with room for it.  A tournament tree over the sequences' room
finds that one in a few steps.

Any document may be cut, so the emptiest sequences of a group then fill the gaps
that the others have left.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import PATTERN, merge
from sluice.llm.common import map_arrow, slices, written
from sluice.llm.vocabulary import byte_characters

GROUP_PIECES = 40_000  # pieces packed together, on average
LEAST_CUT = 32  # tokens; a smaller gap is padded, as a scrap of text there would be of no use
LONG_SPACE = 5_000  # characters of white space in a row that are merged apart from the text around them


class ByteTokenizer:
    """Token ids of texts by the byte-level vocabulary and split pattern of a tokenizer file."""

    def __init__(self, data: str):
        import regex
        import tiktoken

        self.data = data
        self.long_spaces = regex.compile(rf"\s{{{LONG_SPACE},}}")
        names = byte_characters()
        # Ids follow the order of the merges, so they are the ranks; names of special tokens are no bytes.
        model = json.loads(data)
        special = {t["content"] for t in model["added_tokens"]}
        self.ranks = {bytes(map(names.__getitem__, token)): rank
                      for token, rank in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def __reduce__(self):
        return ByteTokenizer, (self.data,)

    def encode(self, text: str) -> array:
        ids, at = array("I"), 0
        if len(text) >= LONG_SPACE:
            # The library can't match very long white space.  It is one part, but for a last character before more text.
            for run in self.long_spaces.finditer(text):
                stop = run.end() - (run.end() < len(text))
                ids.extend(self.encoding.encode_ordinary(text[at:run.start()]))
                ids.extend(merge(text[run.start():stop].encode(), self.ranks))
                at = stop
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        return ids


def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(Path(path).read_text("utf-8"))


def first_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence of each piece; ``lengths`` run from the longest to the shortest."""
    leaves = 1
    while leaves < max(1, len(lengths)):
        leaves *= 2
    room = [size] * (2 * leaves)  # node n has the children 2n and 2n+1; the leaves are the sequences
    found = []
    for length in lengths.tolist():
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return np.array(found, np.int64)


def fill_gaps(lengths: np.ndarray, sequence: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """``(piece, start in it, length, sequence, offset)`` once the emptiest sequences have filled the others' gaps."""
    order = np.argsort(sequence, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(sequence[order])) + 1) if len(order) else []
    used = [int(lengths[m].sum()) for m in members]
    ranked = sorted(range(len(members)), key=lambda i: (-used[i], i))
    placed, gaps, first, last, moved = [], [], 0, len(ranked) - 1, 0
    room = [size - used[i] if size - used[i] >= LEAST_CUT else 0 for i in ranked]
    before = np.concatenate([[0], np.cumsum(room)])
    # Sequences are taken apart from the end of the ranking, as long as the gaps before them hold their pieces.
    while last > 0 and before[last] - moved >= used[ranked[last]]:
        moved += used[ranked[last]]
        last -= 1
    for n, i in enumerate(ranked[:last + 1]):
        offset = 0
        for piece in members[i].tolist():
            placed.append((piece, 0, int(lengths[piece]), n, offset))
            offset += int(lengths[piece])
        if room[n]:
            gaps.append((n, offset))
    for i in ranked[last + 1:]:
        for piece in members[i].tolist():
            start, end = 0, int(lengths[piece])
            while start < end:
                n, offset = gaps[first]
                part = min(end - start, size - offset)
                placed.append((piece, start, part, n, offset))
                start += part
                gaps[first] = (n, offset + part)
                first += offset + part == size
    return placed


def _pieces(docs: DataFrame, tokenizer: ByteTokenizer, size: int, end_id: int, stored: str) -> DataFrame:
    """Token pieces of at most ``size`` with their ids and a random number each."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def scan(batches):
        pick = np.random.default_rng()
        for batch in slices(batches):
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = shared.value.encode(text or "")
                ids.append(end_id)
                ids = np.array(ids, stored)
                out += [(doc, at, len(ids), ids[at:at + size].tobytes()) for at in range(0, len(ids), size)]
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))),
                 pa.array(pick.integers(0, 1 << 62, len(out)))], ["doc_id", "start", "doc_tokens", "ids", "draw"])

    return map_arrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), scan,
                     "doc_id bigint, start bigint, doc_tokens bigint, ids binary, draw bigint")


def pack(docs: DataFrame, tokenizer: ByteTokenizer, size: int = 2048, end_id: int = 1,
         group_pieces: int = GROUP_PIECES, keep_ids: bool = False) -> DataFrame:
    """A row for each piece of each document with its ``sequence_id`` and ``offset`` there.

    A null text is an empty document, which still has its end token; a repeated
    row is a document of its own.  With ``keep_ids`` the column ``ids`` holds the
    piece's tokens.  Sequence numbers are unique, not gapless.
    """
    # Ids travel in two bytes if the vocabulary allows it.
    stored = "<u2" if max(end_id, *tokenizer.ranks.values()) < 1 << 16 else "<u4"
    width = np.dtype(stored).itemsize
    pieces = written(_pieces(docs, tokenizer, size, end_id, stored), "drawn-pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def fit(table: pa.Table) -> pa.Table:
        ids = table["ids"].combine_chunks()
        lengths = np.diff(np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]) // width
        order = np.argsort(-lengths, kind="stable")
        sequence = np.empty(len(lengths), np.int64)
        sequence[order] = first_fit(lengths[order], size)
        piece, start, length, number, offset = np.array(fill_gaps(lengths, sequence, size), np.int64).reshape(-1, 5).T
        cuts = [np.frombuffer(ids[p].as_buffer(), stored)[s:s + n].astype("<u4").tobytes()
                for p, s, n in zip(piece.tolist(), start.tolist(), length.tolist())]
        group = table["group"][0].as_py()
        columns = {"doc_id": table["doc_id"].take(piece), "start": table["start"].to_numpy()[piece] + start, "length": length,
                   "ids_crc32": np.array([zlib.crc32(c) for c in cuts], np.int64), "doc_tokens": table["doc_tokens"].take(piece),
                   "sequence_id": (group << 32) + number, "offset": offset}
        return pa.table(columns | ({"ids": pa.array(cuts, pa.binary())} if keep_ids else {}))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.withColumn("group", F.pmod("draw", F.lit(groups))).drop("draw").groupBy("group").applyInArrow(
        fit, ", ".join(f"{n} bigint" for n in names) + ", ids binary" * keep_ids)
