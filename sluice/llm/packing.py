"""Packing tokenized documents into as few fixed-size sequences as possible.

Which documents share a sequence depends on their lengths only, so the plan is
made from the histogram of lengths, which has one count for each length however
large the corpus is.  Patterns of two or three lengths that fill a sequence are
repeated as often as a non-negative least-squares fit to the histogram says,
rounded down; what is left goes where it fits best.  The plan gives each
pattern a range of documents of each length, and a document finds its place
from its number among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import map_arrow, slices, written
from sluice.llm.vocabulary import WORDS, Memory, byte_characters

SIMPLE = "ɏ"  # up to here characters have one form and lower-case one by one


class WordTokenizer:
    """Token ids of texts by a tokenizer file that splits at white space, each distinct part encoded once."""

    def __init__(self, data: str):
        import regex
        from tokenizers import Tokenizer

        self.data = data
        tokenizer = Tokenizer.from_str(data)
        tokenizer.encode_special_tokens = True  # their strings are ordinary text
        names = {b: c for c, b in byte_characters().items()}
        ids = [n.to_bytes(4, "little") for n in range(tokenizer.get_vocab_size())]
        find = regex.compile(WORDS).findall

        def word(text: str) -> bytes:
            if not text.isascii() or not text.isprintable():
                text = text.encode().decode("latin-1").translate(names)
            return b"".join([ids[t.id] for t in tokenizer.model.tokenize(text)])

        def part(text: str) -> bytes:
            if not text.isascii() and max(text) > SIMPLE:
                return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            lower = text.lower()
            found = [lower] if lower.isascii() and lower.isalpha() else find(lower)
            if found == [text]:
                return word(text)
            return b"".join([self.parts[w] for w in found])

        self.parts = Memory(part, share=2)  # of whole parts and of the words in them

    def __reduce__(self):
        return WordTokenizer, (self.data,)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        self.parts.trim()
        return b"".join(map(self.parts.__getitem__, text.split(" ")))


def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(Path(path).read_text("utf-8"))


def token_pieces(docs: DataFrame, tokenizer: WordTokenizer, size: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Documents as token ids closed by ``end_id``; only those longer than ``size`` are cut."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.array([end_id], "<u4").tobytes()

    def scan(batches):
        for batch in slices(batches):
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = shared.value.encode(text or "") + last
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[at:at + 4 * size]
                    out.append((doc, n, at // 4, len(cut) // 4, zlib.crc32(cut), cut if keep_ids else None))
            columns = list(zip(*out)) or [()] * 6
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), scan,
                     "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


def _patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths that fill a sequence exactly (0: no third)."""
    size = len(counts) - 1
    there = np.flatnonzero(counts[:size])
    pairs = there[(2 * there <= size) & (counts[size - there] > 0)]
    found = [np.stack([pairs, size - pairs, np.zeros_like(pairs)], 1)]
    for share in np.linspace(0.1, 0.9, 9):  # the rest of a sequence split in nine proportions
        second = np.maximum(1, ((size - there) * share).astype(int))
        rows = np.stack([there, second, size - there - second], 1)
        found.append(rows[(rows[:, 2] > 0) & (counts[rows] > 0).all(1)])
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def _repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose documents come closest to ``counts``."""
    x, target = np.zeros(len(patterns)), counts.astype(float)
    target[0] = 0
    uses = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    uses[0] = 0
    pace = 1 / np.maximum(1, uses[patterns].sum(1))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        gap = target - made
        gap[0] = 0
        x = np.maximum(0, x + pace * gap[patterns].sum(1))
    return x


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, sequences)``: how many sequences hold documents of these lengths.

    ``counts[n]`` is the number of documents of length ``n``; the last index is
    the size of a sequence.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    done = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = _patterns(left)
    repeats = _repeats(patterns, left)
    for i in np.argsort(-repeats, kind="stable"):
        lengths = tuple(int(n) for n in patterns[i] if n)
        times = min([int(repeats[i]), *(int(left[n]) // lengths.count(n) for n in lengths)])
        if times > 0:
            done.append((lengths, times))
            for n in lengths:
                left[n] -= times
    # Best fit for the rest, longest first: alike sequences are filled together.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []
    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            if (at := bisect_left(spaces, length)) < len(spaces):
                space = spaces[at]
                lengths, times = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
                used = min(times, rest)
                grown = [(space, (lengths, times - used)), (space - length, ((*lengths, length), used))]
            else:
                fit = size // length
                used = max(1, rest // fit)
                fit = min(fit, rest)
                grown, used = [(size - fit * length, ((length,) * fit, used))], used * fit
            rest -= used
            for space, group in grown:
                if group[1]:
                    if space not in room:
                        room[space] = []
                        insort(spaces, space)
                    room[space].append(group)
    return done + [g for groups in room.values() for g in groups]


def _places(groups: list[tuple[tuple[int, ...], int]], size: int) -> np.ndarray:
    """Rows ``(length, first number, first sequence, offset)``, sorted: where documents of a length go."""
    used, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for lengths, times in groups:
        offset = 0
        for n in lengths:
            rows.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer: WordTokenizer, size: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """A row for each piece of each document with its ``sequence_id`` and ``offset`` there.

    A null text is an empty document, which still has its end token.  With
    ``keep_ids`` the column ``ids`` holds the piece's tokens.
    """
    pieces = written(token_pieces(docs, tokenizer, size, end_id, keep_ids), "token-pieces")
    # Number the pieces of each length; hash shares keep a frequent length from being one task.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)).cast("int"))
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = sizes.select("length", "share", (F.sum("n").over(
        Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().toLocalIterator():  # one row for each length
        counts[length] = n
    places = _places(plan(counts), size)
    keys = (places[:, 0] << 40) + places[:, 1]
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = (pieces.withColumn("number", number - 1).join(before, ["length", "share"])
                .withColumn("number", F.col("number") + F.col("before")))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def place(batches):
        for batch in batches:
            number = batch["number"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 40) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(places[at, 2] + number - places[at, 1]), pa.array(places[at, 3])],
                [*names, "sequence_id", "offset"])

    kinds = {"piece": "int", "ids": "binary"}
    return map_arrow(numbered.select(*names, "number"), place,
                     ", ".join(f"{n} {kinds.get(n, 'bigint')}" for n in [*names, "sequence_id", "offset"]))
