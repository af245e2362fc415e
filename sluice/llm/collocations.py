"""Phrases whose parts occur together far more often than by chance.

Only phrases that occur ``least`` times matter, and all parts of such a phrase do
so too.  The corpus is therefore read once for each phrase length: a phrase is
counted only if both of its longest parts were frequent.  These passes count
hashes, in a filter of fixed size that never misses a frequent phrase, and the
last pass counts the phrases themselves.

The counts then form two sorted streams, one in prefix order (a phrase beside its
first words) and one in suffix order (beside its last words).  Sort-merge joins
read them in lockstep with the candidates to find the counts of left parts, right
parts and extensions; no task holds a hash table of counts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import map_arrow, slices, written

LONGEST = 5  # words of a phrase
FILTER_BITS = 27  # binary logarithm of a filter's size: 16 MB for each phrase length
HELD = 1_500_000  # counts that a task collects before it passes them on

_rng = np.random.default_rng(11)
_BYTE = _rng.integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_BASE = np.array([0x5851F42D4C957F2D, 0xD1342543DE82EF95], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)

_KIND = np.zeros(256, np.uint8)  # 0: part of a word
_KIND[list(b" \t")] = 1  # between words
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2  # between pieces, which no phrase crosses


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where a run of equal values starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class Words:
    """The words of a batch of texts, as places in one byte string."""

    def __init__(self, texts: list[str | None], languages: list[str | None]):
        parts = [(t or "").encode().lower() + b"\n" for t in texts]  # lower() of bytes changes A to Z only
        self.data = b"".join(parts)
        self.bytes = np.frombuffer(self.data, np.uint8)
        kind = _KIND[self.bytes]
        self.inside = kind == 0
        edge = np.flatnonzero(np.diff(self.inside, prepend=False))  # a text never ends within a word
        self.start, self.stop = edge[::2], edge[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.start]
        self.text = np.repeat(np.arange(len(parts)), np.diff(np.searchsorted(self.start, np.cumsum([0, *map(len, parts)]))))
        seeds = {x: int.from_bytes(hashlib.sha256((x or "").encode()).digest()[:8]) for x in set(languages)}
        self.seed = np.array([seeds[x] for x in languages], np.uint64)[self.text]

    def hashes(self, which: int = 0) -> np.ndarray:
        """A hash of each word and its language; the two kinds are independent."""
        size = self.stop - self.start
        first = np.cumsum(size) - size
        power = np.full(int(size.max(initial=0)) + 1, _BASE[which])
        power[0] = 1
        place = np.arange(size.sum()) - np.repeat(first, size)
        values = _BYTE[which][self.bytes[self.inside]] * np.multiply.accumulate(power)[place]
        return _mixed((np.add.reduceat(values, first) if len(first) else values) + self.seed)

    def phrases(self, own: np.ndarray, words: int) -> np.ndarray:
        """Hash of the ``words`` words from each word on; 0 where the piece ends before."""
        out, last = np.zeros_like(own), len(own) - words + 1
        if last > 0:
            total = own[:last]
            for n in range(1, words):
                total = _mixed(total * _BASE[0] + own[n:last + n])
            out[:last] = np.where(self.piece[:last] == self.piece[words - 1:], total | np.uint64(1), 0)
        return out


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter holds each hash."""
    slot = (hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)).astype(np.int64)
    return ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool) & (hashes != 0)


def _hopeful(words: Words, own: np.ndarray, filters: list[np.ndarray], length: int) -> np.ndarray:
    """Hashes of phrases whose two longest parts may be frequent, and 0 elsewhere."""
    found = words.phrases(own, length)
    if length > 1:
        part = _known(filters[length - 2], words.phrases(own, length - 1))
        found[~(part & np.append(part[1:], False))] = 0
    return found


def _frequent(docs: DataFrame, filters: list, length: int, least: int, filter_bits: int) -> np.ndarray:
    """A filter of all phrases of ``length`` words that occur ``least`` times in their language, and hardly any others."""

    def scan(batches):
        held, size = [], 0

        def summed():
            hashes, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(hashes)
            head = _changes(hashes[order])
            return pa.RecordBatch.from_arrays([pa.array(hashes[order][head].view(np.int64)), pa.array(np.add.reduceat(counts[order], head))], ["hash", "n"])

        for batch in slices(batches, 500):
            words = Words(batch["text"].to_pylist(), batch["lang"].to_pylist())
            found = _hopeful(words, words.hashes(), [f.value for f in filters], length)
            if found.any():
                held.append(np.unique(found[found != 0], return_counts=True))
                size += len(held[-1][0])
            if size > HELD:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    # Bitmaps have 32,768 bits each, numbered from 1, so that the driver gets the filter and no phrases.
    slot = F.shiftrightunsigned("hash", 64 - filter_bits) + 1
    bitmaps = (map_arrow(docs, scan, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
               .groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    out = np.zeros(1 << (filter_bits - 3), np.uint8)
    for part, bits in bitmaps.toLocalIterator():
        out[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return out


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, phrase, n``: phrases of up to ``longest`` words that occur at least ``least`` times in their language.

    ``docs`` has ``text`` and ``lang``.  The row without a phrase counts all words
    of a language.
    """
    docs, filters = docs.select("text", "lang"), []
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for length in range(1, longest):
        filters.append(docs.sparkSession.sparkContext.broadcast(_frequent(docs, filters, length, least, filter_bits)))

    def scan(batches):
        held: Counter = Counter()

        def packed():
            langs, phrases = zip(*held)
            bucket = np.fromiter((crc32(p or b"") % buckets for p in phrases), np.int32, len(held))
            order = np.argsort(bucket, kind="stable")
            head = _changes(bucket[order])
            ends = pa.array(np.append(head, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(c, t).take(pa.array(order)))
                     for c, t in ((langs, pa.string()), (phrases, pa.binary()), (list(held.values()), pa.int64()))]
            return pa.RecordBatch.from_arrays([pa.array(bucket[order][head]), *lists], ["bucket", "lang", "phrase", "n"])

        for batch in slices(batches, 500):
            languages = batch["lang"].to_pylist()
            words = Words(batch["text"].to_pylist(), languages)
            for text, n in zip(*(x.tolist() for x in np.unique(words.text, return_counts=True))):
                held[languages[text], None] += n
            own, other, known = words.hashes(), words.hashes(1), [f.value for f in filters]
            for length in range(1, longest + 1):
                found = _hopeful(words, own, known, length)
                at = np.flatnonzero(_known(known[length - 1], found) if length < longest else found)
                if not len(at):
                    break
                at = at[np.argsort(found[at])]
                # Two phrases are taken for equal only if both hashes agree.
                head = _changes(found[at], words.phrases(other, length)[at])
                first = at[head]
                counts = np.diff(np.append(head, len(at)))
                for text, start, stop, n in zip(*(x.tolist() for x in (words.text[first], words.start[first], words.stop[first + length - 1], counts))):
                    phrase = words.data[start:stop]
                    held[languages[text], phrase if length == 1 else b" ".join(phrase.split())] += n
            if len(held) > HELD:
                yield packed()
                held.clear()
        if held:
            yield packed()

    def add_up(batches):
        total: Counter = Counter()
        for batch in batches:
            for key, n in zip(zip(*(batch[c].flatten().to_pylist() for c in ("lang", "phrase"))), batch["n"].flatten().to_pylist()):
                total[key] += n
        kept = [(lang, phrase and phrase.decode(), n) for (lang, phrase), n in total.items() if n >= least or phrase is None]
        for at in range(0, len(kept), 10_000):
            columns = zip(*kept[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])

    # Every task meets most of the frequent phrases, so their counts travel in one record a bucket.
    counts = map_arrow(docs, scan, "bucket int, lang array<string>, phrase array<binary>, n array<bigint>")
    return map_arrow(counts.repartition("bucket"), add_up, "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, covered: int = 100, longest: int = LONGEST,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``best`` phrases of each language by how much more often their parts meet than by chance.

    ``docs`` has ``text`` and ``lang``; a null text has no words and a null ``lang``
    is ``und``.  A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in
    two where that gives the lowest score ``1000 * a * n / (l * r)``, rounded down: ``l`` and ``r``
    count the parts, ``n`` all words of the language.  A phrase is left out if a
    longer one around it has at least ``covered`` percent of its count.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = written(phrase_counts(docs, least, longest, filter_bits), "phrase-counts")
    phrases = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    # Extension counts: the most frequent phrase with one more word on either side.
    longer = candidates.where(size > 2)
    around = (longer.select("lang", part(1, size - 1).alias("phrase"), "n").unionByName(longer.select("lang", part(2, size - 1).alias("phrase"), "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("extended")))
    kept = candidates.join(around.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("extended") * 100 < F.col("n") * covered, F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        stream = phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(stream.hint("merge"), ["lang", side])
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("n"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = cuts.join(totals, "lang").withColumn("product", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)")).withColumn(
        "parts", exact["l"] * exact["r"]).withColumn("score", F.expr("product div parts"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
