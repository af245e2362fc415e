"""SimHash fingerprints of word shingles and the groups of documents they link.

Fingerprints within a few bits of each other are found without comparing all
pairs.  The 64 bits form 32 segments of two.  Mapping each segment to its
number of set bits embeds a fingerprint in a small grid, and the Manhattan
distance of two embeddings is never more than their bit distance.  The counts
are kept in unary (0: 00, 1: 01, 2: 11), so that this Manhattan distance is
again a bit count.  The segments fall into ``distance + 3`` blocks; of two
fingerprints within ``distance``, at least three blocks have equal counts.  So
the range join looks only at cells made of three blocks, checks the Manhattan
bound, and then the fingerprints themselves.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import annotated, written
from sluice.llm.components import components

SEED = 42
SEGMENT_LOW = 0x5555555555555555
#: Bits set in each value of a byte, least significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's ``shingle``-word sequences (0 without words)."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (seen @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``fingerprint``; only A-Z are lower-cased, words end at ASCII white space."""
    return annotated(docs, ["text"], lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())],
                     "fingerprint bigint", keep)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def unary_counts(bits: Column) -> Column:
    """Each two-bit segment replaced by its number of set bits, in unary."""
    high = F.shiftrightunsigned(bits, 1)
    low = F.lit(SEGMENT_LOW)
    return bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to ``distance`` bits, each once."""
    blocks = [_signed(sum(3 << 2 * int(s) for s in part)) for part in np.array_split(np.arange(32), distance + 3)]
    chosen = list(combinations(range(len(blocks)), 3))
    cells = prints.select("fingerprint", unary_counts(F.col("fingerprint")).alias("counts")).select(
        "*", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(blocks[i] | blocks[j] | blocks[k]))
                                    for i, j, k in chosen))).alias("choice", "cell"))
    left, right = cells.alias("l"), cells.alias("r")
    apart = F.col("l.counts").bitwiseXOR(F.col("r.counts"))
    # A pair may agree in more than three blocks; it counts in the cell of its first three.
    first = F.lit(False)
    for n, (i, j, k) in enumerate(chosen):
        rule = F.col("l.choice") == n
        for other in set(range(k)) - {i, j}:
            rule &= apart.bitwiseAND(F.lit(blocks[other])) != 0
        first |= rule
    return left.join(right, (F.col("l.choice") == F.col("r.choice")) & (F.col("l.cell") == F.col("r.cell"))
                     & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                     & (F.bit_count(apart) <= distance)
                     & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance)
                     & first).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def near_groups(docs: DataFrame, shingle: int = 5, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the least id that links reach.  Copies share one
    fingerprint, so a group of any size costs one row in the join.  Rows
    without words (or text) have fingerprint 0 and are linked like any other.
    A row with a null id is a member of its group but never names it.
    """
    prints = written(fingerprints(docs, shingle, ["doc_id"]), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
