"""Exact removal of long passages that already occurred earlier in the corpus.

A byte goes when some ``length``-byte string that covers it also starts
earlier: in a document with a smaller id, or earlier in the same document.

Sorting every suffix of a corpus in one place doesn't scale, so windows of
``length`` bytes are dealt out first.  Each window belongs to the
``GRAM``-byte string in it whose hash is smallest (the leftmost, if it occurs
twice).  Equal windows have the same such anchor at the same place, so they
meet wherever anchors with equal bytes meet, and neighbouring windows mostly
share an anchor and travel as one run.  Then:

1. Runs are exchanged as hashes only.  Of runs with equal bytes the first
   stays and the others are repeats as a whole.
2. Only runs that share an anchor with *different* runs need their bytes.
   Their windows are suffixes cut at ``length`` bytes, and a deep-shallow sort
   finds the equal ones: multikey quicksort on the first ``SHALLOW`` bytes, then
   blind tries for the groups that still agree.
3. Each document gets the spans found for it and loses those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from sluice.llm.common import map_arrow, slices, written

GRAM = 32
SHALLOW = 16
SEGMENT = 1 << 20  # bytes handled at once; the low bits of a window key hold a position in it
LONGEST = (1 << 16) - 1  # length of a passage at most, so that places in it fit two bytes
LAST_ID = (1 << 63) - 1
GROUP_RUNS = 50_000  # default number of runs at one anchor before their windows are split by anchor offset

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    if not _powers:
        base = 0x5851F42D4C957F2D
        for x in (base, pow(base, -1, 1 << 64)):
            column = np.full(SEGMENT + 1, x, np.uint64)
            column[0] = 1
            _powers.append(np.multiply.accumulate(column))
    return _powers


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Runs of windows with a common anchor, for texts at ``starts``..``ends`` of ``data``.

    Returns start of the run, its number of windows, the anchor's place, the
    anchor's hash and the hash of the run's bytes.
    """
    power, inverse = _power_tables()
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    low = np.uint64(SEGMENT - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    best = _sliding_min(keys, length - GRAM + 1)
    breaks = np.flatnonzero(best[1:] != best[:-1]) + 1
    first = np.unique(np.concatenate([[0], breaks, starts[starts < len(best)]]))
    owner = np.searchsorted(starts, first, "right") - 1
    stop = np.minimum(np.append(first[1:], len(best)), ends[owner] - length + 1)
    kept = (stop > first) & (first >= starts[owner])
    first, stop = first[kept], stop[kept]
    anchor = (best[first] & low).astype(np.int64)
    content = (sums[stop + length - 1] - sums[first]) * inverse[first]
    return first, stop - first, anchor, grams[anchor], content ^ (content >> np.uint64(31))


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, list[int], list[int], list[int]]]:
    """Texts joined up to ``SEGMENT`` bytes; a longer text goes in overlapping parts."""
    parts, rows, shifts, sizes, size = [], [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), SEGMENT - length):
            part = text[at:at + SEGMENT - 1]
            if len(part) < length:
                continue
            if size + len(part) >= SEGMENT or size > 1 << 18:
                yield np.frombuffer(b"".join(parts), np.uint8), rows, shifts, sizes
                parts, rows, shifts, sizes, size = [], [], [], [], 0
            parts.append(part)
            rows.append(row)
            shifts.append(at)
            sizes.append(len(part))
            size += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), rows, shifts, sizes


RUN = np.dtype([("anchor", "u8"), ("content", "u8"), ("id", "i8"), ("text", "i8"), ("start", "i8"),
                ("windows", "u2"), ("offset", "u2"), ("again", "?")])


def runs_of(ids: np.ndarray, hashes: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """All runs of a batch of texts; ``again`` marks those whose bytes came earlier in the batch."""
    found = [np.zeros(0, RUN)]
    for data, rows, shifts, sizes in _segments(texts, length):
        ends = np.cumsum(sizes)
        starts = ends - np.array(sizes)
        first, windows, anchor, gram, content = window_runs(data, starts, ends, length)
        part = np.searchsorted(starts, first, "right") - 1
        out = np.zeros(len(first), RUN)
        row = np.array(rows)[part]
        # The overlap of two parts of a long text holds no window of the first part twice.
        out["anchor"], out["content"], out["windows"] = gram, content, windows
        out["id"], out["text"] = ids[row], hashes[row]
        out["start"] = first - starts[part] + np.array(shifts)[part]
        out["offset"] = anchor - first
        found.append(out)
    runs = np.concatenate(found)
    order = np.lexsort((runs["start"], runs["id"], runs["content"], runs["anchor"]))
    runs = runs[order]
    runs["again"] = _after_first(runs)
    return runs


def _heads(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = False
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _after_first(runs: np.ndarray) -> np.ndarray:
    """Of sorted runs: those with the bytes of a run that starts truly earlier."""
    if not len(runs):
        return np.zeros(0, bool)
    head = np.flatnonzero(_heads(runs["anchor"], runs["content"]))
    first = np.repeat(head, np.diff(np.append(head, len(runs))))
    return (runs["id"] != runs["id"][first]) | (runs["start"] != runs["start"][first])


def equal_windows(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A class number for each window ``data[at:at+length]``; equal windows of one group share it.

    ``data`` must go on for at least 8 bytes after the last window.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    # Shallow part: multikey quicksort, eight bytes to a key.
    label = group.astype(np.int64)
    for depth in range(0, SHALLOW, 8):
        key = words[at + depth].astype(np.uint64)
        order = np.lexsort((key, label))
        ranks = np.cumsum(_heads(label[order], key[order])) - 1
        label = np.empty_like(label)
        label[order] = ranks
    # Deep part: a blind trie for each group that still agrees.  A node keeps one leaf to
    # compare with; members branch off by where they first differ from it and by what they hold there.
    depths = [*range(SHALLOW, length - 8, 8), length - 8]
    result = np.full(len(at), -1, np.int64)
    active, names = np.arange(len(at)), 0
    while len(active):
        order = np.argsort(label[active], kind="stable")
        active = active[order]
        head = np.flatnonzero(_heads(label[active]))
        size = np.diff(np.append(head, len(active)))
        node = np.repeat(np.arange(len(head)), size)
        leaf = at[active[head]][node]
        skip = np.full(len(active), len(depths))
        branch = np.zeros(len(active), np.uint64)
        same = np.flatnonzero(np.repeat(size > 1, size))
        for j, depth in enumerate(depths):
            own = words[at[active[same]] + depth]
            off = own != words[leaf[same] + depth]
            skip[same[off]], branch[same[off]] = j, own[off]
            same = same[~off]
        equal = skip == len(depths)
        result[active[equal]] = names + node[equal]
        names += len(head)
        active, node, skip, branch = active[~equal], node[~equal], skip[~equal], branch[~equal]
        order = np.lexsort((branch, skip, node))
        label[active[order]] = np.cumsum(_heads(node[order], skip[order], branch[order]))
    return result


def _repeated(table: pa.Table, length: int):
    """Spans of windows in ``table`` (one or more anchors' runs) that start earlier elsewhere."""
    texts = table["bytes"].to_pylist()
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    run = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    group = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
    ids, begin = table["id"].to_numpy()[run], table["start"].to_numpy()[run] + inside
    # Windows with different anchor offsets can't be equal, so the offset is part of the group.
    offset = table["offset"].to_numpy()[run] - inside
    same = equal_windows(data, starts[run] + inside, group[run] * (LONGEST + 1) + offset, length)
    order = np.lexsort((begin, ids, same))
    head = np.flatnonzero(_heads(same[order]))
    first = order[np.repeat(head, np.diff(np.append(head, len(order))))]
    again = np.zeros(len(run), bool)
    again[order] = (ids[order] != ids[first]) | (begin[order] != begin[first])
    hit = np.flatnonzero(again)
    if not len(hit):
        return (np.zeros(0, np.int64),) * 4
    left = np.flatnonzero(_heads(run[hit], hit - np.arange(len(hit))))
    right = np.append(left[1:], len(hit)) - 1
    return ids[hit[left]], table["text"].to_numpy()[run[hit[left]]], begin[hit[left]], begin[hit[right]] + length


SPAN_LIST = ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType())]))
SPANS = "_id bigint, _text bigint, start bigint, stop bigint, anchor bigint, offset int, parts int"


def repeated_runs(docs: DataFrame, length: int, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Runs that are repeats (``parts`` 0) or whose bytes must be compared (``parts`` over 0)."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches):
        for batch in slices(batches, 2500):
            texts = [x or b"" for x in batch["_bytes"].to_pylist()]
            runs = runs_of(batch["_id"].to_numpy(), batch["_text"].to_numpy(), texts, length)
            bucket = (runs["anchor"] % np.uint64(buckets)).astype(np.int64)
            # What is known to be a repeat needn't meet its kind: copies of one text don't crowd a bucket.
            # The bucket follows from the rows, so that a task that runs again deals them out alike.
            again = runs["again"]
            bucket[again] = -1 - (runs["text"][again][:1].astype(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, at = np.unique(bucket[order], return_index=True)
            parts = np.split(runs[order], at[1:]) if len(names) else []
            # One column after the other packs better than one record after the other.
            packed = [b"".join(np.ascontiguousarray(p[f]).tobytes() for f in RUN.names) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(packed, pa.binary())],
                                             ["bucket", "runs"])

    def compare(table: pa.Table) -> pa.Table:
        blocks = []
        for packed in table["runs"].to_pylist():
            block, at = np.zeros(len(packed) // RUN.itemsize, RUN), 0
            for f in RUN.names:
                size = len(block) * RUN[f].itemsize
                block[f] = np.frombuffer(packed, RUN[f], len(block), at)
                at += size
            blocks.append(block)
        runs = np.concatenate(blocks)
        runs = runs[np.argsort(runs["anchor"], kind="stable")]
        head = np.flatnonzero(_heads(runs["anchor"]))
        size = np.diff(np.append(head, len(runs)))
        runs = runs[np.repeat(size > 1, size) | runs["again"]]
        runs = runs[np.lexsort((runs["start"], runs["id"], runs["content"], runs["anchor"]))]
        again = runs["again"] | _after_first(runs)
        # Different runs at one anchor: the first of each sends its bytes.
        lead = _heads(runs["anchor"], runs["content"])
        _, anchor = np.unique(runs["anchor"], return_inverse=True)
        kinds = np.bincount(anchor, lead)[anchor] if len(runs) else np.zeros(0)
        parts = np.where(again, 0, np.ceil(kinds / group_runs).clip(1, 64)).astype(np.int32)
        kept = again | (kinds > 1)
        runs, parts = runs[kept], parts[kept]
        return pa.table({"_id": runs["id"], "_text": runs["text"], "start": runs["start"],
                         "stop": runs["start"] + runs["windows"] + (length - 1),
                         "anchor": runs["anchor"].view(np.int64), "offset": runs["offset"].astype(np.int32),
                         "parts": parts})

    packed = map_arrow(docs.select("_id", "_text", "_bytes"), scan, "bucket int, runs binary")
    return packed.groupBy("bucket").applyInArrow(compare, SPANS)


def windows_repeated(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Spans found by comparing the bytes of different runs that share an anchor."""

    def cut(batches):
        for batch in slices(batches, 1000):
            out = []
            for key, text, data, needed in zip(*(batch[c].to_pylist() for c in ("_id", "_text", "_bytes", "needed"))):
                for r in needed:
                    # Windows of a crowded anchor are split by the anchor's offset in them.
                    width = -(-length // r["parts"])
                    first, stop, offset = r["start"], r["stop"], r["offset"]
                    while first <= stop - length:
                        part = offset // width
                        count = min(offset - part * width + 1, stop - length + 1 - first)
                        out.append((r["anchor"], part, key, text, first, offset, data[first:first + count + length - 1]))
                        first, offset = first + count, offset - count
            columns = list(zip(*out)) or [()] * 7
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["anchor", "part", "id", "text", "start", "offset", "bytes"])

    def sort(batches):
        def spans(tables):
            columns = _repeated(pa.Table.from_batches(tables), length)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              ["_id", "_text", "start", "stop"])

        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            # An anchor's runs are neighbours; cut only where the anchor changes.
            anchors, part = batch["anchor"].to_numpy(), batch["part"].to_numpy()
            edge = np.flatnonzero(_heads(anchors, part))
            last = int(edge[-1])
            if held and (held[-1]["anchor"][-1].as_py(), held[-1]["part"][-1].as_py()) != (anchors[0], part[0]) and rows > 20_000:
                yield spans(held)
                held, rows = [], 0
            if last and rows + last > 20_000:
                yield spans([*held, batch.slice(0, last)])
                held, rows = [batch.slice(last)], batch.num_rows - last
            else:
                held, rows = [*held, batch], rows + batch.num_rows
        if held:
            yield spans(held)

    needed = (runs.where("parts > 0").groupBy("_id", "_text")
              .agg(F.collect_list(F.struct("start", "stop", "anchor", "offset", "parts")).alias("needed")))
    cuts = map_arrow(docs.join(needed, ["_id", "_text"]), cut,
                     "anchor bigint, part int, id bigint, text bigint, start bigint, offset int, bytes binary")
    dealt = cuts.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return map_arrow(dealt, sort, "_id bigint, _text bigint, start bigint, stop bigint")


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                   group_runs: int = GROUP_RUNS) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (its remaining bytes) and ``removed`` (the spans taken out).

    A column of ``docs`` that has one of these two names is replaced.

    ``removed`` holds non-touching ``{start, stop}`` byte ranges in order.  A
    null text becomes an empty one, a null id comes after all others.  Rows that
    share an id are one document's versions: text at the same place of both is
    no repeat.  Texts shorter than ``length`` bytes are never touched.  ``length``
    is 33 to 65,535.  ``docs`` should be a stored table, or one whose rows keep
    their order when a lost task is run again.
    """
    if not GRAM < length <= LONGEST:
        raise ValueError(f"length must be {GRAM + 1} to {LONGEST}, not {length}")
    keyed = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID)).alias("_id"),
                        F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("_bytes"),
                        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("_row"))
    keyed = keyed.withColumn("_text", F.xxhash64("_bytes"))
    runs = written(repeated_runs(keyed, length, group_runs), "repeated-runs")
    # Both uses of the texts below read one shuffle by id.
    dealt = keyed.where("_id is not null and _text is not null").repartition("_id", "_text")
    spans = (runs.where("parts = 0").select("_id", "_text", "start", "stop")
             .unionByName(windows_repeated(dealt, runs, length))
             .groupBy("_id", "_text").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans")))
    names = [c for c in docs.columns if c not in ("kept", "removed")]

    def take_out(batches):
        for batch in slices(batches, 1000):
            kept, removed = [], []
            for data, spans in zip(batch["_bytes"].to_pylist(), batch["_spans"].to_pylist()):
                merged: list[dict] = []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], s["stop"])
                    else:
                        merged.append(s)
                at, pieces = 0, []
                for s in merged:
                    pieces.append(data[at:s["start"]])
                    at = s["stop"]
                kept.append(b"".join([*pieces, data[at:]]))
                removed.append(merged)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_bytes"], pa.array(kept, pa.binary()),
                                              pa.array(removed, spans_type)], ["_row", "_bytes", "kept", "removed"])

    row = dealt.schema["_row"].dataType
    out = map_arrow(dealt.join(spans, ["_id", "_text"], "left"), take_out,
                    StructType([StructField("_row", row), StructField("_bytes", BinaryType()),
                                StructField("kept", BinaryType()), StructField("removed", SPAN_LIST)]))
    return out.select(*(F.col("_row")[c].alias(c) if c != text_column else F.decode("_bytes", "UTF-8").alias(c)
                        for c in names), "kept", "removed")
