"""Ordered prefix scans that stay parallel when one key holds most rows.

A running aggregate "per key in arrival order" is naturally the window
``partitionBy(key).orderBy(seq)``, but that sends every row of a key to a
single task.  With one sensor holding a large share of all readings that task
becomes the whole job.

Here the arrival order is cut into chunks of consecutive ``seq`` ranges,
sized from the data so that each chunk holds roughly ``rows_per_chunk`` rows
over all keys (and there are at least as many chunks as task slots).  Then:

1. every ``(key, chunk)`` is summarised with a partial aggregate (map-side
   combine, so the summary is tiny next to the rows);
2. the summary gets an exclusive prefix per key, ordered by chunk;
3. the prefix is joined back to the rows on ``(key, chunk)`` and combined
   with an ordinary window inside the ``(key, chunk)``.

Both the window and the join partition on ``(key, chunk)``, so a hot key is
spread over as many tasks as it has chunks, and the rows are shuffled once.
All scans here are associative: sums, counts, extremes, first/last values,
and the previous row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1_000_000

_CHUNK = "__chunk"


@dataclass(frozen=True)
class Scan:
    """One running quantity over the rows of a key in arrival order.

    ``kind`` is one of ``sum``, ``count``, ``max``, ``min``, ``first`` or
    ``previous``.  ``sum``/``count``/``max``/``min`` cover the rows up to and
    including the current one, or strictly before it when ``inclusive`` is
    false.  ``first`` is ``expr`` on the key's first row.  ``previous`` is
    ``expr`` on the key's preceding row (null for the first row).  ``max``
    and ``min`` also order structs field by field, which gives "the whole
    row holding the maximum" with any tie-break the caller encodes.
    """

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def chunk_width(df: DataFrame, chunk_on: str, rows_per_chunk: int | None = None) -> int:
    """Width of a ``chunk_on`` range holding about ``rows_per_chunk`` rows.

    Runs one small aggregate (min, max, count of one column).  There are at
    least as many chunks as the cluster has task slots, so small inputs still
    use every core.
    """
    rows_per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    stats = df.agg(F.min(chunk_on).alias("lo"), F.max(chunk_on).alias("hi"),
                   F.count(chunk_on).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    chunks = max(math.ceil(stats["n"] / rows_per_chunk), slots)
    return max(1, math.ceil(span / chunks))


def _chunk_aggregate(scan: Scan, order_struct: Column, order_col: Column | None) -> Column:
    if scan.kind == "sum":
        return F.sum(scan.expr)
    if scan.kind == "count":
        return F.count(F.lit(1))
    if scan.kind == "max":
        return F.max(scan.expr)
    if scan.kind == "min":
        return F.min(scan.expr)
    if order_col is not None and scan.kind in ("first", "previous"):
        # One order column: min_by/max_by keep a fixed-width buffer, so the
        # summary stays a hash partial aggregate instead of a sort.
        pick = F.min_by if scan.kind == "first" else F.max_by
        return F.struct(pick(order_col, order_col).alias("o"), pick(scan.expr, order_col).alias("v"))
    if scan.kind == "first":
        return F.min(F.struct(order_struct.alias("o"), scan.expr.alias("v")))
    if scan.kind == "previous":
        return F.max(F.struct(order_struct.alias("o"), scan.expr.alias("v")))
    raise ValueError(f"unknown scan kind {scan.kind!r}")


def _prefix_over_chunks(scan: Scan, col: Column, w: Window) -> Column:
    if scan.kind in ("sum", "count"):
        return F.sum(col).over(w)
    if scan.kind in ("max", "previous"):
        return F.max(col).over(w)
    if scan.kind in ("min", "first"):
        return F.min(col).over(w)
    raise ValueError(scan.kind)


def _within_chunk(scan: Scan, order_struct: Column, w_ordered: Window,
                  order_col: Column | None = None) -> Column:
    frame = (w_ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
             if scan.inclusive else
             w_ordered.rowsBetween(Window.unboundedPreceding, -1))
    if scan.kind == "sum":
        return F.sum(scan.expr).over(frame)
    if scan.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if scan.kind == "max":
        return F.max(scan.expr).over(frame)
    if scan.kind == "min":
        return F.min(scan.expr).over(frame)
    key = order_col if order_col is not None else order_struct
    if scan.kind == "first":
        return F.first(F.struct(key.alias("o"), scan.expr.alias("v"))).over(
            w_ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if scan.kind == "previous":
        return F.lag(F.struct(key.alias("o"), scan.expr.alias("v"))).over(w_ordered)
    raise ValueError(scan.kind)


def _combine(scan: Scan, before: Column, within: Column) -> Column:
    if scan.kind in ("sum", "count"):
        if scan.inclusive:
            return F.coalesce(before, F.lit(0)) + within
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if scan.kind == "max":
        return F.greatest(before, within)
    if scan.kind == "min":
        return F.least(before, within)
    if scan.kind == "first":
        return F.coalesce(before, within).getField("v")
    if scan.kind == "previous":
        return F.coalesce(within, before).getField("v")
    raise ValueError(scan.kind)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 scans: Sequence[Scan], *, chunk_on: str | None = None,
                 chunk_prefix: Sequence[str] = (), width: int | None = None,
                 rows_per_chunk: int | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Scan``: running values per key in ``order``.

    ``keys`` may be empty for a scan over all rows.  Key values must be
    non-null.  ``order`` must be unique within a key.  Chunks are ranges of
    ``chunk_on`` (default: the first order column) within each combination
    of ``chunk_prefix`` columns, which must lead ``order``.

    ``carried`` has at most one row per key, with a column for each scan: where
    rows that came before ``df`` left off.  ``previous`` starts from its value there.
    """
    keys = list(keys)
    order = list(order)
    chunk_on = chunk_on or order[len(chunk_prefix)]
    if width is None:
        width = chunk_width(df, chunk_on, rows_per_chunk)
    chunk_cols = list(chunk_prefix) + [_CHUNK]
    order_struct = F.struct(*[F.col(c) for c in order])
    order_col = F.col(order[0]) if len(order) == 1 else None

    rows = df.withColumn(_CHUNK, F.floor(F.col(chunk_on) / F.lit(width)).cast("bigint"))

    summary_aggs = [_chunk_aggregate(s, order_struct, order_col).alias(f"__c_{s.name}")
                    for s in scans]
    summary = rows.groupBy(*(keys + chunk_cols)).agg(*summary_aggs)
    if carried is not None:
        # A chunk before all others; null sorts first, also as the place of a carried first or previous value.
        place = rows.schema[order[0]].dataType if order_col is not None else rows.select(order_struct).schema[0].dataType
        values = [F.struct(F.lit(None).cast(place).alias("o"), F.col(s.name).alias("v")) if s.kind in ("first", "previous") else F.col(s.name)
                  for s in scans]
        summary = summary.unionByName(carried.select(*keys, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in chunk_cols],
                                                     *[v.alias(f"__c_{s.name}") for s, v in zip(scans, values)]))
    w_chunks = Window.partitionBy(*keys).orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(
        *(keys + chunk_cols),
        *[_prefix_over_chunks(s, F.col(f"__c_{s.name}"), w_chunks).alias(f"__p_{s.name}")
          for s in scans])

    w_rows = Window.partitionBy(*(keys + chunk_cols)).orderBy(*order)
    rows = rows.select("*", *[_within_chunk(s, order_struct, w_rows, order_col)
                              .alias(f"__w_{s.name}") for s in scans])
    # The rows lie by (key, chunk) already.  With many keys the summary is large, so it comes to
    # them in the same order instead of being gathered on the driver for a broadcast.
    joined = rows.join(summary.hint("merge"), on=keys + chunk_cols, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(s, F.col(f"__p_{s.name}"), F.col(f"__w_{s.name}")).alias(s.name)
          for s in scans])
    return out
