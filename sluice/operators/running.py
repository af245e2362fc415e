"""Per-key running aggregates in arrival order: one output row per input row.

A keyed stream operator emits an updated result for every input, not one
per key.  On tables this is a prefix scan per key ordered by ``seq``; every
function here is built on :func:`sluice.operators.prefix.ordered_scan`, so a
key holding a large share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.prefix import Scan, chunk_width, ordered_scan


def running_sum(df: DataFrame, key: str, value: str, order: str = "seq",
                keep_first: Sequence[str] = (), name: str = "running_sum") -> DataFrame:
    """Running total of ``value`` per key; ``keep_first`` columns come from the key's first row."""
    scans = [Scan(name, "sum", F.col(value).cast("bigint"))]
    scans += [Scan(f"first_{c}", "first", F.col(c)) for c in keep_first]
    return ordered_scan(df, [key], [order], scans)


def running_max(df: DataFrame, key: str, value: str, order: str = "seq",
                keep_first: Sequence[str] = (), name: str = "running_max") -> DataFrame:
    """Largest ``value`` so far per key; other fields stay those of the key's first row."""
    scans = [Scan(name, "max", F.col(value))]
    scans += [Scan(f"first_{c}", "first", F.col(c)) for c in keep_first]
    return ordered_scan(df, [key], [order], scans)


def running_max_row(df: DataFrame, key: str, value: str, order: str = "seq",
                    fields: Sequence[str] = (), name: str = "best") -> DataFrame:
    """The whole row holding the largest ``value`` so far; the earlier row wins ties.

    Structs compare field by field, so the maximum of
    ``(value, -order, fields...)`` is the largest value, earliest on ties.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_order"),
                    *[F.col(c).alias(c) for c in fields])
    return ordered_scan(df, [key], [order], [Scan(name, "max", best)])


def previous_value(df: DataFrame, key: str, value: str, order: str = "seq",
                   name: str = "previous", **kw) -> DataFrame:
    """``value`` of the key's preceding row in arrival order (null for its first row)."""
    return ordered_scan(df, [key], [order], [Scan(name, "previous", F.col(value))], **kw)


def row_number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      name: str = "rn", **kw) -> DataFrame:
    """1-based position of each row among its key's rows in ``order``."""
    return ordered_scan(df, list(keys), list(order), [Scan(name, "count")], **kw)


def jump_alerts(df: DataFrame, key: str = "id", value: str = "vc", order: str = "seq",
                threshold: int = 10, initial: int = 0, **kw) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous value by more than ``threshold``.

    The previous value of a key's first row is ``initial``, so a first reading
    can alert.  Differences are taken in 64-bit arithmetic.  Adds
    ``previous`` and ``jump``.  Other arguments go to the scan.
    """
    prev = previous_value(df, key, value, order, **kw)
    prev = prev.withColumn("previous", F.coalesce(F.col("previous"), F.lit(initial).cast("int")))
    jump = F.abs(F.col(value).cast("bigint") - F.col("previous").cast("bigint"))
    return prev.withColumn("jump", jump).where(F.col("jump") > F.lit(threshold))


def count_windows(df: DataFrame, key: str, value: str, size: int, order: str = "seq") -> DataFrame:
    """Blocks of ``size`` consecutive rows per key; an incomplete last block never fires.

    Returns ``key, block, first_seq, last_seq, n, sum_<value>``.  Rows get
    their position by the chunked scan, so blocks are small independent groups.
    """
    numbered = row_number_in_key(df, [key], [order])
    block = ((F.col("rn") - 1) / F.lit(size)).cast("bigint")
    return (numbered.groupBy(key, block.alias("block"))
            .agg(F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
                 F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("bigint")).alias("sum_vc"))
            .where(F.col("n") == F.lit(size)))


def count_sliding_windows(df: DataFrame, key: str, value: str, size: int, slide: int,
                          order: str = "seq") -> DataFrame:
    """At every ``slide``-th row of a key, aggregate that row and up to ``size - 1`` before it.

    Each row contributes to the (at most ``ceil(size / slide)``) emitting rows
    whose window covers it, so the work is a plain aggregate over
    ``(key, emitting row)`` with no per-key ordering.
    """
    numbered = row_number_in_key(df, [key], [order])
    rn = F.col("rn")
    first_target = ((rn + F.lit(slide - 1)) / F.lit(slide)).cast("bigint") * F.lit(slide)
    targets = F.sequence(first_target, rn + F.lit(size - 1), F.lit(slide).cast("bigint"))
    spread = numbered.select(key, order, value, "rn", F.explode(targets).alias("target"))
    return (spread.groupBy(key, "target")
            .agg(F.max(F.when(F.col("rn") == F.col("target"), F.col(order))).alias(order),
                 F.count(F.lit(1)).cast("int").alias("n"),
                 F.sum(F.col(value).cast("bigint")).alias("sum_vc"))
            .where(F.col(order).isNotNull()))


def sessions(df: DataFrame, key: str, time: str, gap_seconds: int, order: str = "seq") -> DataFrame:
    """Number each key's activity sessions; a gap longer than ``gap_seconds`` starts a new one.

    ``time`` must not decrease along ``order``.  Adds ``session`` (1-based per
    key).  A gap of exactly ``gap_seconds`` stays in the session.
    """
    width = chunk_width(df, order)  # measured once; the second scan's input is the whole first scan
    prev = ordered_scan(df, [key], [order], [Scan("__prev_time", "previous", F.col(time))], width=width)
    gap = F.col(time).cast("double") - F.col("__prev_time").cast("double")
    starts = prev.withColumn(
        "__new", F.when(F.col("__prev_time").isNull() | (gap > F.lit(gap_seconds)), 1).otherwise(0))
    numbered = ordered_scan(starts, [key], [order], [Scan("session", "sum", F.col("__new"))], width=width)
    return numbered.drop("__prev_time", "__new")


def global_window(df: DataFrame, key: str, order: str, trigger: Column | int,
                  value: str) -> DataFrame:
    """One endless window per key that emits its aggregate whenever the trigger fires.

    ``trigger`` is a boolean column (fires on rows where it is true) or an
    integer n (fires on every n-th row of the key).  Emits the count, total
    and maximum of ``value`` over all the key's rows up to the firing row.
    """
    scans = [Scan("n", "count"), Scan("sum_vc", "sum", F.col(value).cast("bigint")),
             Scan("max_vc", "max", F.col(value))]
    agg = ordered_scan(df, [key], [order], scans)
    fires = (F.col("n") % F.lit(trigger) == 0) if isinstance(trigger, int) else trigger
    return agg.where(fires)


def _running_maxima(df: DataFrame, value: str, n: int, names: Sequence[str], keys: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """Add the ``n`` largest values so far as columns ``names``, the largest first.

    A new value either becomes the largest and pushes the old one down, or goes
    down itself.  So the smaller of the two is the next value for the second
    place, whose running maximum is the second largest, and so on.
    """
    rows = Window.partitionBy(*keys).orderBy(*order)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = rows.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__down", F.col(value))
    for name in names[:n]:
        before = F.max("__down").over(earlier)
        df = df.withColumns({name: F.max("__down").over(so_far), "__before": before}).withColumn(
            "__down", F.when(F.col("__before").isNotNull() & F.col("__down").isNotNull(),
                             F.least("__down", "__before")))
    return df.drop("__down", "__before")


def running_top_n(df: DataFrame, key: str, value: str, n: int = 3, order: str = "seq",
                  rows_per_chunk: int | None = None) -> DataFrame:
    """Per row, the key's ``n`` largest values so far, descending, duplicates kept.

    The top-n of a union is the top-n of the parts' top-n.  So the running
    maxima are taken within ``(key, chunk)``, each chunk's final ones are
    carried over the key's chunks in the same way, and a row merges its own
    chunk's values with those of the chunks before it.  Returns ``order, key, top``.
    """
    width = chunk_width(df, order, rows_per_chunk)
    names = [f"__top{i}" for i in range(n)]
    rows = df.select(order, key, value).withColumn(
        "__chunk", F.floor(F.col(order) / F.lit(width)).cast("bigint"))
    rows = _running_maxima(rows, value, n, names, [key, "__chunk"], [order]).drop(value)
    # Running maxima never fall, so a chunk's final ones are their maxima.
    finals = rows.groupBy(key, "__chunk").agg(*(F.max(c).alias(c) for c in names))
    finals = finals.select(key, "__chunk", F.posexplode(F.array(*names)).alias("__place", "__value"))
    carried = _running_maxima(finals, "__value", n, names, [key], ["__chunk", "__place"])
    carried = carried.where(F.col("__place") == n - 1).select(
        key, "__chunk", F.lag(F.array(*names)).over(Window.partitionBy(key).orderBy("__chunk")).alias("__earlier"))
    both = F.concat(F.array(*names), F.coalesce("__earlier", F.array()))
    top = F.slice(F.sort_array(F.array_compact(both), asc=False), 1, n)
    return rows.join(carried, [key, "__chunk"], "left").select(order, key, top.alias("top"))
