"""Time windows on wall-clock or event time, with the usual window functions.

Any assigner (tumbling, sliding, session, count) combines with any window
function: incremental aggregates (count, sum, last-by-arrival), text
results, or the whole window's contents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

UTC_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def utc_text(ts: Column | str, pattern: str = UTC_TEXT) -> Column:
    """Render a timestamp's UTC wall clock, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def time_window(time: Column | str, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned half-open window struct (``start``, ``end``) on a timestamp."""
    time = F.col(time) if isinstance(time, str) else time
    return F.window(time, size, slide) if slide else F.window(time, size)


def window_sums(df: DataFrame, key: str | None, time: str, size: str,
                slide: str | None = None, value: str = "vc") -> DataFrame:
    """Per key (or over all keys) and window: ``n`` and the 64-bit ``sum_vc``."""
    keys = [key] if key else []
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("bigint")).alias("sum_vc")]
    if slide and not df.isStreaming and df.schema[time].dataType == TimestampType():
        whole, step = _micros(size), _micros(slide)
        if 0 < step < whole and whole % step == 0:
            panes = df.groupBy(*keys, time_window(time, slide)["start"].alias("_pane")).agg(*sums, F.count(value).alias("_known"))
            return _sums_over_panes(panes, keys, whole, step)
    out = df.groupBy(*keys, time_window(time, size, slide).alias("w")).agg(*sums)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "sum_vc")


def _micros(length: str) -> int:
    """A length such as ``10 seconds`` in microseconds; 0 for units that pandas doesn't read, as weeks."""
    try:
        return pd.Timedelta(length) // pd.Timedelta(microseconds=1)
    except ValueError:
        return 0


def _sums_over_panes(panes: DataFrame, keys: list[str], size: int, slide: int) -> DataFrame:
    """Totals of overlapping windows from those of panes as long as the slide (both in microseconds).

    A pane enters the running totals at the first window that holds it and leaves them after the
    last one, so no task holds a copy of it for each window.  Spans of window starts are summed
    apart, which spreads the panes of a busy key over many tasks.
    """
    span = 100 * size

    def span_of(start: Column) -> Column:
        return start - F.pmod(start, F.lit(span))

    last = F.unix_micros("_pane")  # the last window that holds a pane starts with it
    first = last - (size - slide)
    spread = panes.withColumn("_span", F.explode(F.array_distinct(F.array(span_of(first), span_of(last))))).repartition(*keys, "_span")
    totals = ["n", "sum_vc", "_known"]
    changes = spread.select(*keys, "_span", F.stack(
        F.lit(2), F.greatest(first, "_span"), *[F.col(c) for c in totals],
        F.least(last + slide, F.col("_span") + span), *[-F.col(c) for c in totals]).alias("_start", *totals))
    in_order = Window.partitionBy(*keys, "_span").orderBy("_start")
    running = changes.select(*keys, "_start", F.lead("_start").over(in_order).alias("_next"),
                             *[F.sum(c).over(in_order).alias(c) for c in totals])
    starts = F.sequence("_start", F.col("_next") - slide, F.lit(slide).cast("bigint"))  # until the next change
    return (running.where("n > 0 and _next > _start").withColumn("_start", F.explode(starts))
            .select(*keys, F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + size).alias("window_end"),
                    "n", F.when(F.col("_known") > 0, F.col("sum_vc")).alias("sum_vc")))


def window_reduce_last(df: DataFrame, key: str, time: str, size: str, order: str = "seq",
                       last: str = "ts", value: str = "vc") -> DataFrame:
    """Per key and window: ``last`` of the latest-arriving row and the total of ``value``."""
    out = (df.groupBy(key, time_window(time, size).alias("w"))
           .agg(F.max_by(F.col(last), F.col(order)).alias(last),
                F.sum(F.col(value).cast("bigint")).alias("sum_vc")))
    return out.select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), last, "sum_vc")


def window_contents(df: DataFrame, key: str, time: str, size: str, order: str = "seq",
                    fields: tuple[str, ...] = ("ts", "vc")) -> DataFrame:
    """Per key and window: bounds as UTC text, row count, and every row ordered by arrival."""
    row = F.struct(F.col(order).alias(order), *[F.col(c) for c in fields])
    out = (df.groupBy(key, time_window(time, size).alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(row)).alias("rows")))
    return out.select(key, utc_text("w.start").alias("start_text"),
                      utc_text("w.end").alias("end_text"), "n", "rows")
