"""Event-time lateness on arrival logs.

A stream engine decides lateness with a watermark: the largest event time
seen so far, minus a disorder bound.  On a table that records arrival order
(``seq``) the same decision is made per row, exactly and independent of
micro-batch sizes:

* ``M`` is the largest event time among rows that arrived earlier (any key);
* a row whose window ends at ``end`` is **on time** when there is no earlier
  row or ``M < end + delay``; **late but accepted** when
  ``end + delay <= M < end + delay + lateness``; **too late** otherwise.

``M`` is a global prefix maximum.  It is computed by the chunked scan in
:mod:`sluice.operators.prefix`, never by an unpartitioned window over rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.prefix import Scan, ordered_scan

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"

FIRST_SECOND, LAST_SECOND = -(1 << 63), (1 << 63) - 1  # 64-bit range


def window_start_seconds(ts: Column | str, size: int) -> Column:
    """Start of the epoch-aligned, half-open ``size``-second window holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.try_subtract(ts, F.pmod(ts, F.lit(size))), F.when(ts.isNotNull(), F.lit(FIRST_SECOND)))


def window_end_seconds(start: Column, size: int) -> Column:
    """End of the window; the largest 64-bit number if the end is beyond it."""
    return F.coalesce(F.try_add(start, F.lit(size)), F.when(start.isNotNull(), F.lit(LAST_SECOND)))


def bound_timestamp(seconds: Column) -> Column:
    """A window bound as a timestamp; null outside the years 1 to 9999.

    Such times come from readings in milliseconds or microseconds.  Their
    windows are reported like others.
    """
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def with_arrival_max(df: DataFrame, ts: str = "ts", order: Sequence[str] = ("seq",),
                     name: str = "M", **kw) -> DataFrame:
    """Add ``name``: the largest ``ts`` over all rows that arrived before this one."""
    return ordered_scan(df, [], list(order), [Scan(name, "max", F.col(ts), inclusive=False)], **kw)


def lateness_class(m: Column, window_end: Column, delay: int, lateness: int = 0) -> Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row of a window ending at ``window_end``."""

    def before_end(extra: int) -> Column:  # a sum beyond 64 bits is later than any time
        return F.coalesce(m < F.try_add(window_end, F.lit(extra)), window_end.isNotNull())

    return (F.when(m.isNull() | before_end(delay), F.lit(ON_TIME))
            .when(before_end(delay + lateness), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify_rows(df: DataFrame, size: int, delay: int, lateness: int = 0, ts: str = "ts",
                  order: Sequence[str] = ("seq",), **kw) -> DataFrame:
    """Tag every row with ``M``, ``ws``/``we`` (window bounds, epoch seconds) and ``class``."""
    tagged = with_arrival_max(df, ts=ts, order=order, **kw)
    ws = window_start_seconds(F.col(ts), size)
    return (tagged.withColumn("ws", ws)
            .withColumn("we", window_end_seconds(F.col("ws"), size))
            .withColumn("class", lateness_class(F.col("M"), F.col("we"), delay, lateness)))


def window_totals(on_time: DataFrame, key: str = "id", value: str = "vc") -> DataFrame:
    """``n`` and ``sum_vc`` per key and window start ``ws``."""
    return on_time.groupBy(key, "ws").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("bigint")).alias("sum_vc"))


def report_columns(totals: DataFrame, size: int, key: str = "id") -> DataFrame:
    return totals.select(key, bound_timestamp(F.col("ws")).alias("window_start"),
                         bound_timestamp(window_end_seconds(F.col("ws"), size)).alias("window_end"), "n", "sum_vc")


def windowed_report(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                    size: int = 15, delay: int = 3, **kw) -> DataFrame:
    """Per key and event-time window, count and total of the rows not dropped as late.

    A streaming ``df`` (with arrival number ``seq``) is run over all that it
    holds now, with the same result as a table.  To keep a stream running and
    get each window once it closes, use :func:`sluice.streaming.windows.start_window_report`.
    """
    if df.isStreaming:
        from sluice.streaming.windows import report_of_stream
        rows = df.select("seq", F.col(key).alias("id"), F.col(ts).alias("ts"), F.col(value).alias("vc"))
        return report_of_stream(rows, size, delay).withColumnRenamed("id", key)
    tagged = classify_rows(df, size, delay, 0, ts=ts, **kw)
    return report_columns(window_totals(tagged.where(F.col("class") == ON_TIME), key, value), size, key)
