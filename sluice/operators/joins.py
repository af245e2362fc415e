"""Keyed joins of two event streams: full history, tumbling window, interval, interval with late outputs.

All are inner joins on a key that keep every combination.  Lateness follows
a two-input watermark: for each row, ``M_left`` and ``M_right`` are the
largest event times among earlier-arriving rows of each input (any key),
and a row is classified against the smaller of the two.  Both come from one
chunked prefix scan over the union of the inputs in arrival order.

The interval join never joins on the key alone: rows are bucketed by time,
the right side is copied into the (at most two) buckets its range touches,
and the equi-join runs on ``(key, bucket)`` followed by the exact range test.
A key with many rows is thus split by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.lateness import bound_timestamp, window_start_seconds
from sluice.operators.prefix import Scan, ordered_scan

LEFT, RIGHT = "left", "right"


def with_side_maxima(left: DataFrame, right: DataFrame, key: str = "k", ts: str = "ts",
                     order: str = "seq") -> DataFrame:
    """Union of both inputs (``side`` column) with ``M_left``/``M_right`` over earlier arrivals."""
    both = (left.withColumn("side", F.lit(LEFT))
            .unionByName(right.withColumn("side", F.lit(RIGHT)), allowMissingColumns=True))
    side = F.col("side")
    scans = [Scan("M_left", "max", F.when(side == LEFT, F.col(ts)), inclusive=False),
             Scan("M_right", "max", F.when(side == RIGHT, F.col(ts)), inclusive=False)]
    return ordered_scan(both, [], [order], scans)


def _both_known(df: DataFrame) -> Column:
    return F.col("M_left").isNotNull() & F.col("M_right").isNotNull()


def _watermark(df: DataFrame) -> Column:
    return F.least(F.col("M_left"), F.col("M_right"))


def _sides(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (tagged.where(F.col("side") == LEFT), tagged.where(F.col("side") == RIGHT))


def full_history_join(left: DataFrame, right: DataFrame, key: str = "k") -> DataFrame:
    """Every left row with every right row of the same non-null key, regardless of time."""
    l = left.select(F.col(key), F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"))
    r = right.select(F.col(key), F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
                     F.col("n").alias("right_n"))
    return l.join(r, key, "inner")


def tumbling_window_join(left: DataFrame, right: DataFrame, size: int, key: str = "k") -> DataFrame:
    """Pairs with equal key in the same ``size``-second event-time window, late rows dropped.

    A row is late when both maxima exist and its window end is at or below
    the smaller one.
    """
    valid = F.col(key).isNotNull() & F.col("ts").isNotNull()
    tagged = with_side_maxima(left.where(valid), right.where(valid))
    tagged = tagged.withColumn("ws", window_start_seconds("ts", size))
    ended = F.coalesce(F.try_add("ws", F.lit(size)) <= _watermark(tagged), F.lit(False))  # no end: beyond all times
    on_time = tagged.where(~(_both_known(tagged) & ended))
    l, r = _sides(on_time)
    l = l.select(key, "ws", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"))
    r = r.select(key, "ws", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
                 F.col("n").alias("right_n"))
    return (l.join(r, [key, "ws"], "inner")
            .select(key, bound_timestamp(F.col("ws")).alias("window_start"), "left_seq", "left_ts",
                    "right_seq", "right_ts", "right_n"))


def interval_pairs(l: DataFrame, r: DataFrame, lower: int, upper: int, key: str = "k",
                   bucket: int = 60) -> DataFrame:
    """Pairs with equal key and ``l.ts + lower <= r.ts <= l.ts + upper`` (both inclusive).

    ``l`` has ``key, left_seq, left_ts``; ``r`` has ``key, right_seq,
    right_ts, right_n``.  Each left row sits in one time bucket; each right
    row is copied to every bucket a matching left row could sit in.
    """
    lb = l.withColumn("__b", F.floor(F.col("left_ts") / F.lit(bucket)))
    first = F.floor((F.col("right_ts") - F.lit(upper)) / F.lit(bucket))
    last = F.floor((F.col("right_ts") - F.lit(lower)) / F.lit(bucket))
    rb = r.withColumn("__b", F.explode(F.sequence(first, last)))
    cond = ((F.col("right_ts") >= F.col("left_ts") + F.lit(lower))
            & (F.col("right_ts") <= F.col("left_ts") + F.lit(upper)))
    return lb.join(rb, [key, "__b"], "inner").where(cond).drop("__b")


def interval_join(left: DataFrame, right: DataFrame, lower: int = -2, upper: int = 2,
                  key: str = "k") -> DataFrame:
    """Interval join; rows behind both inputs' maxima (``ts < min(M_left, M_right)``) are dropped."""
    valid = F.col(key).isNotNull() & F.col("ts").isNotNull()
    tagged = with_side_maxima(left.where(valid), right.where(valid))
    on_time = tagged.where(~(_both_known(tagged) & (F.col("ts") < _watermark(tagged))))
    l, r = _sides(on_time)
    pairs = interval_pairs(
        l.select(key, F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts")),
        r.select(key, F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
                 F.col("n").alias("right_n")), lower, upper, key)
    return pairs.select(key, "left_seq", "left_ts", "right_seq", "right_ts", "right_n")


def interval_join_with_late(left: DataFrame, right: DataFrame, lower: int = -2, upper: int = 2,
                            delay: int = 3, key: str = "k") -> dict[str, DataFrame]:
    """Interval join under a ``delay``-second disorder bound, with one late output per side.

    A row is late when both maxima exist and ``ts < min(M_left, M_right) - delay``.
    Returns ``matched``, ``left_late`` and ``right_late``.
    """
    valid = F.col(key).isNotNull() & F.col("ts").isNotNull()
    tagged = with_side_maxima(left.where(valid), right.where(valid))
    late = _both_known(tagged) & (F.col("ts") < _watermark(tagged) - F.lit(delay))
    tagged = tagged.withColumn("late", late)
    l, r = _sides(tagged)
    lcols = [key, F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts")]
    rcols = [key, F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
             F.col("n").alias("right_n")]
    matched = interval_pairs(l.where(~F.col("late")).select(*lcols),
                             r.where(~F.col("late")).select(*rcols), lower, upper, key)
    return {"matched": matched,
            "left_late": l.where(F.col("late")).select(*lcols),
            "right_late": r.where(F.col("late")).select(*rcols)}
