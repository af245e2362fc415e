"""Event-time windows on a stream with all three outputs: results, revisions and late rows.

A window's result is written by the batch that closes it and names the reading
that did so.  Rows that come within the allowed lateness give a revised result each, and later
ones go to an output of their own.  Totals of a window are carried between batches
until no row can revise it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.lateness import (LATE_ACCEPTED, ON_TIME, TOO_LATE, bound_timestamp, lateness_class, window_end_seconds,
                                       window_start_seconds, window_totals)
from sluice.operators.prefix import Scan, chunk_width, ordered_scan
from sluice.streaming.carried import read_carried, read_output, start_carrying

SCHEMAS = {"latest": "M bigint", "totals": "id string, ws bigint, n bigint, sum_vc bigint, closed boolean"}
OUTPUTS = {"results": "result", "revisions": "revision", "late": "late"}


def _passed(time: Column, start: str, behind: int) -> Column:
    """Whether ``time`` is ``behind`` seconds or more past the window's start."""
    return F.coalesce(time >= F.try_add(start, F.lit(behind)), F.lit(False))


def _row(df: DataFrame, size: int, emitted_by: Column) -> DataFrame:
    return df.select("id", bound_timestamp(F.col("ws")).alias("window_start"), bound_timestamp(window_end_seconds(F.col("ws"), size)).alias("window_end"),
                     emitted_by.cast("bigint").alias("emitted_by"), "n", "sum_vc")


def _closed_by(tagged: DataFrame, windows: DataFrame, size: int, delay: int) -> DataFrame:
    """The first arrival that closes each window: ``ws, emitted_by``.

    Every row closes all windows up to some start.  So each window looks for the
    least ``seq`` at its own start and all later ones: a scan over distinct starts.
    """
    reached = F.try_subtract("ts", F.lit(size + delay))
    closers = tagged.select(window_start_seconds(reached, size).alias("ws"), "seq").where(F.col("ws").isNotNull())
    points = closers.unionByName(windows.select("ws", F.lit(None).cast("bigint").alias("seq"))).groupBy("ws").agg(F.min("seq").alias("seq"))
    latest_first = points.withColumn("back", F.bitwise_not("ws"))
    return ordered_scan(latest_first, [], ["back"], [Scan("emitted_by", "min", F.col("seq"))], width=100_000 * size).select("ws", "emitted_by")


def start_window_revisions(readings: DataFrame, sink: str, checkpoint: str, size: int = 15, delay: int = 3, lateness: int = 2,
                           trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Count and total level per sensor and window of streamed readings (``seq, id, ts, vc``, none null)."""

    def step(batch, before, keep):
        last = batch.select(F.col("ts").alias("M")).unionByName(before["latest"]).agg(F.max("M")).first()[0]
        now, width = F.lit(last).cast("bigint"), chunk_width(batch, "seq")
        tagged = ordered_scan(batch, [], ["seq"], [Scan("M", "max", F.col("ts"), inclusive=False)], width=width, carried=before["latest"])
        tagged = tagged.withColumn("ws", window_start_seconds("ts", size))
        tagged = keep(tagged.withColumn("class", lateness_class(F.col("M"), window_end_seconds(F.col("ws"), size), delay, lateness)))
        on_time, accepted, late = (tagged.where(F.col("class") == kind) for kind in (ON_TIME, LATE_ACCEPTED, TOO_LATE))

        def added(totals: DataFrame, rows: DataFrame) -> DataFrame:
            return (totals.unionByName(window_totals(rows).withColumn("closed", F.lit(False))).groupBy("id", "ws")
                    .agg(F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc"), F.bool_or("closed").alias("closed")))

        # The latest time never falls, so all on-time rows of a window come before its accepted ones.
        # Their totals are the results, and the revisions and the carried totals go on from them.
        first = keep(added(before["totals"], on_time))
        closing = first.where(~F.col("closed") & _passed(now, "ws", size + delay))
        results = closing.join(_closed_by(tagged, closing, size, delay), "ws")
        revised = first.join(accepted.select("id", "ws").distinct(), ["id", "ws"], "left_semi")
        running = ordered_scan(accepted.select("seq", "id", "ws", "vc"), ["id", "ws"], ["seq"],
                               [Scan("n", "count"), Scan("sum_vc", "sum", F.col("vc").cast("bigint"))], width=width, carried=revised)
        late = late.select("seq", "id", "ws", F.lit(1).cast("bigint").alias("n"), F.col("vc").cast("bigint").alias("sum_vc"))
        totals = added(first, accepted).where(~_passed(now, "ws", size + delay + lateness))
        # Written in this order: a kept table is computed anew by each of several reads that begin together,
        # so the first output reads only the tagged rows, once, and the second reads the totals once.
        outputs = {"late": _row(late, size, F.col("seq")), "revisions": _row(running, size, F.col("seq")),
                   "results": _row(results, size, F.col("emitted_by"))}
        latest = batch.sparkSession.range(0, 1, 1, 1).select(now.alias("M"))
        return {"latest": latest, "totals": totals.withColumn("closed", _passed(now, "ws", size + delay))}, outputs

    return start_carrying(readings.select("seq", "id", "ts", "vc"), step, SCHEMAS, sink, checkpoint, trigger, seconds)


def read_window_revisions(spark: SparkSession, sink: str, checkpoint: str, size: int = 15) -> DataFrame:
    """All outputs by ``kind``, with the windows that no reading has closed yet (``emitted_by`` null)."""
    still_open = _row(read_carried(spark, checkpoint, "totals", SCHEMAS["totals"], clock="latest").where("not closed"), size, F.lit(None))
    found = still_open.withColumn("kind", F.lit("result"))
    for name, kind in OUTPUTS.items():
        found = found.unionByName(read_output(spark, sink, name).withColumn("kind", F.lit(kind)))
    return found.select("kind", "id", "window_start", "window_end", "emitted_by", "n", "sum_vc")
