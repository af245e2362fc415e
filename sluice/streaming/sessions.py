"""Activity sessions on a live stream, each written once, when it has ended.

Sessions follow wall-clock arrival, which never goes back along ``seq``.  A
session has ended when the stream has moved on by more than the gap since its last
event.  Until then its totals are carried from batch to batch, so neither
batch sizes nor a restart split, repeat or lose one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.prefix import Scan, chunk_width, ordered_scan
from sluice.operators.running import jump_alerts
from sluice.streaming.carried import Keep, read_carried, read_output, start_carrying

CLOCK = "latest bigint"
COUNTS = "id string, opened bigint, last bigint, n bigint, sum_vc bigint"
INCIDENTS = "id string, opened bigint, last bigint, n_alerts bigint, max_jump bigint"
LEVELS = "id string, seq bigint, vc int"


def grown_sessions(events: DataFrame, still_open: DataFrame, gap: int, width: int, keep: Keep,
                   merge: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Open sessions continued by ``events`` (``id, seq, at`` and the totals in ``merge``), and the new ones.

    ``at`` and the sessions' ``opened`` and ``last`` are microseconds.  A pause of exactly
    ``gap`` seconds does not end a session.  ``merge`` names the function that adds up each total.
    """
    rows = ordered_scan(events, ["id"], ["seq"], [Scan("before", "previous", F.col("at"))], width=width,
                        carried=still_open.select("id", F.col("last").alias("before")))
    begins = F.coalesce(F.col("at") - F.col("before") > gap * 1_000_000, F.lit(True)).cast("int")
    # Session 0 is the one that was open before these events.
    numbered = ordered_scan(keep(rows.withColumn("begins", begins)), ["id"], ["seq"], [Scan("session", "sum", F.col("begins"))], width=width)
    parts = numbered.select("id", "session", F.col("at").alias("opened"), F.col("at").alias("last"), *merge)
    parts = parts.unionByName(still_open.withColumn("session", F.lit(0).cast("bigint")))
    return parts.groupBy("id", "session").agg(F.min("opened").alias("opened"), F.max("last").alias("last"),
                                              *(f(name).alias(name) for name, f in merge.items())).drop("session")


def _moved_on(batch: DataFrame, before: DataFrame, gap: int) -> tuple[DataFrame, Column]:
    """The latest arrival so far, and whether a session has ended by it."""
    latest = batch.select(F.col("at").alias("latest")).unionByName(before).agg(F.max("latest").alias("latest"))
    return latest, F.coalesce(F.lit(latest.first()[0]).cast("bigint") - F.col("last") > gap * 1_000_000, F.lit(False))


def _arrivals(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "id", "vc", F.unix_micros("ingest_time").alias("at"))


def start_sessions(readings: DataFrame, sink: str, checkpoint: str, gap: int = 5, trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Count and total level of each sensor's sessions of activity (``seq, id, vc, ingest_time``, none null)."""

    def step(batch, before, keep):
        events = batch.select("id", "seq", "at", F.lit(1).cast("bigint").alias("n"), F.col("vc").cast("bigint").alias("sum_vc"))
        found = keep(grown_sessions(events, before["open"], gap, chunk_width(batch, "seq"), keep, {"n": F.sum, "sum_vc": F.sum}))
        latest, ended = _moved_on(batch, before["clock"], gap)
        return {"clock": latest, "open": found.where(~ended)}, {"sessions": found.where(ended)}

    return start_carrying(_arrivals(readings), step, {"clock": CLOCK, "open": COUNTS}, sink, checkpoint, trigger, seconds)


def start_alert_incidents(readings: DataFrame, sink: str, checkpoint: str, gap: int = 5, threshold: int = 10, initial: int = 0,
                          trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Bundle each sensor's jump alerts into incidents (``seq, id, vc, ingest_time``, none null).

    What an alert is stands at :func:`sluice.operators.running.jump_alerts`.  Alerts belong to one incident
    while each comes at most ``gap`` seconds after the one before.
    """

    def step(batch, before, keep):
        width = chunk_width(batch, "seq")
        alerts = jump_alerts(batch, threshold=threshold, initial=initial, width=width,
                             carried=before["levels"].select("id", F.col("vc").alias("previous")))
        events = alerts.select("id", "seq", "at", F.lit(1).cast("bigint").alias("n_alerts"), F.col("jump").alias("max_jump"))
        found = keep(grown_sessions(events, before["open"], gap, width, keep, {"n_alerts": F.sum, "max_jump": F.max}))
        latest, ended = _moved_on(batch, before["clock"], gap)
        levels = before["levels"].unionByName(batch.select("id", "seq", "vc")).groupBy("id").agg(
            F.max("seq").alias("seq"), F.max_by("vc", "seq").alias("vc"))
        return {"clock": latest, "levels": levels, "open": found.where(~ended)}, {"incidents": found.where(ended)}

    return start_carrying(_arrivals(readings), step, {"clock": CLOCK, "levels": LEVELS, "open": INCIDENTS}, sink, checkpoint, trigger, seconds)


def _all(spark: SparkSession, sink: str, checkpoint: str, name: str, schema: str) -> DataFrame:
    return read_output(spark, sink, name).unionByName(read_carried(spark, checkpoint, "open", schema, clock="clock"))


def read_sessions(spark: SparkSession, sink: str, checkpoint: str, gap: int = 5) -> DataFrame:
    """All sessions, also those still open; ``session_end`` is ``gap`` seconds after the last event."""
    return _all(spark, sink, checkpoint, "sessions", COUNTS).select(
        "id", F.timestamp_micros("opened").alias("session_start"), F.timestamp_micros(F.col("last") + gap * 1_000_000).alias("session_end"), "n", "sum_vc")


def read_alert_incidents(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """All incidents, also those still open."""
    return _all(spark, sink, checkpoint, "incidents", INCIDENTS).select(
        "id", F.timestamp_micros("opened").alias("opened"), F.timestamp_micros("last").alias("last_alert"), "n_alerts", "max_jump")
