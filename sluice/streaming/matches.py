"""Matching two live mark streams within a few seconds, with an outcome for every mark.

A mark waits while a partner can still come: until both streams have moved past
its time by the interval and the allowed disorder.  Then its outcome is written, and
the mark leaves the state.  Partners are counted by key and time on each side, so
a key with very many marks is never paired with itself to be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.joins import LEFT, RIGHT, interval_pairs
from sluice.operators.prefix import Scan, ordered_scan
from sluice.streaming.carried import read_carried, read_output, start_carrying

_MARK = "side string, seq bigint, k string, ts bigint"
SCHEMAS = {"latest": "M_left bigint, M_right bigint", "waiting": _MARK, "counts": "side string, k string, ts bigint, n bigint"}


def _outcomes(marks: DataFrame, counts: DataFrame, within: int) -> DataFrame:
    """Marks with the number of partners on the other side."""
    other = F.when(F.col("side") == LEFT, RIGHT).otherwise(LEFT)
    near = counts.select(other.alias("side"), "k", F.explode(F.array(*(F.try_add("ts", F.lit(d)) for d in range(-within, within + 1)))).alias("ts"), "n")
    partners = near.groupBy("side", "k", "ts").agg(F.sum("n").alias("n_partners"))
    found = marks.join(partners, ["side", "k", "ts"], "left").withColumn("n_partners", F.coalesce("n_partners", F.lit(0)).cast("bigint"))
    return found.select("side", "seq", "k", "ts", F.when(F.col("n_partners") > 0, "matched").otherwise("unmatched").alias("outcome"), "n_partners")


def start_mark_matching(left: DataFrame, right: DataFrame, sink: str, checkpoint: str, within: int = 2, delay: int = 3,
                        trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Match marks (``seq, k, ts``) of equal key whose times differ by at most ``within`` seconds.

    ``seq`` is one arrival order over both streams.  A mark is late if both
    streams had reached a time more than ``delay`` seconds after its own.  Outputs: ``pairs``,
    ``outcomes``, ``late_left`` and ``late_right``.  Marks without key or time are ignored.
    """
    sides = [df.where("k is not null and ts is not null").select(F.lit(side).alias("side"), "seq", "k", "ts") for side, df in ((LEFT, left), (RIGHT, right))]

    def step(batch, before, keep):
        reached = [F.when(F.col("side") == side, F.col("ts")) for side in (LEFT, RIGHT)]
        names = ["M_left", "M_right"]
        latest = batch.select(*(r.alias(n) for r, n in zip(reached, names))).unionByName(before["latest"]).agg(*(F.max(n).alias(n) for n in names))
        now = latest.first()
        tagged = ordered_scan(batch, [], ["seq"], [Scan(n, "max", r, inclusive=False) for r, n in zip(reached, names)], carried=before["latest"])
        limit = F.when(F.col("M_left").isNotNull() & F.col("M_right").isNotNull(), F.try_subtract(F.least(*names), F.lit(delay)))
        tagged = keep(tagged.withColumn("late", F.coalesce(F.col("ts") < limit, F.lit(False))).select("side", "seq", "k", "ts", "late"))
        new = tagged.where("not late").drop("late")
        marks = before["waiting"].withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
        counts = before["counts"].unionByName(new.groupBy("side", "k", "ts").agg(F.count("*").alias("n"))).groupBy("side", "k", "ts").agg(F.sum("n").alias("n"))
        # Nothing that still comes on time can reach marks before this time.
        done = None if None in now else max(min(now) - delay - within, -(1 << 63))
        over = F.lit(False) if done is None else F.col("ts") < done
        needed = F.lit(True) if done is None else F.col("ts") >= max(done - within, -(1 << 63))
        l = marks.where(F.col("side") == LEFT).select("k", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"), F.col("new").alias("left_new"))
        r = marks.where(F.col("side") == RIGHT).select("k", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"), F.col("new").alias("right_new"))
        pairs = interval_pairs(l, r, -within, within).where("left_new or right_new").drop("left_new", "right_new")
        late = tagged.where("late").drop("late")
        outputs = {"pairs": pairs, "outcomes": _outcomes(marks.drop("new").where(over), counts, within),
                   "late_left": late.where(F.col("side") == LEFT), "late_right": late.where(F.col("side") == RIGHT)}
        return {"latest": latest, "waiting": marks.drop("new").where(~over), "counts": counts.where(needed)}, outputs

    return start_carrying(sides[0].unionByName(sides[1]), step, SCHEMAS, sink, checkpoint, trigger, seconds)


def read_mark_outcomes(spark: SparkSession, sink: str, checkpoint: str, within: int = 2) -> DataFrame:
    """The outcome of every mark; those that still wait are judged by what has come so far."""
    waiting, counts = (read_carried(spark, checkpoint, name, SCHEMAS[name], clock="latest") for name in ("waiting", "counts"))
    late = [read_output(spark, sink, name).select("*", F.lit("late").alias("outcome"), F.lit(0).cast("bigint").alias("n_partners"))
            for name in ("late_left", "late_right")]
    return reduce(DataFrame.unionByName, late, read_output(spark, sink, "outcomes").unionByName(_outcomes(waiting, counts, within)))
