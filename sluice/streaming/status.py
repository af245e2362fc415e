"""A status table of all sensors, kept up to date from the reading stream, and its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.prefix import Scan, ordered_scan
from sluice.streaming.carried import read_carried, start_carrying

SCHEMA = ("id string, n bigint, last_seq bigint, last_ts bigint, last_vc int, sum_vc bigint, max_vc int, "
          "n_alerts bigint, last_alert_seq bigint")


def start_sensor_status(readings: DataFrame, sink: str, checkpoint: str, threshold: int = 10, initial: int = 0,
                        trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Follow streamed readings (``seq, id, ts, vc``, none null).

    A reading alerts if its level differs by more than ``threshold`` from the
    sensor's previous one (``initial`` for the first).  Alerts go to
    ``<sink>/alerts``, each once; :func:`read_sensor_status` gives the table.
    """

    def step(batch, before, keep):
        known = before["status"]
        rows = ordered_scan(batch, ["id"], ["seq"], [Scan("previous", "previous", F.col("vc"))],
                            carried=known.select("id", F.col("last_vc").alias("previous")))
        rows = rows.withColumn("previous", F.coalesce("previous", F.lit(initial).cast("int")))
        rows = keep(rows.withColumn("jump", F.abs(F.col("vc").cast("bigint") - F.col("previous"))))
        alert = F.col("jump") > threshold
        new = rows.groupBy("id").agg(
            F.count("*").alias("n"), F.max("seq").alias("last_seq"), F.max_by("ts", "seq").alias("last_ts"), F.max_by("vc", "seq").alias("last_vc"),
            F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.max("vc").alias("max_vc"),
            F.count(F.when(alert, 1)).alias("n_alerts"), F.max(F.when(alert, F.col("seq"))).alias("last_alert_seq"))
        status = known.unionByName(new).groupBy("id").agg(
            F.sum("n").alias("n"), F.max("last_seq").alias("last_seq"), F.max_by("last_ts", "last_seq").alias("last_ts"),
            F.max_by("last_vc", "last_seq").alias("last_vc"), F.sum("sum_vc").alias("sum_vc"), F.max("max_vc").alias("max_vc"),
            F.sum("n_alerts").alias("n_alerts"), F.max("last_alert_seq").alias("last_alert_seq"))
        return {"status": status}, {"alerts": rows.where(alert).select("seq", "id", "ts", "vc", "previous", "jump")}

    return start_carrying(readings.select("seq", "id", "ts", "vc"), step, {"status": SCHEMA}, sink, checkpoint, trigger, seconds)


def read_sensor_status(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per sensor as of the newest batch."""
    return read_carried(spark, checkpoint, "status", SCHEMA)
