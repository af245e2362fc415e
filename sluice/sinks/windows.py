"""A published table of window totals that is put right when more is known.

Corrections are versions beside the first one, ``<path>/version=<n>``, and hold
only the windows that were wrong.  Readers take each window's newest totals.
A run that fails half-way leaves a version that nobody reads and the next run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lateness import window_start_seconds, window_totals
from sluice.sinks.tables import latest_number, log_version

TOTALS = "id string, ws bigint, n bigint, sum_vc bigint"


def publish_windows(totals: DataFrame, path: str) -> None:
    """Write the first version: count and total level per sensor and window start (``id, ws, n, sum_vc``)."""
    totals.select("id", "ws", "n", "sum_vc").write.mode("overwrite").parquet(f"{path}/version=0")
    log_version(totals.sparkSession, path, 0)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The published totals with all corrections so far."""
    versions = spark.read.schema(f"{TOTALS}, version int").parquet(path).where(F.col("version") <= latest_number(spark, path))
    newest = versions.groupBy("id", "ws").agg(F.max_by(F.struct("n", "sum_vc"), "version").alias("t"))
    return newest.select("id", "ws", "t.n", "t.sum_vc")


def correct_windows(spark: SparkSession, path: str, readings: DataFrame, size: int = 15) -> DataFrame:
    """Write the right totals of all wrong windows, and return them beside the published ones.

    Every reading counts once, however late it came and however often it was
    delivered: those equal in ``id``, ``ts`` and ``vc`` are one.  A second run finds nothing to change.
    """
    right = window_totals(readings.select("id", "ts", "vc").distinct().withColumn("ws", window_start_seconds("ts", size)))
    published = read_windows(spark, path).select("id", "ws", F.col("n").alias("published_n"), F.col("sum_vc").alias("published_sum"))
    both = right.join(published, ["id", "ws"], "left").fillna(0, ["published_n", "published_sum"])
    number = latest_number(spark, path) + 1
    both.where("n <> published_n or sum_vc <> published_sum").write.mode("overwrite").parquet(f"{path}/version={number}")
    wrong = spark.read.schema(f"{TOTALS}, published_n bigint, published_sum bigint").parquet(f"{path}/version={number}")
    if not wrong.isEmpty():
        log_version(spark, path, number)
    return wrong
