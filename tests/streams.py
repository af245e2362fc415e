"""Feeding tables to file streams in arrival order, a few files at a time."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"sluice-{prefix}-")


def stage(df: DataFrame, path: str, parts: int, order: str, start: int = 0,
          stop: int | None = None) -> None:
    """Append ``df`` to ``path`` as one file per ``order`` range, oldest range first."""
    stats = df.agg(F.min(order), F.max(order)).first()
    lo, hi = stats[0], stats[1]
    width = (hi - lo) // parts + 1
    for i in range(start, parts if stop is None else stop):
        part = df.where((F.col(order) >= lo + i * width) & (F.col(order) < lo + (i + 1) * width))
        part.coalesce(1).write.mode("append").parquet(path)


def read_stream(spark, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(path)


def drain(query, timeout: int = 180) -> None:
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
        raise AssertionError("stream did not finish in time")
    if query.exception():
        raise query.exception()
