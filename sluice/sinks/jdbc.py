"""Appending rows to a database table through JDBC, in batches, safely replayable.

``append_batches`` writes with Spark's JDBC writer (``batchsize`` rows per
statement batch, one transaction per partition).  On a stream it runs in
``foreachBatch``: each committed micro-batch leaves a marker in the
checkpoint folder, and a replayed batch whose marker exists is skipped, so
the table never receives a batch twice.  A unique key in the target table
(for example the record's ``seq``) closes the remaining gap of a failure
between the database commit and the marker.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame

from pyspark.errors import AnalysisException


def jdbc_writer(url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 100, retries: int = 3, backoff: float = 1.0
                ) -> Callable[[DataFrame], None]:
    """A function that appends a DataFrame to ``table``, retrying a failed write."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))

    def write(df: DataFrame) -> None:
        for attempt in range(retries + 1):
            try:
                df.write.mode("append").jdbc(url, table, properties=props)
                return
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff * (2 ** attempt))

    return write


def replay_safe(write: Callable[[DataFrame], None], marker_dir: str
                ) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer for ``foreachBatch`` so a batch id is written at most once.

    Committed batch ids are kept in a small parquet log under ``marker_dir``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            done = spark.read.parquet(marker_dir).where(f"id = {int(batch_id)}").count() > 0
        except AnalysisException:
            done = False
        if done:
            return
        write(batch)
        spark.createDataFrame([(batch_id,)], "id bigint").write.mode("append").parquet(marker_dir)

    return run


def append_batches(df: DataFrame, write: Callable[[DataFrame], None],
                   checkpoint: str | None = None, trigger_seconds: int = 3):
    """Append a table now, or start a stream that appends each micro-batch.

    The stream flushes every ``trigger_seconds`` (the batch interval) and is
    replay safe through markers under ``checkpoint``.
    """
    if not df.isStreaming:
        write(df)
        return None
    return (df.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(replay_safe(write, f"{checkpoint}/written"))
            .trigger(processingTime=f"{trigger_seconds} seconds").start())
