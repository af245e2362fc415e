"""Exact per-row lateness on a stream, independent of micro-batch sizes.

Spark's watermark advances only between micro-batches, so a stream's idea of
"late" depends on how rows were batched.  This tagger reproduces the table
rule exactly: each micro-batch computes, for every row, the largest event
time among earlier arrivals (within the batch by the chunked scan, plus the
maximum carried from earlier batches), classifies the row, and writes the
tagged rows to ``<sink>/batch=<id>``.  The carried maximum is a small log
next to the checkpoint, keyed by batch id, so a replayed batch sees the same
input state and overwrites its own output.

The tagged rows carry everything the window jobs need:
:func:`sluice.plans.lateness.window_revisions` over them gives the
allowed-lateness revisions, and their ``too_late`` rows are the late output.

Micro-batches must arrive in arrival order (every row of a batch arrived
after every row of earlier batches), as with a file stream of ordered files
or a single ordered topic partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.lateness import lateness_class, window_end_seconds, window_start_seconds
from sluice.operators.prefix import Scan, ordered_scan


def carried_max(spark: SparkSession, log: str, batch_id: int) -> int | None:
    """Largest event time of all batches before ``batch_id``."""
    try:
        row = (spark.read.parquet(log).where(F.col("batch") < batch_id)
               .agg(F.max("m")).first())
        return row[0] if row else None
    except AnalysisException:
        return None


def log_max(batch: DataFrame, log: str, batch_id: int, carried: int | None, ts: str = "ts") -> int | None:
    """Log and return the largest event time up to and including this batch."""
    top = batch.agg(F.max(ts)).first()[0]
    best = max((v for v in (carried, top) if v is not None), default=None)
    if best is not None:
        batch.sparkSession.createDataFrame([(batch_id, int(best))], "batch bigint, m bigint").write.mode("append").parquet(log)
    return best


def tag_batch(batch: DataFrame, carried, size: int, delay: int, lateness: int,
              ts: str = "ts", order: str = "seq") -> DataFrame:
    """Classify one micro-batch given the largest event time of all earlier batches."""
    within = ordered_scan(batch, [], [order], [Scan("__m", "max", F.col(ts), inclusive=False)])
    m = F.greatest(F.col("__m"), F.lit(carried).cast("bigint")) if carried is not None else F.col("__m")
    ws = window_start_seconds(F.col(ts), size)
    return (within.withColumn("M", m).drop("__m")
            .withColumn("ws", ws).withColumn("we", window_end_seconds(F.col("ws"), size))
            .withColumn("class", lateness_class(F.col("M"), F.col("we"), delay, lateness)))


def start_lateness_tagger(rows: DataFrame, sink: str, checkpoint: str, size: int = 15,
                          delay: int = 3, lateness: int = 2, ts: str = "ts",
                          order: str = "seq", trigger: str | None = None) -> StreamingQuery:
    """Tag every streamed row on_time / late_accepted / too_late, exactly as on a table."""
    log = f"{checkpoint.rstrip('/')}/carried_max"

    def run(batch: DataFrame, batch_id: int) -> None:
        carried = carried_max(batch.sparkSession, log, batch_id)
        batch = batch.persist()
        tagged = tag_batch(batch, carried, size, delay, lateness, ts, order)
        tagged.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
        log_max(batch, log, batch_id, carried, ts)
        batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    return writer.start()
