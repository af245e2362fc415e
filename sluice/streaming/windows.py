"""Event-time windows on a stream: exact, and written as they close.

Spark moves its own watermark only between micro-batches, so which rows it
takes for late depends on how they were batched.  Here every row meets the
same test as on a table: its window is still open if no earlier arrival is
past the window's end plus the delay.  Between batches the job carries the
largest event time and the totals of the open windows, as a table kept in
versions under the checkpoint folder.  Once the largest event time passes a
window's end plus the delay, nothing more can count for it, and the batch
writes it to ``<sink>/batch=<id>``.  A replayed batch starts from the version
before it and overwrites what it wrote.

Micro-batches must arrive in arrival order, as from a folder of ordered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.lateness import ON_TIME, report_columns, window_totals
from sluice.session import scratch_path
from sluice.sinks.tables import latest_number, latest_version, log_version
from sluice.streaming.lateness import carried_max, log_max, tag_batch

OPEN_SCHEMA = "id string, ws bigint, n bigint, sum_vc bigint, closed boolean"
REPORT_SCHEMA = "id string, window_start timestamp, window_end timestamp, n bigint, sum_vc bigint, batch bigint"


def _totals(spark: SparkSession, version: str, closed: bool) -> DataFrame:
    rows = spark.read.schema(OPEN_SCHEMA).parquet(version)
    return rows.where(F.col("closed") == closed).drop("closed")


def close_windows(batch: DataFrame, batch_id: int, sink: str, checkpoint: str, size: int, delay: int) -> None:
    """Count a batch of readings (``seq, id, ts, vc``) and write the windows that it closes."""
    spark, state, log = batch.sparkSession, f"{checkpoint}/open_windows", f"{checkpoint}/carried_max"
    carried = carried_max(spark, log, batch_id)
    totals = window_totals(tag_batch(batch, carried, size, delay, 0).where(F.col("class") == ON_TIME))
    if previous := latest_version(spark, state, before=batch_id):
        totals = (_totals(spark, previous, closed=False).unionByName(totals).groupBy("id", "ws")
                  .agg(F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc")))
    latest = log_max(batch, log, batch_id, carried)
    closed = F.lit(False) if latest is None else F.col("ws") <= F.lit(max(latest - size - delay, -(1 << 63)))
    version = f"{state}/version={batch_id}"
    totals.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed").parquet(version)
    report_columns(_totals(spark, version, closed=True), size).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    log_version(spark, state, batch_id)


def start_window_report(readings: DataFrame, sink: str, checkpoint: str, size: int = 15, delay: int = 3,
                        trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Per sensor and event-time window, count and total level of streamed readings."""
    sink, checkpoint = sink.rstrip("/"), checkpoint.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        close_windows(batch, batch_id, sink, checkpoint, size, delay)

    return _started(readings.select("seq", "id", "ts", "vc"), run, checkpoint, trigger, seconds)


def start_line_window_report(lines: DataFrame, sink: str, rejects: str, checkpoint: str, size: int = 15,
                             delay: int = 3, trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """The same report from raw reading lines; bad lines go to ``rejects`` with their reason."""
    from sluice.functions.lines import bad_lines, good_lines, parse_lines

    sink, rejects, checkpoint = sink.rstrip("/"), rejects.rstrip("/"), checkpoint.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        bad_lines(parsed).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        close_windows(good_lines(parsed), batch_id, sink, checkpoint, size, delay)
        parsed.unpersist()

    return _started(lines.select("seq", "line"), run, checkpoint, trigger, seconds)


def _started(rows: DataFrame, run, checkpoint: str, trigger: str | None, seconds: int) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    when = {"availableNow": True} if trigger == "availableNow" else {"processingTime": f"{seconds} seconds"}
    return writer.trigger(**when).start()


def write_open_windows(spark: SparkSession, sink: str, checkpoint: str, size: int = 15) -> None:
    """At the end of a bounded input, write the windows that no later reading has closed.

    They take the folder of the batch that would come next.  If the stream goes
    on after all, that batch replaces them, and they are written once they close.
    """
    state = f"{checkpoint.rstrip('/')}/open_windows"
    last = latest_number(spark, state)
    if last is not None:
        rest = _totals(spark, f"{state}/version={last}", closed=False)
        report_columns(rest, size).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={last + 1}")


def read_window_report(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(sink).drop("batch")


def report_of_stream(readings: DataFrame, size: int, delay: int) -> DataFrame:
    """Run the report over all that a stream holds now, and read it back."""
    from sluice.streaming.jobs import drain

    spark = readings.sparkSession
    sink, checkpoint = scratch_path(spark, "window-report"), scratch_path(spark, "window-report-ck")
    drain(start_window_report(readings, sink, checkpoint, size, delay, trigger="availableNow"))
    write_open_windows(spark, sink, checkpoint, size)
    return read_window_report(spark, sink)
