"""Streaming jobs: sources in, checkpointed queries out.

Every job takes a streaming DataFrame (a Kafka topic or a file stream),
a sink path and a checkpoint folder, and returns the started
``StreamingQuery``.  Restarting with the same checkpoint resumes after the
last committed micro-batch; the sinks used here are exactly-once (file
sinks, and ``foreachBatch`` writers that overwrite one folder per batch id,
so a replayed batch replaces rather than adds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import tokens
from sluice.sinks.archive import write_archive
from sluice.sources.topics import value_text
from sluice.operators.prefix import Scan, ordered_scan
from sluice.sinks.tables import latest_version, log_version

CHECKPOINT_SECONDS = 5


def _trigger(writer, trigger: str | None, seconds: int):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{seconds} seconds")


def _batch_folder_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_word_counts(lines: DataFrame, sink: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Running count per word with state checkpointed every 5 s.

    Each micro-batch's updated counts go to ``<sink>/batch=<id>``, replaced
    if the batch is replayed; :func:`latest_word_counts` reads the current
    counts back.
    """
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_folder_writer(sink)))
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def latest_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of every word written by :func:`start_word_counts`."""
    df = spark.read.parquet(sink)
    return df.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


def start_running_word_counts(lines: DataFrame, sink: str, checkpoint: str,
                              trigger: str | None = None) -> StreamingQuery:
    """Per word occurrence, in arrival order, how often the word has been seen so far.

    Each micro-batch numbers its occurrences per word in ``(seq, pos)``
    order with the chunked prefix scan (a frequent word is split across
    tasks, no Python per row) and adds the word's total from earlier
    batches.  Totals are a per-word table kept in versions under
    ``<checkpoint>/totals``: one version per batch, combined map-side from
    the previous version and the batch's counts.  Rows go to
    ``<sink>/batch=<id>``.  A replayed batch reads the version before it
    and overwrites its own folder and version, so every occurrence is
    written once, with the same count.
    """
    totals = f"{checkpoint.rstrip('/')}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tok = tokens(batch)
        previous = latest_version(spark, totals, before=batch_id)
        scanned = ordered_scan(tok, ["word"], ["seq", "pos"], [Scan("n", "count")])
        counts = tok.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        if previous:
            before = spark.read.parquet(previous)
            scanned = (scanned.join(before.withColumnRenamed("n", "before"), "word", "left")
                       .withColumn("n", F.col("n") + F.coalesce(F.col("before"), F.lit(0))))
            counts = before.unionByName(counts).groupBy("word").agg(F.sum("n").alias("n"))
        scanned.select("seq", "pos", "word", "n").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/batch={batch_id}")
        counts.write.mode("overwrite").parquet(f"{totals}/version={batch_id}")
        log_version(spark, totals, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def start_dedup(readings: DataFrame, sink: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Drop re-delivered readings (equal id, ts, vc), keeping each reading's first arrival.

    A streaming aggregate per reading keeps the earliest ``(seq, ingest_time)``
    and the first and latest micro-batch times it was seen in (the batch
    time is ``current_timestamp()``, fixed per batch and kept in the offset
    log, so a replay sees the same value).  In update mode a reading is new in
    a batch exactly when both times are equal; only those rows are written,
    to ``<sink>/batch=<id>``, replaced if the batch is replayed.  The state is
    Spark's own (no Python per key).
    """
    valid = readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull()
                           & F.col("vc").isNotNull())
    stamped = valid.withColumn("__batch_time", F.current_timestamp())
    agg = (stamped.groupBy("id", "ts", "vc")
           .agg(F.min(F.struct("seq", "ingest_time")).alias("first"),
                F.min("__batch_time").alias("first_seen"), F.max("__batch_time").alias("last_seen")))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select(
            F.col("first.seq").alias("seq"), "id", "ts", "vc",
            F.col("first.ingest_time").alias("ingest_time"))
        new.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def start_relay(records: DataFrame, checkpoint: str, target_path: str | None = None,
                kafka: dict[str, str] | None = None,
                trigger: str | None = None) -> StreamingQuery:
    """Copy a topic so every record arrives exactly once, across restarts.

    Records are identified by their source ``(partition, offset)``; copies
    are dropped, however late they come.  What was seen is kept as ranges of offsets
    (:mod:`sluice.streaming.positions`).  Into files the copy is exactly once: a batch that
    is run again replaces its own folder; :func:`read_relay` gives the records.  Into Kafka (``kafka``
    options with ``kafka.bootstrap.servers`` and ``topic``) Spark's producer is at-least-once, so each record carries
    its source position as key for readers to deduplicate on.
    """
    from sluice.streaming.carried import start_carrying
    from sluice.streaming.positions import SEEN, unseen_records

    def step(batch, before, keep):
        new, seen = unseen_records(batch, before["seen"], keep)
        out = new.where(F.col("value").isNotNull()).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), value_text("value").alias("value"))
        if not kafka:
            return {"seen": seen}, {"records": out}
        key = F.concat_ws("-", F.col("source_partition").cast("string"), F.col("source_offset").cast("string"))
        out.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value")).write.format("kafka").options(**kafka).save()
        return {"seen": seen}, {}

    return start_carrying(records.select("partition", "offset", "value"), step, {"seen": SEEN}, target_path or "", checkpoint, trigger, CHECKPOINT_SECONDS)


def read_relay(spark: SparkSession, target_path: str) -> DataFrame:
    """What the relay has copied into files: ``source_partition, source_offset, value``."""
    from sluice.streaming.carried import read_output
    return read_output(spark, target_path, "records")


def start_archive(records: DataFrame, path: str, checkpoint: str,
                  trigger_seconds: int = 10, trigger: str | None = None) -> StreamingQuery:
    """Archive a topic's values as text lines in dated folders (see :mod:`sluice.sinks.archive`)."""
    lines = records.where(F.col("value").isNotNull()).select(value_text("value").alias("line"))
    return write_archive(lines, path, checkpoint=checkpoint, trigger_seconds=trigger_seconds,
                         available_now=trigger == "availableNow")


def start_change_merge(records: DataFrame, table: str, checkpoint: str,
                       source_table: str = "assy_stock_2h", trigger: str | None = None
                       ) -> StreamingQuery:
    """Merge the change stream of one table into a keyed target table, batch by batch.

    Upserts and deletes are applied in commit order; re-delivered and older
    changes change nothing; a restarted stream resumes after the last
    committed batch (see :func:`sluice.sinks.tables.merge_by_key`).
    """
    from sluice.operators.changes import change_log, envelopes
    from sluice.sinks.tables import merge_by_key
    log = change_log(envelopes(records), source_table)
    writer = (log.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(merge_by_key(records.sparkSession, table)))
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def start_row_history(records: DataFrame, table: str, checkpoint: str, source_table: str = "assy_stock_2h",
                      trigger: str | None = None) -> StreamingQuery:
    """Append the changes of one table; :func:`row_history` reads every version of its rows.

    A change that comes late finds its place when the history is read, and one that
    is delivered again adds nothing.
    """
    from sluice.operators.changes import change_log, envelopes
    log = change_log(envelopes(records), source_table)
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_folder_writer(table.rstrip("/")))
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def row_history(spark: SparkSession, table: str) -> DataFrame:
    """All row versions as of the newest batch."""
    from sluice.operators.changes import row_versions
    return row_versions(spark.read.parquet(table))


def start_step_merge(records: DataFrame, table: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Read the step topic, drop headers, pair steps per test and write merged rows (with JSON).

    Each test's unpaired record is held until its partner arrives.  The held
    records are a table kept in versions under ``<checkpoint>/held`` (at
    most one record per test).  Each micro-batch pairs the held records,
    then its own kept records in ``(partition, offset)`` order, with the
    chunked numbering, so a test with very many records is still spread
    out.  Merged rows go to ``<table>/batch=<id>``.  A replayed batch reads
    the version before it and overwrites its own folder and version.
    """
    from pyspark import StorageLevel
    from sluice.operators.steps import kept_steps, pair_steps_holding, with_json
    held_path = f"{checkpoint.rstrip('/')}/held"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_version(spark, held_path, before=batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out = pair_steps_holding(batch, spark.read.parquet(previous) if previous else None)
            with_json(out["merged"]).write.mode("overwrite").parquet(
                f"{table.rstrip('/')}/batch={batch_id}")
            out["held"].write.mode("overwrite").parquet(f"{held_path}/version={batch_id}")
        finally:
            batch.unpersist()
        log_version(spark, held_path, batch_id)

    writer = (kept_steps(records)["kept"].writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger, CHECKPOINT_SECONDS).start()


def start_line_load(lines: DataFrame, write, rejects: str, checkpoint: str,
                    trigger_seconds: int = 3, trigger: str | None = None) -> StreamingQuery:
    """Parse raw reading lines and append the good rows batch by batch through ``write``.

    Bad lines go to ``<rejects>/batch=<id>`` with seq, line and reason; the job
    never stops on them.  They are written first, so that nothing stands between
    the good rows and their marker (see :mod:`sluice.sinks.jdbc`).
    """
    from sluice.functions.lines import bad_lines, good_lines, parse_lines
    from sluice.sinks.jdbc import replay_safe

    append = replay_safe(write, f"{checkpoint.rstrip('/')}/written")

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        bad_lines(parsed).write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/batch={batch_id}")
        append(good_lines(parsed), batch_id)
        parsed.unpersist()

    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    return _trigger(writer, trigger, trigger_seconds).start()


def start_change_enrichment(records: DataFrame, replies: DataFrame, write, aside: str,
                            checkpoint: str, table: str = "assy_stock_2h",
                            trigger_seconds: int = 2, trigger: str | None = None) -> StreamingQuery:
    """Enrich each created or updated row of the change stream and append its details.

    Per micro-batch: envelopes of ``table`` are split into upserts and
    deletes; upserts are looked up (``replies`` stands for the service) and
    their typed detail rows appended through ``write``; deletes and failed
    lookups go to ``<aside>/batch=<id>`` with a reason.  Batches are replay safe.
    """
    from sluice.functions.json import DETAIL_FIELDS
    from sluice.operators.changes import delete_rows, envelopes, split_changes
    from sluice.plans.changes import enrich_changes
    from sluice.sinks.jdbc import replay_safe

    append = replay_safe(write, f"{checkpoint.rstrip('/')}/written")

    def run(batch: DataFrame, batch_id: int) -> None:
        parts = split_changes(envelopes(batch), table)
        out = enrich_changes(parts["upserts"], replies)
        failed = out["failed"].select("partition", "offset", "request_key", "reason")
        deletes = delete_rows(parts["deletes"]).select(
            "partition", "offset", F.lit(None).cast("string").alias("request_key"),
            F.lit("delete").alias("reason"))
        failed.unionByName(deletes).write.mode("overwrite").parquet(f"{aside.rstrip('/')}/batch={batch_id}")
        append(out["details"].select(*DETAIL_FIELDS), batch_id)

    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(run))
    return _trigger(writer, trigger, trigger_seconds).start()


def drain(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes, and raise its error.

    With ``timeout_seconds`` a query that takes longer is stopped.
    """
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
