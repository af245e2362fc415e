"""Stream forms: equal to the table forms, and unchanged by a stop and restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators import changes as C
from sluice.operators import lateness, udx
from sluice.plans import changes, readings as R
from sluice.plans.udx import KEYED_STATE_SCHEMA, alert_with_top_levels
from sluice.sinks.tables import merge_by_key, read_merged
from sluice.sources.tables import READINGS_SCHEMA, read_table
from sluice.streaming import jobs, windows
from sluice.streaming.state import keyed_process_stream
from tests.streams import drain, new_dir, read_stream, stage


def _freeze(v):
    return tuple(_freeze(x) for x in v) if isinstance(v, (list, tuple)) else v


def _rows(df):
    return Counter(_freeze(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("files", [1, 3, 7])
def test_window_report_stream_equals_table(spark, data_dir, files):
    df = read_table(spark, os.path.join(data_dir, "sf0.01"), "readings").dropna(subset=["id", "ts", "vc"])
    src = new_dir("src")
    stage(df, src, files, "seq")
    got = lateness.windowed_report(read_stream(spark, src, df.schema))
    assert _rows(got) == _rows(lateness.windowed_report(df))


def test_windows_are_written_once_they_close(spark):
    # Made-up readings: the window from 0 to 15 closes with the reading at 18, in the third file.
    rows = [(1, "a", 1, 5), (2, "a", 17, 1), (3, "a", 14, 6), (4, "b", 18, 2), (5, "a", 2, 9), (6, "b", 20, 3)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    src, out, ck = new_dir("src"), new_dir("out"), new_dir("ck")

    def run(start, stop):
        stage(df, src, 3, "seq", start, stop)
        drain(windows.start_window_report(read_stream(spark, src, df.schema), out, ck, trigger="availableNow"))
        return sorted((r.id, r.window_start.second, r.n, r.sum_vc) for r in windows.read_window_report(spark, out).collect())

    assert run(0, 1) == []
    windows.write_open_windows(spark, out, ck)  # taken back when the stream goes on
    assert run(1, 2) == [("a", 0, 2, 11)]
    assert run(2, 3) == [("a", 0, 2, 11)]
    windows.write_open_windows(spark, out, ck)
    assert _rows(windows.read_window_report(spark, out)) == _rows(lateness.windowed_report(df))


def test_dedup_stream_equals_table(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    df = read_table(spark, root, "readings")
    src, out, ck = new_dir("src"), new_dir("out"), new_dir("ck")
    stage(df, src, 4, "seq", stop=2)
    drain(jobs.start_dedup(read_stream(spark, src, df.schema), out, ck, trigger="availableNow"))
    stage(df, src, 4, "seq", start=2)
    drain(jobs.start_dedup(read_stream(spark, src, df.schema), out, ck, trigger="availableNow"))
    got = spark.read.parquet(out).drop("batch")
    assert _rows(got) == _rows(R.dedup_redelivered_readings(spark, root).select(*got.columns))


def test_keyed_state_stream_equals_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = read_table(spark, root, "readings")
    src, out, ck = new_dir("src"), new_dir("out"), new_dir("ck")
    stage(df, src, 3, "seq")
    valid = read_stream(spark, src, df.schema).where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull())
    q = (keyed_process_stream(valid.select("seq", "id", "vc"), ["id"], ["seq"],
                              alert_with_top_levels, KEYED_STATE_SCHEMA)
         .writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    drain(q)
    table = udx.keyed_process(R._valid(spark, root, "seq", "id", "vc"), ["id"], ["seq"],
                              alert_with_top_levels, KEYED_STATE_SCHEMA)
    assert _rows(spark.read.parquet(out)) == _rows(table)


def test_change_merge_stream_equals_current_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    records = read_table(spark, root, "change_records")
    src, table, ck = new_dir("src"), new_dir("table"), new_dir("ck")
    stage(records, src, 3, "offset")
    log = C.change_log(C.envelopes(read_stream(spark, src, records.schema)), changes.TABLE)
    q = (log.writeStream.option("checkpointLocation", ck).foreachBatch(merge_by_key(spark, table))
         .trigger(availableNow=True).start())
    drain(q)
    got = read_merged(spark, table)
    table_form = C.current_rows(C.envelopes(records), changes.TABLE)
    assert _rows(got) == _rows(table_form.select(*got.columns))


def test_lateness_tagger_stream_equals_table_for_any_batching(spark, data_dir):
    from sluice.plans.lateness import classified_readings
    from sluice.streaming.lateness import start_lateness_tagger
    root = os.path.join(data_dir, "sf0.001")
    df = read_table(spark, root, "readings").where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()).select(
        "seq", "id", "ts", "vc")
    src, sink, ck = new_dir("src"), new_dir("tagged"), new_dir("ck")
    stage(df, src, 5, "seq")
    drain(start_lateness_tagger(read_stream(spark, src, df.schema), sink, ck,
                                trigger="availableNow"))
    tagged = spark.read.parquet(sink)
    got = tagged.select("seq", "M", "class")
    exp = classified_readings(spark, root).select("seq", "M", "class")
    assert _rows(got) == _rows(exp)
    assert got.where(F.col("class") != "on_time").count() > 0
    # Revisions under allowed lateness follow from the tagged rows alone.
    from sluice.plans.lateness import late_window_revisions, window_revisions
    assert _rows(window_revisions(tagged.drop("batch"))) == _rows(late_window_revisions(spark, root))


def test_change_enrichment_stream(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    records = read_table(spark, root, "change_records")
    replies = read_table(spark, root, "lookup_replies")
    src, table, aside, ck = new_dir("src"), new_dir("details"), new_dir("aside"), new_dir("ck")
    stage(records, src, 3, "offset")
    drain(jobs.start_change_enrichment(read_stream(spark, src, records.schema), replies,
                                       lambda df: df.write.mode("append").parquet(table),
                                       aside, ck, trigger="availableNow"))
    assert _rows(spark.read.parquet(table)) == _rows(changes.change_enrich_details(spark, root))
    reasons = {r["reason"] for r in spark.read.parquet(aside).collect()}
    assert "delete" in reasons
