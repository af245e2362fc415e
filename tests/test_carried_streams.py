"""Stream jobs that carry tables between batches: the same rows for any batch sizes and across a restart."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.operators.changes import row_versions
from sluice.operators.lookup import lookup_recorded
from sluice.operators.prefix import Scan, ordered_scan
from sluice.plans import lateness, marks, readings
from sluice.sinks.tables import last_changes
from sluice.sources.tables import REPLIES_SCHEMA, TOPIC_SCHEMA, read_table, valid_readings
from sluice.streaming import revisions
from sluice.streaming.carried import read_output
from sluice.streaming.details import read_serial_details, start_serial_details
from sluice.streaming.matches import read_mark_outcomes, start_mark_matching
from sluice.streaming.positions import SEEN, unseen_records
from sluice.streaming.revisions import read_window_revisions, start_window_revisions
from sluice.streaming.sessions import read_alert_incidents, read_sessions, start_alert_incidents, start_sessions
from sluice.streaming.status import read_sensor_status, start_sensor_status
from tests.compare import assert_same, duck
from tests.streams import drain, new_dir, read_stream, stage

BATCHES = [(1, 1), (3, 3), (7, 4)]  # files, and after how many of them the job stops and starts again


def run_in_two(spark, tables, files, stop, start):
    """Land the tables as files of one seq range each, and run the job after ``stop`` of them and after the rest."""
    width = max(t.agg(F.max("seq")).first()[0] for t in tables) // files + 1
    folders = [new_dir("src") for _ in tables]
    for first, last in ((0, stop), (stop, files)):
        for i in range(first, last):
            for table, folder in zip(tables, folders):
                table.where(F.floor(F.col("seq") / width) == i).coalesce(1).write.mode("append").parquet(folder)
        if first < last:
            drain(start(*(read_stream(spark, f, t.schema) for t, f in zip(tables, folders))))


@pytest.mark.parametrize("files, stop", BATCHES)
def test_windows_results_revisions_and_late_rows(spark, data_dir, files, stop):
    root, sink, ck = os.path.join(data_dir, "sf0.001"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [valid_readings(read_table(spark, root, "readings"))], files, stop,
               lambda rows: start_window_revisions(rows, sink, ck, trigger="availableNow"))
    assert_same(read_window_revisions(spark, sink, ck), duck(root), lateness.SENSOR_WINDOWS_AS_CLOSED_SQL)


@pytest.mark.parametrize("files, stop", BATCHES)
def test_sensor_status_and_alerts(spark, data_dir, files, stop):
    root, sink, ck = os.path.join(data_dir, "sf0.001"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [valid_readings(read_table(spark, root, "readings"))], files, stop,
               lambda rows: start_sensor_status(rows, sink, ck, trigger="availableNow"))
    assert_same(read_sensor_status(spark, ck), duck(root), readings.SENSOR_STATUS_LIVE_SQL)
    assert_same(read_output(spark, sink, "alerts").select("seq", "id", "previous", "vc"), duck(root), readings.LEVEL_JUMP_ALERTS_SQL)


@pytest.mark.parametrize("files, stop", BATCHES)
@pytest.mark.parametrize("start, read, sql", [(start_sessions, read_sessions, readings.SESSION_WINDOW_COUNTS_SQL),
                                              (start_alert_incidents, read_alert_incidents, readings.ALERT_INCIDENTS_LIVE_SQL)])
def test_sessions_and_incidents(spark, data_dir, files, stop, start, read, sql):
    root, sink, ck = os.path.join(data_dir, "sf0.001"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [valid_readings(read_table(spark, root, "readings"))], files, stop, lambda rows: start(rows, sink, ck, trigger="availableNow"))
    assert_same(read(spark, sink, ck), duck(root), sql)


def test_sessions_span_batches_and_end_once(spark):
    # Made-up readings, one file each: a pause of exactly 5 s joins, a longer one ends the session.
    rows = [(1, "a", 50, 0.0), (2, "a", 0, 5.0), (3, "b", 3, 6.0), (4, "a", 99, 10.0), (5, "a", 0, 15.000001), (6, "b", 3, 30.0)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int, at double").withColumn("ingest_time", F.timestamp_micros(F.round(F.col("at") * 1e6).cast("bigint")))
    sink, ck = new_dir("out"), new_dir("ck")
    run_in_two(spark, [df.drop("at")], 7, 4, lambda r: start_alert_incidents(r, sink, ck, trigger="availableNow"))
    found = sorted((r.id, r.opened.second, r.last_alert.second, r.n_alerts, r.max_jump) for r in read_alert_incidents(spark, sink, ck).collect())
    assert found == [("a", 0, 10, 3, 99), ("a", 15, 15, 1, 99)]
    assert read_output(spark, sink, "incidents").count() == 2


def test_seen_positions_are_ranges(spark):
    seen = spark.createDataFrame([], SEEN)
    # Batches of made-up offsets of one partition, with what is new in each and the ranges after it.
    for offsets, new, ranges in (([3, 1, 2, 2, 7], [1, 2, 3, 7], [(1, 3), (7, 7)]), ([2, 5, 3, 7], [5], [(1, 3), (5, 5), (7, 7)]),
                                 ([4, 6, 9, 1], [4, 6, 9], [(1, 7), (9, 9)]), ([5, 9], [], [(1, 7), (9, 9)])):
        records = spark.createDataFrame([(0, o) for o in offsets] + [(1, 5)], "partition int, offset bigint")
        found, seen = unseen_records(records, seen, lambda df: df)
        assert sorted(r.offset for r in found.where("partition = 0").collect()) == new
        seen = spark.createDataFrame(seen.collect(), SEEN)
        assert sorted((r.first, r.last) for r in seen.where("partition = 0").collect()) == ranges
        assert seen.where("partition = 1").count() == 1


@pytest.mark.parametrize("files, stop", BATCHES)
def test_mark_outcomes(spark, data_dir, files, stop):
    root, sink, ck = os.path.join(data_dir, "sf0.001"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [read_table(spark, root, f"marks_{side}") for side in ("left", "right")], files, stop,
               lambda left, right: start_mark_matching(left, right, sink, ck, trigger="availableNow"))
    found = read_mark_outcomes(spark, sink, ck).persist()
    assert_same(found, duck(root), marks.MARK_MATCH_OUTCOMES_SQL)
    totals = {r.side: r.n for r in found.groupBy("side").agg(F.sum("n_partners").alias("n")).collect()}
    assert totals["left"] == totals["right"] == read_output(spark, sink, "pairs").distinct().count() == read_output(spark, sink, "pairs").count()
    if files == 7:  # marks that nothing can reach any more have left the state
        waiting = spark.read.parquet(f"{ck}/carried/waiting/version=6").count()
        assert waiting < 0.1 * found.count()


def test_windows_name_the_reading_that_closed_them(spark):
    # Made-up readings: the first window closes with the reading at 18, gets one revision, then a late row.
    rows = [(1, "a", 1, 5), (2, "b", 17, 1), (3, "a", 14, 6), (4, "b", 18, 2), (5, "a", 2, 9), (6, "b", 20, 3), (7, "a", 3, 4)]
    df, sink, ck = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [df], 8, 4, lambda r: start_window_revisions(r, sink, ck, trigger="availableNow"))
    found = {(r.kind, r.id, r.window_start.second, r.emitted_by, r.n, r.sum_vc) for r in read_window_revisions(spark, sink, ck).collect()}
    assert found == {("result", "a", 0, 4, 2, 11), ("revision", "a", 0, 5, 3, 20), ("late", "a", 0, 7, 1, 4), ("result", "b", 15, None, 3, 6)}


def test_window_totals_are_computed_once_a_batch(spark, monkeypatch):
    steps, kept = [], []
    monkeypatch.setattr(revisions, "start_carrying", lambda rows, step, *_: steps.append(step))
    rows = spark.createDataFrame([(1, "a", 1, 5), (2, "a", 40, 1)], "seq bigint, id string, ts bigint, vc int")
    start_window_revisions(rows, "", "")

    def keep(df):
        kept.append(df.persist())
        return kept[-1]

    def reads(df):  # how often the plan reads single readings, which have a level
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        return sum(bool(re.search(r"\bvc#", leaves.apply(i).output().toString())) for i in range(leaves.size()))

    _, outputs = steps[0](rows, {name: spark.createDataFrame([], schema) for name, schema in revisions.SCHEMAS.items()}, keep)
    assert {name: reads(df) for name, df in outputs.items()} == {"late": 1, "revisions": 3, "results": 2}
    assert list(outputs)[0] == "late"  # one read fills the table that the others read
    for df in kept:
        df.unpersist()


def test_repeated_readings_count_in_results_and_revisions(spark):
    # Made-up readings, each delivered twice under one seq; the windows go on over several batches.
    rows = [(1, "a", 1, 5), (2, "a", 14, 6), (3, "b", 18, 2), (4, "a", 2, 9), (5, "b", 20, 3), (6, "a", 3, 4)]
    df, sink, ck = spark.createDataFrame(rows + rows, "seq bigint, id string, ts bigint, vc int"), new_dir("out"), new_dir("ck")
    run_in_two(spark, [df], 3, 1, lambda r: start_window_revisions(r, sink, ck, trigger="availableNow"))
    found = sorted((r.kind, r.id, r.emitted_by or 0, r.n, r.sum_vc) for r in read_window_revisions(spark, sink, ck).collect())
    assert found == [("late", "a", 6, 1, 4), ("late", "a", 6, 1, 4), ("result", "a", 3, 4, 22), ("result", "b", 0, 4, 10),
                     ("revision", "a", 4, 5, 31), ("revision", "a", 4, 6, 40)]


def test_scans_go_on_from_carried_values(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], i * 7 % 5) for i in range(40)], "seq bigint, k string, v int")
    scans = [Scan("total", "sum", F.col("v")), Scan("most", "max", F.col("v")), Scan("first", "first", F.col("v")),
             Scan("before", "previous", F.col("v")), Scan("n", "count", inclusive=False)]
    whole = ordered_scan(df, ["k"], ["seq"], scans)
    earlier = df.where("seq < 17").groupBy("k").agg(F.sum("v").alias("total"), F.max("v").alias("most"), F.min_by("v", "seq").alias("first"),
                                                   F.max_by("v", "seq").alias("before"), F.count("*").alias("n"))
    rest = ordered_scan(df.where("seq >= 17"), ["k"], ["seq"], scans, width=5, carried=earlier)
    assert sorted(map(tuple, rest.collect())) == sorted(map(tuple, whole.where("seq >= 17").collect()))


def envelope(offset: int, key: int, op: str, serial: str | None) -> tuple:
    """A made-up change of a production row."""
    image = '{"ID":%d,"Serial_Number":%s}' % (key, "null" if serial is None else f'"{serial}"')
    text = '{"before":%s,"after":%s,"source":{"table":"assy_stock_2h","change_lsn":"%04d","event_serial_no":1,"ts_ms":%d},"op":"%s"}' % (
        image if op == "d" else "null", "null" if op == "d" else image, offset, 1000 * offset, op)
    return (b"k", text.encode(), "t", 0, offset, None, 0)


def test_each_serial_number_is_looked_up_once(spark):
    # Made-up feed: two rows share serial x, y goes with its row, z has no reply, and x is changed again later.
    changes = [envelope(*c) for c in ((1, 1, "c", "x"), (2, 2, "c", "x"), (3, 3, "c", "y"), (4, 1, "u", "x"), (5, 3, "d", "y"),
                                      (6, 4, "c", "z"), (7, 5, "c", None), (8, 2, "u", "x"))]
    body = '{"d":{"results":[{"SerialNumber":"s"},{"SerialNumber":"t"}]}}'
    replies = spark.createDataFrame([(f"00000000{s}", 200, body, None) for s in "xy"], REPLIES_SCHEMA)
    src, table, ck, asked = new_dir("src"), new_dir("table"), new_dir("ck"), []

    def lookup(keys):
        asked.extend(r.request_key[-1] for r in keys.collect())
        return lookup_recorded(keys, replies)

    for part in (changes[:3], changes[3:6], changes[6:] + changes[:2]):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        drain(start_serial_details(read_stream(spark, src, spark.createDataFrame([], TOPIC_SCHEMA).schema), lookup, table, ck, trigger="availableNow"))
    assert sorted(asked) == ["x", "y", "z"]
    found = read_serial_details(spark, table)
    assert sorted((r.request_key[-1], r.pos, r.n_ids, r.SerialNumber) for r in found["details"].collect()) == [("x", 0, 2, "s"), ("x", 1, 2, "t")]
    assert [(r.request_key[-1], r.error) for r in found["failed"].collect()] == [("z", "no reply")]


def test_shuffled_and_repeated_changes_give_the_same_history(spark):
    schema = T.StructType().add("ID", "long").add("pos", T.StructType().add("lsn", "string").add("esn", "long")).add(
        "op", "string").add("row", J.ROW_SCHEMA).add("ts_ms", "long")
    image = (None,) * (len(J.ROW_FIELDS) - 1)
    changes = [(1, (f"{i:03}", 0), op, (*image, 1), 1000 * i) for i, op in enumerate("cuuduc")]
    expected = [(1, 1, 0, 1), (1, 2, 1, 2), (1, 3, 2, 3), (1, 4, 4, 5), (1, 5, 5, None)]
    for order in (changes, changes[::-1], changes[3:] + changes + changes[:2]):
        found = row_versions(spark.createDataFrame(order, schema)).collect()
        assert sorted((r.ID, r.version, r.valid_from.second, r.valid_to and r.valid_to.second) for r in found) == expected
    assert last_changes(spark.createDataFrame(changes, schema)).count() == 1
