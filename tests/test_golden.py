"""Hand-checked small cases for the ordered, windowed and join operators.

Inputs are tiny rows built here.  Chunk sizes are forced small so that the
cross-chunk combine of the prefix scans is exercised.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import joins, lateness, running
from sluice.operators.prefix import Scan, ordered_scan
from sluice.plans.lateness import window_revisions

ONE_KEY = [(1, 11), (2, 21), (7, 5), (14, 21), (15, 30), (16, 2), (30, 8)]


def _one_key(spark, key="s1"):
    rows = [(i + 1, key, ts, vc) for i, (ts, vc) in enumerate(ONE_KEY)]
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")


def _by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_scans_match_across_chunk_sizes(spark):
    df = _one_key(spark).unionByName(_one_key(spark, "s2").withColumn("seq", F.col("seq") + 100))
    for width in (1, 2, 3, 1000):
        out = ordered_scan(df, ["id"], ["seq"], [
            Scan("total", "sum", F.col("vc").cast("bigint")),
            Scan("top", "max", F.col("vc")),
            Scan("first_ts", "first", F.col("ts")),
            Scan("prev", "previous", F.col("vc")),
            Scan("before", "max", F.col("vc"), inclusive=False),
        ], width=width)
        got = _by_seq(out.where(F.col("id") == "s1"), "total", "top", "first_ts", "prev", "before")
        assert got == [(11, 11, 1, None, None), (32, 21, 1, 11, 11), (37, 21, 1, 21, 21),
                       (58, 21, 1, 5, 21), (88, 30, 1, 21, 21), (90, 30, 1, 30, 30),
                       (98, 30, 1, 2, 30)], width


def test_reduce_keeps_first_time_and_sums(spark):
    rows = [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s1", 21, 21), (4, "s2", 2, 2), (5, "s3", 3, 3)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    out = running.running_sum(df, "id", "vc", keep_first=["ts"], name="vc_sum")
    assert _by_seq(out, "id", "first_ts", "vc_sum") == [
        ("s1", 1, 1), ("s1", 1, 12), ("s1", 1, 33), ("s2", 2, 2), ("s3", 3, 3)]


def test_max_row_earliest_wins_ties(spark):
    out = running.running_max_row(_one_key(spark), "id", "vc", fields=["ts"])
    assert [r[0] for r in _by_seq(out, "best")] == [
        (11, -1, 1), (21, -2, 2), (21, -2, 2), (21, -2, 2), (30, -5, 15), (30, -5, 15), (30, -5, 15)]


def test_jump_alerts_strictly_above_threshold(spark):
    out = running.jump_alerts(_one_key(spark))
    assert _by_seq(out, "previous", "vc") == [(0, 11), (21, 5), (5, 21), (30, 2)]


def test_top_three_with_duplicates(spark):
    out = running.running_top_n(_one_key(spark), "id", "vc", 3, rows_per_chunk=2)
    assert [r[0] for r in _by_seq(out, "top")] == [
        [11], [21, 11], [21, 11, 5], [21, 21, 11], [30, 21, 21], [30, 21, 21], [30, 21, 21]]


def test_count_windows(spark):
    df = _one_key(spark)
    tumbling = running.count_windows(df, "id", "vc", 5).collect()
    assert [(r["block"], r["sum_vc"]) for r in tumbling] == [(0, 88)]
    sliding = running.count_sliding_windows(df, "id", "vc", 5, 2)
    assert _by_seq(sliding, "n", "sum_vc") == [(2, 32), (4, 58), (5, 79)]


def test_sessions_gap_of_exactly_the_gap_joins(spark):
    rows = [(i + 1, "s1", ts) for i, ts in enumerate([1, 2, 7, 14, 15, 16, 30])]
    df = spark.createDataFrame(rows, "seq bigint, id string, t bigint").withColumn(
        "time", F.timestamp_seconds("t"))
    out = running.sessions(df, "id", "time", 5)
    sessions = (out.groupBy("session").agg(F.min("t").alias("a"), F.max("t").alias("b"),
                                           F.count("*").alias("n")).orderBy("session").collect())
    assert [(r["a"], r["b"] + 5, r["n"]) for r in sessions] == [(1, 12, 3), (14, 21, 3), (30, 35, 1)]


def test_late_classes_and_revisions(spark):
    rows = [(1, "s1", 1, 1), (2, "s1", 18, 1), (3, "s1", 2, 1), (4, "s1", 20, 1),
            (5, "s1", 21, 1), (6, "s1", 3, 1)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    tagged = lateness.classify_rows(df, 15, 3, 2, width=2)
    assert _by_seq(tagged, "class") == [("on_time",), ("on_time",), ("late_accepted",),
                                        ("on_time",), ("on_time",), ("too_late",)]
    revs = window_revisions(tagged).orderBy("window_start", "revision").collect()
    assert [(r["revision"], r["n"]) for r in revs] == [(0, 1), (1, 2), (0, 3)]


def _marks(spark, left, right):
    l = spark.createDataFrame(left, "seq bigint, k string, ts bigint")
    r = spark.createDataFrame(right, "seq bigint, k string, ts bigint, n int")
    return l, r


def test_window_and_interval_joins_differ_on_edges(spark):
    # Arrival order follows event time, so no row is late.
    l, r = _marks(spark, [(10, "a", 1), (20, "a", 2), (30, "b", 3), (40, "c", 4), (41, "e", 4)],
                  [(11, "a", 1, 1), (110, "a", 11, 1), (21, "b", 2, 1), (120, "b", 12, 1),
                   (140, "c", 14, 1), (150, "d", 15, 1), (1, "e", 0, 1), (60, "e", 6, 1),
                   (70, "e", 7, 1)])
    win = {(x.k, x.left_ts, x.right_ts) for x in joins.tumbling_window_join(l, r, 5).collect()}
    itv = {(x.k, x.left_ts, x.right_ts) for x in joins.interval_join(l, r, -2, 2).collect()}
    assert win == {("a", 1, 1), ("a", 2, 1), ("b", 3, 2), ("e", 4, 0)}
    assert itv == {("a", 1, 1), ("a", 2, 1), ("b", 3, 2), ("e", 4, 6)}


def test_interval_join_late_outputs(spark):
    arrivals = [("L", 10), ("R", 11), ("L", 20), ("R", 21), ("L", 12), ("R", 9), ("L", 17), ("R", 18)]
    left = [(i + 1, "k", ts) for i, (s, ts) in enumerate(arrivals) if s == "L"]
    right = [(i + 1, "k", ts, 1) for i, (s, ts) in enumerate(arrivals) if s == "R"]
    l, r = _marks(spark, left, right)
    out = joins.interval_join_with_late(l, r, -2, 2, delay=3)
    assert {(x.left_ts, x.right_ts) for x in out["matched"].collect()} == {
        (10, 11), (20, 21), (20, 18), (17, 18)}
    assert [x.left_ts for x in out["left_late"].collect()] == [12]
    assert [x.right_ts for x in out["right_late"].collect()] == [9]
