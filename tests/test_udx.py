"""User-function surfaces, each checked against a built-in or brute-force equivalent."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.operators import udx
from sluice.plans import marks, readings, udx as jobs
from sluice.sources.tables import read_table, valid_readings


def test_keyed_state_matches_builtin_alerts_and_top_levels(spark, table_root):
    got = {r["seq"]: r for r in jobs.user_keyed_state_fn(spark, table_root).collect()}
    alerts = {r["seq"]: (r["previous"], r["vc"])
              for r in readings.level_jump_alerts(spark, table_root).collect()}
    assert {s for s, r in got.items() if r["alert"]} == set(alerts)
    assert all((got[s]["previous"], got[s]["vc"]) == v for s, v in alerts.items())
    top = {r["seq"]: r["top_levels"] for r in readings.running_top_levels(spark, table_root).collect()}
    assert {s: r["top_levels"] for s, r in got.items()} == top


def test_co_process_pairs_equal_the_join(spark, table_root):
    got = sorted(tuple(r) for r in jobs.user_co_process_fn(spark, table_root).collect())
    exp = sorted(tuple(r) for r in marks.join_marks_full_history(spark, table_root).select(
        "k", "left_seq", "left_ts", "right_seq", "right_ts", "right_n").collect())
    assert got == exp


def test_fold_mean_equals_avg(spark, table_root):
    got = {(r["id"], r["window_start"]): r["mean_vc"]
           for r in jobs.user_fold_aggregate(spark, table_root).collect()}
    df = valid_readings(read_table(spark, table_root, "readings"))
    exp = {(r["id"], r["ws"]): r["m"] for r in df.groupBy(
        "id", F.window("ingest_time", "15 seconds").start.alias("ws")).agg(
        F.avg("vc").alias("m")).collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_fold_passes_partials_on_when_it_holds_many_keys(spark, monkeypatch):
    class Count(udx.Accumulator):
        """Rows of a key, and how many partials were merged into the first one."""

        def create(self):
            return 0, 0

        def add(self, acc, row):
            return acc[0] + 1, acc[1]

        def merge(self, a, b):
            return a[0] + b[0], a[1] + b[1] + 1

        def result(self, acc):
            return list(acc)

    monkeypatch.setattr(udx, "HELD_KEYS", 10, raising=False)
    df = spark.range(0, 80, 1, 1).select((F.col("id") % 40).alias("k"))
    got = {r.k: r.result for r in udx.fold(df, ["k"], Count(), "array<int>").collect()}
    assert got == {k: [2, 1] for k in range(40)}


def test_window_rows_come_as_arrays(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 5, 2), ("b", 7, 3), ("a", 9, 20)], "k string, v int, s int").select(
        "k", "v", F.timestamp_seconds("s").alias("at"))

    def total(key, start, end, rows):
        yield key, (end - start).seconds, type(rows["v"]).__name__, int(rows["v"].sum())

    out = udx.window_apply(df, "k", "at", "15 seconds", total, "k string, s int, kind string, total int", arrays=True)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 15, "ndarray", 8), ("a", 15, "ndarray", 9), ("b", 15, "ndarray", 7)]


def test_window_function_median(spark, table_root):
    got = {(r["id"], r["window_start"]): (r["n"], r["median_vc"])
           for r in jobs.user_window_fn(spark, table_root).collect()}
    df = valid_readings(read_table(spark, table_root, "readings"))
    exp = {(r["id"], r["ws"]): (r["n"], r["m"]) for r in df.groupBy(
        "id", F.window("ingest_time", "15 seconds").start.alias("ws")).agg(
        F.count("*").alias("n"), F.median("vc").alias("m")).collect()}
    assert got == exp


def test_flat_map_one_row_per_present_field(spark, table_root):
    rows = pq.read_table(f"{table_root}/readings.parquet", columns=["id", "ts", "vc"]).to_pylist()
    expected = sum(v is not None for r in rows for v in r.values())
    assert jobs.user_flat_map_fn(spark, table_root).count() == expected


def test_scalar_functions_keep_every_row(spark, table_root):
    n = read_table(spark, table_root, "readings").count()
    out = jobs.user_scalar_fn(spark, table_root)
    assert out.agg(F.sum("n")).first()[0] == n
    # A full-width, upper-case or padded spelling folds onto the plain key.
    assert jobs.sensor_key(" ｓ１ ") == "s1" and jobs.sensor_key("S1") == "s1"


def test_row_function_as_joined_pair_function(spark):
    pairs = spark.createDataFrame([(1, 3, 7), (5, None, 2)], "lt bigint, rt bigint, n int")
    got = [r[0] for r in pairs.select(
        udx.row_function(jobs.joined_pair_label, "string", "lt", "rt", "n")).collect()]
    assert got == ["gap=2 n=7", "gap=None n=2"]


def test_user_functions_see_plain_python_values(spark):
    df = spark.createDataFrame([(1, "s1", 11), (2, None, None), (3, "s2", -1)],
                               "seq bigint, id string, vc int")
    out = udx.flat_map(df, lambda r: [(r["seq"], repr(r["vc"]))], "seq bigint, text string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "11"), (2, "None"), (3, "-1")]
    band = [r[0] for r in df.orderBy("seq").select(
        udx.row_function(lambda v: repr(v), "string", "vc")).collect()]
    assert band == ["11", "None", "-1"]
