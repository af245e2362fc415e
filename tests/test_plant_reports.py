"""Reports on stock, rework, published windows and test protocols, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.dates import odata_instant
from sluice.operators.changes import stock_moves
from sluice.sinks.windows import correct_windows, publish_windows, read_windows
from sluice.sources.tables import read_table
from sluice.streaming.joins import start_history_join
from sluice.operators.joins import full_history_join
from tests.streams import drain, new_dir, read_stream, stage


def test_stock_follows_moves_between_families(spark):
    schema = T.StructType().add("ID", "long").add("pos", T.StructType().add("lsn", "string").add("esn", "long")).add(
        "op", "string").add("row", J.ROW_SCHEMA).add("ts_ms", "long")

    def change(key, position, op, family, hour):
        row = tuple(family if name == "Family" else None for name, _ in J.ROW_FIELDS)
        return key, (f"{position:03}", 0), op, None if op == "d" else row, hour * 3_600_000

    changes = [change(1, 1, "c", "A", 0), change(2, 2, "c", None, 1), change(1, 3, "u", "A", 2), change(1, 4, "u", None, 3),
               change(2, 5, "d", None, 5), change(2, 6, "d", None, 5), change(1, 7, "c", "A", 7)]
    expected = {("A", 0, 1, 0, 1), ("A", 2, 0, 1, 0), ("A", 6, 1, 0, 1), (None, 0, 1, 0, 1), (None, 2, 1, 0, 2), (None, 4, 0, 1, 1), (None, 6, 0, 1, 0)}
    for order in (changes, changes[::-1] + changes[:3]):
        found = stock_moves(spark.createDataFrame(order, schema)).collect()
        assert {(r.family, r.window_start.hour, r.n_in, r.n_out, r.stock) for r in found} == expected and len(found) == 7


def test_windows_are_corrected_once(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 6), ("b", 3, 0), ("c", 20, 7)]
    readings, path = spark.createDataFrame(rows, "id string, ts bigint, vc int"), new_dir("windows")
    publish_windows(spark.createDataFrame([("a", 0, 3, 16), ("c", 15, 1, 7)], "id string, ws bigint, n bigint, sum_vc bigint"), path)
    found = sorted((r.id, r.published_n, r.published_sum, r.n, r.sum_vc) for r in correct_windows(spark, path, readings).collect())
    assert found == [("a", 3, 16, 2, 11), ("b", 0, 0, 1, 0)]
    right = [("a", 0, 2, 11), ("b", 0, 1, 0), ("c", 15, 1, 7)]
    assert sorted(map(tuple, read_windows(spark, path).collect())) == right
    assert correct_windows(spark, path, readings).count() == 0
    assert sorted(map(tuple, read_windows(spark, path).collect())) == right


def test_durations_after_midnight(spark):
    rows = [("/Date(86400000)/", "PT01H02M03S"), ("/Date(-1)/", "PT25H00M00S"), ("/Date(0)/", "PT1H02M03S"), ("x", "PT01H02M03S"), (None, None)]
    df = spark.createDataFrame(rows, "d string, t string").select(F.unix_seconds(odata_instant("d", "t")).alias("s"))
    assert [r.s for r in df.collect()] == [86400 + 3723, -86400 + 90000, None, None, None]


def test_history_join_of_streams_equals_tables(spark, table_root):
    left, right = (read_table(spark, table_root, f"marks_{side}") for side in ("left", "right"))
    folders, sink, ck = [new_dir("src") for _ in range(2)], new_dir("out"), new_dir("ck")
    for first, last in ((0, 1), (1, 3)):
        for df, folder in zip((left, right), folders):
            stage(df, folder, 3, "seq", start=first, stop=last)
        drain(start_history_join(*(read_stream(spark, f, df.schema) for df, f in zip((left, right), folders)), sink, ck, trigger="availableNow"))
    pairs = full_history_join(left, right)
    found = spark.read.parquet(sink).select(pairs.columns)
    assert found.count() == pairs.count() and found.exceptAll(pairs).isEmpty()
