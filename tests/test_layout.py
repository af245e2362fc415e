"""Partition layouts: where rows land, and that none is lost or repeated."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sluice.operators import layout
from sluice.plans import readings


def test_by_sensor_keeps_a_sensor_together(spark, table_root):
    rows = readings.partition_readings_by_sensor(spark, table_root, n=3).collect()
    ids = {r["seq"]: r["id"] for r in
           readings._readings(spark, table_root).select("seq", "id").collect()}
    assert len(rows) == len(ids) == len({r["seq"] for r in rows})
    parts = defaultdict(set)
    for r in rows:
        parts[ids[r["seq"]]].add(r["part"])
        assert 0 <= r["part"] < 3
    assert all(len(p) == 1 for p in parts.values())


def test_custom_partition_places_rows_exactly(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-3, -1, 0, 1, 2, 5, 7, 2000000001])],
                               "seq bigint, vc int")
    out = layout.with_part(layout.by_modulo(df, 3, "vc")).collect()
    assert {r["seq"]: r["part"] for r in out} == {r["seq"]: r["vc"] % 3 for r in out}


def test_replicate_to_every_consumer(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "seq bigint")
    out = layout.with_part(layout.replicate(df, 4)).collect()
    assert len(out) == 40
    assert all(r["part"] == r["target"] for r in out)


def test_random_spread_is_repeatable(spark, table_root):
    a = {r["seq"]: r["part"] for r in readings.spread_readings_random(spark, table_root).collect()}
    b = {r["seq"]: r["part"] for r in readings.spread_readings_random(spark, table_root).collect()}
    assert a == b and len(set(a.values())) == 4


def test_round_robin_is_even(spark, table_root):
    out = readings.rebalance_readings(spark, table_root, n=4)
    sizes = [r["c"] for r in out.groupBy("part").agg(F.count("*").alias("c")).collect()]
    assert max(sizes) - min(sizes) <= 1


def test_gather_single_partition(spark, table_root):
    out = readings.gather_single_partition(spark, table_root)
    assert out.rdd.getNumPartitions() == 1
    assert {r["part"] for r in out.collect()} == {0}
