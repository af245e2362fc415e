"""Overlapping wall-clock windows, totalled from panes as long as their slide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.windows import window_sums


def made_up_readings(spark):
    """Busy and rare sensors over an hour on both sides of 1970, with gaps, repeats, and rows without an id, level or time."""
    i = F.col("id")
    rows = spark.range(3000).select(
        F.when(i % 10 < 6, "busy").when(i % 97 != 0, F.concat(F.lit("s"), i % 7)).alias("id"),
        F.when(i % 13 != 0, i % 50 - 10).cast("int").alias("vc"),
        F.when(i % 31 != 0, F.timestamp_micros((i * i * 7919 % 7_200 - 3_600) * 1_000_000 + i % 3 * 499_999)).alias("at"))
    return rows.unionByName(rows.where("vc > 30"))


@pytest.mark.parametrize("size, slide", [("10 seconds", "2 seconds"), ("1 minute", "500 milliseconds"), ("10 seconds", "4 seconds"), ("1 week", "1 day")])
@pytest.mark.parametrize("key", ["id", None])
def test_every_window_with_a_row_is_totalled(spark, key, size, slide):
    df = made_up_readings(spark)
    keys = [key] if key else []
    direct = (df.groupBy(*keys, F.window("at", size, slide).alias("w")).agg(F.count("*").alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))
              .select(*keys, "w.start", "w.end", "n", "sum_vc"))
    found = window_sums(df, key, "at", size, slide)
    assert sorted(map(str, found.collect())) == sorted(str(r).replace("start=", "window_start=").replace("end=", "window_end=") for r in direct.collect())


def test_rows_are_not_copied_for_each_window(spark):
    plan = window_sums(made_up_readings(spark), "id", "at", "10 seconds", "2 seconds")._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
