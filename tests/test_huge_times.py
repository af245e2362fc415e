"""Readings and marks whose time is in microseconds by mistake, or at the end of the 64-bit range."""

from __future__ import annotations

import pytest

from sluice.plans import lateness, marks, readings
from sluice.sources.tables import MARKS_LEFT_SCHEMA, MARKS_RIGHT_SCHEMA, READINGS_SCHEMA
from tests.streams import new_dir

HUGE = [1_772_323_200_000_000, (1 << 63) - 1, -(1 << 63)]


@pytest.fixture(scope="module")
def root(spark) -> str:
    # Made-up rows: every sensor and key has one usual time and one huge one.
    path = new_dir("huge")
    rows = [(i, f"s{i % 4}", [1_772_323_200, *HUGE][i % 4], 100 * (i + 1), None) for i in range(8)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{path}/readings.parquet")
    spark.createDataFrame([(2 * i, r[1], r[2]) for i, r in enumerate(rows)], MARKS_LEFT_SCHEMA).write.parquet(f"{path}/marks_left.parquet")
    spark.createDataFrame([(2 * i + 1, r[1], r[2], i) for i, r in enumerate(rows)], MARKS_RIGHT_SCHEMA).write.parquet(f"{path}/marks_right.parquet")
    return path


def test_alerts_in_windows_without_a_date(spark, root):
    found = {r.id: (r.window_start, r.n_alerts) for r in readings.alert_counts_per_window(spark, root).collect()}
    assert {k: n for k, (_, n) in found.items()} == {f"s{i}": 2 for i in range(4)}
    assert [k for k, (start, _) in found.items() if start] == ["s0"]


def test_days_without_a_date(spark, root):
    assert {r.id for r in lateness.sensor_level_daily_summary(spark, root).collect() if r.day is None} == {"s1", "s2", "s3"}


def test_marks_in_windows_without_a_date(spark, root):
    found = marks.join_marks_tumbling(spark, root).collect()
    assert {r.k for r in found if r.window_start is None} >= {"s1", "s2"}
