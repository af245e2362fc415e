"""Randomised checks against brute force: prefix scans and the bucketed interval join.

Inputs are small random rows built here, with one hot key, ties, negative
values and random chunk widths.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import joins
from sluice.operators.prefix import Scan, ordered_scan

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(-5, 5)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.integers(1, 7))
def test_ordered_scan_matches_brute_force(spark, rows, width):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, v int")
    out = ordered_scan(df, ["k"], ["seq"], [
        Scan("total", "sum", F.col("v").cast("bigint")), Scan("top", "max", F.col("v")),
        Scan("low_before", "min", F.col("v"), inclusive=False), Scan("n", "count"),
        Scan("first_v", "first", F.col("v")), Scan("prev", "previous", F.col("v")),
        Scan("best", "max", F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("s")))],
        width=width)
    got = {r["seq"]: (r["total"], r["top"], r["low_before"], r["n"], r["first_v"], r["prev"],
                      (r["best"]["v"], -r["best"]["s"])) for r in out.collect()}
    for seq, k, v in data:
        before = [(s, x) for s, kk, x in data if kk == k and s < seq]
        upto = before + [(seq, v)]
        vals = [x for _, x in upto]
        best = max(upto, key=lambda t: (t[1], -t[0]))
        exp = (sum(vals), max(vals), min((x for _, x in before), default=None), len(upto),
               upto[0][1], before[-1][1] if before else None, (best[1], best[0]))
        assert got[seq] == exp


MARKS = st.lists(st.tuples(st.sampled_from(["L", "R"]), st.sampled_from(["hot", "hot", "x"]),
                           st.integers(0, 40)), min_size=2, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(marks=MARKS, bucket=st.integers(1, 9))
def test_interval_pairs_match_brute_force(spark, marks, bucket):
    left = [(i, k, t) for i, (s, k, t) in enumerate(marks) if s == "L"]
    right = [(i, k, t, i % 3) for i, (s, k, t) in enumerate(marks) if s == "R"]
    l = spark.createDataFrame(left, "left_seq bigint, k string, left_ts bigint")
    r = spark.createDataFrame(right, "right_seq bigint, k string, right_ts bigint, right_n int")
    got = sorted((x.left_seq, x.right_seq) for x in
                 joins.interval_pairs(l, r, -2, 3, bucket=bucket).collect())
    exp = sorted((a[0], b[0]) for a in left for b in right
                 if a[1] == b[1] and a[2] - 2 <= b[2] <= a[2] + 3)
    assert got == exp
