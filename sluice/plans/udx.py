"""Jobs that run user functions through the ways in of :mod:`sluice.operators.udx`.

Each job plugs a small plant-specific function into one surface: a row
function, a flat-map, an accumulator, a whole-window function, a keyed
process with value and list state, and a two-input process with shared
state.  Built-in expressions remain the fast path; these show where user
Python goes when expressions cannot state the logic.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import udx
from sluice.sources.tables import read_table, valid_readings


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


# --------------------------------------------------------------------------- row functions

def sensor_key(sensor_id):
    """Key selector: a sensor id folded to one spelling (width, case, surrounding spaces)."""
    if sensor_id is None:
        return None
    return unicodedata.normalize("NFKC", sensor_id).strip().lower()


def level_band(vc):
    """Mapping: the band of a water level; -1 is the fault code."""
    if vc is None:
        return None
    if vc < 0:
        return "fault"
    if vc < 100:
        return "low"
    if vc < 1000:
        return "normal"
    return "implausible"


def plausible(sensor_id, vc):
    """Predicate: a reading with an id and a level between 0 and 100,000."""
    return sensor_id is not None and vc is not None and 0 <= vc <= 100_000


def user_scalar_fn(spark: SparkSession, root: str) -> DataFrame:
    """A caller's key selector, mapping and predicate applied to every reading, then keyed counts.

    Returns per folded sensor key and band: readings and how many pass the predicate.
    """
    df = _readings(spark, root)
    keyed = df.select(
        udx.row_function(sensor_key, "string", "id").alias("key"),
        udx.row_function(level_band, "string", "vc").alias("band"),
        udx.row_function(plausible, "boolean", "id", "vc").alias("ok"))
    return keyed.groupBy("key", "band").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("ok"), 1)).alias("n_plausible"))


def joined_pair_label(left_ts, right_ts, right_n):
    """Joined-pair function: a text label for a matched left and right mark."""
    gap = None if left_ts is None or right_ts is None else right_ts - left_ts
    return f"gap={gap} n={right_n}"


# --------------------------------------------------------------------------- flat map

def reading_fields(row: dict):
    """Flat-map: one output per present field of a reading, as (seq, field, text)."""
    for field in ("id", "ts", "vc"):
        if row[field] is not None:
            yield (row["seq"], field, str(row[field]))


def user_flat_map_fn(spark: SparkSession, root: str) -> DataFrame:
    """A caller's flat-map over readings: zero to three (field, text) rows per reading."""
    df = _readings(spark, root).select("seq", "id", "ts", "vc")
    return udx.flat_map(df, reading_fields, "seq bigint, field string, value string")


# --------------------------------------------------------------------------- accumulator

class MeanLevel(udx.Accumulator):
    """Accumulator with its own state type (count, total) and a float result."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        return (acc[0] + 1, acc[1] + row["vc"])

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[1] / acc[0] if acc[0] else None


def user_fold_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """A caller's accumulator per sensor and 15 s wall-clock window: the mean level."""
    df = valid_readings(_readings(spark, root)).select(
        "id", F.window("ingest_time", "15 seconds").start.alias("window_start"), "vc")
    return udx.fold(df, ["id", "window_start"], MeanLevel(), "double", name="mean_vc")


# --------------------------------------------------------------------------- whole window

def window_summary(key, start, end, rows: dict[str, np.ndarray]):
    """Whole-window function: count, median level and the level range of the window."""
    vc = np.sort(rows["vc"])
    n = len(vc)
    yield (key, start, end, n, (float(vc[(n - 1) // 2]) + float(vc[n // 2])) / 2, int(vc[-1] - vc[0]))


def user_window_fn(spark: SparkSession, root: str) -> DataFrame:
    """A caller's function over all readings of each sensor and 15 s wall-clock window."""
    df = valid_readings(_readings(spark, root)).select("id", "vc", "ingest_time")
    return udx.window_apply(df, "id", "ingest_time", "15 seconds", window_summary,
                            "id string, window_start timestamp, window_end timestamp, n long, "
                            "median_vc double, range_vc long", arrays=True)


# --------------------------------------------------------------------------- keyed state

def alert_with_top_levels(key, row: dict, state: udx.KeyedState):
    """Keyed process: value state ``last`` (previous level) and list state ``top`` (3 highest)."""
    previous = state.value("last", 0)
    state.update("last", row["vc"])
    top = sorted(state.get_list("top") + [row["vc"]], reverse=True)[:3]
    state.update_list("top", top)
    yield (row["seq"], key, previous, row["vc"], abs(row["vc"] - previous) > 10, top)


KEYED_STATE_SCHEMA = ("seq bigint, id string, previous int, vc int, alert boolean, "
                      "top_levels array<int>")


def user_keyed_state_fn(spark: SparkSession, root: str) -> DataFrame:
    """A caller's per-sensor function in arrival order with value and list state.

    The same function runs on a stream with checkpointed state
    (:func:`sluice.streaming.state.keyed_process_stream`).
    """
    df = valid_readings(_readings(spark, root)).select("seq", "id", "vc")
    return udx.keyed_process(df, ["id"], ["seq"], alert_with_top_levels, KEYED_STATE_SCHEMA)


# --------------------------------------------------------------------------- two inputs

def _pair_side(mine: str, other: str, left_first: bool):
    def on_row(key, row, state):
        if key is None:
            return
        state.add(mine, (row["seq"], row["ts"], row.get("n")))
        for o in state.get_list(other):
            l, r = (row, {"seq": o[0], "ts": o[1], "n": o[2]}) if left_first else \
                ({"seq": o[0], "ts": o[1]}, row)
            yield (key, l["seq"], l["ts"], r["seq"], r["ts"], r.get("n"))
    return on_row


CO_PROCESS_SCHEMA = ("k string, left_seq bigint, left_ts bigint, right_seq bigint, "
                     "right_ts bigint, right_n int")


def user_co_process_fn(spark: SparkSession, root: str) -> DataFrame:
    """A caller's two-input function with shared per-key state: it buffers both sides and
    emits each left-right pair of a key once, when the pair's second row arrives."""
    left = read_table(spark, root, "marks_left").select("seq", "k", "ts")
    right = read_table(spark, root, "marks_right").select("seq", "k", "ts", "n")
    return udx.co_process(left, right, "k", "seq", _pair_side("left", "right", True),
                          _pair_side("right", "left", False), CO_PROCESS_SCHEMA)
