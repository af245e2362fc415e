"""Jobs over the sensor readings: running aggregates, alerts, windows, routing, layout.

Per-sensor results in arrival order (``seq``) use the chunked prefix scans of
:mod:`sluice.operators.prefix`, so a sensor with a large share of all
readings does not serialise the job.  Wall-clock windows use ``ingest_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import layout, routing, running, windows
from sluice.operators.lateness import bound_timestamp, window_start_seconds
from sluice.sources.tables import read_table, valid_readings

_VALID = """(SELECT * FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)"""


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def _valid(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = valid_readings(_readings(spark, root))
    return df.select(*cols) if cols else df


# --------------------------------------------------------------------------- running aggregates

RUNNING_LEVEL_SUM_SQL = f"""
SELECT seq, id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
FROM {_VALID} v WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_level_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: the sensor's running total level; time stays the sensor's first."""
    df = running.running_sum(_valid(spark, root, "seq", "id", "ts", "vc"), "id", "vc",
                             keep_first=["ts"], name="sum_vc")
    return df.select("seq", "id", F.col("first_ts").alias("ts"), "sum_vc")


RUNNING_LEVEL_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER w AS ts, max(vc) OVER w AS max_vc
FROM {_VALID} v WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_level_max(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: the sensor's highest level so far; time stays the sensor's first."""
    df = running.running_max(_valid(spark, root, "seq", "id", "ts", "vc"), "id", "vc",
                             keep_first=["ts"], name="max_vc")
    return df.select("seq", "id", F.col("first_ts").alias("ts"), "max_vc")


RUNNING_LEVEL_MAX_ROW_SQL = f"""
SELECT seq, id, b.seq AS best_seq, b.ts AS best_ts, b.vc AS best_vc FROM (
  SELECT seq, id, arg_max({{'vc': vc, 'neg': -seq, 'seq': seq, 'ts': ts}},
                          {{'vc': vc, 'neg': -seq}}) OVER w AS b
  FROM {_VALID} v WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))
"""


def running_level_max_row(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: the whole reading with the sensor's highest level so far (earliest on ties)."""
    df = running.running_max_row(_valid(spark, root, "seq", "id", "ts", "vc"), "id", "vc",
                                 fields=["seq", "ts"], name="best")
    return df.select("seq", "id", F.col("best.seq").alias("best_seq"),
                     F.col("best.ts").alias("best_ts"), F.col("best.v").alias("best_vc"))


RUNNING_TOP_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) OVER w, 'DESC'), 1, 3) AS top_levels
FROM {_VALID} v WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_top_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: the sensor's three highest levels so far, descending, duplicates kept."""
    df = running.running_top_n(_valid(spark, root, "seq", "id", "vc"), "id", "vc", n=3)
    return df.select("seq", "id", F.col("top").alias("top_levels"))


LEVEL_JUMP_ALERTS_SQL = f"""
SELECT seq, id, previous, vc FROM (
  SELECT seq, id, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS previous
  FROM {_VALID} v)
WHERE abs(CAST(vc AS BIGINT) - previous) > 10
"""


def level_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a sensor's level moves by more than 10 from its previous reading."""
    alerts = running.jump_alerts(_valid(spark, root, "seq", "id", "vc"), threshold=10)
    return alerts.select("seq", "id", "previous", "vc")


ALERT_COUNTS_PER_WINDOW_SQL = f"""
SELECT id, to_timestamp(ts - (ts % 15 + 15) % 15) AS window_start, count(*) AS n_alerts,
       max(j) AS max_jump FROM (
  SELECT id, ts, abs(CAST(vc AS BIGINT) - coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0)) AS j
  FROM {_VALID} v)
WHERE j > 10 GROUP BY 1, 2
"""


def alert_counts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Jump alerts per sensor and 15 s event-time window, with the largest jump."""
    alerts = running.jump_alerts(_valid(spark, root, "seq", "id", "ts", "vc"), threshold=10)
    return (alerts.groupBy("id", window_start_seconds("ts", 15).alias("ws"))
            .agg(F.count(F.lit(1)).alias("n_alerts"), F.max("jump").alias("max_jump"))
            .select("id", bound_timestamp(F.col("ws")).alias("window_start"), "n_alerts", "max_jump"))


COUNT_WINDOW_SUMS_SQL = f"""
SELECT id, (rn - 1) // 5 AS block, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM {_VALID} v)
GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, total level over each complete block of 5 consecutive readings."""
    out = running.count_windows(_valid(spark, root, "seq", "id", "vc"), "id", "vc", 5)
    return out.select("id", "block", "first_seq", "last_seq", "sum_vc")


COUNT_SLIDING_SUMS_SQL = f"""
SELECT id, seq, CAST(least(rn, 5) AS INTEGER) AS n, CAST(s AS BIGINT) AS sum_vc FROM (
  SELECT id, seq, row_number() OVER w AS rn,
         sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM {_VALID} v WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE rn % 2 = 0
"""


def count_sliding_sums(spark: SparkSession, root: str) -> DataFrame:
    """At every second reading of a sensor, the total level over its last 5 readings or fewer."""
    out = running.count_sliding_windows(_valid(spark, root, "seq", "id", "vc"), "id", "vc",
                                        size=5, slide=2)
    return out.select("id", "seq", "n", "sum_vc")


GLOBAL_TRIGGER_EVERY = 100


def global_window_trigger(spark: SparkSession, root: str) -> DataFrame:
    """One endless window per sensor, emitted by a count trigger on every 100th reading.

    Any boolean column can be the trigger instead
    (:func:`sluice.operators.running.global_window`).
    """
    out = running.global_window(_valid(spark, root, "seq", "id", "vc"), "id", "seq",
                                GLOBAL_TRIGGER_EVERY, "vc")
    return out.select("id", "seq", "n", "sum_vc", "max_vc")


# --------------------------------------------------------------------------- wall-clock windows

def _ingest_window_sql(size: int) -> str:
    return f"""
SELECT id, to_timestamp(floor(epoch(ingest_time) / {size}) * {size}) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / {size}) * {size} + {size}) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM {_VALID} v GROUP BY 1, 2, 3
"""


INGEST_TIME_WINDOW_SUMS_SQL = _ingest_window_sql(10)


def ingest_time_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s wall-clock window: count and total level."""
    return windows.window_sums(_valid(spark, root, "id", "vc", "ingest_time"), "id",
                               "ingest_time", "10 seconds")


SLIDING_WINDOW_SUMS_SQL = f"""
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc FROM (
  SELECT id, vc, floor(epoch(ingest_time) / 2) * 2 - 2 * k AS s
  FROM {_VALID} v, range(0, 5) t(k))
GROUP BY 1, 2, 3
"""


def sliding_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: count and total over 10 s wall-clock windows starting every 2 s."""
    return windows.window_sums(_valid(spark, root, "id", "vc", "ingest_time"), "id",
                               "ingest_time", "10 seconds", "2 seconds")


SESSION_WINDOW_COUNTS_SQL = f"""
SELECT id, min(ingest_time) AS session_start, max(ingest_time) + INTERVAL 5 SECOND AS session_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc FROM (
  SELECT *, sum(new) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS session FROM (
    SELECT *, CASE WHEN lag(ingest_time) OVER (PARTITION BY id ORDER BY seq) IS NULL
                     OR epoch(ingest_time) - epoch(lag(ingest_time) OVER (PARTITION BY id ORDER BY seq)) > 5
                   THEN 1 ELSE 0 END AS new
    FROM {_VALID} v))
GROUP BY id, session
"""


def session_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sessions of wall-clock activity closed by a gap of more than 5 s."""
    numbered = running.sessions(_valid(spark, root, "seq", "id", "vc", "ingest_time"),
                                "id", "ingest_time", 5)
    return (numbered.groupBy("id", "session")
            .agg(F.min("ingest_time").alias("session_start"),
                 (F.max("ingest_time") + F.expr("INTERVAL 5 SECONDS")).alias("session_end"),
                 F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))
            .select("id", "session_start", "session_end", "n", "sum_vc"))


ALL_SENSORS_WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(ingest_time) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / 15) * 15 + 15) AS window_end,
       count(*) AS n, count(DISTINCT id) AS n_sensors, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM {_VALID} v GROUP BY 1, 2
"""


def all_sensors_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per 15 s wall-clock window over all sensors: readings, distinct sensors, total level."""
    df = _valid(spark, root, "id", "vc", "ingest_time")
    out = (df.groupBy(windows.time_window("ingest_time", "15 seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("n_sensors"),
                F.sum(F.col("vc").cast("bigint")).alias("sum_vc")))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "n_sensors", "sum_vc")


WINDOW_REDUCE_READINGS_SQL = f"""
SELECT id, to_timestamp(floor(epoch(ingest_time) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / 15) * 15 + 15) AS window_end,
       arg_max(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM {_VALID} v GROUP BY 1, 2, 3
"""


def window_reduce_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s wall-clock window: the last arrival's time and the total level."""
    return windows.window_reduce_last(_valid(spark, root, "seq", "id", "ts", "vc", "ingest_time"),
                                      "id", "ingest_time", "15 seconds")


WINDOW_SUM_AS_TEXT_SQL = f"""
SELECT id, to_timestamp(floor(epoch(ingest_time) / 15) * 15) AS window_start,
       CAST(sum(vc) AS VARCHAR) AS sum_text
FROM {_VALID} v GROUP BY 1, 2
"""


def window_sum_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s wall-clock window, the total level delivered as text."""
    out = windows.window_sums(_valid(spark, root, "id", "vc", "ingest_time"), "id",
                              "ingest_time", "15 seconds")
    return out.select("id", "window_start", F.col("sum_vc").cast("string").alias("sum_text"))


WINDOW_FULL_CONTENTS_SQL = f"""
SELECT id, strftime(to_timestamp(floor(epoch(ingest_time) / 15) * 15), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(to_timestamp(floor(epoch(ingest_time) / 15) * 15 + 15), '%Y-%m-%d %H:%M:%S.%g') AS end_text,
       count(*) AS n, list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows
FROM {_VALID} v GROUP BY 1, 2, 3
"""


def window_full_contents(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s wall-clock window: bounds as text, count and all readings by arrival."""
    return windows.window_contents(_valid(spark, root, "seq", "id", "ts", "vc", "ingest_time"),
                                   "id", "ingest_time", "15 seconds")


WINDOW_SUM_WITH_BOUNDS_SQL = f"""
SELECT id, to_timestamp(floor(epoch(ingest_time) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / 15) * 15 + 15) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM {_VALID} v GROUP BY 1, 2, 3
"""


def window_sum_with_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s wall-clock window: the incrementally kept total with the bounds."""
    out = windows.window_sums(_valid(spark, root, "id", "vc", "ingest_time"), "id",
                              "ingest_time", "15 seconds")
    return out.select("id", "window_start", "window_end", "sum_vc")


# --------------------------------------------------------------------------- stateless work

ROUTE_READINGS_SIDE_OUTPUTS_SQL = """
SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM readings
"""

SIDE_OUTPUT_RULES = (("s1", "s1"), ("s2", "s2"))


def routed_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings labelled with their output: 's1', 's2' or 'main' (first match wins)."""
    rules = [(label, F.col("id") == F.lit(value)) for label, value in SIDE_OUTPUT_RULES]
    return routing.route(_readings(spark, root), rules)


def route_readings_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's output label; :func:`sluice.sinks.routes.write_routes` delivers them in one pass."""
    return routed_readings(spark, root).select("seq", "route")


READINGS_OF_SENSOR_SQL = "SELECT seq, id, ts, vc, ingest_time FROM readings WHERE id = 's1'"


def readings_of_sensor(spark: SparkSession, root: str, sensor: str = "s1") -> DataFrame:
    """The readings of one sensor id, compared exactly."""
    return routing.equals_filter(_readings(spark, root), "id", sensor).select(
        "seq", "id", "ts", "vc", "ingest_time")


FLAT_MAP_READING_FIELDS_SQL = f"""
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM {_VALID} v WHERE id = 's1'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM {_VALID} v WHERE id = 's2'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM {_VALID} v WHERE id = 's2'
"""


def flat_map_reading_fields(spark: SparkSession, root: str) -> DataFrame:
    """s1 gives its level, s2 its time then level, other sensors nothing; all as text."""
    df = _valid(spark, root, "seq", "id", "ts", "vc")
    values = (F.when(F.col("id") == "s1", F.array(F.col("vc").cast("string")))
              .when(F.col("id") == "s2", F.array(F.col("ts").cast("string"),
                                                 F.col("vc").cast("string"))))
    return routing.flat_map_values(df, values).select(
        "seq", F.col("pos").cast("int").alias("pos"), "value")


SPLIT_EVEN_ODD_LEVELS_SQL = """
SELECT seq, 'even' AS branch FROM readings WHERE vc IS NOT NULL AND vc % 2 = 0
UNION ALL SELECT seq, 'odd' FROM readings WHERE vc IS NOT NULL AND vc % 2 = 1
"""


def even_odd_branches(spark: SparkSession, root: str) -> DataFrame:
    df = _readings(spark, root).where(F.col("vc").isNotNull())
    vc = F.col("vc")
    return routing.branches(df, {"even": vc % 2 == 0, "odd": vc % 2 == 1})


def split_even_odd_levels(spark: SparkSession, root: str) -> DataFrame:
    """Even and odd levels by independent tests; negative odd levels fall in neither."""
    return even_odd_branches(spark, root).select("seq", "branch")


RENDER_READING_MESSAGES_SQL = """
SELECT seq, 'WaterSensor{vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || ', ts='
       || coalesce(CAST(ts AS VARCHAR), 'null') || ', id=''' || coalesce(id, 'null') || '''}' AS message
FROM readings
"""


def render_reading_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each reading rendered as the sensor record's printed message line."""
    from sluice.functions.render import sensor_message
    df = _readings(spark, root)
    return df.select("seq", sensor_message("id", "ts", "vc").alias("message"))


# --------------------------------------------------------------------------- layout

def partition_readings_by_sensor(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """All readings in n partitions, readings of one sensor together."""
    out = layout.with_part(layout.by_key(_readings(spark, root).select("seq", "id"), n, "id"))
    return out.select("seq", "part")


CUSTOM_PARTITION_READINGS_SQL = """
SELECT seq, CAST(((vc % 2) + 2) % 2 AS INTEGER) AS part FROM readings WHERE vc IS NOT NULL
"""


def custom_partition_readings(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each reading stored in partition (level mod n), non-negative."""
    df = _readings(spark, root).where(F.col("vc").isNotNull()).select("seq", "vc")
    return layout.with_part(layout.by_modulo(df, n, "vc")).select("seq", "part")


REPLICATE_READINGS_SQL = "SELECT seq, CAST(t AS INTEGER) AS target FROM readings, range(0, 2) r(t)"


def replicate_readings(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Every reading copied to each of n consumers, each copy in its consumer's partition."""
    return layout.replicate(_readings(spark, root).select("seq"), n).select("seq", "target")


def spread_readings_random(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Readings spread pseudo-randomly but repeatably over n partitions."""
    out = layout.with_part(layout.random_spread(_readings(spark, root).select("seq", "id"), n))
    return out.select("seq", "id", "part")


def rebalance_readings(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Readings spread round robin over n partitions, whatever the sensor skew."""
    out = layout.with_part(layout.round_robin(_readings(spark, root).select("seq", "id"), n))
    return out.select("seq", "id", "part")


def gather_single_partition(spark: SparkSession, root: str) -> DataFrame:
    """A small result, per-sensor totals, brought into one partition for a single writer."""
    totals = (_valid(spark, root, "id", "vc").groupBy("id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc")))
    return layout.with_part(layout.single(totals)).select("id", "n", "sum_vc", "part")


# --------------------------------------------------------------------------- dedup

DEDUP_REDELIVERED_READINGS_SQL = f"""
SELECT seq, id, ts, vc, ingest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS r FROM {_VALID} v)
WHERE r = 1
"""


def first_arrivals(df: DataFrame, keys=("id", "ts", "vc"), order: str = "seq") -> DataFrame:
    """Keep the earliest arrival of each group of copies (rows equal in ``keys``).

    A min over a struct led by ``order`` is a partial aggregate, so even a
    reading copied millions of times is combined map-side.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others if c != order])).alias("b")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(f"b.{c}") if c not in keys else F.col(c) for c in df.columns])


def dedup_redelivered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings without re-delivered copies, each kept at its first arrival.

    Runs on the readings read as a stream and writes the kept rows to a table
    (:func:`sluice.streaming.jobs.start_dedup`), which is read back here.
    :func:`first_arrivals` is the same on a table.
    """
    from sluice.session import scratch_path
    from sluice.sources.tables import table_stream
    from sluice.streaming import jobs
    sink, checkpoint = scratch_path(spark, "dedup"), scratch_path(spark, "dedup-ck")
    jobs.drain(jobs.start_dedup(table_stream(spark, root, "readings"), sink, checkpoint,
                                trigger="availableNow"))
    return spark.read.parquet(sink).select("seq", "id", "ts", "vc", "ingest_time")


SENSOR_STATUS_LIVE_SQL = f"""
WITH j AS (SELECT *, abs(CAST(vc AS BIGINT) - coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0)) > 10 AS alert FROM {_VALID} v)
SELECT id, count(*) AS n, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts, arg_max(vc, seq) AS last_vc, CAST(sum(vc) AS BIGINT) AS sum_vc,
       max(vc) AS max_vc, count(*) FILTER (WHERE alert) AS n_alerts, max(seq) FILTER (WHERE alert) AS last_alert_seq
FROM j GROUP BY id
"""


def sensor_status_live(spark: SparkSession, root: str) -> DataFrame:
    """Status of each sensor after the live stream: latest reading, totals, highest level and jump alerts.

    The stream is stopped half-way and restarted from its checkpoint.
    """
    from sluice.session import scratch_path
    from sluice.streaming.restarts import stop_and_restart
    from sluice.streaming.status import read_sensor_status, start_sensor_status
    sink, checkpoint = scratch_path(spark, "status"), scratch_path(spark, "status-ck")
    stop_and_restart(_valid(spark, root), "seq", lambda stream: start_sensor_status(stream, sink, checkpoint, trigger="availableNow"))
    return read_sensor_status(spark, checkpoint)


ALERT_INCIDENTS_LIVE_SQL = f"""
WITH j AS (SELECT *, abs(CAST(vc AS BIGINT) - coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0)) AS jump FROM {_VALID} v),
a AS (SELECT *, coalesce(ingest_time > lag(ingest_time) OVER w + INTERVAL 5 SECOND, true) AS opens
      FROM j WHERE jump > 10 WINDOW w AS (PARTITION BY id ORDER BY ingest_time, seq)),
i AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY id ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS incident FROM a)
SELECT id, min(ingest_time) AS opened, max(ingest_time) AS last_alert, count(*) AS n_alerts, max(jump) AS max_jump
FROM i GROUP BY id, incident
"""


def alert_incidents_live(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of each sensor: jump alerts at most 5 s apart, reported together when they have ended.

    The live stream is stopped half-way and restarted from its checkpoint.
    """
    from sluice.session import scratch_path
    from sluice.streaming.restarts import stop_and_restart
    from sluice.streaming.sessions import read_alert_incidents, start_alert_incidents
    sink, checkpoint = scratch_path(spark, "incidents"), scratch_path(spark, "incidents-ck")
    stop_and_restart(_valid(spark, root), "seq", lambda stream: start_alert_incidents(stream, sink, checkpoint, trigger="availableNow"))
    return read_alert_incidents(spark, sink, checkpoint)
