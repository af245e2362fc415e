"""Event-time window reports and late-data jobs over sensor readings.

Windows are 15 s, epoch aligned and half open on the reading's own time
``ts``.  Arrival order is ``seq``.  ``M`` is the largest ``ts`` of any valid
reading that arrived earlier; see :mod:`sluice.operators.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import lateness as L
from sluice.sources.tables import read_table, valid_readings

WINDOW = 15
DELAY = 3
LATENESS = 2

# Arrival-order prefix maximum of event time over valid readings, shared by the SQL below.
_VALID_WITH_M = """
WITH v AS (SELECT seq, id, ts, vc FROM readings
           WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M,
             ts - (ts % 15 + 15) % 15 AS ws
      FROM v)
"""

SENSOR_WINDOW_REPORT_SQL = _VALID_WITH_M + """
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM m WHERE M IS NULL OR M < ws + 15 + 3
GROUP BY id, ws
"""

SENSOR_WINDOW_REPORT_MONOTONIC_SQL = _VALID_WITH_M + """
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM m WHERE M IS NULL OR M < ws + 15
GROUP BY id, ws
"""

_CLASSIFIED = _VALID_WITH_M + """
, c AS (SELECT *, CASE WHEN M IS NULL OR M < ws + 15 + 3 THEN 'on_time'
                       WHEN M < ws + 15 + 3 + 2 THEN 'late_accepted'
                       ELSE 'too_late' END AS class
        FROM m)
"""

LATE_ARRIVAL_AUDIT_SQL = _CLASSIFIED + """
SELECT seq, id, to_timestamp(ws) AS window_start, class, M - ts AS behind FROM c
"""

WINDOW_LATE_ROWS_SQL = _CLASSIFIED + """
SELECT seq, id, ts, vc, to_timestamp(ws) AS window_start FROM c WHERE class = 'too_late'
"""

LATE_ROWS_PER_SENSOR_SQL = _CLASSIFIED + """
SELECT id, count(*) FILTER (WHERE class = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE class = 'late_accepted') AS n_late_accepted,
       count(*) FILTER (WHERE class = 'too_late') AS n_too_late
FROM c GROUP BY id
"""

LATE_WINDOW_REVISIONS_SQL = _CLASSIFIED + """
, base AS (SELECT id, ws, count(*) AS n0, sum(vc) AS s0 FROM c WHERE class = 'on_time' GROUP BY id, ws),
late AS (SELECT id, ws, seq,
                row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS k,
                sum(vc) OVER (PARTITION BY id, ws ORDER BY seq) AS s
         FROM c WHERE class = 'late_accepted')
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       CAST(0 AS INTEGER) AS revision, n0 AS n, CAST(s0 AS BIGINT) AS sum_vc FROM base
UNION ALL
SELECT l.id, to_timestamp(l.ws), to_timestamp(l.ws + 15),
       CAST(CASE WHEN b.n0 IS NULL THEN l.k - 1 ELSE l.k END AS INTEGER),
       coalesce(b.n0, 0) + l.k, CAST(coalesce(b.s0, 0) + l.s AS BIGINT)
FROM late l LEFT JOIN base b ON l.id = b.id AND l.ws = b.ws
"""


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_readings(read_table(spark, root, "readings").select("seq", "id", "ts", "vc"))


def sensor_window_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s event-time window: count and total level.

    Rows arriving after their window closed under a 3 s disorder bound are
    dropped.  The same operator runs on a stream of readings
    (:func:`sluice.operators.lateness.windowed_report`).
    """
    return L.windowed_report(_valid(spark, root), size=WINDOW, delay=DELAY)


def sensor_window_report_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """The window report under a watermark that trusts event time never to go back."""
    return L.windowed_report(_valid(spark, root), size=WINDOW, delay=0)


def classified_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings tagged on_time / late_accepted / too_late (3 s delay, 2 s lateness)."""
    return L.classify_rows(_valid(spark, root), WINDOW, DELAY, LATENESS)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every valid reading with its window, lateness class and how far behind it arrived."""
    c = classified_readings(spark, root)
    return c.select("seq", "id", L.bound_timestamp(F.col("ws")).alias("window_start"),
                    "class", (F.col("M") - F.col("ts")).alias("behind"))


def window_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The late output of the window job: readings too late even with 2 s lateness."""
    c = classified_readings(spark, root)
    return (c.where(F.col("class") == L.TOO_LATE)
            .select("seq", "id", "ts", "vc", L.bound_timestamp(F.col("ws")).alias("window_start")))


def late_rows_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, how many readings were on time, late but accepted, or too late."""
    c = classified_readings(spark, root)
    cls = F.col("class")
    return c.groupBy("id").agg(
        F.count(F.when(cls == L.ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(cls == L.LATE_ACCEPTED, 1)).alias("n_late_accepted"),
        F.count(F.when(cls == L.TOO_LATE, 1)).alias("n_too_late"))


def window_revisions(classified: DataFrame, size: int = WINDOW) -> DataFrame:
    """First result per window plus one cumulative revision per late-accepted row.

    Revision 0 totals the on-time rows.  Each late-accepted row, in arrival
    order, adds a row totalling everything counted so far; a window with no
    on-time rows starts at revision 0 with its first late row.  Late rows
    are few, so only they meet a window function; the on-time totals are a
    plain partial aggregate.
    """
    cls = F.col("class")
    base = (classified.where(cls == L.ON_TIME).groupBy("id", "ws")
            .agg(F.count(F.lit(1)).alias("n0"), F.sum(F.col("vc").cast("bigint")).alias("s0")))
    w = Window.partitionBy("id", "ws").orderBy("seq")
    late = (classified.where(cls == L.LATE_ACCEPTED)
            .select("id", "ws", "seq",
                    F.row_number().over(w).alias("k"),
                    F.sum(F.col("vc").cast("bigint")).over(
                        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("s")))
    first = base.select("id", "ws", F.lit(0).alias("revision"), F.col("n0").alias("n"),
                        F.col("s0").alias("sum_vc"))
    revised = (late.join(base, ["id", "ws"], "left")
               .select("id", "ws",
                       F.when(F.col("n0").isNull(), F.col("k") - 1).otherwise(F.col("k"))
                       .cast("int").alias("revision"),
                       (F.coalesce(F.col("n0"), F.lit(0)) + F.col("k")).alias("n"),
                       (F.coalesce(F.col("s0"), F.lit(0)) + F.col("s")).alias("sum_vc")))
    both = first.unionByName(revised)
    return both.select("id", L.bound_timestamp(F.col("ws")).alias("window_start"),
                       L.bound_timestamp(L.window_end_seconds(F.col("ws"), size)).alias("window_end"),
                       F.col("revision").cast("int").alias("revision"),
                       F.col("n").cast("bigint").alias("n"), "sum_vc")


def late_window_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Window results with allowed lateness: first result and one revision per accepted late row."""
    return window_revisions(classified_readings(spark, root))


def late_window_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The window job with its two outputs: revisions and the late side output."""
    c = classified_readings(spark, root)
    late = (c.where(F.col("class") == L.TOO_LATE)
            .select("seq", "id", "ts", "vc", L.bound_timestamp(F.col("ws")).alias("window_start")))
    return {"main": window_revisions(c), "late": late}


SENSOR_LEVEL_DAILY_SUMMARY_SQL = _CLASSIFIED + """
SELECT id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, count(*) AS n,
       count(*) FILTER (WHERE vc = -1) AS n_faults,
       min(vc) FILTER (WHERE vc >= 0) AS min_vc, max(vc) FILTER (WHERE vc >= 0) AS max_vc,
       avg(vc) FILTER (WHERE vc >= 0) AS mean_vc,
       count(*) FILTER (WHERE class = 'too_late') AS n_too_late,
       count(*) FILTER (WHERE class = 'too_late') / count(*) AS late_share
FROM c GROUP BY 1, 2
"""


def sensor_level_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day of the reading's time: readings, faults (level -1), level range
    and mean over non-fault readings, and how many readings (and what share) came too late.
    Readings with a time outside the years 1 to 9999 count for no day (null)."""
    c = classified_readings(spark, root)
    vc = F.col("vc")
    ok = vc >= 0
    day = F.to_date(L.bound_timestamp(L.window_start_seconds("ts", 86_400)))
    too_late = F.col("class") == L.TOO_LATE
    return (c.groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(vc == -1, 1)).alias("n_faults"),
                 F.min(F.when(ok, vc)).alias("min_vc"), F.max(F.when(ok, vc)).alias("max_vc"),
                 F.avg(F.when(ok, vc)).alias("mean_vc"),
                 F.count(F.when(too_late, 1)).alias("n_too_late"))
            .withColumn("late_share", F.col("n_too_late") / F.col("n")))


SENSOR_WINDOWS_AS_CLOSED_SQL = """
WITH v AS (SELECT seq, id, ts, vc, ts - ((ts % 15) + 15) % 15 AS ws,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
c AS (SELECT *, CASE WHEN m IS NULL OR m < ws + 18 THEN 'result' WHEN m < ws + 20 THEN 'revision' ELSE 'late' END AS kind FROM v),
steps AS (SELECT seq, ts AS reached FROM v WHERE m IS NULL OR ts > m),
totals AS (SELECT id, ws, count(*) AS n, sum(vc) AS sum_vc, ws + 18 AS due FROM c WHERE kind = 'result' GROUP BY id, ws),
running AS (SELECT *, count(*) OVER w AS n, sum(vc) OVER w AS sum_vc FROM c WHERE kind <> 'late'
            WINDOW w AS (PARTITION BY id, ws ORDER BY seq)),
found AS (SELECT 'result' AS kind, id, ws, steps.seq AS emitted_by, n, sum_vc FROM totals ASOF LEFT JOIN steps ON totals.due <= steps.reached
          UNION ALL SELECT kind, id, ws, seq, n, sum_vc FROM running WHERE kind = 'revision'
          UNION ALL SELECT kind, id, ws, seq, 1, vc FROM c WHERE kind = 'late')
SELECT kind, id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, emitted_by, n, CAST(sum_vc AS BIGINT) AS sum_vc FROM found
"""


def sensor_windows_as_closed(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's 15 s windows as the live stream gives them: results at their close, revisions, and late readings.

    The stream is stopped half-way and restarted from its checkpoint.
    """
    from sluice.session import scratch_path
    from sluice.streaming.restarts import stop_and_restart
    from sluice.streaming.revisions import read_window_revisions, start_window_revisions
    sink, checkpoint = scratch_path(spark, "revisions"), scratch_path(spark, "revisions-ck")
    stop_and_restart(valid_readings(read_table(spark, root, "readings")), "seq", lambda stream: start_window_revisions(
        stream, sink, checkpoint, trigger="availableNow"))
    return read_window_revisions(spark, sink, checkpoint)


SENSOR_WINDOW_CORRECTIONS_SQL = """
WITH v AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M
           FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
p AS (SELECT id, ws, count(*) AS n, CAST(sum(vc) AS BIGINT) AS s FROM v WHERE M IS NULL OR M < ws + 20 GROUP BY 1, 2),
t AS (SELECT id, ws, count(*) AS n, CAST(sum(vc) AS BIGINT) AS s FROM (SELECT DISTINCT id, ws, ts, vc FROM v) GROUP BY 1, 2)
SELECT t.id, to_timestamp(t.ws) AS window_start, coalesce(p.n, 0) AS published_n, coalesce(p.s, 0) AS published_sum, t.n AS true_n, t.s AS true_sum
FROM t LEFT JOIN p ON t.id = p.id AND t.ws = p.ws WHERE t.n <> coalesce(p.n, 0) OR t.s <> coalesce(p.s, 0)
"""


def sensor_window_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose published totals miss late readings or count some twice, with the right totals.

    The totals of a live run (3 s disorder, 2 s lateness) are published as a table, which is then corrected.
    """
    from sluice.session import scratch_path
    from sluice.sinks.windows import correct_windows, publish_windows
    readings, path = valid_readings(read_table(spark, root, "readings")).select("seq", "id", "ts", "vc"), scratch_path(spark, "windows")
    publish_windows(L.window_totals(L.classify_rows(readings, WINDOW, DELAY, LATENESS).where(F.col("class") != L.TOO_LATE)), path)
    wrong = correct_windows(spark, path, readings, WINDOW)
    return wrong.select("id", L.bound_timestamp(F.col("ws")).alias("window_start"), "published_n", "published_sum",
                        F.col("n").alias("true_n"), F.col("sum_vc").alias("true_sum"))
