"""Jobs over the two keyed mark streams: joins, unions and two-function maps.

Arrival order runs across both tables (``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import joins, routing
from sluice.sources.tables import read_table


def _marks(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, root, "marks_left").select("seq", "k", "ts"),
            read_table(spark, root, "marks_right").select("seq", "k", "ts", "n"))


# Arrival-order maxima of each side over rows with a key and a time.
_TAGGED = """
WITH u AS (SELECT seq, k, ts, NULL::INTEGER AS n, 'left' AS side FROM marks_left
           WHERE k IS NOT NULL AND ts IS NOT NULL
           UNION ALL
           SELECT seq, k, ts, n, 'right' FROM marks_right WHERE k IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT *, max(CASE WHEN side = 'left' THEN ts END) OVER w AS ml,
                max(CASE WHEN side = 'right' THEN ts END) OVER w AS mr
      FROM u WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

JOIN_MARKS_FULL_HISTORY_SQL = """
SELECT l.k, l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts, r.n AS right_n
FROM marks_left l JOIN marks_right r ON l.k = r.k
"""


def join_marks_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Every left mark with every right mark of the same key; both sides are kept throughout."""
    left, right = _marks(spark, root)
    return joins.full_history_join(left, right)


JOIN_MARKS_TUMBLING_SQL = _TAGGED + """
, o AS (SELECT *, ts - (ts % 5 + 5) % 5 AS ws FROM t)
, keep AS (SELECT * FROM o WHERE NOT (ml IS NOT NULL AND mr IS NOT NULL AND ws + 5 <= least(ml, mr)))
SELECT l.k, to_timestamp(l.ws) AS window_start, l.seq AS left_seq, l.ts AS left_ts,
       r.seq AS right_seq, r.ts AS right_ts, r.n AS right_n
FROM keep l JOIN keep r ON l.k = r.k AND l.ws = r.ws AND l.side = 'left' AND r.side = 'right'
"""


def join_marks_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Left and right marks with the same key in the same 5 s event-time window."""
    left, right = _marks(spark, root)
    return joins.tumbling_window_join(left, right, 5)


JOIN_MARKS_INTERVAL_SQL = _TAGGED + """
, keep AS (SELECT * FROM t WHERE NOT (ml IS NOT NULL AND mr IS NOT NULL AND ts < least(ml, mr)))
SELECT l.k, l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts, r.n AS right_n
FROM keep l JOIN keep r ON l.k = r.k AND l.side = 'left' AND r.side = 'right'
 AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
"""


def join_marks_interval(spark: SparkSession, root: str) -> DataFrame:
    """Left and right marks of the same key within 2 s of each other (late rows dropped)."""
    left, right = _marks(spark, root)
    return joins.interval_join(left, right, -2, 2)


JOIN_MARKS_INTERVAL_LATE_SQL = _TAGGED + """
, g AS (SELECT *, (ml IS NOT NULL AND mr IS NOT NULL AND ts < least(ml, mr) - 3) AS late FROM t)
SELECT 'matched' AS kind, l.k, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts,
       r.ts AS right_ts, r.n AS right_n
FROM g l JOIN g r ON l.k = r.k AND l.side = 'left' AND r.side = 'right' AND NOT l.late AND NOT r.late
 AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
UNION ALL SELECT 'left_late', k, seq, NULL, ts, NULL, NULL FROM g WHERE side = 'left' AND late
UNION ALL SELECT 'right_late', k, NULL, seq, NULL, ts, n FROM g WHERE side = 'right' AND late
"""


def interval_late_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The late-aware interval join's three outputs: matched, left_late, right_late."""
    left, right = _marks(spark, root)
    return joins.interval_join_with_late(left, right, -2, 2, delay=3)


def join_marks_interval_late(spark: SparkSession, root: str) -> DataFrame:
    """Interval join within 2 s under a 3 s disorder bound; late rows of each side labelled apart."""
    out = interval_late_outputs(spark, root)
    return routing.union_all([
        out["matched"].withColumn("kind", F.lit("matched")),
        out["left_late"].withColumn("kind", F.lit("left_late")),
        out["right_late"].withColumn("kind", F.lit("right_late")),
    ]).select("kind", "k", "left_seq", "right_seq", "left_ts", "right_ts", "right_n")


UNION_MARK_STREAMS_SQL = """
SELECT seq, 'left' AS side, k, ts FROM marks_left
UNION ALL SELECT seq, 'right', k, ts FROM marks_right
"""


def union_mark_streams(spark: SparkSession, root: str) -> DataFrame:
    """Both mark streams in one shape (right rows lose ``n``), every row kept."""
    left, right = _marks(spark, root)
    return routing.union_all([left.withColumn("side", F.lit("left")),
                              right.drop("n").withColumn("side", F.lit("right"))]).select(
        "seq", "side", "k", "ts")


CONNECT_MARKS_CO_MAP_SQL = """
SELECT seq, 'left' AS side, k AS value FROM marks_left
UNION ALL SELECT seq, 'right', CAST(n AS VARCHAR) FROM marks_right
"""


def connect_marks_co_map(spark: SparkSession, root: str) -> DataFrame:
    """Two differently shaped streams mapped to text, each side by its own function."""
    left, right = _marks(spark, root)
    return routing.co_map(
        left, right,
        lambda l: l.select("seq", F.lit("left").alias("side"), F.col("k").alias("value")),
        lambda r: r.select("seq", F.lit("right").alias("side"),
                           routing.decimal_text("n").alias("value")))


MARK_MATCH_OUTCOMES_SQL = """
WITH b AS (SELECT 'left' AS side, seq, k, ts FROM marks_left WHERE k IS NOT NULL AND ts IS NOT NULL
           UNION ALL SELECT 'right', seq, k, ts FROM marks_right WHERE k IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, max(ts) FILTER (WHERE side = 'left') OVER w AS ml, max(ts) FILTER (WHERE side = 'right') OVER w AS mr
      FROM b WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT side, seq, k, ts, coalesce(ts < CASE WHEN ml < mr THEN ml ELSE mr END - 3, false) AS late FROM m),
p AS (SELECT a.side, a.seq, count(*) AS n FROM t a JOIN t b ON a.k = b.k AND a.side <> b.side AND abs(a.ts - b.ts) <= 2
      WHERE NOT a.late AND NOT b.late GROUP BY 1, 2)
SELECT t.side, t.seq, k, ts, CASE WHEN late THEN 'late' WHEN n > 0 THEN 'matched' ELSE 'unmatched' END AS outcome, coalesce(n, 0) AS n_partners
FROM t LEFT JOIN p ON t.side = p.side AND t.seq = p.seq
"""


def mark_match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every mark of two live streams: matched within 2 seconds, unmatched, or late.

    Both streams are stopped half-way and restarted from their checkpoint.
    """
    from sluice.session import scratch_path
    from sluice.streaming.matches import read_mark_outcomes, start_mark_matching
    from sluice.streaming.restarts import stop_and_restart
    sink, checkpoint = scratch_path(spark, "matches"), scratch_path(spark, "matches-ck")
    stop_and_restart(list(_marks(spark, root)), "seq", lambda left, right: start_mark_matching(
        left, right, sink, checkpoint, trigger="availableNow"))
    return read_mark_outcomes(spark, sink, checkpoint)
