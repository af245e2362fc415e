"""Jobs over the production change feed and the detail-lookup service.

Only changes of the production table ``assy_stock_2h`` are used.  Creates
and updates are enriched through the lookup service; deletes go aside.  The
``lookup_replies`` table stands for the service: it holds what the service
answers for each request key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import changes as C
from sluice.operators import lookup as LK
from sluice.operators.lateness import bound_timestamp
from sluice.sources.tables import read_table

TABLE = "assy_stock_2h"
REWORK = "assy_rework_log"


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return C.envelopes(read_table(spark, root, "change_records"))


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_replies")


def _str(path: str, name: str) -> str:
    return f"json_extract_string(txt, '{path}') AS {name}"


def _int(path: str, name: str) -> str:
    return f"CAST(json_extract(txt, '{path}') AS BIGINT) AS {name}"


# Distinct records that are JSON envelopes, with the fields the jobs use.
_ENV = f"""
WITH d AS (SELECT "partition" AS p, "offset" AS o, any_value(value) AS value,
                  any_value("timestamp") AS rts
           FROM change_records GROUP BY 1, 2),
t AS (SELECT p, o, rts, try(decode(value)) AS txt FROM d),
x AS (SELECT p, o, rts, {_str('$.source.table', 'tbl')}, {_str('$.op', 'op')},
             {_int('$.ts_ms', 'ts_ms')}, {_str('$.source.change_lsn', 'lsn')},
             {_int('$.source.event_serial_no', 'esn')},
             {', '.join(_int(f'$.after.{n}', f'a_{n}') if n in ('Create_Time', 'ID')
                        else _str(f'$.after.{n}', f'a_{n}') for n in C.ROW_NAMES)},
             {_int('$.before.ID', 'b_ID')}, {_str('$.before.Serial_Number', 'b_Serial_Number')}
      FROM t WHERE txt IS NOT NULL AND json_valid(txt)),
ups AS (SELECT * FROM x WHERE tbl = '{TABLE}' AND op IN ('c', 'u'))
"""

_AFTER = ", ".join(f"a_{n} AS {n}" for n in C.ROW_NAMES)

CHANGE_FEED_AFTER_ROWS_SQL = _ENV + f"""
SELECT p AS "partition", o AS "offset", op, ts_ms, {_AFTER} FROM ups
"""

CHANGE_DELETES_ASIDE_SQL = _ENV + f"""
SELECT p AS "partition", o AS "offset", b_ID AS ID, b_Serial_Number AS Serial_Number, ts_ms
FROM x WHERE tbl = '{TABLE}' AND op = 'd'
"""

CHANGE_CURRENT_ROWS_SQL = _ENV + f"""
, y AS (SELECT *, CASE WHEN op = 'd' THEN b_ID ELSE a_ID END AS rid FROM x
        WHERE tbl = '{TABLE}' AND op IN ('c', 'u', 'd', 'r'))
, z AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY lsn DESC NULLS LAST,
                                                        esn DESC NULLS LAST) AS r
        FROM y WHERE rid IS NOT NULL)
SELECT {_AFTER} FROM z WHERE r = 1 AND op IN ('c', 'u')
"""

DISTINCT_CHANGED_SERIALS_SQL = _ENV + """
SELECT a_Serial_Number AS serial_number, count(*) AS n_changes, min(rts) AS first_change
FROM ups WHERE a_Serial_Number IS NOT NULL GROUP BY 1
"""

_BODY = "CASE WHEN json_valid(body) THEN body END"
_GOOD = f"http_status = 200 AND json_type(json_extract({_BODY}, '$.d.results')) = 'ARRAY'"

LOOKUP_SERIAL_DETAILS_SQL = _ENV + f"""
, k AS (SELECT DISTINCT '00000000' || a_Serial_Number AS request_key FROM ups
        WHERE a_Serial_Number IS NOT NULL)
SELECT k.request_key, r.http_status,
       CASE WHEN {_GOOD} THEN CAST(json_array_length(json_extract({_BODY}, '$.d.results')) AS INTEGER)
       END AS n_results,
       CASE WHEN r.request_key IS NULL THEN 'no reply' WHEN {_GOOD} THEN NULL
            WHEN http_status <> 200 THEN 'http ' || http_status ELSE 'bad body' END AS error
FROM k LEFT JOIN lookup_replies r ON k.request_key = r.request_key
"""


def _detail(name: str) -> str:
    path = f"'$.{name}'"
    return (f"CASE WHEN json_type(json_extract(r, {path})) = 'VARCHAR' "
            f"THEN json_extract_string(r, {path}) "
            f"WHEN json_type(json_extract(r, {path})) = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(r, {path}) AS VARCHAR) END")


def _date(expr: str) -> str:
    pattern = r"/Date\((-?[0-9]{1,18})(\+[0-9]{4})?\)/"
    ms = f"TRY_CAST(regexp_extract({expr}, '^{pattern}$', 1) AS BIGINT)"
    return (f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
            f"THEN DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER) END")


_RESULTS = f"""
, g AS (SELECT request_key, json_extract({_BODY}, '$.d.results[*]') AS arr FROM lookup_replies
        WHERE {_GOOD}),
res AS (SELECT request_key, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos,
               unnest(arr) AS r FROM g),
det AS (SELECT request_key, pos, {', '.join(f'{_detail(f)} AS {f}' for f in J.DETAIL_FIELDS)}
        FROM res)
"""

EXPLODE_REPLY_RESULTS_SQL = "WITH base AS (SELECT 1)" + _RESULTS + \
    f"SELECT request_key, pos, {', '.join(J.DETAIL_FIELDS)} FROM det"

DECODE_REPLY_DATES_SQL = "WITH base AS (SELECT 1)" + _RESULTS + f"""
SELECT request_key, pos, {_date('PostingDate')} AS posting_date,
       {_date('StartExecutionDate')} AS start_execution_date, {_date('AdditemDate')} AS additem_date,
       {_date('EntryDateOfConfirmation')} AS confirmation_date
FROM det
"""

CHANGE_ENRICH_DETAILS_SQL = _ENV + _RESULTS + "SELECT " + ", ".join(
    _date(f"det.{f}") + f" AS {f}" if f in J.DATE_FIELDS else f"det.{f}" for f in J.DETAIL_FIELDS) + \
    " FROM ups JOIN det ON det.request_key = '00000000' || ups.a_Serial_Number"


def change_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The feed of one table split into typed after-images and the deletes side output."""
    parts = C.split_changes(_envelopes(spark, root), TABLE)
    return {"after": C.after_rows(parts["upserts"]), "deletes": C.delete_rows(parts["deletes"])}


def change_feed_after_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed after-images of the production table's created and updated rows."""
    return change_outputs(spark, root)["after"]


def change_deletes_aside(spark: SparkSession, root: str) -> DataFrame:
    """The production table's delete events, routed to their own output."""
    return change_outputs(spark, root)["deletes"]


def change_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the production table: upserts applied, deletes removed, replays ignored.

    Reads the change topic as a stream and merges each micro-batch into a
    target table keyed by ``ID`` (:func:`sluice.streaming.jobs.start_change_merge`);
    the table's newest version is read back here.
    :func:`sluice.operators.changes.current_rows` computes the same on a table.
    """
    from sluice.session import scratch_path
    from sluice.sinks.tables import read_merged
    from sluice.sources.tables import table_stream
    from sluice.streaming import jobs
    table, checkpoint = scratch_path(spark, "current-rows"), scratch_path(spark, "current-rows-ck")
    jobs.drain(jobs.start_change_merge(table_stream(spark, root, "change_records"), table,
                                       checkpoint, TABLE, trigger="availableNow"))
    merged = read_merged(spark, table)
    if merged is None:
        return C.current_rows(_envelopes(spark, root), TABLE).limit(0)
    return merged.select(*C.ROW_NAMES)


def distinct_changed_serials(spark: SparkSession, root: str) -> DataFrame:
    """One row per created or updated serial, with how often and since when it changed."""
    upserts = C.split_changes(_envelopes(spark, root), TABLE)["upserts"]
    return C.changed_serials(upserts)


def _request_keys(spark: SparkSession, root: str) -> DataFrame:
    upserts = C.split_changes(_envelopes(spark, root), TABLE)["upserts"]
    return upserts.select(LK.request_key(F.col("e.after.Serial_Number")).alias("request_key"))


def lookup_serial_details(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct changed serial looked up once: reply status, number of details, error."""
    classified = LK.classify_replies(LK.lookup_recorded(_request_keys(spark, root), _replies(spark, root)))
    return classified.select("request_key", "http_status", "n_results", "error")


def reply_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Reply bodies exploded into detail rows, and the aside output of unusable replies."""
    classified = LK.classify_replies(_replies(spark, root))
    return {"details": LK.explode_results(classified),
            "aside": classified.where(F.col("error").isNotNull()).select("request_key", "http_status",
                                                                      "error")}


def explode_reply_results(spark: SparkSession, root: str) -> DataFrame:
    """One row of 27 text fields per result of every good lookup reply."""
    return reply_outputs(spark, root)["details"]


def decode_reply_dates(spark: SparkSession, root: str) -> DataFrame:
    """The four date fields of each lookup result decoded from /Date(ms)/ text to UTC dates."""
    typed = LK.typed_details(reply_outputs(spark, root)["details"])
    return typed.select("request_key", "pos", F.col("PostingDate").alias("posting_date"),
                        F.col("StartExecutionDate").alias("start_execution_date"),
                        F.col("AdditemDate").alias("additem_date"),
                        F.col("EntryDateOfConfirmation").alias("confirmation_date"))


_TIME = "'^PT([0-9]{1,2})H([0-9]{1,2})M([0-9]{1,2})S$'"


def _time_of_day(expr: str) -> str:
    h, m, s = (f"TRY_CAST(regexp_extract({expr}, {_TIME}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({expr}, {_TIME}) AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN {h} * 3600 + {m} * 60 + {s} END")


LOOKUP_DETAIL_CURRENT_SQL = f"""
WITH g AS (SELECT request_key, fetched_at, json_extract({_BODY}, '$.d.results[*]') AS arr
           FROM lookup_replies WHERE {_GOOD}),
res AS (SELECT request_key, fetched_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos,
               unnest(arr) AS r FROM g),
it AS (SELECT request_key, fetched_at, pos, {', '.join(f'{_detail(f)} AS {f}' for f in (
           'SerialNumber', 'AdditionalField', 'AdditionalFieldData', 'UniqueAdditFieldID',
           'AdditemDate', 'AdditemTime'))} FROM res),
t AS (SELECT *, to_timestamp(date_diff('day', DATE '1970-01-01', {_date('AdditemDate')}) * 86400
                             + {_time_of_day('AdditemTime')}) AS added_at
      FROM it WHERE SerialNumber IS NOT NULL AND AdditionalField IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (
               PARTITION BY SerialNumber, AdditionalField
               ORDER BY added_at DESC NULLS LAST, fetched_at DESC NULLS LAST,
                        UniqueAdditFieldID DESC NULLS LAST, request_key DESC NULLS LAST, pos DESC,
                        AdditionalFieldData DESC NULLS LAST) AS rn,
               count(DISTINCT UniqueAdditFieldID) OVER (PARTITION BY SerialNumber, AdditionalField) AS n_items
           FROM t)
SELECT SerialNumber, AdditionalField, AdditionalFieldData, UniqueAdditFieldID, added_at, request_key,
       n_items
FROM ranked WHERE rn = 1
"""


def lookup_detail_current(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every additional field of every serial number across all lookup replies.

    The result is the serial's present state, e.g. the test voltage measured
    last, with the item it came from and how many items of that field exist.
    """
    return LK.latest_field_values(LK.classify_replies(_replies(spark, root)))


def enrich_changes(upserts: DataFrame, replies: DataFrame) -> dict[str, DataFrame]:
    """Enrich each created or updated row through the lookup replies.

    Replies are classified and exploded once per key; each change then joins its
    key's detail rows (at most one page of results).  A key changed very
    often is a skewed join key, which adaptive execution splits.  Returns
    ``details`` (27 typed columns plus the change's position) and
    ``failed`` (changes whose lookup did not succeed, with the reason).
    """
    keyed = upserts.select("partition", "offset",
                           LK.request_key(F.col("e.after.Serial_Number")).alias("request_key"))
    classified = LK.classify_replies(replies)
    details = LK.typed_details(LK.explode_results(classified))
    enriched = keyed.join(details, "request_key", "inner")
    status = classified.select("request_key", "error", F.lit(True).alias("answered"))
    reason = (F.when(F.col("request_key").isNull(), F.lit("no serial number"))
              .when(F.col("answered").isNull(), F.lit("no reply")).otherwise(F.col("error")))
    failed = keyed.join(status, "request_key", "left").select(
        "partition", "offset", "request_key", reason.alias("reason")).where(F.col("reason").isNotNull())
    return {"details": enriched, "failed": failed}


def enrich_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The enrichment job's outputs: details, failed lookups and the deletes aside."""
    parts = C.split_changes(_envelopes(spark, root), TABLE)
    out = enrich_changes(parts["upserts"], _replies(spark, root))
    out["deletes"] = C.delete_rows(parts["deletes"])
    return out


def change_enrich_details(spark: SparkSession, root: str) -> DataFrame:
    """One typed detail row per returned result for each created or updated production row.

    :func:`sluice.sinks.jdbc.append_batches` appends these rows to a database
    table in batches of 100 with 3 retries.
    """
    return enrich_outputs(spark, root)["details"].select(*J.DETAIL_FIELDS)


def change_enrich_failures(spark: SparkSession, root: str) -> DataFrame:
    """Created or updated rows whose lookup failed, with the reason (the enrichment's aside output)."""
    return enrich_outputs(spark, root)["failed"]


CHANGE_RATE_PER_SERIES_SQL = _ENV + f"""
, s AS (SELECT op, ts_ms, CASE WHEN op = 'd' THEN json_extract_string(t.txt, '$.before.Series')
                              ELSE json_extract_string(t.txt, '$.after.Series') END AS series
        FROM x JOIN t USING (p, o) WHERE tbl = '{TABLE}' AND op IN ('c', 'u', 'd'))
SELECT series, to_timestamp(floor(ts_ms / 3600000) * 3600) AS hour,
       count(*) FILTER (WHERE op = 'c') AS n_created, count(*) FILTER (WHERE op = 'u') AS n_updated,
       count(*) FILTER (WHERE op = 'd') AS n_deleted
FROM s GROUP BY 1, 2
"""


def change_rate_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Per product series and hour of the change (envelope ``ts_ms``): created, updated and
    deleted rows of the production table; a delete counts under the deleted row's series."""
    env = C.of_table(_envelopes(spark, root), TABLE).where(F.col("e.op").isin("c", "u", "d"))
    op = F.col("e.op")
    series = F.when(op == "d", F.col("e.before.Series")).otherwise(F.col("e.after.Series"))
    hour = bound_timestamp(F.floor(F.col("e.ts_ms") / F.lit(3_600_000)) * F.lit(3600))
    return (env.groupBy(series.alias("series"), hour.alias("hour"))
            .agg(F.count(F.when(op == "c", 1)).alias("n_created"),
                 F.count(F.when(op == "u", 1)).alias("n_updated"),
                 F.count(F.when(op == "d", 1)).alias("n_deleted")))


_COMMITTED = _ENV + f"""
, y AS (SELECT x.*, CASE WHEN op = 'd' THEN b_ID ELSE a_ID END AS rid,
               CAST(json_extract(t.txt, '$.source.ts_ms') AS BIGINT) AS changed
        FROM x JOIN t USING (p, o) WHERE tbl = '{TABLE}' AND op IN ('c', 'u', 'd'))
, once AS (SELECT * FROM y WHERE rid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY rid, lsn, esn ORDER BY p, o) = 1)
"""

CHANGE_ROW_VERSIONS_SQL = _COMMITTED + """
, v AS (SELECT *, count(*) FILTER (WHERE op <> 'd') OVER w AS version, lead(changed) OVER w AS until
        FROM once WINDOW w AS (PARTITION BY rid ORDER BY lsn NULLS FIRST, esn NULLS FIRST))
SELECT rid AS ID, version, op, to_timestamp(changed / 1000.0) AS valid_from, to_timestamp(until / 1000.0) AS valid_to,
""" + ", ".join(f"a_{n} AS {n}" for n in C.ROW_NAMES if n != "ID") + " FROM v WHERE op <> 'd'"

SERIAL_DETAIL_TABLE_SQL = _COMMITTED + _RESULTS + """
, last AS (SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY rid ORDER BY lsn DESC NULLS LAST, esn DESC NULLS LAST) = 1)
, used AS (SELECT '00000000' || a_Serial_Number AS request_key, count(*) AS n_ids FROM last
           WHERE op <> 'd' AND a_Serial_Number IS NOT NULL GROUP BY 1)
SELECT request_key, pos, n_ids, """ + ", ".join(
    _date(f"det.{f}") + f" AS {f}" if f in J.DATE_FIELDS else f"det.{f}" for f in J.DETAIL_FIELDS) + " FROM used JOIN det USING (request_key)"


def change_row_versions(spark: SparkSession, root: str) -> DataFrame:
    """Full history of every production row: each version with the times it began and ended.

    The feed is read as a stream that is stopped half-way and restarted.
    """
    from sluice.session import scratch_path
    from sluice.streaming import jobs
    from sluice.streaming.restarts import stop_and_restart
    table, checkpoint = scratch_path(spark, "row-history"), scratch_path(spark, "row-history-ck")
    stop_and_restart(read_table(spark, root, "change_records"), "offset", lambda stream: jobs.start_row_history(
        stream, table, checkpoint, TABLE, trigger="availableNow"))
    return jobs.row_history(spark, table)


def serial_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """Details of every serial number now in the production table, each looked up once while the feed runs.

    The feed is read as a stream that is stopped half-way and restarted; failed
    lookups are the other output of :func:`sluice.streaming.details.read_serial_details`.
    """
    from sluice.session import scratch_path
    from sluice.streaming.details import read_serial_details, start_serial_details
    from sluice.streaming.restarts import stop_and_restart
    table, checkpoint, replies = scratch_path(spark, "details"), scratch_path(spark, "details-ck"), _replies(spark, root)
    stop_and_restart(read_table(spark, root, "change_records"), "offset", lambda stream: start_serial_details(
        stream, lambda keys: LK.lookup_recorded(keys, replies), table, checkpoint, TABLE, trigger="availableNow"))
    return read_serial_details(spark, table)["details"]


STOCK_LEVEL_HISTORY_SQL = _COMMITTED.replace("WHERE rid IS NOT NULL", "WHERE rid IS NOT NULL AND changed IS NOT NULL") + """
, h AS (SELECT rid, lsn, esn, changed, op <> 'd' AS held, a_Family AS family FROM once)
, m AS (SELECT changed, held, family, coalesce(lag(held) OVER w, false) AS was_held, lag(family) OVER w AS was_family
        FROM h WINDOW w AS (PARTITION BY rid ORDER BY lsn NULLS FIRST, esn NULLS FIRST))
, moved AS (SELECT * FROM m WHERE held <> was_held OR (held AND family IS DISTINCT FROM was_family))
, s AS (SELECT family, changed, 1 AS came FROM moved WHERE held UNION ALL SELECT was_family, changed, 0 FROM moved WHERE was_held)
, g AS (SELECT family, CAST(floor(changed / 7200000) AS BIGINT) AS w, count(*) FILTER (WHERE came = 1) AS n_in,
               count(*) FILTER (WHERE came = 0) AS n_out FROM s GROUP BY 1, 2)
SELECT family, to_timestamp(w * 7200) AS window_start, n_in, n_out, CAST(sum(n_in - n_out) OVER (PARTITION BY family ORDER BY w) AS BIGINT) AS stock FROM g
"""

REWORK_PER_SHIFT_SQL = _ENV + f"""
, y AS (SELECT *, CASE WHEN op = 'd' THEN b_ID ELSE a_ID END AS rid FROM x WHERE tbl IN ('{TABLE}', '{REWORK}') AND op IN ('c', 'u', 'd'))
, last AS (SELECT * FROM y WHERE rid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY tbl, rid ORDER BY lsn DESC NULLS LAST, esn DESC NULLS LAST) = 1)
, u AS (SELECT DISTINCT a_Family AS family, a_Shift AS shift, a_Serial_Number AS sn FROM last
        WHERE tbl = '{TABLE}' AND op <> 'd' AND a_Serial_Number IS NOT NULL)
SELECT family, shift, count(*) AS n_units, count(*) FILTER (WHERE reworked) AS n_reworked, count(*) FILTER (WHERE reworked) / count(*) AS share
FROM (SELECT *, sn IN (SELECT a_Serial_Number FROM last WHERE tbl = '{REWORK}' AND op <> 'd' AND a_Serial_Number IS NOT NULL) AS reworked FROM u)
GROUP BY 1, 2
"""

REWORK_TRACED_LIVE_SQL = _ENV + f"""
, c AS (SELECT x.*, json_extract_string(t.txt, '$.after.Reason') AS reason FROM x JOIN t USING (p, o) WHERE op = 'c' AND a_Serial_Number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY tbl, a_ID, lsn, esn ORDER BY p, o) = 1)
SELECT r.a_Serial_Number AS serial_number, r.a_ID AS rework_id, r.reason, s.a_ID AS unit_id, s.a_Family AS family, s.a_Shift AS shift,
       s.a_Operator AS operator, r.a_Create_Time - s.a_Create_Time AS lag_ms
FROM c r JOIN c s ON r.a_Serial_Number = s.a_Serial_Number WHERE r.tbl = '{REWORK}' AND s.tbl = '{TABLE}'
"""


def _after_midnight(date: str, time: str) -> str:
    form = "'^PT([0-9]{2})H([0-9]{2})M([0-9]{2})S$'"
    h, m, s = (f"TRY_CAST(regexp_extract({time}, {form}, {i}) AS BIGINT)" for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({time}, {form}) "
            f"THEN to_timestamp(date_diff('day', DATE '1970-01-01', {_date(date)}) * 86400 + {h} * 3600 + {m} * 60 + {s}) END")


ORDER_LEAD_TIMES_SQL = "WITH base AS (SELECT 1)" + _RESULTS + f"""
, w AS (SELECT *, {_after_midnight('StartExecutionDate', 'StartExecutionTime')} AS started,
               {_after_midnight('EntryDateOfConfirmation', 'ConfirmationEntryTime')} AS confirmed FROM det)
SELECT OrderNumber AS order_number, count(DISTINCT SerialNumber) AS n_serials, count(DISTINCT ActivityNumber) AS n_activities,
       min(started) AS first_start, max(confirmed) AS last_confirmation, CAST(epoch(max(confirmed)) - epoch(min(started)) AS BIGINT) AS lead_s
FROM w WHERE OrderNumber IS NOT NULL GROUP BY 1
"""


def stock_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Per product family and two hours, how many production rows came and went, and how many were then in stock."""
    return C.stock_moves(C.change_log(_envelopes(spark, root), TABLE))


def rework_per_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per product family and shift, the share of serial numbers in stock that went to rework."""
    env = _envelopes(spark, root)
    stock, rework = (C.remaining_rows(C.change_log(env, table)) for table in (TABLE, REWORK))
    return C.rework_shares(stock, rework)


def order_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per production order, the time from its first start of execution to its last confirmation."""
    return LK.order_times(reply_outputs(spark, root)["details"])


def rework_traced_live(spark: SparkSession, root: str) -> DataFrame:
    """Each rework entry with the production entries of its serial number: who made the unit, when and on which shift.

    The feed is read as a stream that is stopped half-way and restarted.
    """
    from sluice.session import scratch_path
    from sluice.streaming.joins import start_rework_tracing
    from sluice.streaming.restarts import stop_and_restart
    sink, checkpoint = scratch_path(spark, "rework"), scratch_path(spark, "rework-ck")
    stop_and_restart(read_table(spark, root, "change_records"), "offset", lambda stream: start_rework_tracing(
        stream, sink, checkpoint, TABLE, REWORK, trigger="availableNow"))
    return spark.read.parquet(sink)
