"""Every job whose result can be stated in SQL matches that SQL run by DuckDB.

Runs on the smallest tables and on the odd-rows copy (nulls, repeats,
repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same, duck

CASES = [
    ("lateness", "sensor_window_report", "SENSOR_WINDOW_REPORT_SQL"),
    ("lateness", "sensor_window_report_monotonic", "SENSOR_WINDOW_REPORT_MONOTONIC_SQL"),
    ("lateness", "late_arrival_audit", "LATE_ARRIVAL_AUDIT_SQL"),
    ("lateness", "window_late_rows", "WINDOW_LATE_ROWS_SQL"),
    ("lateness", "late_rows_per_sensor", "LATE_ROWS_PER_SENSOR_SQL"),
    ("lateness", "late_window_revisions", "LATE_WINDOW_REVISIONS_SQL"),
    ("lateness", "sensor_level_daily_summary", "SENSOR_LEVEL_DAILY_SUMMARY_SQL"),
    ("readings", "running_level_sum", "RUNNING_LEVEL_SUM_SQL"),
    ("readings", "running_level_max", "RUNNING_LEVEL_MAX_SQL"),
    ("readings", "running_level_max_row", "RUNNING_LEVEL_MAX_ROW_SQL"),
    ("readings", "running_top_levels", "RUNNING_TOP_LEVELS_SQL"),
    ("readings", "level_jump_alerts", "LEVEL_JUMP_ALERTS_SQL"),
    ("readings", "alert_counts_per_window", "ALERT_COUNTS_PER_WINDOW_SQL"),
    ("readings", "count_window_sums", "COUNT_WINDOW_SUMS_SQL"),
    ("readings", "count_sliding_sums", "COUNT_SLIDING_SUMS_SQL"),
    ("readings", "ingest_time_window_sums", "INGEST_TIME_WINDOW_SUMS_SQL"),
    ("readings", "sliding_window_sums", "SLIDING_WINDOW_SUMS_SQL"),
    ("readings", "session_window_counts", "SESSION_WINDOW_COUNTS_SQL"),
    ("readings", "all_sensors_window_counts", "ALL_SENSORS_WINDOW_COUNTS_SQL"),
    ("readings", "window_reduce_readings", "WINDOW_REDUCE_READINGS_SQL"),
    ("readings", "window_sum_as_text", "WINDOW_SUM_AS_TEXT_SQL"),
    ("readings", "window_full_contents", "WINDOW_FULL_CONTENTS_SQL"),
    ("readings", "window_sum_with_bounds", "WINDOW_SUM_WITH_BOUNDS_SQL"),
    ("readings", "route_readings_side_outputs", "ROUTE_READINGS_SIDE_OUTPUTS_SQL"),
    ("readings", "readings_of_sensor", "READINGS_OF_SENSOR_SQL"),
    ("readings", "flat_map_reading_fields", "FLAT_MAP_READING_FIELDS_SQL"),
    ("readings", "split_even_odd_levels", "SPLIT_EVEN_ODD_LEVELS_SQL"),
    ("readings", "render_reading_messages", "RENDER_READING_MESSAGES_SQL"),
    ("readings", "custom_partition_readings", "CUSTOM_PARTITION_READINGS_SQL"),
    ("readings", "replicate_readings", "REPLICATE_READINGS_SQL"),
    ("readings", "dedup_redelivered_readings", "DEDUP_REDELIVERED_READINGS_SQL"),
    ("readings", "alert_incidents_live", "ALERT_INCIDENTS_LIVE_SQL"),
    ("lateness", "sensor_window_corrections", "SENSOR_WINDOW_CORRECTIONS_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, table_root, module, job, sql):
    mod = importlib.import_module(f"sluice.plans.{module}")
    df = getattr(mod, job)(spark, table_root)
    assert_same(df, duck(table_root), getattr(mod, sql))

CASES_MARKS = [
    ("marks", "join_marks_full_history", "JOIN_MARKS_FULL_HISTORY_SQL"),
    ("marks", "join_marks_tumbling", "JOIN_MARKS_TUMBLING_SQL"),
    ("marks", "join_marks_interval", "JOIN_MARKS_INTERVAL_SQL"),
    ("marks", "join_marks_interval_late", "JOIN_MARKS_INTERVAL_LATE_SQL"),
    ("marks", "union_mark_streams", "UNION_MARK_STREAMS_SQL"),
    ("marks", "connect_marks_co_map", "CONNECT_MARKS_CO_MAP_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES_MARKS, ids=[c[1] for c in CASES_MARKS])
def test_marks_job_matches_sql(spark, table_root, module, job, sql):
    mod = importlib.import_module(f"sluice.plans.{module}")
    df = getattr(mod, job)(spark, table_root)
    assert_same(df, duck(table_root), getattr(mod, sql))

CASES_CHANGES = [
    ("changes", "change_feed_after_rows", "CHANGE_FEED_AFTER_ROWS_SQL"),
    ("changes", "change_deletes_aside", "CHANGE_DELETES_ASIDE_SQL"),
    ("changes", "change_current_rows", "CHANGE_CURRENT_ROWS_SQL"),
    ("changes", "distinct_changed_serials", "DISTINCT_CHANGED_SERIALS_SQL"),
    ("changes", "lookup_serial_details", "LOOKUP_SERIAL_DETAILS_SQL"),
    ("changes", "explode_reply_results", "EXPLODE_REPLY_RESULTS_SQL"),
    ("changes", "decode_reply_dates", "DECODE_REPLY_DATES_SQL"),
    ("changes", "change_enrich_details", "CHANGE_ENRICH_DETAILS_SQL"),
    ("changes", "change_rate_per_series", "CHANGE_RATE_PER_SERIES_SQL"),
    ("changes", "lookup_detail_current", "LOOKUP_DETAIL_CURRENT_SQL"),
    ("changes", "serial_detail_table", "SERIAL_DETAIL_TABLE_SQL"),
    ("changes", "change_row_versions", "CHANGE_ROW_VERSIONS_SQL"),
    ("changes", "stock_level_history", "STOCK_LEVEL_HISTORY_SQL"),
    ("changes", "rework_per_shift", "REWORK_PER_SHIFT_SQL"),
    ("changes", "rework_traced_live", "REWORK_TRACED_LIVE_SQL"),
    ("changes", "order_lead_times", "ORDER_LEAD_TIMES_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES_CHANGES, ids=[c[1] for c in CASES_CHANGES])
def test_changes_job_matches_sql(spark, table_root, module, job, sql):
    mod = importlib.import_module(f"sluice.plans.{module}")
    df = getattr(mod, job)(spark, table_root)
    assert_same(df, duck(table_root), getattr(mod, sql))
