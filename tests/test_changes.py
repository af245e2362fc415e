"""Date decoding and the fetch-based lookup with an injected service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.dates import odata_date
from sluice.operators import changes as C
from sluice.operators import lookup as LK


def test_odata_dates(spark):
    texts = ["/Date(1736899200000)/", "/Date(-86400000)/", "/Date(1736899200000+0000)/", None, "",
             "/Date(abc)/", "2025-01-15", "/Date(1736899200000)/ "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(odata_date("t")).collect()]
    assert got == [dt.date(2025, 1, 15), dt.date(1969, 12, 31), dt.date(2025, 1, 15), None, None,
                   None, None, None]


def test_request_key_is_a_prefix_not_a_pad(spark):
    df = spark.createDataFrame([("1000000001",), (" 12",)], "s string")
    assert [r[0] for r in df.select(LK.request_key("s")).collect()] == [
        "000000001000000001", "00000000 12"]


def test_fetched_lookup_requests_each_key_once_and_retries(spark, tmp_path):
    # A made-up service: one key fails twice with 500, one is unknown, one returns two results.
    calls_dir = str(tmp_path)

    def fetch(key):
        import os
        marker = os.path.join(calls_dir, f"calls-{key}")
        if key == "000000001":
            tries = int(open(marker).read()) if os.path.exists(marker) else 0
            open(marker, "w").write(str(tries + 1))
            if tries < 2:
                return 500, "<html>busy</html>"
            return 200, '{"d":{"results":[{"SerialNumber":"1"},{"SerialNumber":"1"}]}}'
        if key == "000000002":
            return 404, "not found"
        return 200, '{"d":{"results":[]}}'

    keys = spark.createDataFrame([("000000001",), ("000000001",), ("000000002",), ("000000003",)],
                                 "request_key string")
    got = LK.classify_replies(LK.lookup_fetched(keys, fetch, retries=3, backoff=0.0))
    rows = {r["request_key"]: (r["http_status"], r["n_results"], r["error"]) for r in got.collect()}
    assert rows == {"000000001": (200, 2, None), "000000002": (404, None, "http 404"),
                    "000000003": (200, 0, None)}
    assert open(f"{calls_dir}/calls-000000001").read() == "3"
    details = LK.explode_results(got).where(F.col("request_key") == "000000001")
    assert sorted(r["pos"] for r in details.collect()) == [0, 1]


def test_odata_time_of_day_and_timestamp(spark):
    from sluice.functions.dates import odata_time_of_day, odata_timestamp
    rows = [("/Date(1736899200000)/", "PT08H15M22S"), ("/Date(1736899200000+0000)/", "PT23H59M59S"),
            ("/Date(1736899200000)/", "PT24H00M00S"), ("/Date(1736899200000)/", "PT8H5M2S"),
            ("", "PT01H00M00S"), ("/Date(1736899200000)/", None), ("/Date(1736899200000)/", "08:15:22")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(odata_time_of_day("t").alias("s"), odata_timestamp("d", "t").alias("ts")).collect()
    day = dt.datetime(2025, 1, 15)
    assert [r.s for r in got] == [29722, 86399, None, 29102, 3600, None, None]
    assert [r.ts for r in got] == [day + dt.timedelta(seconds=29722), day + dt.timedelta(seconds=86399),
                                   None, day + dt.timedelta(seconds=29102), None, None, None]


def _reply(key, fetched, status, items):
    import json
    body = json.dumps({"d": {"results": items}}) if isinstance(items, list) else items
    return (key, status, body, dt.datetime(2026, 3, 1, *fetched))


def _item(serial, field, value, item_id, day_ms, time_text):
    return {"SerialNumber": serial, "AdditionalField": field, "AdditionalFieldData": value,
            "UniqueAdditFieldID": item_id, "AdditemDate": f"/Date({day_ms})/" if day_ms else day_ms,
            "AdditemTime": time_text}


def test_latest_field_values_on_odd_replies(spark):
    # Made-up replies: repeated items across replies, undecodable add times, a missing
    # field name, a failed reply and a cut-off body.
    d1, d2 = 1769990400000, 1770076800000  # 2026-02-02 and 2026-02-03, UTC midnight
    replies = [
        _reply("k1", (1, 0), 200, [_item("A", "VOLT", "230 V", "A1", d1, "PT10H00M00S"),
                                   _item("A", "VOLT", "231 V", "A2", d1, "PT09H00M00S"),
                                   _item("A", "LEAK", "1 g/a", "A3", None, "PT09H00M00S"),
                                   _item("A", None, "x", "A4", d2, "PT01H00M00S")]),
        # A later reply: A2 again with a new value, A5 with an impossible time.
        _reply("k2", (2, 0), 200, [_item("A", "VOLT", "232 V", "A2", d1, "PT09H00M00S"),
                                   _item("A", "VOLT", "299 V", "A5", d2, "PT25H00M00S"),
                                   _item("A", "LEAK", "2 g/a", "A6", "", "PT09H00M00S")]),
        _reply("k3", (3, 0), 500, "<html>error</html>"),
        _reply("k4", (4, 0), 200, '{"d":{"results":[{"SerialNumber":"B"'),
        _reply("k5", (5, 0), 200, [_item("B", "VOLT", "100 V", "B1", d2, "PT00H00M01S")]),
    ]
    df = spark.createDataFrame(replies, "request_key string, http_status int, body string, "
                                        "fetched_at timestamp")
    got = {(r.SerialNumber, r.AdditionalField): (r.AdditionalFieldData, r.UniqueAdditFieldID, r.request_key,
                                                 r.n_items)
           for r in LK.latest_field_values(LK.classify_replies(df)).collect()}
    # A1 was added last (10:00); A5's time does not decode, so it ranks below every decoded item.
    # A2 is seen twice but counts once (A1, A2, A5).
    # Neither LEAK item has a decodable date: the later reply (k2) decides.
    assert got == {("A", "VOLT"): ("230 V", "A1", "k1", 3),
                   ("A", "LEAK"): ("2 g/a", "A6", "k2", 2),
                   ("B", "VOLT"): ("100 V", "B1", "k5", 1)}


def test_envelopes_with_wrongly_typed_fields_stay(spark):
    # Made-up envelopes; the last three are not one JSON object.
    form = '{"before":%s,"after":{"ID":%s,"Serial_Number":"s","Create_Time":%s},"source":{"table":"t"},"op":"c","ts_ms":%s}'
    values = [form % ("null", "1", "5", "7"), form % ("null", '"2"', '"5"', '"7"'), form % ('"odd"', "3", '"noon"', "[7]"),
              form % ("null", "4", "5", "7") + " and more", "[" + form % ("null", "5", "5", "7") + "]", "6"]
    records = spark.createDataFrame([(0, i, dt.datetime(2025, 1, 1), v.encode()) for i, v in enumerate(values)],
                                    "partition int, offset bigint, timestamp timestamp, value binary")
    rows = C.after_rows(C.split_changes(C.envelopes(records), "t")["upserts"]).collect()
    assert sorted((r.offset, r.ID, r.Serial_Number, r.Create_Time, r.ts_ms) for r in rows) == [
        (0, 1, "s", 5, 7), (1, 2, "s", 5, 7), (2, 3, "s", None, None)]
