"""Stored tables: the keyed merge over batches and the text archive, on rows made up here."""

from __future__ import annotations

import random

import pytest

from sluice.operators.running import running_top_n
from sluice.plans.changes import enrich_changes
from sluice.sinks.archive import read_archive, write_archive
from sluice.sinks.tables import merge_by_key, read_merged
from tests.streams import new_dir

CHANGE = "ID bigint, pos struct<lsn:string,esn:bigint>, op string, row struct<ID:bigint,name:string>"


def _change(key: int, lsn: int, op: str) -> tuple:
    return key, (f"{lsn:04}", 1), op, None if op == "d" else (key, f"v{lsn}")


@pytest.mark.parametrize("fold_every", [1, 2, 50])
def test_a_redelivered_create_does_not_undo_a_delete(spark, fold_every):
    table = new_dir("merged")
    assert read_merged(spark, table) is None
    apply = merge_by_key(spark, table, fold_every=fold_every)
    batches = [[_change(1, 1, "c"), _change(2, 2, "c")], [_change(1, 3, "d")], [_change(1, 1, "c"), _change(2, 4, "u")]]
    for n, rows in enumerate(batches):
        apply(spark.createDataFrame(rows, CHANGE), n)
        apply(spark.createDataFrame(rows, CHANGE), n)  # the batch is replayed
    assert [tuple(r) for r in read_merged(spark, table).collect()] == [(2, "v4")]
    own = spark.read.parquet(f"{table}/changes").where("batch = 1")
    assert [r.ID for r in own.collect()] == [1]


def test_archived_values_keep_their_line_breaks(spark):
    lines = ["plain", "", "two\nlines", "\x10n is no break", "\x10\n\x100", "carriage\r\nreturn", 'a "\\n" escape']
    path = new_dir("archive")
    write_archive(spark.createDataFrame([(x,) for x in lines], "line string"), path)
    assert sorted(r.line for r in read_archive(spark, path).collect()) == sorted(lines)


@pytest.mark.parametrize("n", [1, 3, 4])
def test_running_top_values_match_sorting_each_prefix(spark, n):
    pick = random.Random(n)
    rows = [(i, pick.choice("ab"), pick.randint(-3, 12)) for i in range(120)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int").repartition(3)
    found = running_top_n(df, "id", "vc", n, rows_per_chunk=7)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
    expected = {seq: sorted((v for s, k, v in rows if k == key and s <= seq), reverse=True)[:n] for seq, key, _ in rows}
    assert {r.seq: r.top for r in found.collect()} == expected


def test_failed_lookups_have_one_reason_each(spark):
    changes = spark.createDataFrame(
        [(0, i, ((serial,),)) for i, serial in enumerate(["1", "2", "3", "4", None])],
        "partition int, offset bigint, e struct<after:struct<Serial_Number:string>>")
    replies = spark.createDataFrame(
        [("000000001", 200, '{"d":{"results":[{"SerialNumber":"1"}]}}', None), ("000000002", 500, "<html>", None),
         ("000000003", 200, '{"d":{"resu', None)],
        "request_key string, http_status int, body string, fetched_at timestamp")
    out = enrich_changes(changes, replies)
    assert [r.offset for r in out["details"].collect()] == [0]
    assert {r.offset: r.reason for r in out["failed"].collect()} == {
        1: "http 500", 2: "bad body", 3: "no reply", 4: "no serial number"}
