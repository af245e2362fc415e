"""Small inputs, labelled outputs, request addresses and the global window, on rows made up here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.lookup import filled_url, request_url
from sluice.operators.running import global_window
from sluice.sinks.console import labelled
from sluice.sinks.routes import write_routes
from sluice.sources.files import from_rows, line_stream, read_text_lines
from tests.streams import drain, new_dir


def test_literal_rows_are_numbered_from_one(spark):
    out = from_rows(spark, [("a", 3), ("b", None)], "id string, vc int")
    assert [tuple(r) for r in out.orderBy("seq").collect()] == [(1, "a", 3), (2, "b", None)]


def test_text_files_are_read_line_by_line_as_table_and_stream(spark):
    folder = new_dir("text")
    for name, lines in (("one", ["b", "", "a  "]), ("two", ["é,1"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_text_lines(spark, folder).orderBy("pos").collect()
    assert [r.line for r in rows if r.file.endswith("one")] == ["b", "", "a  "]
    assert [r.line for r in rows if r.file.endswith("two")] == ["é,1"]
    out = new_dir("lines")
    drain(line_stream(spark, folder).writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", new_dir("ck")).trigger(availableNow=True).start())
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "a  ", "b", "é,1"]


def test_outputs_carry_their_label_and_routes_their_folder(spark):
    df = spark.createDataFrame([(1, "even"), (2, "odd"), (3, "even")], "n int, route string")
    assert {r.output for r in labelled(df, "left").collect()} == {"left"}
    path = new_dir("routes")
    write_routes(df, path)
    assert sorted(r.n for r in spark.read.parquet(f"{path}/route=even").collect()) == [1, 3]
    assert [r.n for r in spark.read.parquet(f"{path}/route=odd").collect()] == [2]


def test_column_and_single_request_addresses_are_equal(spark):
    template, keys = "https://lookup.invalid/items('{key}')?page=1", ["000000001", " 1/2", "a+b~c*d", "ü&=%"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    found = {r.k: r.url for r in df.select("k", request_url(template, "k").alias("url")).collect()}
    assert found == {k: filled_url(template, k) for k in keys}
    assert found[" 1/2"] == "https://lookup.invalid/items('%201%2F2')?page=1"


@pytest.mark.parametrize("trigger,fired", [(2, [(3, 2, 11, 9), (6, 4, 10, 9)]), ("vc < 0", [(5, 3, 7, 9)])])
def test_global_window_emits_all_so_far_when_triggered(spark, trigger, fired):
    trigger = F.expr(trigger) if isinstance(trigger, str) else trigger
    rows = [(1, "a", 2), (3, "a", 9), (4, "b", 50), (5, "a", -4), (6, "a", 3)]
    out = global_window(spark.createDataFrame(rows, "seq bigint, id string, vc int"), "id", "seq", trigger, "vc")
    assert [tuple(r) for r in out.orderBy("seq").select("seq", "n", "sum_vc", "max_vc").collect()] == fired
