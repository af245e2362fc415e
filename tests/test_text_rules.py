"""Word splitting, strict line, date and JSON parsing, and the top-words sketch."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.dates import odata_date
from sluice.functions.lines import parse_reading_line
from sluice.session import runs_locally


def test_parse_reading_line_is_strict(spark):
    lines = ["s1,1,2,extra", "s1,1", "s1,x,2", "s1, 1,2", "s1,1,2147483648", "s1,1,2\r",
             "s1,+5,-3", ",7,8", "id,ts,vc", "", "s1;1;2", "s1,1,2,,", "s1,9223372036854775808,1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r[0]) for r in df.select(parse_reading_line("line")).collect()]
    assert got == [
        ("s1", 1, 2, None), (None, None, None, "fields"), (None, None, None, "ts"),
        (None, None, None, "ts"), (None, None, None, "vc"), (None, None, None, "vc"),
        ("s1", 5, -3, None), ("", 7, 8, None), (None, None, None, "ts"),
        (None, None, None, "fields"), (None, None, None, "fields"), ("s1", 1, 2, None),
        (None, None, None, "ts")]


def test_dates_to_the_last_millisecond_of_9999(spark):
    rows = [("/Date(253402257600000)/",), ("/Date(253402300799999)/",), ("/Date(253402300800000)/",)]
    got = [str(r[0]) for r in spark.createDataFrame(rows, "d string").select(odata_date("d")).collect()]
    assert got == ["9999-12-31", "9999-12-31", "None"]


OBJECTS = ['{"a":"a"}', '{"a":"a","a":"b"}', ' {"a":"a"}\n', '{}', '{"a":{"b":[1,2,{"c":null}]}}']
# Made-up texts that are no JSON object, though lenient readers take some of them for one.
NO_OBJECTS = ['{"a":"a"}] junk', '{"a":"a"},null', '{"a":"a"} x', "{'a':1}", '{"a":NaN}', '[1]', '"{}"', '', '{"a":1', '{"a":01}', '{"a":1},',
              '{"a":1}]', '{"a":1}{"b":2}', '{a:1}', 'null', '{"a":"\x01"}', '{"a":1,}', None]


def test_only_whole_strict_json_objects_count(spark):
    df = spark.createDataFrame([(t,) for t in OBJECTS + NO_OBJECTS], "t string")
    read = J.with_object(df, F.col("t"), T.StructType([T.StructField("a", T.StringType())]), "o")
    assert {r.t for r in read.where("o is not null").collect()} == set(OBJECTS)


def test_the_examples_are_what_a_strict_parser_says():
    def is_object(text: str) -> bool:
        constants = []
        try:
            return isinstance(json.loads(text, parse_constant=constants.append), dict) and not constants
        except ValueError:
            return False

    assert [is_object(t) for t in OBJECTS + NO_OBJECTS[:-1]] == [True] * len(OBJECTS) + [False] * (len(NO_OBJECTS) - 1)


def test_repeated_and_wrongly_typed_fields(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StructType([T.StructField("k", T.StringType())]))])
    texts = ['{"n":1,"n":2}', '{"n":"5","s":7}', '{"n":"x","s":{"k":1}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = J.with_object(df, F.col("t"), schema, "o").orderBy("i").select("o.n", "o.s.k").collect()
    assert [tuple(r) for r in read] == [(2, None), (5, None), (None, "1")]


def test_shared_folder_is_only_optional_in_one_process():
    assert [runs_locally(m) for m in ("local", "local[4]", "local-cluster[2,1,900]", "yarn")] == [True, True, False, False]
