"""Ways in for user logic that column expressions cannot state.

Expressions come first; these run the caller's Python where it is needed,
always on Arrow batches inside executors:

* :func:`row_function` - a per-row function as a column (mapping, predicate,
  key selector or joined-pair function);
* :func:`flat_map` - zero or more output rows per input row;
* :class:`Accumulator` and :func:`fold` - an aggregate with its own state
  type, combined in two phases (per task, then per key) like a built-in one;
* :func:`window_apply` - a function over all rows of a window with its bounds;
* :class:`KeyedState` and :func:`keyed_process` - a per-key function in
  arrival order with named value and list state;
* :func:`co_process` - the same over two inputs sharing state per key.

A keyed process is sequential per key by definition, so one key runs in one
task; its memory is the state the function keeps, not the key's rows.
"""

from __future__ import annotations

import pickle
from typing import Any, Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import ship_package


def _py(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def row_function(fn: Callable[..., Any], return_type: T.DataType | str, *cols: str | Column) -> Column:
    """A column computed by ``fn(*values)`` for each row.

    Runs as an Arrow-optimised Python UDF: values arrive in Arrow batches and
    reach ``fn`` as plain Python values (``int``, ``str``, ``None``, ...).
    """
    from pyspark.sql import SparkSession
    ship_package(SparkSession.getActiveSession())
    udf = F.udf(fn, return_type, useArrow=True)
    return udf(*[F.col(c) if isinstance(c, str) else c for c in cols])


def _out_schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _to_batch(rows: list, out_schema: T.StructType):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(col), type=arrow_schema.field(i).type) for i, col in enumerate(columns)],
        schema=arrow_schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[Sequence[Any]]],
             schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row: ``fn(row_dict)`` yields tuples of ``schema``.

    Rows reach ``fn`` as dicts of plain Python values, an Arrow batch at a time.
    """
    ship_package(df.sparkSession)
    out_schema = _out_schema(schema)

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                rows.extend(tuple(r) for r in fn(row))
            yield _to_batch(rows, out_schema)

    return df.mapInArrow(run, out_schema)


class Accumulator:
    """A user aggregate: ``create``, ``add`` one row, ``merge`` two partials, ``result``.

    ``merge`` must be associative; partial results are pickled between the
    two phases.
    """

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, row: dict) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> Any:
        raise NotImplementedError


HELD_KEYS = 100_000  # keys whose partial results a task of a fold holds at a time


def fold(df: DataFrame, keys: Sequence[str], acc: Accumulator, result_type: T.DataType | str,
         name: str = "result") -> DataFrame:
    """Aggregate each key (a window column may be a key) with a user :class:`Accumulator`.

    Phase one folds every task's rows into partials per key; phase two
    shuffles only those partials and merges them per key.  A task passes its
    partials on whenever it holds ``HELD_KEYS`` of them, so its memory doesn't
    grow with the number of keys.  A hot key costs one partial each time, never
    all its rows in one place.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("__acc", T.BinaryType())])

    most = HELD_KEYS

    def passed_on(partials: dict):
        return _to_batch([tuple(_unhashable(x) for x in k) + (pickle.dumps(a),)
                          for k, a in partials.items()], partial_schema)

    def phase_one(batches):
        partials: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                k = tuple(_hashable(row[c]) for c in keys)
                if k not in partials and len(partials) >= most:
                    yield passed_on(partials)
                    partials = {}
                partials[k] = acc.add(partials[k] if k in partials else acc.create(), row)
        yield passed_on(partials)

    result_dt = T._parse_datatype_string(result_type) if isinstance(result_type, str) else result_type
    out_schema = T.StructType(key_fields + [T.StructField(name, result_dt)])

    def phase_two(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = []
            for blobs in pdf["__accs"]:
                merged = None
                for blob in blobs:
                    part = pickle.loads(blob)
                    merged = part if merged is None else acc.merge(merged, part)
                results.append(acc.result(merged))
            out = pdf[keys].copy()
            out[name] = results
            yield out

    partial = df.mapInArrow(phase_one, partial_schema)
    merged = partial.groupBy(*keys).agg(F.collect_list("__acc").alias("__accs"))
    return merged.mapInPandas(phase_two, out_schema)


def _hashable(v):
    if isinstance(v, dict):
        return ("__dict",) + tuple(sorted(v.items()))
    return v


def _unhashable(v):
    if isinstance(v, tuple) and v and v[0] == "__dict":
        return dict(v[1:])
    return v


def window_apply(df: DataFrame, key: str, time: str, size: str,
                 fn: Callable[[Any, Any, Any, Any], Iterable[Sequence[Any]]],
                 schema: T.StructType | str, arrays: bool = False) -> DataFrame:
    """Run ``fn(key, start, end, rows)`` over all rows of each key and time window.

    ``rows`` is a pandas frame of the window's rows; ``fn`` yields output
    tuples of ``schema``.  Windows are collected by the JVM aggregate and
    handed over an Arrow batch at a time.  With ``arrays``, ``rows`` is a dict
    with a NumPy array for each column instead: cutting a frame takes longer
    than most functions need for a window of a few rows.

    A window's rows meet in one place, so this suits windows of
    bounded size (a sensor's readings in seconds); incremental aggregates
    should use :func:`fold` or built-ins.
    """
    ship_package(df.sparkSession)
    w = F.window(F.col(time), size)
    rows = F.collect_list(F.struct(*[F.col(c) for c in df.columns])).alias("__rows")
    grouped = df.groupBy(F.col(key).alias("__key"), w.start.alias("__start"),
                         w.end.alias("__end")).agg(rows)
    out_schema = _out_schema(schema)
    columns = list(df.columns)

    def apply(batches):
        for batch in batches:
            lists = batch.column("__rows")
            flat = lists.flatten()
            frame = pa.Table.from_arrays(flat.flatten(), names=columns).to_pandas()
            values = {c: frame[c].to_numpy() for c in columns} if arrays else {}
            offsets = lists.offsets.to_pylist()
            keys_ = batch.column("__key").to_pylist()
            starts, ends_ = (pd.DatetimeIndex(batch.column(c).to_pandas()).to_pydatetime() for c in ("__start", "__end"))
            out = []
            for i, k in enumerate(keys_):
                lo, hi = offsets[i], offsets[i + 1]
                part = {c: v[lo:hi] for c, v in values.items()} if arrays else frame.iloc[lo:hi]
                out.extend(tuple(r) for r in fn(k, starts[i], ends_[i], part))
            yield _to_batch(out, out_schema)

    return grouped.mapInArrow(apply, out_schema)


class KeyedState:
    """Named per-key state: value state (``value``/``update``) and list state
    (``get_list``/``add``/``add_all``/``update_list``); ``clear`` drops a name."""

    def __init__(self, data: dict | None = None):
        self.data = data or {}

    def value(self, name: str, default=None):
        return self.data.get(name, default)

    def update(self, name: str, v) -> None:
        self.data[name] = v

    def get_list(self, name: str) -> list:
        return list(self.data.get(name, []))

    def add(self, name: str, v) -> None:
        self.data.setdefault(name, []).append(v)

    def add_all(self, name: str, vs: Iterable) -> None:
        self.data.setdefault(name, []).extend(vs)

    def update_list(self, name: str, vs: Iterable) -> None:
        self.data[name] = list(vs)

    def clear(self, name: str) -> None:
        self.data.pop(name, None)


Process = Callable[[Any, dict, KeyedState], Iterable[Sequence[Any]]]


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str], process: Process,
                  schema: T.StructType | str, setup: Callable[[KeyedState], None] | None = None
                  ) -> DataFrame:
    """Run ``process(key, row, state)`` for each row, per key in ``order``.

    On a table: the rows are hash partitioned by key and sorted by key and
    order, and one pandas pass per partition walks them, holding only the
    current key's state.  On a stream see
    :func:`sluice.streaming.state.keyed_process_stream`.
    """
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def run(batches):
        current, state = object(), None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, state = k, KeyedState()
                    if setup:
                        setup(state)
                key = k[0] if len(k) == 1 else k
                rows.extend(tuple(r) for r in process(key, row, state))
            yield _to_batch(rows, out_schema)

    laid_out = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return laid_out.mapInArrow(run, out_schema)


def co_process(left: DataFrame, right: DataFrame, key: str, order: str,
               on_left: Process, on_right: Process, schema: T.StructType | str) -> DataFrame:
    """Two keyed inputs with one shared state per key, each side with its own function.

    The inputs are unioned with a ``side`` tag and walked per key in
    ``order`` (arrival order across both inputs).
    """
    both = (left.withColumn("side", F.lit("left"))
            .unionByName(right.withColumn("side", F.lit("right")), allowMissingColumns=True))

    def dispatch(k, row, state):
        return (on_left if row["side"] == "left" else on_right)(k, row, state)

    return keyed_process(both, [key], [order], dispatch, schema)
