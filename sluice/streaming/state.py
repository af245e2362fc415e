"""Keyed stateful stream processing with state that survives restarts.

:func:`keyed_process_stream` runs the same ``process(key, row, state)``
functions as :func:`sluice.operators.udx.keyed_process`, through
``applyInPandasWithState``.  Each micro-batch's rows of a key are sorted by
the arrival order before the function sees them; the key's
:class:`~sluice.operators.udx.KeyedState` is stored as JSON in Spark's state
store, so it is checkpointed with the query and restored after a restart.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.operators.udx import KeyedState, Process, _py
from sluice.session import ship_package

STATE_SCHEMA = T.StructType([T.StructField("json", T.StringType())])


def keyed_process_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         process: Process, schema: T.StructType | str,
                         setup: Callable[[KeyedState], None] | None = None,
                         output_mode: str = "append") -> DataFrame:
    """Streaming form of a keyed process; start it with ``writeStream`` in ``output_mode``."""
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    convert = {f.name: _converter(f.dataType) for f in df.schema.fields}
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        data = json.loads(state.get[0]) if state.exists else None
        ks = KeyedState(data)
        if data is None and setup:
            setup(ks)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        k = tuple(_py(x) for x in key)
        k = k[0] if len(k) == 1 else k
        rows = []
        for rec in pdf.to_dict("records"):
            row = {c: convert[c](v) for c, v in rec.items()}
            rows.extend(tuple(r) for r in process(k, row, ks))
        state.update((json.dumps(ks.data),))
        yield pd.DataFrame(rows, columns=names)

    return df.groupBy(*keys).applyInPandasWithState(
        run, out_schema, STATE_SCHEMA, output_mode, GroupStateTimeout.NoTimeout)


def _converter(dtype: T.DataType):
    """pandas value -> plain Python value of the column's Spark type (ints stay ints)."""
    integral = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))

    def convert(v):
        v = _py(v)
        if v is None:
            return None
        if integral:
            return int(v)
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime()
        return v

    return convert

