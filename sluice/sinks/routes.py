"""Delivering labelled routes (side outputs) from one pass over the input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_routes(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet",
                 checkpoint: str | None = None):
    """Write every route to its own folder ``<path>/<route>=<label>`` in a single pass.

    On a stream the query is started with ``checkpoint`` and returned.
    """
    if df.isStreaming:
        return (df.writeStream.format(fmt).partitionBy(route).option("path", path)
                .option("checkpointLocation", checkpoint).start())
    df.write.mode("append").partitionBy(route).format(fmt).save(path)
    return None
