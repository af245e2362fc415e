"""Labelled printing of small results, for inspection during development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str, name: str = "output") -> DataFrame:
    """Add the output's label as a column, so several outputs can share one sink."""
    return df.withColumn(name, F.lit(label))


def show_labelled(df: DataFrame, label: str, rows: int = 20, checkpoint: str | None = None):
    """Print rows with a label: ``show`` on a table, the console sink on a stream."""
    out = labelled(df, label)
    if out.isStreaming:
        return (out.writeStream.format("console").option("truncate", "false")
                .option("checkpointLocation", checkpoint).start())
    out.show(rows, truncate=False)
    return None
