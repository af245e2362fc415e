"""Text and literal inputs: bounded files, replayable line streams, in-memory rows."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Literal rows as a bounded input, with their position (from 1) as ``seq``."""
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"seq bigint, {schema}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` once: ``file``, ``pos`` and ``line``.

    ``pos`` is assigned while the files are scanned (before any shuffle), so
    it increases with the line's place in its file and serves as arrival order.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Unbounded text lines: new files dropped into ``path`` are read as they arrive."""
    return (spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("lineSep", "\n").text(path).select(F.col("value").alias("line")))
