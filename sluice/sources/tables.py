"""Loading the plant tables and shaping them for the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_SCHEMA = "seq bigint, id string, ts bigint, vc int, ingest_time timestamp"
LINES_SCHEMA = "seq bigint, line string"
MARKS_LEFT_SCHEMA = "seq bigint, k string, ts bigint"
MARKS_RIGHT_SCHEMA = "seq bigint, k string, ts bigint, n int"
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
REPLIES_SCHEMA = "request_key string, http_status int, body string, fetched_at timestamp"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def valid_readings_condition() -> Column:
    """A reading is usable when id, ts and vc are all present."""
    return F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings whose id, ts and vc are all non-null."""
    return readings.where(valid_readings_condition())


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<root>/<name>.parquet`` (a file or a folder of files) read as a file stream.

    New files landing there are picked up by later micro-batches.
    """
    base = root.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The character class makes the path a glob, which a file stream accepts for a single file.
    return reader.parquet(f"{base}/{name}.parque[t]")
