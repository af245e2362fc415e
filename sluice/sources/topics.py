"""Topic-shaped records (``key, value, topic, partition, offset, timestamp, timestampType``).

The same functions serve a Kafka source (``spark.readStream.format("kafka")``)
and topic records landed as files.  Re-sent copies of a record share its
``(partition, offset)``, which therefore identifies a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import TOPIC_SCHEMA


def distinct_records(records: DataFrame, columns=("partition", "offset", "value", "timestamp")
                     ) -> DataFrame:
    """One row per ``(partition, offset)`` with ``columns``; copies of a record are identical.

    Deduplicates on the two narrow id columns (the payload rides along);
    hashing or comparing whole payloads costs more than it saves when copies
    are rare.  On a stream the state is keyed by ``(partition, offset)``.
    """
    return records.select(*columns).dropDuplicates(["partition", "offset"])


def value_text(value: Column | str = "value") -> Column:
    """The value decoded from UTF-8, each invalid byte replaced by U+FFFD; null stays null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def utf8_or_null(value: Column | str = "value") -> Column:
    """The value as text when it is valid UTF-8, else null."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               stream: bool = True, **options: str) -> DataFrame:
    """Records of a Kafka topic from the earliest (or latest) offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def read_landed(spark: SparkSession, path: str, stream: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as parquet files, as a table or as a file stream."""
    if not stream:
        return spark.read.schema(TOPIC_SCHEMA).parquet(path)
    r = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)
