"""Text archive in one folder per date: ``<path>/bucket=yyyy-MM-dd/part-*.txt``.

The date is the UTC wall-clock date at writing time.  Files roll per
micro-batch (the trigger interval) and after ``max_records_per_file`` lines,
which stands in for a size limit: Spark rolls files by record count, not by
bytes.  The file sink of a stream only makes files visible through its
commit log, so a restarted stream neither loses nor repeats lines.

A value with a line break stays one line: the break is written as the control
character ``MARK`` and an ``n``, and ``MARK`` itself as ``MARK`` and a ``0``.
All other text, JSON included, is stored as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_PATTERN = "yyyy-MM-dd"
# About 1 MiB of typical step records (roughly 250 bytes each).
RECORDS_PER_FILE = 4096
MARK = "\x10"


def as_one_line(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(MARK), F.lit(f"{MARK}0")), F.lit("\n"), F.lit(f"{MARK}n"))


def from_one_line(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit(f"{MARK}n"), F.lit("\n")), F.lit(f"{MARK}0"), F.lit(MARK))


def with_bucket(lines: DataFrame) -> DataFrame:
    """Add ``bucket``: the UTC date of the wall clock when the row is written."""
    from sluice.operators.windows import utc_text
    return lines.withColumn("bucket", utc_text(F.current_timestamp(), DATE_PATTERN))


def write_archive(lines: DataFrame, path: str, max_records_per_file: int = RECORDS_PER_FILE,
                  checkpoint: str | None = None, trigger_seconds: int = 10,
                  available_now: bool = False):
    """Write a ``line`` column as text under dated folders.

    A table is written once (append); a stream starts a query with a
    checkpoint and a processing-time trigger and returns it.
    """
    out = with_bucket(lines.select(as_one_line(F.col("line")).alias("line")))
    if out.isStreaming:
        writer = (out.writeStream.format("text").partitionBy("bucket")
                  .option("path", path).option("checkpointLocation", checkpoint)
                  .option("maxRecordsPerFile", str(max_records_per_file)))
        if available_now:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    (out.write.mode("append").partitionBy("bucket")
     .option("maxRecordsPerFile", str(max_records_per_file)).text(path))
    return None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: ``bucket`` (folder name) and ``line``, with its line breaks restored."""
    df = (spark.read.schema("value string, bucket string").option("lineSep", "\n")
          .option("basePath", path).text(path))
    return df.select("bucket", from_one_line(F.col("value")).alias("line"))
