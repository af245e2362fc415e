"""What the corpus operators share: written intermediate tables and sampling by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import scratch_path, ship_package


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps reuse the rows without running their Python again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def crc_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor`` (0 for a null id)."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0)).cast("int")


def sampled(df: DataFrame, column: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows (all, if there are fewer), chosen by a hash of ``column``."""
    rows = df.count()
    if rows <= at_most:
        return df
    share = int(at_most / rows * 1_000_000)
    return df.where(F.pmod(F.xxhash64(F.col(column), F.lit("sample")), F.lit(1_000_000)) < share)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def annotated(df: DataFrame, inputs: list[str], compute: Callable[..., list[pa.Array]], outputs: str,
              keep: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` with new columns that Python computes from ``inputs``, a batch at a time.

    ``compute`` gets a list of values for each input and returns an array for
    each of ``outputs`` (written like ``score double, spans int``).  ``keep``
    names the columns to carry along, by default all.  A carried column that has
    the name of an output is replaced.
    """
    new = StructType.fromDDL(outputs)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    row = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in keep)).alias("row")
    rows = df.select(row, *(F.col(f"`{c}`").alias(f"in{i}") for i, c in enumerate(inputs)))

    def scan(batches):
        for batch in slices(batches):
            values = compute(*(batch[i + 1].to_pylist() for i in range(len(inputs))))
            yield pa.RecordBatch.from_arrays([batch[0], *values], ["row", *new.names])

    out = map_arrow(rows, scan, StructType([rows.schema["row"], *new.fields]))
    return out.select(*(F.col("row")[c].alias(c) for c in keep), *new.names)
