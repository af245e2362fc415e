"""Stream jobs that carry small tables from one micro-batch to the next.

Each micro-batch is planned like a table job, with the tables that the batch
before it left behind.  They are kept in versions under the checkpoint folder,
``<checkpoint>/carried/<name>/version=<batch>``.  Batches are numbered without
gaps, and one starts only when the one before it is complete, so a batch that is run
again starts from the same version and overwrites what it wrote.

Micro-batches must arrive in arrival order, as from a folder of ordered files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Keep = Callable[[DataFrame], DataFrame]
Step = Callable[[DataFrame, dict[str, DataFrame], Keep], tuple[dict[str, DataFrame], dict[str, DataFrame]]]


def _folder(checkpoint: str, name: str) -> str:
    return f"{checkpoint.rstrip('/')}/carried/{name}"


def start_carrying(rows: DataFrame, step: Step, schemas: dict[str, str], sink: str, checkpoint: str,
                   trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Run ``step(batch, carried, keep)`` on every micro-batch of ``rows``.

    ``carried`` has a table for each of ``schemas``, empty at first.  ``step`` returns the
    tables to carry on and the outputs, which go to ``<sink>/<name>/batch=<id>``.
    ``keep`` holds a table that is read several times until the batch is done.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        before = {name: spark.read.schema(schema).parquet(f"{_folder(checkpoint, name)}/version={batch_id - 1}")
                  if batch_id else spark.createDataFrame([], schema) for name, schema in schemas.items()}
        try:
            after, outputs = step(keep(batch), before, keep)
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{name}/batch={batch_id}")
            for name, df in after.items():
                df.write.mode("overwrite").parquet(f"{_folder(checkpoint, name)}/version={batch_id}")
        finally:
            for df in kept:
                df.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    when = {"availableNow": True} if trigger == "availableNow" else {"processingTime": f"{seconds} seconds"}
    return writer.trigger(**when).start()


def read_carried(spark: SparkSession, checkpoint: str, name: str, schema: str, clock: str | None = None) -> DataFrame:
    """What the newest batch left behind.

    ``clock`` names a carried table that always has a row, by which the newest
    version is found if ``name`` can be empty.
    """
    versions = spark.read.parquet(_folder(checkpoint, clock or name))
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{_folder(checkpoint, name)}/version={newest}")


def read_output(spark: SparkSession, sink: str, name: str) -> DataFrame:
    """One output of all batches."""
    return spark.read.parquet(f"{sink.rstrip('/')}/{name}").drop("batch")
