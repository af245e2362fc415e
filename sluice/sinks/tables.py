"""Stored tables: plain writes and a keyed merge that applies change batches.

Without a table format that supports ``MERGE INTO``, a keyed merge appends:
each batch writes only its own last change per key to
``<path>/changes/batch=<id>``, deletes included, and readers take the change
with the highest commit position per key.  A deleted row so keeps its
position, and a re-delivered older change can't bring it back.  Every few
batches the changes so far are folded into ``<path>/folded/version=<id>``, so
that readers don't go through the whole history.  A replayed batch overwrites
its own folders.  Where Delta Lake or Iceberg is available, ``MERGE INTO`` on
the same keys is the better fit at scale.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet") -> None:
    df.write.mode(mode).format(fmt).save(path)


def last_changes(changes: DataFrame, key: str = "ID") -> DataFrame:
    """Per ``key`` the change (``pos``, ``op``, ``row``) with the highest commit position."""
    last = changes.groupBy(key).agg(F.max(F.struct("pos", "op", "row")).alias("c"))
    return last.select(key, "c.pos", "c.op", "c.row")


def log_version(spark: SparkSession, path: str, version: int) -> None:
    """Mark ``<path>/version=<version>`` as complete, after it was written."""
    spark.createDataFrame([(version,)], "id bigint").write.mode("append").parquet(f"{path.rstrip('/')}/_versions")


def latest_number(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest complete version (older than ``before`` when given)."""
    try:
        done = spark.read.parquet(f"{path.rstrip('/')}/_versions")
    except AnalysisException:  # nothing was written yet
        return None
    return (done if before is None else done.where(F.col("id") < before)).agg(F.max("id")).first()[0]


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version (older than ``before`` when given)."""
    newest = latest_number(spark, path, before)
    return None if newest is None else f"{path.rstrip('/')}/version={newest}"


def _stored_changes(spark: SparkSession, path: str, key: str, before: int | None = None) -> DataFrame:
    """Last change per key over the newest folded version and the batches after it."""
    columns = [key, "pos", "op", "row"]
    changes = spark.read.parquet(f"{path}/changes")
    folded = latest_number(spark, f"{path}/folded", before)
    if folded is not None:
        changes = changes.where(F.col("batch") > folded).select(columns).unionByName(
            spark.read.parquet(f"{path}/folded/version={folded}"))
    return last_changes(changes.select(columns), key)


def merge_by_key(spark: SparkSession, path: str, key: str = "ID", fold_every: int = 50):
    """A ``foreachBatch`` function applying each batch of changes to the merged table.

    The batch's changes need ``key``, ``pos``, ``op`` and ``row``
    (see :func:`sluice.operators.changes.change_log`).
    """
    path = path.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        last_changes(batch, key).write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            _stored_changes(spark, path, key, before=batch_id).write.mode("overwrite").parquet(
                f"{path}/folded/version={batch_id}")
            log_version(spark, f"{path}/folded", batch_id)

    return run


def read_merged(spark: SparkSession, path: str, key: str = "ID") -> DataFrame | None:
    """The merged table's current rows, flattened to their columns; None before the first batch."""
    try:
        changes = _stored_changes(spark, path.rstrip("/"), key)
    except AnalysisException:
        return None
    return changes.where(F.col("op") != "d").select("row.*")
