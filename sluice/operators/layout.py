"""Placing rows in partitions: by key, by an explicit id, at random, round robin, replicated.

These are the layout controls a Spark job applies before a write or an
expensive per-partition step.  Each returns the repartitioned frame; the
``part`` column (``spark_partition_id``) shows where a row landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_part(df: DataFrame, name: str = "part") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash partitioning: equal keys (nulls included) share a partition."""
    return df.repartition(n, *keys)


def by_id(df: DataFrame, n: int, part: Column) -> DataFrame:
    """Exact placement: each row goes to partition ``part`` (taken modulo n, non-negative)."""
    return df.repartitionById(n, F.pmod(part, F.lit(n)).cast("int"))


def by_modulo(df: DataFrame, n: int, value: str) -> DataFrame:
    """Partition = integer ``value`` modulo n, non-negative, so -1 goes to n - 1."""
    return by_id(df, n, F.col(value))


def random_spread(df: DataFrame, n: int, order: str = "seq", seed: int = 42) -> DataFrame:
    """Pseudo-random but repeatable: a seeded hash of a unique column picks the partition.

    Unlike ``rand()``, a retried task places every row exactly as before.
    """
    return by_id(df, n, F.xxhash64(F.col(order), F.lit(seed)))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even spread regardless of keys (Spark sorts before round robin, so retries agree)."""
    return df.repartition(n)


def replicate(df: DataFrame, n: int, name: str = "target") -> DataFrame:
    """Every row to each of n consumers: one copy per target, placed in partition ``target``."""
    copies = df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(name))


def single(df: DataFrame) -> DataFrame:
    """All rows in one partition; only for results known to be small."""
    return df.repartition(1)
