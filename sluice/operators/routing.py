"""Projections, filters, named routes and branch splits.

Side outputs become a label column: one pass computes the label, and a sink
partitioned by it (or one filter per consumer over a persisted frame)
delivers each route.  Nothing here leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Label each row with the first matching rule's name, else ``default``."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def split_routes(df: DataFrame, name: str = "route",
                 labels: Sequence[str] = ()) -> dict[str, DataFrame]:
    """One frame per route label, for consumers that want separate outputs."""
    return {label: df.where(F.col(name) == F.lit(label)) for label in labels}


def branches(df: DataFrame, tests: Mapping[str, Column], name: str = "branch") -> DataFrame:
    """Independent tests: a row goes to every branch whose test holds, possibly none.

    One scan; each row is repeated once per matching branch.
    """
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in tests.items()])
    return df.withColumn(name, F.explode(F.filter(labels, lambda x: x.isNotNull())))


def equals_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def flat_map_values(df: DataFrame, values: Column, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Zero or more outputs per row from an array column; adds ``pos`` and ``value``."""
    return df.select(*keep, F.posexplode(values).alias("pos", "value"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def co_map(left: DataFrame, right: DataFrame, left_fn, right_fn) -> DataFrame:
    """Map two inputs of different shapes to one shape, each with its own function."""
    return left_fn(left).unionByName(right_fn(right))


def decimal_text(c: Column | str) -> Column:
    """Integer as decimal text with a leading '-' for negatives; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")
