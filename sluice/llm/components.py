"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import written


def _to_least(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    ``links`` are rows ``a > b``.  The first form moves a node's greater
    neighbours (and needs links both ways), the second its smaller ones.
    """
    around = links if keep_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(least, "a")
    if keep_smaller:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its least node.

    ``links`` has bigint columns ``a`` and ``b``; loops and repeats do no harm.
    Every round links neighbourhoods to their least node, first the greater
    neighbours, then the smaller ones, until only stars are left.  That takes
    a number of rounds that grows with the logarithm of the longest chain.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = written(_to_least(_to_least(now, False), True), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
