"""Which positions of a topic a stream has seen, as ranges without gaps.

Records are numbered without gaps, or nearly so, within a topic partition.  What was
seen is therefore a few ranges of offsets for each partition, and its size
depends on the gaps, not on the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.prefix import Scan, ordered_scan
from sluice.streaming.carried import Keep

SEEN = "partition int, first bigint, last bigint"


def unseen_records(records: DataFrame, seen: DataFrame, keep: Keep) -> tuple[DataFrame, DataFrame]:
    """Records whose ``(partition, offset)`` lies in no range of ``seen``, each once; and the ranges with them."""
    once = records.dropDuplicates(["partition", "offset"])
    # A range comes before a record at its first offset.
    places = once.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"), F.lit(1).alias("record")).unionByName(
        seen.withColumn("record", F.lit(0)))
    reached = keep(ordered_scan(places, ["partition"], ["first", "record"], [Scan("reached", "max", F.col("last"), inclusive=False)]))
    new = reached.where("record = 1 and (reached is null or first > reached)").select("partition", F.col("first").alias("offset"))
    begins = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True)).cast("int")
    ranges = ordered_scan(reached.withColumn("begins", begins), ["partition"], ["first", "record"], [Scan("range", "sum", F.col("begins"))])
    ranges = ranges.groupBy("partition", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")
    return once.join(new, ["partition", "offset"], "left_semi"), ranges
