"""Run a stream job over a table in two goes, with a stop between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.session import scratch_path
from sluice.streaming.jobs import drain


def stop_and_restart(df: DataFrame | list[DataFrame], order: str, start: Callable[..., StreamingQuery]) -> None:
    """Land the first half of ``df`` by ``order``, run the job until it stops, then do the same with the rest.

    ``start`` starts the job on a stream, with the same checkpoint each time.
    Every landing is one parallel write.  Several tables that share one order
    are cut at the same place, and ``start`` gets a stream for each.
    """
    tables = df if isinstance(df, list) else [df]
    spark = tables[0].sparkSession
    landings = [scratch_path(spark, "landing") for _ in tables]
    ends = [t.agg(F.min(order), F.max(order)).first() for t in tables]
    known = [x for end in ends for x in end if x is not None]
    middle = (min(known) + max(known)) // 2 if known else 0
    first = F.coalesce(F.col(order) <= F.lit(middle).cast("bigint"), F.lit(True))
    for part in (first, ~first):
        for table, landing in zip(tables, landings):
            table.where(part).write.mode("append").parquet(landing)
        drain(start(*(spark.readStream.schema(t.schema).parquet(landing) for t, landing in zip(tables, landings))))
