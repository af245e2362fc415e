"""Exact nearest vectors by inner product, with most candidates ruled out by a pivot table.

For every vector the distances to a set of pivots are computed once.  By the
triangle inequality, the largest difference between a query's and a
candidate's distances to the same pivot is a lower bound of their own distance,
and with both norms an upper bound of their inner product.  Candidates are
evaluated from the highest bound down, until no bound can reach the scores
already found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import map_arrow, written

SLACK = 1e-6  # relative error that bounds in floating point may have


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _bounds(table: np.ndarray, norms: np.ndarray, query_table: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """What each query's inner product with each vector can reach; the tables have a row of distances for each pivot."""
    apart = np.zeros((len(query_norms), len(norms)))
    for theirs, own in zip(table, query_table):
        np.maximum(apart, np.abs(theirs - own[:, None]), out=apart)
    sizes = norms + query_norms[:, None]
    return (sizes - apart ** 2) / 2 + SLACK * sizes


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  pivots: np.ndarray, k: int, likely: int = 64, group: int = 6) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query_id, id, score)`` of each query in one block of integer vectors.

    Queries go ``group`` at a time, so that bounds and products are computed for several at once.
    """
    table, norms = _distances(vectors, pivots).T.copy(), (vectors ** 2).sum(1)
    likely = min(max(likely, k), len(ids))
    out = []
    for at in range(0, len(queries), group):
        some_ids, some = query_ids[at:at + group], queries[at:at + group]
        bound = _bounds(table, norms, _distances(some, pivots).T, (some ** 2).sum(1))
        bound[ids == some_ids[:, None]] = -np.inf

        # The candidates with the highest bounds give a score that the others must be able to reach.
        first = np.argpartition(bound, -likely)[:, -likely:]
        found = np.where(np.take_along_axis(bound, first, 1) > -np.inf, np.einsum("qcd,qd->qc", vectors[first], some), -np.inf)
        least = np.partition(found, -k)[:, -k, None] if likely >= k else -np.inf
        reaches = (bound >= least) & (bound > -np.inf)
        rows = np.flatnonzero(reaches.any(0))
        scores = np.where(reaches[:, rows], some @ vectors[rows].T, -np.inf)
        for query_id, score in zip(some_ids, scores):
            last = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            best = np.flatnonzero((score >= last) & (score > -np.inf))
            best = best[np.lexsort((ids[rows[best]], -score[best]))[:k]]
            out += [(int(query_id), int(i), int(s)) for i, s in zip(ids[rows[best]], score[best])]
    return out


def top_matches(vectors: DataFrame, is_query, k: int = 5, pivots: int = 32, block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers as
    double); rows with a null or an uncommon length take no part.  ``is_query``
    is a condition on the rows.  Ties go to the smaller id, and rows that repeat
    an id are further candidates for others, never for that id.  Queries are
    held against all rows ``block`` at a time, each block broadcast once.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
                   .select("vec_id", "vector"), "vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not common:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rows = rows.where(F.size("vector") == common["n"])
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // block)
    chosen = np.array([r[0] for r in rows.select("vector").limit(pivots).collect()])
    found = None
    for n in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).toArrow()
        shared = spark.sparkContext.broadcast(
            (part["vec_id"].to_numpy(), np.array(part["vector"].to_pylist(), float).reshape(-1, common["n"])))

        def scan(batches, shared=shared):
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                best = best_of_block(batch["vec_id"].to_numpy(), own, *shared.value, chosen, k)
                columns = list(zip(*best)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        # One block at a time, so that the driver and the tasks hold no more than one.
        best = written(map_arrow(rows, scan, "query_id bigint, vec_id bigint, score bigint"), "block-matches")
        shared.destroy()
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
