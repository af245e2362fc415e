"""A table of looked-up details that follows the change feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.changes import change_log, envelopes
from sluice.operators.lookup import classify_replies, explode_results, request_key, typed_details
from sluice.sinks.tables import merge_by_key, read_merged


def start_serial_details(records: DataFrame, lookup: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                         source_table: str = "assy_stock_2h", trigger: str | None = None, seconds: int = 2) -> StreamingQuery:
    """Keep the production rows and the details of their serial numbers, each looked up once.

    ``lookup`` gets distinct request keys (column ``request_key``) and returns their
    replies, as :func:`sluice.operators.lookup.lookup_fetched` and ``lookup_recorded`` do.
    Every batch asks only for keys that no earlier batch has asked for.
    """
    table = table.rstrip("/")
    merge = merge_by_key(records.sparkSession, f"{table}/rows")

    def run(batch: DataFrame, batch_id: int) -> None:
        changes = change_log(envelopes(batch), source_table).persist()
        merge(changes, batch_id)
        keys = changes.where("op <> 'd'").select(request_key("row.Serial_Number").alias("request_key")).where("request_key is not null").distinct()
        if batch_id:
            asked = batch.sparkSession.read.parquet(f"{table}/replies").where(F.col("batch") < batch_id)
            keys = keys.join(asked.select("request_key"), "request_key", "left_anti")
        classify_replies(lookup(keys)).select("request_key", "http_status", "error", "results").write.mode("overwrite").parquet(f"{table}/replies/batch={batch_id}")
        changes.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**({"availableNow": True} if trigger == "availableNow" else {"processingTime": f"{seconds} seconds"})).start()


def read_serial_details(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """``details`` of all serial numbers that rows use now, and ``failed`` lookups with the reason.

    ``n_ids`` counts the rows with the serial number; without any, its details are gone.
    """
    table = table.rstrip("/")
    rows = read_merged(spark, f"{table}/rows")
    used = rows.groupBy(request_key("Serial_Number").alias("request_key")).agg(F.count("*").alias("n_ids"))
    replies = spark.read.parquet(f"{table}/replies").join(used, "request_key")
    details = typed_details(explode_results(replies)).join(used, "request_key")
    return {"details": details.select("request_key", "pos", "n_ids", *[c for c in details.columns if c not in ("request_key", "pos", "n_ids")]),
            "failed": replies.where("error is not null").select("request_key", "n_ids", "http_status", "error")}
