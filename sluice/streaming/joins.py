"""Joins of two live streams whose rows may be any time apart.

Spark keeps both sides in its state store, on disk, so a pair is written as soon as
its second row arrives, once, also across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import json as J
from sluice.operators.changes import of_table, stream_envelopes
from sluice.operators.joins import full_history_join


def _append(pairs: DataFrame, sink: str, checkpoint: str, trigger: str | None, seconds: int) -> StreamingQuery:
    when = {"availableNow": True} if trigger == "availableNow" else {"processingTime": f"{seconds} seconds"}
    return pairs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(**when).start()


def start_history_join(left: DataFrame, right: DataFrame, sink: str, checkpoint: str, key: str = "k",
                       trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Every left mark with every right mark of the same key (see :func:`sluice.operators.joins.full_history_join`)."""
    return _append(full_history_join(left, right, key), sink, checkpoint, trigger, seconds)


def rework_traces(records: DataFrame, production: str, rework: str) -> DataFrame:
    """Each new entry of the ``rework`` log with each new entry of the ``production`` table of the same serial number.

    ``records`` is the change topic, as a table or a stream.  Entries delivered again share ID and commit position, and count once.
    """
    made = stream_envelopes(records, J.REWORK_ENVELOPE_SCHEMA).where("e.op = 'c' and e.after.Serial_Number is not null")

    def entries(table: str, **columns: str) -> DataFrame:
        position = {"_id": "ID", "created": "Create_Time", "serial_number": "Serial_Number"}
        rows = of_table(made, table).select(F.col("e.source.change_lsn").alias("_lsn"), F.col("e.source.event_serial_no").alias("_esn"),
                                            *(F.col(f"e.after.{c}").alias(name) for name, c in (position | columns).items()))
        return rows.dropDuplicates(["_id", "_lsn", "_esn"]).drop("_lsn", "_esn")

    reworked = entries(rework, reason="Reason").withColumnsRenamed({"_id": "rework_id", "created": "reworked"})
    units = entries(production, family="Family", shift="Shift", operator="Operator").withColumnRenamed("_id", "unit_id")
    return reworked.join(units, "serial_number").select("serial_number", "rework_id", "reason", "unit_id", "family", "shift", "operator",
                                                        F.try_subtract("reworked", "created").alias("lag_ms"))


def start_rework_tracing(records: DataFrame, sink: str, checkpoint: str, production: str, rework: str,
                         trigger: str | None = None, seconds: int = 5) -> StreamingQuery:
    """Write :func:`rework_traces` as the entries come in."""
    return _append(rework_traces(records, production, rework), sink, checkpoint, trigger, seconds)
