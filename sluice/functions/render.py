"""Rendering records as message text (the last step before a text sink)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def sensor_message(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``WaterSensor{vc=<vc>, ts=<ts>, id='<id>'}``; a null prints as ``null``."""
    return F.concat(F.lit("WaterSensor{vc="), _text(vc_col), F.lit(", ts="), _text(ts_col),
                    F.lit(", id='"), _text(id_col), F.lit("'}"))
