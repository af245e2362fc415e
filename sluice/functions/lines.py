"""Parsing raw ``id,ts,vc`` reading lines strictly.

A line splits at every comma; trailing empty fields are dropped.  It is good
when at least three fields remain, the second is an optional sign and
decimal digits within the 64-bit range (``ts``) and the third the same within
the 32-bit range (``vc``).  Spaces, carriage returns or any other character
make a field invalid (Spark's casts would quietly trim, so the digits are
checked first).  Fields after the third are ignored; the id is taken as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign then ASCII digits, anchored at the very end of input.
_INTEGER = "^[+-]?[0-9]+\\z"


def _strict(field: Column, spark_type: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(spark_type))


def parse_reading_line(line: Column | str) -> Column:
    """Struct ``(id, ts, vc, reason)``; ``reason`` is null for a good line, else
    ``fields``, ``ts`` or ``vc`` — the first test the line fails."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)
    n = F.size(parts)
    ts_txt, vc_txt = F.get(parts, 1), F.get(parts, 2)
    ts = _strict(ts_txt, "bigint")
    vc = _strict(vc_txt, "int")
    reason = (F.when(n < 3, F.lit("fields"))
              .when(ts.isNull(), F.lit("ts"))
              .when(vc.isNull(), F.lit("vc")))
    good = reason.isNull()
    return F.struct(F.when(good, F.get(parts, 0)).alias("id"), F.when(good, ts).alias("ts"),
                    F.when(good, vc).alias("vc"), reason.alias("reason"))


def parse_lines(lines: DataFrame, line: str = "line", order: str = "seq") -> DataFrame:
    """``order, line, id, ts, vc, reason`` for every line."""
    return lines.select(order, line, parse_reading_line(line).alias("p")).select(
        order, line, "p.id", "p.ts", "p.vc", "p.reason")


def good_lines(parsed: DataFrame, order: str = "seq") -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(order, "id", "ts", "vc")


def bad_lines(parsed: DataFrame, order: str = "seq", line: str = "line") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(order, line, "reason")
