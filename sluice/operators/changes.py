"""Row-change envelopes: typed after-images, deletes aside, current table state.

An envelope is ``{before, after, source, op, ts_ms, transaction}``; ``op``
is ``c`` (create), ``u`` (update), ``d`` (delete) or ``r`` (snapshot read).
Tombstones (null values after a delete) and values that are not JSON carry
no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.dates import epoch_millis
from sluice.operators.lateness import bound_timestamp
from sluice.sources.topics import distinct_records, utf8_or_null

ROW_NAMES = [n for n, _ in J.ROW_FIELDS]


def envelopes(records: DataFrame) -> DataFrame:
    """Distinct records whose value is a JSON envelope: ``partition, offset, timestamp, e``.

    A field of an unexpected type is converted or null; its envelope stays.
    """
    read = J.with_object(distinct_records(records), utf8_or_null("value"), J.ENVELOPE_SCHEMA, "e")
    return read.select("partition", "offset", "timestamp", "e").where(F.col("e").isNotNull())


def stream_envelopes(records: DataFrame, schema: T.StructType = J.ENVELOPE_SCHEMA) -> DataFrame:
    """Envelopes ``e`` of all records, copies included, for jobs that tell changes apart by commit position."""
    return J.with_object(records.select("value"), utf8_or_null("value"), schema, "e").select("e").where(F.col("e").isNotNull())


def of_table(env: DataFrame, table: str) -> DataFrame:
    return env.where(F.col("e.source.table") == F.lit(table))


def split_changes(env: DataFrame, table: str) -> dict[str, DataFrame]:
    """New changes of one source table: ``upserts`` (c, u; snapshot reads excluded) and ``deletes``."""
    mine = of_table(env, table)
    op = F.col("e.op")
    return {"upserts": mine.where(op.isin("c", "u")), "deletes": mine.where(op == "d")}


def after_rows(upserts: DataFrame) -> DataFrame:
    """Typed after-images: ``partition, offset, op, ts_ms`` and the row fields."""
    return upserts.select("partition", "offset", F.col("e.op").alias("op"),
                          F.col("e.ts_ms").alias("ts_ms"),
                          *[F.col(f"e.after.{n}").alias(n) for n in ROW_NAMES])


def delete_rows(deletes: DataFrame) -> DataFrame:
    """Deletes with the deleted row's ``ID`` and ``Serial_Number`` from ``before``."""
    return deletes.select("partition", "offset", F.col("e.before.ID").alias("ID"),
                          F.col("e.before.Serial_Number").alias("Serial_Number"),
                          F.col("e.ts_ms").alias("ts_ms"))


def current_rows(env: DataFrame, table: str) -> DataFrame:
    """The table's current rows: per ID, the last change in commit order, if it is not a delete.

    Commit order is ``source.change_lsn`` (as text) then
    ``source.event_serial_no``; re-delivered envelopes share both and count
    once.  The last change per ID is a max over a struct, a partial
    aggregate, so an ID with very many changes is combined map-side.
    """
    mine = of_table(env, table).where(F.col("e.op").isin("c", "u", "d", "r"))
    row_id = F.when(F.col("e.op") == "d", F.col("e.before.ID")).otherwise(F.col("e.after.ID"))
    last = F.max(F.struct(F.col("e.source.change_lsn").alias("lsn"),
                          F.col("e.source.event_serial_no").alias("esn"),
                          F.col("e.op").alias("op"), F.col("e.after").alias("after")))
    latest = mine.where(row_id.isNotNull()).groupBy(row_id.alias("__id")).agg(last.alias("l"))
    return latest.where(F.col("l.op").isin("c", "u")).select(*[F.col(f"l.after.{n}").alias(n)
                                                        for n in ROW_NAMES])


def changed_serials(upserts: DataFrame) -> DataFrame:
    """One row per created or updated serial: ``serial_number, n_changes, first_change``."""
    sn = F.col("e.after.Serial_Number")
    return (upserts.where(sn.isNotNull()).groupBy(sn.alias("serial_number"))
            .agg(F.count(F.lit(1)).alias("n_changes"), F.min("timestamp").alias("first_change")))


def change_log(env: DataFrame, table: str) -> DataFrame:
    """Changes shaped for a keyed merge: ``ID``, ``pos`` (commit position), ``op``, ``row``, and their time ``ts_ms``."""
    mine = of_table(env, table).where(F.col("e.op").isin("c", "u", "d"))
    row_id = F.when(F.col("e.op") == "d", F.col("e.before.ID")).otherwise(F.col("e.after.ID"))
    pos = F.struct(F.col("e.source.change_lsn").alias("lsn"),
                   F.col("e.source.event_serial_no").alias("esn"))
    return mine.where(row_id.isNotNull()).select(row_id.alias("ID"), pos.alias("pos"),
                                                 F.col("e.op").alias("op"),
                                                 F.col("e.after").alias("row"), F.col("e.source.ts_ms").alias("ts_ms"))


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version of every row, from changes as :func:`change_log` gives them, in any order and however often.

    A version lasts from its change to the row's next one, which may be a delete.
    Changes of one row with the same commit position are one change.
    """
    once = changes.groupBy("ID", "pos").agg(F.max(F.struct("op", "ts_ms", "row")).alias("c"))
    in_order = Window.partitionBy("ID").orderBy("pos")
    stored = F.col("c.op").isin("c", "u")
    found = once.select("ID", "c.op", "c.row", F.count(F.when(stored, 1)).over(in_order).cast("int").alias("version"),
                        epoch_millis("c.ts_ms").alias("valid_from"), F.lead(epoch_millis("c.ts_ms")).over(in_order).alias("valid_to"))
    return found.where(F.col("op") != "d").select("ID", "version", "op", "valid_from", "valid_to",
                                                  *[F.col(f"row.{n}").alias(n) for n in ROW_NAMES if n != "ID"])


def remaining_rows(changes: DataFrame) -> DataFrame:
    """Row images that are in the table after ``changes`` (see :func:`change_log`), in any order."""
    last = changes.groupBy("ID").agg(F.max(F.struct("pos", "op", "row")).alias("c"))
    return last.where("c.op <> 'd'").select("c.row.*")


def stock_moves(changes: DataFrame, hours: int = 2) -> DataFrame:
    """Rows that came, rows that went and rows in stock per ``Family`` and window of ``hours``.

    ``changes`` are as :func:`change_log` gives them, in any order and however
    often.  A change that puts a row under another family moves it out of the one and into the other.
    """
    timed = changes.where(F.col("ts_ms").isNotNull())
    once = timed.groupBy("ID", "pos").agg(F.max(F.struct("op", "ts_ms", F.col("row.Family").alias("family"))).alias("c"))
    # A struct tells a row without a family from a row that isn't there.
    held = once.select("ID", "pos", "c.ts_ms", F.when(F.col("c.op") != "d", F.struct("c.family")).alias("now"))
    held = held.withColumn("was", F.lag("now").over(Window.partitionBy("ID").orderBy("pos"))).where(~F.col("now").eqNullSafe(F.col("was")))
    sides = F.array(F.struct(F.col("was").alias("at"), F.lit(0).alias("came")), F.struct(F.col("now").alias("at"), F.lit(1).alias("came")))
    moves = held.select(F.floor(F.col("ts_ms") / F.lit(3_600_000 * hours)).alias("w"), F.explode(sides).alias("m")).where("m.at is not null")
    per_window = moves.groupBy(F.col("m.at.family").alias("family"), "w").agg(
        F.count(F.when(F.col("m.came") == 1, 1)).alias("n_in"), F.count(F.when(F.col("m.came") == 0, 1)).alias("n_out"))
    so_far = Window.partitionBy("family").orderBy("w")
    return per_window.select("family", bound_timestamp(F.col("w") * F.lit(3600 * hours)).alias("window_start"), "n_in", "n_out",
                             F.sum(F.col("n_in") - F.col("n_out")).over(so_far).alias("stock"))


def rework_shares(stock: DataFrame, rework: DataFrame) -> DataFrame:
    """Serial numbers per ``Family`` and ``Shift`` of the ``stock`` rows, and those among them with a ``rework`` row."""
    units = stock.where(F.col("Serial_Number").isNotNull()).select(F.col("Family").alias("family"), F.col("Shift").alias("shift"), "Serial_Number").distinct()
    reworked = rework.select("Serial_Number", F.lit(True).alias("reworked")).distinct()
    shares = units.join(reworked, "Serial_Number", "left").groupBy("family", "shift").agg(
        F.count("*").alias("n_units"), F.count("reworked").alias("n_reworked"))
    return shares.withColumn("share", F.col("n_reworked") / F.col("n_units"))
