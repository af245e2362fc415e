"""Schemas and JSON checks for the test-step, change-envelope and lookup-reply payloads.

Every schema is declared, never inferred.  A field typed as a string takes a
JSON string as is and any other JSON value as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "_end"

# The seven text fields of a test-step record, in record order.
STEP_FIELDS = ["Test_GUID", "Step", "Test_step_definition", "Operator", "Date", "Time", "Timestamp"]

# Fields of a production row in the change feed's before/after images.
ROW_FIELDS = [("Serial_Number", T.StringType()), ("Shift", T.StringType()),
              ("Series", T.StringType()), ("Family", T.StringType()),
              ("Operator", T.StringType()), ("Create_Time", T.LongType()),
              ("Remark", T.StringType()), ("ProductLine", T.StringType()), ("ID", T.LongType())]

# Fields of the change envelope's source block.
SOURCE_FIELDS = [("version", T.StringType()), ("connector", T.StringType()),
                 ("name", T.StringType()), ("ts_ms", T.LongType()), ("snapshot", T.StringType()),
                 ("db", T.StringType()), ("sequence", T.StringType()), ("schema", T.StringType()),
                 ("table", T.StringType()), ("change_lsn", T.StringType()),
                 ("commit_lsn", T.StringType()), ("event_serial_no", T.LongType())]

# The 27 text fields of one lookup result, in reply order.
DETAIL_FIELDS = ["SerialNumber", "UserName", "PostingDate", "ObjectId", "StartExecutionDate",
                 "StartExecutionTime", "UniqueAdditFieldID", "AdditionalField",
                 "AdditionalFieldData", "AdditemDate", "AdditemTime", "OrderNumber",
                 "ActivityNumber", "MaterialNumber", "EntryDateOfConfirmation",
                 "ConfirmationEntryTime", "User_Name", "SalesOrderNumber", "SalesOrderItemNumber",
                 "OrderType", "MaterialType", "ControlKey", "StorageLocation", "Plant",
                 "ProductType", "Family", "Characteristic"]

# The four result fields holding /Date(epoch ms)/ text.
DATE_FIELDS = ["PostingDate", "StartExecutionDate", "AdditemDate", "EntryDateOfConfirmation"]


# Test_GUID is parsed as a variant so one parse also tells whether it is a JSON string.
STEP_SCHEMA = T.StructType([T.StructField(f, T.VariantType() if f == "Test_GUID" else T.StringType())
                            for f in STEP_FIELDS])

ROW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ROW_FIELDS])


def envelope_schema(row: T.StructType) -> T.StructType:
    """A change envelope whose images are rows of type ``row``."""
    return T.StructType([
        T.StructField("before", row), T.StructField("after", row),
        T.StructField("source", T.StructType([T.StructField(n, t) for n, t in SOURCE_FIELDS])),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", T.StringType())])


ENVELOPE_SCHEMA = envelope_schema(ROW_SCHEMA)

# Rows of the production table or the rework log, which also names the reason.
REWORK_ENVELOPE_SCHEMA = envelope_schema(T.StructType(ROW_SCHEMA.fields + [T.StructField("Reason", T.StringType())]))

DETAIL_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in DETAIL_FIELDS])

REPLY_SCHEMA = T.StructType([
    T.StructField("d", T.StructType([T.StructField("results", T.ArrayType(DETAIL_SCHEMA))]))])

# The reader takes single quotes and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _as_text(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in t.fields])
    return T.StringType() if isinstance(t, T.LongType) else t


def pair_schema(schema: T.StructType) -> T.ArrayType:
    """Type of the array that :func:`with_object` reads: the object and the mark after it."""
    return T.ArrayType(T.StructType(_as_text(schema).fields + [T.StructField(_END, T.StringType())]))


def with_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the strict JSON object that ``text`` is as a whole, under ``schema``; null if it is none.

    Spark's reader stops at the end of the first value.  The text is therefore
    read as the first element of an array whose second one is a mark made from
    the text: only if both come out is there one value with nothing before or after
    it.  Whole numbers are read as text and cast afterwards, so a field of an
    unexpected type is converted or null and the other fields stay; of repeated
    fields the last one counts.

    Each text is parsed once.  ``explode`` keeps the optimizer from copying the
    parse into every filter and column that uses it.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), pair_schema(schema), STRICT)
    read = df.select("*", F.struct(F.ltrim(text, F.lit(" \t\r\n")).startswith("{").alias("object"), mark.alias("mark")).alias("__text"),
                     F.explode(F.array(pair)).alias("__pair"))
    whole = F.col("__text.object") & (F.size("__pair") == 2) & (F.get("__pair", 1)[_END] == F.col("__text.mark"))
    value = F.when(whole, F.get("__pair", 0).dropFields(_END))
    return read.withColumn(name, value if _as_text(schema) == schema else value.try_cast(schema)).drop("__text", "__pair")


def variant_text(v: Column) -> Column:
    """A parsed JSON value as text: a string as is, any other value as its JSON text."""
    return F.variant_get(v, "$", "string")


def variant_is_string(v: Column) -> Column:
    """True when a parsed JSON value is a string (not a number, object or null)."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))
