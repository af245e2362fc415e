"""Looking up details for keys through a service, once per distinct key.

The service is either a table of recorded replies (joined on the request
key) or a fetch function called from the executors: each distinct key is
requested once, with a timeout and bounded retries, by a pandas pass over
the key partitions, so concurrency is bounded by the partition count.
Replies are then classified: a good reply has status 200 and a JSON body whose
``d.results`` is an array.
"""

from __future__ import annotations

import base64
import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.dates import odata_date, odata_instant, odata_timestamp
from sluice.session import ship_package

KEY_PREFIX = "00000000"

Fetch = Callable[[str], tuple[int, str]]


def request_key(serial: Column | str) -> Column:
    """Eight literal zeros followed by the serial number exactly as given (a prefix, not a pad)."""
    serial = F.col(serial) if isinstance(serial, str) else serial
    return F.concat(F.lit(KEY_PREFIX), serial)


def request_url(template: str, key: Column | str) -> Column:
    """Fill ``{key}`` in a caller's URL template with the percent-encoded request key."""
    key = F.col(key) if isinstance(key, str) else key
    head, _, tail = template.partition("{key}")
    encoded = F.replace(F.replace(F.url_encode(key), F.lit("+"), F.lit("%20")), F.lit("%7E"), F.lit("~"))
    return F.concat(F.lit(head), encoded, F.lit(tail))


def filled_url(template: str, key: str) -> str:
    """The same URL as :func:`request_url`, for one key."""
    return template.replace("{key}", urllib.parse.quote(key, safe="*"))


def lookup_recorded(keys: DataFrame, replies: DataFrame, key: str = "request_key") -> DataFrame:
    """Answer each distinct key from a table of replies: ``key, http_status, body`` (null if none)."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.join(replies.select(key, "http_status", "body"), key, "left")


def http_fetcher(url_template: str, user: str | None = None, password: str | None = None,
                 timeout: float = 10.0) -> Fetch:
    """A GET fetcher with Basic auth and certificate verification; returns (status, body)."""

    def fetch(key: str) -> tuple[int, str]:
        req = urllib.request.Request(filled_url(url_template, key), method="GET")
        if user is not None:
            token = base64.b64encode(f"{user}:{password}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return fetch


def lookup_fetched(keys: DataFrame, fetch: Fetch, key: str = "request_key",
                   retries: int = 3, backoff: float = 0.5) -> DataFrame:
    """Request each distinct key once through ``fetch`` on the executors.

    Server errors (5xx) and exceptions are retried up to ``retries`` times;
    what remains becomes the reply (status null and the error text as body
    for an exception).  Retried tasks may repeat requests, so ``fetch`` must
    be a safe, idempotent GET.
    """

    def call(k: str) -> tuple[int | None, str]:
        last: tuple[int | None, str] = (None, "")
        for attempt in range(retries + 1):
            try:
                status, body = fetch(k)
                last = (status, body)
                if status is None or status < 500:
                    return last
            except Exception as exc:
                last = (None, f"{type(exc).__name__}: {exc}")
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
        return last

    ship_package(keys.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [call(k) for k in pdf[key]]
            yield pd.DataFrame({key: pdf[key].values,
                                "http_status": pd.array([s for s, _ in out], dtype="Int32"),
                                "body": [b for _, b in out]})

    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.mapInPandas(run, f"{key} string, http_status int, body string")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``results`` (the array, for good replies), ``n_results`` and ``error``.

    ``error`` is null for a good reply, ``no reply`` when the service had
    none, ``http N`` for another status and ``bad body`` otherwise.
    """
    found, status = F.col("__reply.d.results"), F.col("http_status")
    ok = (status == 200) & found.isNotNull()
    error = (F.when(status.isNull() & F.col("body").isNull(), F.lit("no reply"))
             .when(status.isNull(), F.concat(F.lit("fetch failed: "), F.col("body")))
             .when(ok, F.lit(None).cast("string"))
             .when(status.isNotNull() & (status != 200), F.concat(F.lit("http "), status.cast("string")))
             .otherwise(F.lit("bad body")))
    return J.with_object(replies, F.col("body"), J.REPLY_SCHEMA, "__reply").select(
        *replies.columns, F.when(ok, found).alias("results"), F.when(ok, F.size(found)).cast("int").alias("n_results"), error.alias("error"))


def explode_results(classified: DataFrame, key: str = "request_key") -> DataFrame:
    """One row per element of a good reply's ``d.results``: ``key, pos`` and the 27 text fields."""
    return (classified.where(F.col("results").isNotNull())
            .select(key, F.posexplode("results").alias("pos", "r"))
            .select(key, F.col("pos").cast("int").alias("pos"),
                    *[F.col(f"r.{f}").alias(f) for f in J.DETAIL_FIELDS]))


def typed_details(details: DataFrame) -> DataFrame:
    """The four ``/Date(ms)/`` fields decoded to UTC dates; the other fields stay text."""
    return details.select(*[odata_date(F.col(f)).alias(f) if f in J.DATE_FIELDS else F.col(f)
                            for f in details.columns])


def latest_field_values(classified: DataFrame, key: str = "request_key") -> DataFrame:
    """Current value of each additional field of each serial number, across all replies.

    A serial's results carry many items per field (``AdditionalField``, such
    as a test voltage measured again after a repair).  The current value is
    the item added last: by ``AdditemDate`` plus ``AdditemTime`` (items
    whose add time does not decode rank below all others), then the later
    reply, then the larger item ID.  Items without a serial number or field
    name are left out.

    One hash-partitioned aggregation on (serial, field) with a map-side
    partial ``max_by``: a serial with very many items is reduced in each
    task before the shuffle, so no group's rows are gathered in one place.
    Returns the serial, field, value, item ID, add time, the reply's
    request key and how many distinct items of that field the serial has.
    """
    items = (classified.where(F.col("results").isNotNull())
             .select(key, "fetched_at", F.posexplode("results").alias("pos", "r"))
             .where(F.col("r.SerialNumber").isNotNull() & F.col("r.AdditionalField").isNotNull())
             .select(key, "fetched_at", "pos",
                     F.col("r.SerialNumber").alias("SerialNumber"),
                     F.col("r.AdditionalField").alias("AdditionalField"),
                     F.col("r.AdditionalFieldData").alias("AdditionalFieldData"),
                     F.col("r.UniqueAdditFieldID").alias("UniqueAdditFieldID"),
                     odata_timestamp(F.col("r.AdditemDate"), F.col("r.AdditemTime")).alias("added_at")))
    # Struct order: a null field sorts below any value, so undecoded times lose.
    rank = F.struct("added_at", "fetched_at", "UniqueAdditFieldID", key, "pos", "AdditionalFieldData")
    latest = F.struct("AdditionalFieldData", "UniqueAdditFieldID", "added_at", key)
    return (items.groupBy("SerialNumber", "AdditionalField")
            .agg(F.max_by(latest, rank).alias("v"),
                 F.count_distinct("UniqueAdditFieldID").alias("n_items"))
            .select("SerialNumber", "AdditionalField", "v.AdditionalFieldData", "v.UniqueAdditFieldID",
                    "v.added_at", F.col(f"v.{key}").alias(key), "n_items"))


def order_times(details: DataFrame) -> DataFrame:
    """Per ``OrderNumber`` of exploded replies, its serial numbers, activities and the time from first start to last confirmation."""
    orders = details.where(F.col("OrderNumber").isNotNull()).select(
        F.col("OrderNumber").alias("order_number"), "SerialNumber", "ActivityNumber",
        odata_instant("StartExecutionDate", "StartExecutionTime").alias("start"),
        odata_instant("EntryDateOfConfirmation", "ConfirmationEntryTime").alias("confirmed"))
    found = orders.groupBy("order_number").agg(
        F.countDistinct("SerialNumber").alias("n_serials"), F.countDistinct("ActivityNumber").alias("n_activities"),
        F.min("start").alias("first_start"), F.max("confirmed").alias("last_confirmation"))
    return found.withColumn("lead_s", F.unix_seconds("last_confirmation") - F.unix_seconds("first_start"))
