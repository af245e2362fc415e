"""Date and time decoding, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# /Date(<epoch ms>)/ optionally with a +hhmm suffix, which is ignored.
ODATA_DATE = "^/Date\\((-?[0-9]{1,18})(\\+[0-9]{4})?\\)/\\z"

_MS_PER_DAY = 86_400_000
# First and last epoch millisecond of the years 1 to 9999, the range of a Spark date.
_MIN_MS, _MAX_MS = -62_135_596_800_000, 253_402_300_799_999


def odata_date(text: Column | str) -> Column:
    """UTC calendar date of ``/Date(N)/`` or ``/Date(N+hhmm)/``; anything else gives null."""
    text = F.col(text) if isinstance(text, str) else text
    ms = F.when(text.rlike(ODATA_DATE),
                F.regexp_extract(text, ODATA_DATE, 1).try_cast("bigint"))
    days = F.floor(ms / F.lit(_MS_PER_DAY)).cast("int")
    in_range = (ms >= F.lit(_MIN_MS)) & (ms <= F.lit(_MAX_MS))
    return F.when(in_range, F.date_from_unix_date(days))


def epoch_millis(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970; null outside the years 1 to 9999."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def utc_millis_timestamp(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse zone-less text in exactly ``pattern`` as UTC; other forms give null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


# Time of day as an ISO 8601 duration: PThhHmmMssS.
TIME_OF_DAY = "^PT([0-9]{1,2})H([0-9]{1,2})M([0-9]{1,2})S\\z"


def odata_time_of_day(text: Column | str) -> Column:
    """Seconds since midnight of ``PThhHmmMssS``; null for other text or an impossible time."""
    text = F.col(text) if isinstance(text, str) else text
    h, m, s = (F.regexp_extract(text, TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3))
    ok = text.rlike(TIME_OF_DAY) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def odata_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """UTC instant of a ``/Date(ms)/`` day plus a ``PThhHmmMssS`` time; null unless both decode."""
    day = odata_date(date_text)
    secs = F.unix_date(day).cast("bigint") * F.lit(86_400) + odata_time_of_day(time_text)
    return F.timestamp_seconds(secs)


# A duration with two digits for each part.
DURATION = "^PT([0-9]{2})H([0-9]{2})M([0-9]{2})S\\z"


def odata_instant(date_text: Column | str, duration_text: Column | str) -> Column:
    """UTC instant that lies a ``PThhHmmMssS`` duration, of a day or more too, after a ``/Date(ms)/`` day; else null."""
    text = F.col(duration_text) if isinstance(duration_text, str) else duration_text
    h, m, s = (F.regexp_extract(text, DURATION, i).try_cast("bigint") for i in (1, 2, 3))
    days = F.unix_date(odata_date(date_text)).cast("bigint")
    return epoch_millis(F.when(text.rlike(DURATION), days * _MS_PER_DAY + (h * 3600 + m * 60 + s) * 1000))
