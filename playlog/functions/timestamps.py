"""Timestamp parsing and conversion.

Every expression here yields or reads UTC instants.  Parsers check the text
shape with a regular expression first and then let Spark's strict calendar
check reject impossible dates, so junk never turns into a wrong instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times: yyyy-MM-ddTHH:mm:ss, then 1 to 6 optional fraction digits, then Z.
FEED_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
FEED_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

# Export times: whole-second ISO whose month, day and time fields may be unpadded.
EXPORT_ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$"
EXPORT_ISO_FORMAT = "y-M-d'T'H:m:sX"
EPOCH_MS_SHAPE = r"^\s*[+-]?[0-9]{1,19}\s*$"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the
# range of years an export's epoch value may fall in.
EPOCH_MS_MIN = -62135596800000
EPOCH_MS_MAX = 253402300799999

# Object-name stamps: yyyyMMdd_HHmmss in UTC.
STAMP_FORMAT = "yyyyMMdd_HHmmss"
STAMP_SHAPE = r"^[0-9]{8}_[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_ts(c: Column | str) -> Column:
    """ISO feed time with 0 to 6 fraction digits and a ``Z`` to a timestamp; NULL if unparseable."""
    c = _col(c)
    return F.when(c.rlike(FEED_TS_SHAPE), F.try_to_timestamp(c, F.lit(FEED_TS_FORMAT)))


def parse_export_ts(c: Column | str) -> Column:
    """History export ``ts``: whole-second ISO text, else integer epoch milliseconds.

    The value arrives as text (a JSON number is rendered as its JSON text).
    Epoch values outside years 1 to 9999 and everything else give NULL.
    """
    c = _col(c)
    iso = F.when(c.rlike(EXPORT_ISO_SHAPE), F.try_to_timestamp(c, F.lit(EXPORT_ISO_FORMAT)))
    ms = F.when(c.rlike(EPOCH_MS_SHAPE), F.trim(c).try_cast("bigint"))
    epoch = F.when(ms.between(EPOCH_MS_MIN, EPOCH_MS_MAX), F.timestamp_millis(ms))
    return F.coalesce(iso, epoch)


def to_epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def from_epoch_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def utc_stamp(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` of a timestamp (the session runs in UTC)."""
    return F.date_format(_col(ts), STAMP_FORMAT)


def parse_utc_stamp(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(STAMP_SHAPE), F.try_to_timestamp(c, F.lit(STAMP_FORMAT)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
