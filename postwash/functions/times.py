"""Time conversions shared by both feeds.

The feeds carry epoch seconds (posts) and ISO-8601 strings (tweets); the
result table wants a timestamp.  Hour and day buckets are computed from epoch
microseconds so they are UTC buckets whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (fractional) as a timestamp, rounded to the microsecond."""
    return F.timestamp_micros(F.round(_col(seconds) * F.lit(1_000_000)).cast("long"))


def parse_timestamp(text: Column | str) -> Column:
    """An ISO-8601 string as a timestamp; null when null or unparseable."""
    return F.try_to_timestamp(_col(text))


def event_time(value: Column | str, kind: str) -> Column:
    """One timestamp from either feed's time: ``kind`` 'epoch' reads epoch
    seconds, 'iso' reads ISO-8601 text.  Never raises; bad input gives null."""
    if kind == "epoch":
        return epoch_to_timestamp(value)
    if kind == "iso":
        return parse_timestamp(value)
    raise ValueError(f"unknown time kind {kind!r}")


def iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DDTHH:MM:SS+00:00' in UTC.

    '.ffffff' is added before the offset only when the microseconds are not
    zero, as Python's ``datetime.isoformat`` does.  Null stays null.
    """
    t = _col(ts)
    utc_wall = F.to_utc_timestamp(t, F.current_timezone())
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))) \
        .otherwise(F.lit(""))
    return F.when(t.isNotNull(), F.concat(
        F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding the timestamp."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
