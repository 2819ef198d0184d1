"""Event time parsing, calendar periods and time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, a space, time, and an optional fraction of
# 1 to 6 digits. Anything else ('' , 'N/A', 'unknown', ...) is not a time.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC ``timestamp_ntz``.

    Text of any other shape, and impossible dates or clock times such as
    ``2024-02-30 25:61:00``, give NULL rather than an error. No zone is
    involved, so clock changes of the session's zone have no effect.
    """
    text = _col(text)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a UTC ``timestamp_ntz``."""
    return F.to_date(_col(ts))


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(_col(day), "week")


def month_start(day: Column | str) -> Column:
    """The first day of ``day``'s month."""
    return F.trunc(_col(day), "month")


def local_wall_clock(ts_utc: Column | str, zone: Column | str) -> Column:
    """Wall-clock time at the UTC instant ``ts_utc`` in the IANA zone ``zone``.

    ``convert_timezone`` applies the zone's own rules (daylight saving,
    half-hour and 45-minute offsets) and returns a zone-less timestamp.
    """
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(ts_utc))


def epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts_ntz))
