"""Time arithmetic that does not depend on the session time zone.

Dates are computed from epoch seconds plus a fixed UTC offset, so the same
query gives the same dates on a cluster whatever its session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# The home country keeps UTC+08:00 all year.
HOME_UTC_OFFSET_S = 8 * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ts(c) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(_col(c))


def local_date(ts, utc_offset_s: int = HOME_UTC_OFFSET_S) -> Column:
    """Calendar date of a timestamp at a fixed UTC offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(utc_offset_s)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def month_of_epoch(epoch) -> Column:
    """UTC month key 'YYYY-MM' of an epoch in seconds."""
    day = F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))
    return F.date_format(day, "yyyy-MM")


def week_start(d) -> Column:
    """The Monday that starts the ISO week of a date (1970-01-05 was a Monday)."""
    u = F.unix_date(_col(d))
    return F.date_from_unix_date(u - F.pmod(u - F.lit(4), F.lit(7)))


def utc_text(epoch) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of an epoch in UTC."""
    e = _col(epoch)
    day = F.date_from_unix_date(F.floor(e / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def minute_text(ts) -> Column:
    """Timestamp text cut to minutes, 'YYYY-MM-DD HH:MM', in UTC."""
    secs = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d", F.date_format(day, "yyyy-MM-dd"), (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
    )
