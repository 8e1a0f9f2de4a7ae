"""Time helpers that do not depend on the session time zone.

Stored times are UTC instants (``timestamp``).  Calendar tests (same month, date of a
payment) are taken in UTC, and local wall-clock times are derived from the instant with
the IANA rules of the zone, daylight saving included.  Everything goes through
``timestamp_ntz`` values that hold UTC wall-clock time, so a session in another zone
gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Jakarta"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wallclock(ts: Column | str) -> Column:
    """The instant as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.to_date(utc_wallclock(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of the instant."""
    return F.trunc(utc_date(ts), "month")


def same_utc_month(a: Column | str, b: Column | str) -> Column:
    """Both instants fall in the same UTC calendar year and month."""
    return month_start(a) == month_start(b)


def local_wallclock(ts: Column | str, zone: Column | str, default_zone: str | None = None) -> Column:
    """Wall-clock time of the instant in ``zone`` as ``timestamp_ntz``.

    With ``default_zone`` a NULL zone falls back to it; without, a NULL zone gives NULL.
    An unknown zone name raises an error, as it should: it is bad data, not a default.
    """
    z = _col(zone)
    if default_zone is not None:
        z = F.coalesce(z, F.lit(default_zone))
    return F.convert_timezone(F.lit("UTC"), z, utc_wallclock(ts))
