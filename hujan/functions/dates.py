"""Calendar-day handling.

Reading days are civil days at a fixed offset from UTC (UTC+8 for the
stations' archive time zone). Days are never shifted through a session time
zone: instants are converted with explicit epoch arithmetic, so results do not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

ARCHIVE_TIMEZONE = "Asia/Singapore"
ARCHIVE_UTC_OFFSET_HOURS = 8
_MICROS_PER_DAY = 86_400_000_000


def strict_iso_date(text: Column) -> Column:
    """The date named by text that is exactly ``YYYY-MM-DD`` and a real calendar day, else null.

    Leading or trailing spaces, a missing zero (``2026-2-3``) or an impossible
    day (``2026-02-30``) all give null.
    """
    # The shape check pins exactly YYYY-MM-DD; the cast then only has to
    # reject impossible days, which it does without a pattern formatter.
    shaped = (F.length(text) == 10) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, text.try_cast("date"))


def local_day(ts: Column, offset_hours: int = ARCHIVE_UTC_OFFSET_HOURS) -> Column:
    """Calendar day of an instant at a fixed UTC offset."""
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def as_date(value) -> dt.date:
    """Accept ``date``, ``datetime`` or ISO text for a day parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def today_at_offset(offset_hours: int = ARCHIVE_UTC_OFFSET_HOURS) -> dt.date:
    """Today's calendar day in the archive time zone (the default ``as_of``)."""
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=offset_hours)
    return now.date()


def period(as_of, days: int) -> tuple[dt.date, dt.date]:
    """Inclusive day range ``[as_of - days, as_of - 1]``: exactly ``days`` dates."""
    end = as_date(as_of) - dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=days)
    return start, end


def month_key(day: Column) -> Column:
    """Partition value of a day in the readings store: ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")
