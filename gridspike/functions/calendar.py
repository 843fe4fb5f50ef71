"""Calendar parts of market-time stamps.

Stamps are zone-less wall-clock times in fixed UTC+10 market time. Every helper
reads the stored wall clock directly (``hour``, ``month``, ``year`` and
``dayofweek`` of a TIMESTAMP_NTZ), so the session time zone never shifts a
value; ``date_trunc`` and zoned formatting are avoided on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Southern-hemisphere seasons by calendar month.
SEASON_MONTHS = {
    "summer": (12, 1, 2),
    "autumn": (3, 4, 5),
    "winter": (6, 7, 8),
}
DEFAULT_SEASON = "spring"

# Evening peak: hours 17 to 20 inclusive, i.e. 17:00 to 20:59.
PEAK_FIRST_HOUR = 17
PEAK_LAST_HOUR = 20

# The known outage month, half-open.
OUTAGE_START = dt.datetime(2025, 6, 1)
OUTAGE_END = dt.datetime(2025, 7, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def month_num(ts) -> Column:
    return F.month(_col(ts)).cast("int")


def day_of_week(ts) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def calendar_day(ts) -> Column:
    return F.to_date(_col(ts))


def year_month(ts) -> Column:
    """``yyyy-MM`` label built from the wall-clock year and month."""
    c = _col(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def weekday_name(ts) -> Column:
    """English day name, unpadded (``Thursday``)."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def floor_hour(ts) -> Column:
    """The stamp truncated to its wall-clock hour, still TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 on the wall clock, ignoring every zone.

    ``timestamp_diff`` and ``unix_timestamp`` consult the session zone, which
    turns a skipped daylight-saving hour into a shorter difference.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)
            + F.second(c)).cast("long")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, ignoring every zone."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)
    frac = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return whole * F.lit(1_000_000) + frac


def hours_between(start, end) -> Column:
    """``end - start`` in hours as a double, zone-free."""
    return ((epoch_micros(end) - epoch_micros(start)).cast("double")
            / F.lit(3_600_000_000.0))


def shift_hours(ts, hours: int) -> Column:
    """Add a fixed number of hours (no daylight saving, no zone rules)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def day_type(ts) -> Column:
    """``weekend`` on Saturday and Sunday, otherwise ``weekday``; no holidays."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def season(ts) -> Column:
    m = F.month(_col(ts))
    out = None
    for name, months in SEASON_MONTHS.items():
        out = (F.when(m.isin(*months), F.lit(name)) if out is None
               else out.when(m.isin(*months), F.lit(name)))
    return out.otherwise(F.lit(DEFAULT_SEASON))


def peak_flag(ts, first: int = PEAK_FIRST_HOUR, last: int = PEAK_LAST_HOUR) -> Column:
    """1 for hours ``first`` to ``last`` inclusive, else 0."""
    return F.hour(_col(ts)).between(first, last).cast("int")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no zone ever shifts it.

    A Python ``datetime`` literal would be read as a zoned instant and moved by
    the session time zone when cast.
    """
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def period_flag(ts, start: dt.datetime = OUTAGE_START, end: dt.datetime = OUTAGE_END) -> Column:
    """1 when ``start <= ts < end`` (half-open), else 0."""
    c = _col(ts)
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    return F.when((c >= lo) & (c < hi), F.lit(1)).otherwise(F.lit(0))
