"""Working-time durations as closed-form column arithmetic.

A calendar join (one row per day of every interval) grows with rows x days; these
expressions cost the same for a one-hour and a one-year interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispensa.functions.columns import col_

# A Monday, used to count weekdays between two dates without a calendar table.
_MONDAY = "1970-01-05"


def _at(day: Column, hh: int, mm: int = 0, ss: int = 0) -> Column:
    """Timestamp (no zone) at a wall-clock time on ``day``."""
    seconds = hh * 3600 + mm * 60 + ss
    return F.timestamp_add("SECOND", F.lit(seconds), day.cast("timestamp_ntz"))


def _minutes_floor0(start: Column, end: Column) -> Column:
    return F.greatest(F.timestamp_diff("MINUTE", start, end), F.lit(0).cast("long"))


def warehouse_minutes(start: Column | str, end: Column | str) -> Column:
    """Working minutes on a seven-day 08:00:00-21:59:59 calendar.

    0 when either end is null or ``end <= start``. On one day: whole minutes from
    max(start, 08:00) to min(end, 21:59:59), floored at 0. Across days: the first day
    from max(start, 08:00) to 21:59:59, the last from 08:00 to min(end, 21:59:59),
    each truncated to whole minutes and floored at 0, plus 840 per day in between.
    """
    s, e = col_(start), col_(end)
    ds, de = s.cast("date"), e.cast("date")
    open_s, close_s = _at(ds, 8), _at(ds, 21, 59, 59)
    open_e, close_e = _at(de, 8), _at(de, 21, 59, 59)
    same_day = _minutes_floor0(F.greatest(s, open_s), F.least(e, close_s))
    first = _minutes_floor0(F.greatest(s, open_s), close_s)
    last = _minutes_floor0(open_e, F.least(e, close_e))
    between = (F.datediff(de, ds) - 1).cast("long") * 840
    value = F.when(ds == de, same_day).otherwise(first + last + between)
    return F.when(s.isNull() | e.isNull() | (e <= s), F.lit(0).cast("long")).otherwise(value)


def _weekdays_before(day: Column) -> Column:
    """Number of Monday-Friday dates in [some fixed Monday, day)."""
    k = F.datediff(day, F.lit(_MONDAY).cast("date")).cast("long")
    return F.floor(k / 7).cast("long") * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5)).cast("long")


def _is_weekday(day: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return ~F.dayofweek(day).isin(1, 7)


def office_minutes(start: Column | str, end: Column | str, open_hour: int = 8, close_hour: int = 20) -> Column:
    """Working minutes Monday to Friday between ``open_hour`` and ``close_hour``.

    Each calendar day's overlap with the office hours is truncated to whole minutes
    and floored at 0; the days are summed with no cap on their number. 0 when
    ``end <= start``; null when either end is null. No holiday calendar is applied.
    """
    s, e = col_(start), col_(end)
    ds, de = s.cast("date"), e.cast("date")
    day_len = (close_hour - open_hour) * 60
    open_s, close_s = _at(ds, open_hour), _at(ds, close_hour)
    open_e, close_e = _at(de, open_hour), _at(de, close_hour)
    zero = F.lit(0).cast("long")
    same_day = F.when(_is_weekday(ds), _minutes_floor0(F.greatest(s, open_s), F.least(e, close_s))).otherwise(zero)
    first = F.when(_is_weekday(ds), _minutes_floor0(F.greatest(s, open_s), close_s)).otherwise(zero)
    last = F.when(_is_weekday(de), _minutes_floor0(open_e, F.least(e, close_e))).otherwise(zero)
    # weekdays strictly between the first and last day
    middle_days = _weekdays_before(de) - _weekdays_before(F.date_add(ds, 1))
    middle = F.greatest(middle_days, zero) * day_len
    value = F.when(ds == de, same_day).otherwise(first + last + middle)
    return F.when(s.isNull() | e.isNull(), F.lit(None).cast("long")).when(e <= s, zero).otherwise(value)
