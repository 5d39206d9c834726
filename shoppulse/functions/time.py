"""Date and hour helpers.

All dates are UTC. Epoch values are converted with integer arithmetic, so the
results do not depend on the session time zone and stay inside whole-stage
codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

# Shape of a creation time such as '2025-03-02 09:15:00'.
DATETIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_days(ts) -> Column:
    """Whole days since 1970-01-01 of epoch milliseconds (floor, exact)."""
    ts = _col(ts)
    return ((ts - F.pmod(ts, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")


def epoch_ms_to_date(ts) -> Column:
    """UTC date of epoch milliseconds as 'yyyy-MM-dd' text."""
    return F.date_from_unix_date(epoch_ms_to_days(ts)).cast("string")


def epoch_ms_to_hour(ts) -> Column:
    """Zero-padded UTC hour ('00'..'23') of epoch milliseconds."""
    ts = _col(ts)
    return F.lpad(F.floor(F.pmod(ts, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("string"), 2, "0")


def timestamp_to_epoch_ms(ts) -> Column:
    """Whole epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_col(ts))


def is_datetime_text(s) -> Column:
    """True when text is exactly a real 'yyyy-MM-dd HH:mm:ss' date and time."""
    s = _col(s)
    shaped = F.coalesce(s.rlike(DATETIME_TEXT_PATTERN), F.lit(False))
    real = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).try_cast("int"),
        F.substring(s, 6, 2).try_cast("int"),
        F.substring(s, 9, 2).try_cast("int"),
        F.substring(s, 12, 2).try_cast("int"),
        F.substring(s, 15, 2).try_cast("int"),
        F.substring(s, 18, 2).try_cast("int"),
    ).isNotNull()
    return shaped & real


def datetime_text_date(s) -> Column:
    """Characters 1-10 of a valid creation time, else NULL (no zone conversion)."""
    s = _col(s)
    return F.when(is_datetime_text(s), F.substring(s, 1, 10))


def datetime_text_hour(s) -> Column:
    """Characters 12-13 of a valid creation time, else NULL."""
    s = _col(s)
    return F.when(is_datetime_text(s), F.substring(s, 12, 2))


def datetime_text_to_epoch_ms(s) -> Column:
    """Epoch milliseconds of a 'yyyy-MM-dd HH:mm:ss' text read as UTC wall time.

    Only meaningful where is_datetime_text holds; other rows give NULL.
    """
    s = _col(s)
    days = F.unix_date(F.try_to_date(F.substring(s, 1, 10))).cast("long")
    secs = (
        F.substring(s, 12, 2).try_cast("long") * 3600
        + F.substring(s, 15, 2).try_cast("long") * 60
        + F.substring(s, 18, 2).try_cast("long")
    )
    return F.when(is_datetime_text(s), days * F.lit(DAY_MS) + secs * 1000)


def previous_day(d) -> Column:
    """The calendar day before a 'yyyy-MM-dd' text, NULL when unparsable."""
    return F.date_sub(F.try_to_date(_col(d)), 1).cast("string")


def report_day(day=None, clock=None) -> Column:
    """A report's day: the given day, else today's UTC date on the clock."""
    clock = F.current_timestamp() if clock is None else _col(clock)
    today = epoch_ms_to_date(timestamp_to_epoch_ms(clock))
    return F.coalesce(F.lit(day).cast("string"), today) if day is not None else today


def parse_day(day: str) -> _dt.date:
    """Validate a 'yyyy-MM-dd' report day; raise ValueError otherwise."""
    if not isinstance(day, str) or len(day) != 10:
        raise ValueError(f"day must be 'yyyy-MM-dd', got {day!r}")
    try:
        return _dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"day must be 'yyyy-MM-dd', got {day!r}") from exc


def day_start_ms(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on a 'yyyy-MM-dd' day."""
    d = parse_day(day)
    return (d - _dt.date(1970, 1, 1)).days * DAY_MS


def shift_day(day: str, days: int) -> str:
    """A 'yyyy-MM-dd' day moved by a whole number of days."""
    return (parse_day(day) + _dt.timedelta(days=days)).isoformat()


def in_days_ms(ts, first_day: str, last_day: str) -> Column:
    """ts (epoch ms) falls on a UTC day from first_day to last_day inclusive.

    Written against the raw column so that Parquet can skip row groups.
    """
    ts = _col(ts)
    return (ts >= F.lit(day_start_ms(first_day))) & (ts < F.lit(day_start_ms(last_day) + DAY_MS))
