"""Time helpers: epoch milliseconds, UTC days, day keys, shifts and periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (the session time zone should be UTC)."""
    return F.timestamp_millis(_col(c))


def utc_date_of_ms(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone.

    Null beyond the years that a date can hold (1 to 9999), such as for times in nanoseconds.
    """
    days = F.floor(_col(c) / MS_PER_DAY)
    return F.when(days.between(-719162, 2932896), F.date_add(F.lit(dt.date(1970, 1, 1)), days.try_cast("int")))


def day_key(c: Column | str) -> Column:
    """A date as its ``yyyyMMdd`` folder key."""
    return F.date_format(_col(c), "yyyyMMdd")


def parse_day_key(c: Column | str) -> Column:
    """A ``yyyyMMdd`` key back to a date (null when malformed)."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def key_of(value: dt.date) -> str:
    return value.strftime("%Y%m%d")


def window_keys(as_of: str | dt.date, n_days: int) -> tuple[str, str]:
    """First and last ``yyyyMMdd`` key of the ``n_days`` days ending on ``as_of``."""
    end = as_date(as_of)
    return key_of(end - dt.timedelta(days=n_days - 1)), key_of(end)


def ms_of(value: str | dt.datetime) -> int:
    """Epoch milliseconds of a UTC time given as ISO text or a datetime."""
    t = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def minus_months(day: dt.date, months: int) -> dt.date:
    """Subtract whole months, clamping to the last day of the target month."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    first_next = dt.date(y + (m == 12), m % 12 + 1, 1)
    return min(day.replace(year=y, month=m, day=1) + dt.timedelta(days=day.day - 1),
               first_next - dt.timedelta(days=1))


def utc_text_of_ms(c: Column | str) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss``, whatever the session zone."""
    ms = _col(c)
    secs_of_day = F.pmod(F.floor(ms / MS_PER_SECOND), 86400).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(secs_of_day / 3600)), two(F.floor(F.pmod(secs_of_day, 3600) / 60)), two(F.pmod(secs_of_day, 60))
    )
    return F.when(ms.isNotNull(), F.concat(F.date_format(utc_date_of_ms(ms), "yyyy-MM-dd"), F.lit(" "), clock))


def floor_div(num: Column, den: int) -> Column:
    """Whole-number division rounded down (toward minus infinity), as ``bigint``."""
    return F.floor(num / F.lit(den)).cast("bigint")
