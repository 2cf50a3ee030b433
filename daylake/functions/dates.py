"""Date and time parsing as built-in column expressions.

All parsers are total: a value that does not match returns null instead of
raising, so they are safe under ANSI mode. None of them depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_SEC = 1_000_000

# Run dates are day/month/year: one or two digit day and month, four digit year.
# \z ends every pattern, since $ would also match before a final line end.
DMY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# Event times: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction ...
ISO_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"
# ... or dd/MM/yyyy HH:mm.
DMY_HM_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"
# ISO local date-time, seconds optional, with an optional offset, as in invoice update times.
ISO_INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _grp(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def _checked_date(y: Column, m: Column, d: Column) -> Column:
    """make_date that yields null for impossible dates instead of failing."""
    first = F.when((m >= 1) & (m <= 12) & (y >= 1), F.make_date(y, m, F.lit(1)))
    return F.when((d >= 1) & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def parse_dmy(c: Column) -> Column:
    """Day-first date text (`8/3/2024`, `08/03/2024`) as a date; null otherwise.

    Padding spaces, ISO text and impossible dates such as 31/02 give null.
    """
    ok = c.rlike(DMY_PATTERN)
    y = _int(_grp(c, DMY_PATTERN, 3))
    m = _int(_grp(c, DMY_PATTERN, 2))
    d = _int(_grp(c, DMY_PATTERN, 1))
    return F.when(ok, _checked_date(y, m, d))


def format_dmy(c: Column) -> Column:
    """A date as dd/MM/yyyy text."""
    return F.date_format(c, "dd/MM/yyyy")


def _make_ntz(y, mo, d, h, mi, sec_text) -> Column:
    secs = sec_text.try_cast("decimal(8,6)")
    ok = (_int(mi) < 60) & (secs < 60)
    return F.when(ok, F.try_make_timestamp_ntz(_int(y), _int(mo), _int(d), _int(h), _int(mi), secs))


def parse_iso_local(c: Column, allow_fraction: bool = True) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.ffffff]` as a timestamp without zone; null otherwise."""
    p = ISO_TS_PATTERN if allow_fraction else ISO_TS_PATTERN.replace(r"(\.\d{1,6})?", "")
    y, mo, d, h, mi, s = (_grp(c, p, i) for i in range(1, 7))
    sec = F.concat(s, _grp(c, p, 7)) if allow_fraction else s
    return F.when(c.rlike(p), _make_ntz(y, mo, d, h, mi, sec))


def parse_event_time(c: Column) -> Column:
    """App event time as written, without zone.

    Accepts `yyyy-MM-dd HH:mm:ss` with an optional fraction of one to six digits,
    or `dd/MM/yyyy HH:mm`; anything else, empty or null gives null.
    """
    d, mo, y, h, mi = (_grp(c, DMY_HM_PATTERN, i) for i in range(1, 6))
    dmy = F.when(c.rlike(DMY_HM_PATTERN), _make_ntz(y, mo, d, h, mi, F.lit("0")))
    return F.coalesce(parse_iso_local(c), dmy)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _US_PER_DAY).cast("int"))


def utc_date_minus_hours(ts: Column, hours: int) -> Column:
    """UTC calendar date of an instant shifted back by `hours`."""
    us = F.unix_micros(ts) - F.lit(hours * 3600 * _US_PER_SEC)
    return F.date_from_unix_date(F.floor(us / _US_PER_DAY).cast("int"))


def format_utc(ts: Column) -> Column:
    """An instant as `dd/MM/yyyy HH:mm:ss` in UTC, whatever the session time zone."""
    us = F.unix_micros(ts)
    day = F.floor(us / _US_PER_DAY)
    sod = F.floor(us / _US_PER_SEC) - day * 86400
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "dd/MM/yyyy"), F.lit(" "),
        _two(F.floor(sod / 3600)), F.lit(":"), _two(F.floor(sod / 60) % 60), F.lit(":"), _two(sod % 60))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def instant_micros(c: Column, default_offset_minutes: int = -180) -> Column:
    """ISO local date-time text with optional offset as epoch microseconds.

    Text without an offset is read at `default_offset_minutes` (São Paulo,
    -03:00, by default). Unreadable text gives null. Integer arithmetic only,
    so the result does not depend on the session time zone.
    """
    p = ISO_INSTANT_PATTERN
    y, mo, d, h, mi, s, frac, off = (_grp(c, p, i) for i in range(1, 9))
    date = _checked_date(_int(y), _int(mo), _int(d))
    h, mi, s = _int(h), _int(mi), F.coalesce(_int(s), F.lit(0))
    frac_us = F.when(F.length(frac) > 0, _int(F.substring(F.rpad(F.substring(frac, 2, 9), 6, "0"), 1, 6))) \
        .otherwise(F.lit(0))
    off_digits = F.regexp_replace(off, ":", "")
    off_min = F.when(off == "Z", F.lit(0)).when(
        F.length(off) > 0,
        F.when(F.substring(off_digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (_int(F.substring(off_digits, 2, 2)) * 60 + _int(F.substring(off_digits, 4, 2)))
    ).otherwise(F.lit(default_offset_minutes))
    local_us = (F.unix_date(date).cast("long") * _US_PER_DAY
                + (h * 3600 + mi * 60 + s).cast("long") * _US_PER_SEC + frac_us)
    ok = c.rlike(p) & (h < 24) & (mi < 60) & (s < 60) & date.isNotNull()
    return F.when(ok, local_us - off_min.cast("long") * 60 * _US_PER_SEC)
