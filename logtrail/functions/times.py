"""Date and time expressions: audit headers, syslog dates and sales dates.

No expression here depends on the session time zone: epochs are turned into
timestamps with ``timestamp_seconds`` / ``timestamp_millis`` and calendar days
are computed from whole days since the epoch, so results are UTC everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit header token: msg=audit(<seconds>.<three-digit millis>:<serial>):
AUDIT_HEADER = r"^msg=audit\((\d+)\.(\d{3}):(\d+)\):\z"

# English month abbreviations, in calendar order, as syslog writes them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
MONTH_ALTERNATION = "|".join(MONTHS)



def month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation, null otherwise."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), abbrev).cast("int")
    return F.nullif(position, F.lit(0))


def audit_header_fields(tok2: Column) -> Column:
    """``[seconds, millis, serial]`` texts of an audit header, null unless it is exactly
    ``msg=audit(S.MMM:N):``."""
    return F.when(tok2.rlike(AUDIT_HEADER), F.split(F.regexp_replace(tok2, AUDIT_HEADER, "$1,$2,$3"), ","))


def audit_header_parts(fields: Column) -> dict[str, Column]:
    """Seconds text, epoch seconds, epoch millis and serial from ``audit_header_fields``."""
    sec_text = F.get(fields, 0)
    sec = sec_text.try_cast("bigint")
    millis = F.get(fields, 1).try_cast("bigint")
    serial = F.get(fields, 2).try_cast("bigint")
    epoch_ms = F.try_add(F.try_multiply(sec, F.lit(1000)), millis)
    return {"key_time": sec_text, "epoch_sec": sec, "epoch_ms": epoch_ms, "serial": serial}


def audit_header_compat_key(tok0: Column, tok2: Column) -> Column:
    """The row-key time as the legacy loader cut it, or null where it failed.

    The loader dropped the first ten characters of the header token, cut at the
    first ``:`` and kept as many characters as token 0 is long minus four.  A
    nine-character host name gives whole seconds; other lengths give a prefix
    or part of the milliseconds, and the cut fails (null) when it is out of
    range.
    """
    tail = F.substring(tok2, 11, 1 << 30)
    head = F.substring_index(tail, ":", 1)
    keep = F.length(tok0) - 4
    ok = (F.length(tok2) >= 10) & (keep >= 0) & (keep <= F.length(head))
    return F.when(ok, F.substring(head, 1, keep))


def utc_day_of_seconds(epoch_sec: Column) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(epoch_sec / 86400).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_day_of_seconds(F.unix_seconds(ts))


def truncate_seconds(epoch_sec: Column, width: int) -> Column:
    """Start of the fixed ``width``-second bucket (aligned to the epoch) as a timestamp."""
    return F.timestamp_seconds(epoch_sec - F.pmod(epoch_sec, F.lit(width)))


def _first_of_month(year: Column, month: Column) -> Column:
    return F.when((month >= 1) & (month <= 12) & (year >= 1) & (year <= 9999),
                  F.make_date(year, month, F.lit(1)))


def _real_date(year: Column, month: Column, day: Column) -> Column:
    """True when year-month-day is a calendar date (29 February only in leap years)."""
    last = F.dayofmonth(F.last_day(_first_of_month(year, month)))
    return (day >= 1) & (day <= last)


def _epoch_seconds(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                   second: Column) -> Column:
    """Seconds since the epoch of a UTC wall-clock time (day may overflow the month)."""
    days = F.unix_date(_first_of_month(year, month)) + day - 1
    return days.cast("long") * 86400 + hour * 3600 + minute * 60 + second


def _iso_parts(year: Column, month: Column, day: Column, hour: Column, minute: Column,
               second: Column) -> Column:
    """Text of every rewritten date, e.g. 2026-03-05T09:31:44.000+0000."""
    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return F.concat(pad(year, 4), F.lit("-"), pad(month, 2), F.lit("-"), pad(day, 2), F.lit("T"),
                    pad(hour, 2), F.lit(":"), pad(minute, 2), F.lit(":"), pad(second, 2), F.lit(".000+0000"))


def _iso_text(year: Column, month: Column, day: Column, hour: Column, minute: Column,
              second: Column) -> Column:
    """ISO text of a UTC wall-clock time, or null when it is not a real date.

    Built from the integer parts, so no time zone (and no daylight-saving
    gap) of the session can shift it.
    """
    valid = _real_date(year, month, day) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, _iso_parts(year, month, day, hour, minute, second))


def iso_text_of_seconds(epoch_sec: Column) -> Column:
    """ISO text (UTC) of an epoch in seconds, without going through a time zone."""
    date = F.date_from_unix_date(F.floor(epoch_sec / 86400).cast("int"))
    secs = F.pmod(epoch_sec, F.lit(86400))
    return _iso_parts(F.year(date), F.month(date), F.dayofmonth(date), (secs / 3600).cast("int"),
                      (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))


# <PRI>Mmm dd HH:mm:ss ... with a 1-3 digit priority, one or two spaces before
# a one- or two-digit day, and a 24-hour clock.
SYSLOG_DATE = r"^<\d{1,3}>(" + MONTH_ALTERNATION + r") {1,2}(\d{1,2}) (\d{2}):(\d{2}):(\d{2})"


# The date header fits in the first 24 characters: "<123>Mmm dd HH:mm:ss".
SYSLOG_PREFIX_CHARS = 24


def _syslog_parts(message: Column, year: Column):
    """Whether the message starts with a syslog date, and its integer parts.

    The pattern is anchored at the start and spans at most 24 characters, so
    it is matched once on that prefix; long messages are never scanned.
    """
    prefix = F.substring(message, 1, SYSLOG_PREFIX_CHARS)
    fields = F.when(prefix.rlike(SYSLOG_DATE),
                    F.split(F.regexp_replace(prefix, SYSLOG_DATE + "(?s).*", "$1,$2,$3,$4,$5"), ","))

    def part(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    hour, minute, second = part(2), part(3), part(4)
    valid = fields.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    month = month_number(F.get(fields, 0))
    return valid, (year, month, part(1), hour, minute, second)


def syslog_timestamp(message: Column, year: Column | int = 2026) -> Column:
    """ISO text of the date after the syslog priority, in the given year.

    An impossible date (such as 29 February in a common year) or any other
    shape gives ``''``; the caller keeps the row either way.
    """
    year = F.lit(year) if isinstance(year, int) else year
    valid, parts = _syslog_parts(message, year)
    return F.coalesce(F.when(valid, _iso_text(*parts)), F.lit(""))


def syslog_epoch_seconds(message: Column, year: Column | int = 2026) -> Column:
    """Epoch seconds (UTC) of the syslog date, null where ``syslog_timestamp`` is ``''``."""
    year = F.lit(year) if isinstance(year, int) else year
    valid, parts = _syslog_parts(message, year)
    return F.when(valid & _real_date(*parts[:3]), _epoch_seconds(*parts))


# The legacy rewrite read characters 5-16 of the message with a lenient
# "MMM dd hh:mm" pattern.  This accepts what that pattern accepted on
# syslog-shaped text: a month abbreviation, one or two spaces, a one- or
# two-digit day, hours 0-23 in one or two digits and two-digit minutes.
_MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
SYSLOG_COMPAT_SLICE = (r"(?i)\A(" + "|".join(f"{m}|{m[:3]}" for m in _MONTH_NAMES)
                       + r") [ \t]*(-?[0-9]+) [ \t]*(-?[0-9]+):[ \t]*(-?[0-9]+)")


def syslog_timestamp_compat(message: Column) -> Column:
    """The legacy lenient rewrite of characters 5 to 16: year 1970, no seconds, hour 12 read as 0.

    Month names are full or cut to three letters, in any case.  Day, hour and minute are whole numbers of
    any size, negative ones too, and roll over: 29 February is 1 March, and minute 61 the next hour.
    """
    piece = F.substring(message, 5, 12)

    def part(i: int) -> Column:
        return F.regexp_extract(piece, SYSLOG_COMPAT_SLICE, i)

    month = month_number(F.initcap(F.substring(part(1), 1, 3)))
    day, hour, minute = (part(i).try_cast("bigint") for i in (2, 3, 4))
    hour = F.when(hour == 12, F.lit(0)).otherwise(hour)
    start = _epoch_seconds(F.lit(1970), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    text = iso_text_of_seconds(start + (day - 1) * 86400 + hour * 3600 + minute * 60)
    return F.coalesce(F.when(piece.rlike(SYSLOG_COMPAT_SLICE), text), F.lit(""))


# d/M/yy H:mm with day first, a two-digit year meaning 20yy and a 24-hour clock.
SALES_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def sales_timestamp(text: Column) -> Column:
    """ISO text of a day-first short sales date, or ``''`` if it is not one."""
    ok = text.rlike(SALES_DATE)

    def part(i: int) -> Column:
        return F.regexp_extract(text, SALES_DATE, i).try_cast("int")

    hour = part(4)
    minute = part(5)
    valid = ok & (hour <= 23) & (minute <= 59)
    iso = _iso_text(F.lit(2000) + part(3), part(2), part(1), hour, minute, F.lit(0))
    return F.coalesce(F.when(valid, iso), F.lit(""))
