"""Time columns for log normalization.

Every function here is independent of the session time zone: instants are
handled as epoch microseconds, zone-less text is read in an explicit fixed
offset, and wall-clock parts (folder dates, job ids) are computed arithmetically
from that offset.  Only fixed offsets are accepted, because in a zone with
daylight saving two wall-clock hours share one label and one load would
overwrite the other.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default zone for zone-less text, folder names and job ids.
LOG_ZONE = "-07:00"

_OFFSET = re.compile(r"^(?:UTC|Z|(?P<sign>[+-])(?P<hh>\d{2}):?(?P<mm>\d{2}))$")

# ISO-8601 date-time accepted for event times: a 'T' separator, optional
# fraction, and 'Z', a +hh:mm / -hh:mm offset or no zone at all.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ISO_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Server request_time: zone-less wall time, fields padded or not, no fraction.
SERVER_TIME_FORMAT = "yyyy-M-d H:m:s"

# Process time / cursor text, e.g. '2014-11-20 13:00 -0700'.
PROCESS_TIME_FORMAT = "yyyy-MM-dd HH:mm Z"
_PROCESS_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}) ([+-]\d{4})$")

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def zone_offset_seconds(zone: str) -> int:
    """Seconds east of UTC for a fixed offset such as '-07:00', '+0530' or 'UTC'."""
    m = _OFFSET.match(zone.strip())
    if not m:
        raise ValueError(f"only fixed UTC offsets are supported, got {zone!r}")
    if m.group("sign") is None:
        return 0
    seconds = int(m.group("hh")) * 3600 + int(m.group("mm")) * 60
    return -seconds if m.group("sign") == "-" else seconds


def zone_tzinfo(zone: str) -> timezone:
    return timezone(timedelta(seconds=zone_offset_seconds(zone)))


def _spark_offset(zone: str) -> str:
    """The offset as '+hh:mm' text, the form Spark's pattern letter XXX reads."""
    seconds = zone_offset_seconds(zone)
    sign = "-" if seconds < 0 else "+"
    seconds = abs(seconds)
    return f"{sign}{seconds // 3600:02d}:{seconds % 3600 // 60:02d}"


# ---------------------------------------------------------------------------
# Parameters (driver-side scalars, never data)
# ---------------------------------------------------------------------------


def parse_process_time(text: str) -> datetime:
    """Parse a process time 'yyyy-MM-dd HH:mm Z' into an aware datetime.

    Raises ValueError for empty or malformed text, so a job given a bad cursor
    fails before it reads or writes anything.
    """
    m = _PROCESS_TIME.match((text or "").strip())
    if not m:
        raise ValueError(f"process time must look like '2014-11-20 13:00 -0700', got {text!r}")
    y, mo, d, h, mi, off = m.groups()
    tz = zone_tzinfo(off)
    return datetime(int(y), int(mo), int(d), int(h), int(mi), tzinfo=tz)


def as_instant(value: str | datetime) -> datetime:
    """Accept a process-time string or an aware datetime; return an aware datetime."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("naive datetimes are ambiguous; pass an aware datetime")
        return value
    return parse_process_time(value)


def floor_to_hour(t: datetime) -> datetime:
    """Floor an aware instant to the start of its hour (in its own offset)."""
    return t.replace(minute=0, second=0, microsecond=0)


def floor_to_day(t: datetime, zone: str = LOG_ZONE) -> datetime:
    local = t.astimezone(zone_tzinfo(zone))
    return local.replace(hour=0, minute=0, second=0, microsecond=0)


def hour_range(start: datetime, end: datetime) -> list[datetime]:
    """Hours h with floor_to_hour(start) <= h < end; empty when end <= floor(start)."""
    h = floor_to_hour(start)
    out = []
    while h < end:
        out.append(h)
        h = h + timedelta(hours=1)
    return out


def day_range(start: datetime, end: datetime, zone: str = LOG_ZONE) -> list[datetime]:
    """Local midnights d with floor_to_day(start) <= d < end."""
    d = floor_to_day(start, zone)
    out = []
    while d < end:
        out.append(d)
        d = d + timedelta(days=1)
    return out


def hour_label(t: datetime, zone: str = LOG_ZONE) -> str:
    """The hourly job id of an instant: its wall-clock hour in `zone` as yyyyMMddHH."""
    return t.astimezone(zone_tzinfo(zone)).strftime("%Y%m%d%H")


def day_label(t: datetime, zone: str = LOG_ZONE) -> str:
    return t.astimezone(zone_tzinfo(zone)).strftime("%Y%m%d")


def calendar_parts(t: datetime, zone: str = LOG_ZONE, lag_days: int = 0) -> dict[str, int]:
    """Unpadded folder values (year, month, day, hour) of `t` in `zone`.

    `lag_days` moves the whole date back, so 1 June with a lag of one day gives
    31 May (never 1 June's month with day 31).
    """
    local = t.astimezone(zone_tzinfo(zone)) - timedelta(days=lag_days)
    return {"year": local.year, "month": local.month, "day": local.day, "hour": local.hour}


def instant_lit(t: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = t - epoch
    micros = (delta.days * _SECONDS_PER_DAY + delta.seconds) * _MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------------------
# Column expressions
# ---------------------------------------------------------------------------


def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def parse_iso_instant(text: Column, zone: str = LOG_ZONE) -> Column:
    """ISO-8601 event time text to an instant truncated to the millisecond.

    Accepts 'yyyy-MM-ddTHH:mm:ss', an optional fraction, and 'Z', an offset or
    no zone (read in `zone`).  Anything else, including bare dates, a space
    separator, empty text and junk, gives null.
    """
    valid = text.rlike(ISO_INSTANT_PATTERN)
    zoned = F.when(text.rlike(_ISO_HAS_ZONE), text).otherwise(F.concat(text, F.lit(_spark_offset(zone))))
    parsed = F.try_to_timestamp(zoned, F.lit(_ISO_FORMAT))
    return F.when(valid, truncate_to_millis(parsed))


def parse_server_time(text: Column, zone: str = LOG_ZONE) -> Column:
    """Zone-less 'yyyy-M-d H:m:s' wall time in `zone` to an instant; else null."""
    valid = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$")
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" " + _spark_offset(zone))), F.lit(SERVER_TIME_FORMAT + " XXX")
    )
    return F.when(valid, parsed)


def parse_process_time_col(text: Column) -> Column:
    """Column version of parse_process_time; surrounding white space ignored."""
    t = F.trim(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2} [+-]\d{4}$"),
        F.try_to_timestamp(t, F.lit(PROCESS_TIME_FORMAT)),
    )


def _local_seconds(ts: Column, zone: str) -> Column:
    return F.unix_seconds(ts) + F.lit(zone_offset_seconds(zone))


def local_date(ts: Column, zone: str = LOG_ZONE) -> Column:
    """Calendar date of an instant as seen in `zone` (a DateType column)."""
    return F.date_from_unix_date(F.floor(_local_seconds(ts, zone) / _SECONDS_PER_DAY).cast("int"))


def local_hour(ts: Column, zone: str = LOG_ZONE) -> Column:
    return F.pmod(F.floor(_local_seconds(ts, zone) / _SECONDS_PER_HOUR), F.lit(24)).cast("int")


def floor_hour(ts: Column, zone: str = LOG_ZONE) -> Column:
    """Start of the wall-clock hour (in `zone`) holding the instant."""
    off = zone_offset_seconds(zone)
    local = F.unix_seconds(ts) + F.lit(off)
    return F.timestamp_seconds(F.floor(local / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR - F.lit(off))


def floor_day(ts: Column, zone: str = LOG_ZONE) -> Column:
    off = zone_offset_seconds(zone)
    local = F.unix_seconds(ts) + F.lit(off)
    return F.timestamp_seconds(F.floor(local / _SECONDS_PER_DAY) * _SECONDS_PER_DAY - F.lit(off))


def hour_job_id(ts: Column, zone: str = LOG_ZONE) -> Column:
    """Hourly partition label yyyyMMddHH of an instant in `zone`."""
    return F.concat(
        F.date_format(local_date(ts, zone), "yyyyMMdd"),
        F.lpad(local_hour(ts, zone).cast("string"), 2, "0"),
    )


def day_job_id(ts: Column, zone: str = LOG_ZONE) -> Column:
    """Daily partition label yyyyMMdd of an instant in `zone`."""
    return F.date_format(local_date(ts, zone), "yyyyMMdd")


def folder_hour(year: Column, month: Column, day: Column, hour: Column, zone: str = LOG_ZONE,
                lag_days: int = 0) -> Column:
    """The instant a folder year=/month=/day=/hour= names, read as wall time in `zone`.

    `lag_days` is how many days the folder runs behind the data it holds; the
    folder hour is moved that many calendar days later.
    """
    date = F.make_date(year, month, day)
    if lag_days:
        date = F.date_add(date, lag_days)
    midnight_local = F.unix_date(date).cast("long") * _SECONDS_PER_DAY
    return F.timestamp_seconds(midnight_local + hour.cast("long") * _SECONDS_PER_HOUR - F.lit(zone_offset_seconds(zone)))


def whole_units_between(later: Column, earlier: Column, unit_seconds: int) -> Column:
    """Whole units in later - earlier, truncated toward zero (minutes or hours between)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / F.lit(unit_seconds * _MICROS_PER_SECOND)).cast("long")


def minutes_between(later: Column, earlier: Column) -> Column:
    return whole_units_between(later, earlier, 60)


def hours_between(later: Column, earlier: Column) -> Column:
    return whole_units_between(later, earlier, 3600)
