"""Timestamp text handling for issue-tracker exports.

The tracker writes times as ISO text with a UTC offset, e.g. ``2025-03-01T08:15:30.123+1100``.
Everything here is a plain Column expression (JVM side, whole-stage codegen) and does not
depend on the session time zone: the local wall-clock part is built with
``try_make_timestamp_ntz`` and the offset is subtracted explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset the tracker uses for Pacific/Noumea (UTC+11, no daylight saving).
NOUMEA_OFFSET = "+1100"
NOUMEA_ZONE = "Pacific/Noumea"

_LOCAL = r"(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d\.\d{1,6})"
_ANY_OFFSET = r"(Z|[+-]\d{2}:?[0-5]\d)"


def _local_ntz(text: Column, pattern: str) -> Column:
    """Wall-clock timestamp_ntz of the local part, null when the date does not exist."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    seconds = part(6).try_cast("decimal(8,6)")
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
            part(4).try_cast("int"), part(5).try_cast("int"), seconds,
        ),
    )


def offset_minutes(offset: str) -> int:
    """Minutes east of UTC of an offset written ``+HHMM``, ``-HHMM``, ``+HH:MM`` or ``Z``."""
    if offset == "Z":
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", offset)
    if not m:
        raise ValueError(f"bad UTC offset {offset!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 60 + int(m.group(3)))


def parse_offset_timestamp(text: Column, offset: str = NOUMEA_OFFSET) -> Column:
    """UTC ``timestamp_ntz`` of text written exactly ``yyyy-MM-ddTHH:mm:ss.f`` + ``offset``.

    The fraction has 1 to 6 digits, the date must exist and nothing may follow; any other
    text gives null.
    """
    pattern = "^" + _LOCAL + re.escape(offset) + r"\z"
    local = _local_ntz(text, pattern)
    return shift_minutes(local, -offset_minutes(offset))


def parse_any_offset_timestamp(text: Column) -> Column:
    """UTC ``timestamp_ntz`` of ISO text with 1-6 fractional digits and any offset, else null."""
    pattern = "^" + _LOCAL + _ANY_OFFSET + r"\z"
    local = _local_ntz(text, pattern)
    off = F.regexp_extract(text, pattern, 7)
    digits = F.regexp_replace(off, "[^0-9]", "")
    zone = F.when(off == "Z", F.lit("+00:00")).otherwise(
        F.concat(F.substring(off, 1, 1), F.substring(digits, 1, 2), F.lit(":"), F.substring(digits, 3, 2))
    )
    # Offsets beyond what a zone can carry (over 18 hours) do not parse.
    usable = (off == "Z") | (F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int") <= 18 * 60)
    return F.when(usable, F.convert_timezone(zone, F.lit("+00:00"), local))


def utc_text(ts: Column) -> Column:
    """Render a UTC ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.ffffff``, whatever the session time zone."""
    text = ts.cast("string")  # without trailing zeros of the fraction
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def to_utc_text(text: Column) -> Column:
    """Rewrite offset timestamp text as UTC text with six fractional digits.

    Text that does not parse (no fraction, seven digits, trailing text, no such date) comes
    back unchanged.
    """
    return F.coalesce(utc_text(parse_any_offset_timestamp(text)), text)


def cursor_text(ts_utc: Column, offset: str = NOUMEA_OFFSET) -> Column:
    """Render a UTC high-water mark as the tracker's search cursor: local time to the minute.

    ``2024-02-29 21:15:30.123`` UTC gives ``2024/03/01 08:15``; seconds are truncated.
    """
    local = shift_minutes(ts_utc, offset_minutes(offset))
    return F.translate(F.substring(local.cast("string"), 1, 16), "-", "/")


def parse_cursor_text(text: str, offset: str = NOUMEA_OFFSET) -> Column:
    """UTC ``timestamp_ntz`` of a cursor given as local ``yyyy/MM/dd HH:mm`` text."""
    local = F.to_timestamp_ntz(F.lit(text), F.lit("yyyy/MM/dd HH:mm"))
    return shift_minutes(local, -offset_minutes(offset))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` of two ``timestamp_ntz`` in seconds as double, exact to the microsecond,
    whatever the session time zone."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


_DAY_MICROS = 86_400_000_000


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, read off its wall-clock fields.

    Spark's timestamp arithmetic on ``timestamp_ntz`` goes through the session time zone (a
    daylight saving gap there moves the result); date and time-of-day fields do not.
    """
    days = F.unix_date(F.to_date(ts_ntz)).cast("long")
    seconds = F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60
    fraction = (F.date_part(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("long")
    return days * _DAY_MICROS + seconds.cast("long") * 1_000_000 + fraction


def ntz_from_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`: the wall clock ``micros`` after 1970-01-01 00:00."""
    days = F.floor(micros / F.lit(_DAY_MICROS))
    rest = micros - days * F.lit(_DAY_MICROS)
    day = F.date_from_unix_date(days.cast("int"))
    hour = F.floor(rest / F.lit(3_600_000_000))
    minute = F.floor((rest - hour * 3_600_000_000) / F.lit(60_000_000))
    sec = ((rest - hour * 3_600_000_000 - minute * 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"), minute.cast("int"), sec)


def offset_zone(minutes: int) -> str:
    """Fixed-offset zone id for a number of minutes east of UTC, e.g. ``+11:00``."""
    sign = "+" if minutes >= 0 else "-"
    h, m = divmod(abs(minutes), 60)
    return f"{sign}{h:02d}:{m:02d}"


def shift_minutes(ts_ntz: Column, minutes: int) -> Column:
    """``ts_ntz`` plus ``minutes`` on the wall clock (negative to go back).

    Done as a conversion between two fixed-offset zones, which involves no daylight saving and
    no session time zone, and evaluates ``ts_ntz`` once.
    """
    return F.convert_timezone(F.lit("+00:00"), F.lit(offset_zone(minutes)), ts_ntz)


def instant_to_utc_ntz(ts: Column) -> Column:
    """UTC wall clock (``timestamp_ntz``) of an instant (``timestamp``), zone independent."""
    return ntz_from_micros(F.unix_micros(ts))


_UTC_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d\.\d{6})\z"


def parse_utc_text(text: Column) -> Column:
    """``timestamp_ntz`` of UTC text written by :func:`utc_text`; other text gives null."""
    return _local_ntz(text, _UTC_TEXT)


def truncate_ntz(ts_ntz: Column, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the ``minute`` or ``hour``, on the wall clock itself.

    ``date_trunc`` goes through the session time zone and moves times that fall in a daylight
    saving gap of that zone; whole minutes and hours since the epoch do not.
    """
    step = {"minute": 60_000_000, "hour": 3_600_000_000}[unit]
    micros = epoch_micros(ts_ntz)
    return ntz_from_micros(F.floor(micros / F.lit(step)) * F.lit(step))
