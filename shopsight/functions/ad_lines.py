"""Expressions over raw ad-click messages.

A message is ``<epoch ms> <area> <city> <user id> <ad id>``, fields separated by single
spaces. Extra fields are ignored. The three numeric fields are read after trimming
surrounding ASCII white space; area and city are kept as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed around numeric fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"
# Largest accepted click time: 9999-12-31 23:59:59.999 UTC, in epoch milliseconds.
MAX_TS_MS = 253402300799999
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000

REASONS = ("too_few_fields", "bad_ts", "bad_user", "bad_ad")

# The shape of a parseable message as one pattern: numeric fields 1, 4 and 5 (digits with
# an optional minus, padded by white space other than the separating blank), any text in
# fields 2 and 3, and optionally further fields.
_NUM = r"[\t\n\x0B\f\r]*-?[0-9]+[\t\n\x0B\f\r]*"
LINE_SHAPE = rf"(?s)^{_NUM} [^ ]* [^ ]* {_NUM} {_NUM}( .*)?\z"


def fields(value: Column) -> Column:
    """The message split on every single space, empty fields included."""
    return F.split(value, " ", -1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (1-based), or null past the end."""
    return F.get(parts, position - 1)


def as_integer(text: Column) -> Column:
    """A 64-bit integer written as an optional minus sign and decimal digits, or null.

    Text of any other shape becomes '' before the cast, and out-of-range digits fail the
    cast, so both give null. Written without a conditional, so the optimizer can share
    the trimmed field between the filter and the projection.
    """
    trimmed = F.trim(text, F.lit(ASCII_SPACE))
    return F.regexp_extract(trimmed, r"^-?[0-9]+\z", 0).try_cast("bigint")


def reject_reason(value: Column) -> Column:
    """Why a message cannot be parsed, or null when it can."""
    parts = fields(value)
    ts = as_integer(field(parts, 1))
    return (F.when(F.size(parts) < 5, F.lit("too_few_fields"))
            .when(ts.isNull() | (ts < 0) | (ts > MAX_TS_MS), F.lit("bad_ts"))
            .when(as_integer(field(parts, 4)).isNull(), F.lit("bad_user"))
            .when(as_integer(field(parts, 5)).isNull(), F.lit("bad_ad")))


def parseable(value: Column) -> Column:
    """True for a message that parses: the right shape, a time in range and 64-bit ids.

    One pattern match checks the shape of the whole line, so the per-field work is left
    to the casts; it agrees with ``reject_reason`` being null.
    """
    parts = fields(value)
    ts, user, ad = (_number(field(parts, i)) for i in (1, 4, 5))
    ok = value.rlike(LINE_SHAPE) & ts.between(0, MAX_TS_MS) & user.isNotNull() & ad.isNotNull()
    return F.coalesce(ok, F.lit(False))


def _number(text: Column) -> Column:
    """The integer of a field already known to be digits padded by white space."""
    return F.trim(text, F.lit(ASCII_SPACE)).try_cast("bigint")


def parsed_fields(value: Column, tz: str = "UTC", shape_checked: bool = False) -> dict[str, Column]:
    """Typed fields of a message: ts_ms, ts, day, area, city, user_id, ad_id.

    The day is the calendar day of the click in time zone ``tz`` (see ``event_day``), not
    in the session's or the machine's zone. Only meaningful where ``reject_reason`` is null;
    with ``shape_checked`` (rows kept by ``parseable``) the numeric fields are cast directly.
    """
    parts = fields(value)
    to_int = _number if shape_checked else as_integer
    ts_ms = to_int(field(parts, 1))
    safe_ms = F.when((ts_ms >= 0) & (ts_ms <= MAX_TS_MS), ts_ms)
    ts = F.timestamp_millis(safe_ms)
    return {
        "ts_ms": safe_ms,
        "ts": ts,
        "day": event_day(ts, tz, safe_ms),
        "area": field(parts, 2),
        "city": field(parts, 3),
        "user_id": to_int(field(parts, 4)),
        "ad_id": to_int(field(parts, 5)),
    }


def event_day(ts: Column, tz: str = "UTC", epoch_ms: Column | None = None) -> Column:
    """Calendar day of an instant in time zone ``tz``.

    For UTC the day comes from epoch arithmetic (``epoch_ms`` if given); other zones shift
    the instant to the zone's wall clock first. Neither depends on the session time zone.
    """
    if tz.upper() in ("UTC", "Z", "+00:00"):
        ms = epoch_ms if epoch_ms is not None else F.unix_millis(ts)
        return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    return F.to_date(F.from_utc_timestamp(F.to_utc_timestamp(ts, F.current_timezone()), tz))


def event_time_text(ts: Column, tz: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant written with a datetime pattern on the wall clock of ``tz``."""
    return F.date_format(F.from_utc_timestamp(F.to_utc_timestamp(ts, F.current_timezone()), tz),
                         pattern)


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(US_PER_HOUR)).cast("bigint") * F.lit(US_PER_HOUR))


def encode_line(ts_ms: Column, area: Column, city: Column, user_id: Column,
                ad_id: Column) -> Column:
    """A click as a message: plain decimal integers and text joined by single spaces."""
    return F.concat_ws(" ", ts_ms.cast("string"), area, city, user_id.cast("string"),
                       ad_id.cast("string"))
