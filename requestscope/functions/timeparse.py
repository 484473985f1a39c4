"""Parsing of client-supplied time text and access-log time stamps.

Client time text is accepted only as ``YYYY-MM-DD``, then ``T`` or one space,
``HH:MM:SS``, an optional fraction and an optional ``Z`` or ``±HH:MM``.  The
written wall clock is kept and any offset is ignored; anything else,
impossible dates included, becomes null.  Parsing is one regex match plus a
``try_cast``, both native, and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"

# Access-log time: '01/Mar/2024:10:44:06 +0000'.
ACCESS_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\z"
# English month abbreviations in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def parse_client_time(col: Column) -> Column:
    """Client time text -> TIMESTAMP_NTZ wall clock, or null."""
    # Other text has no match, which gives an empty string and thus null.
    return F.regexp_extract(col, CLIENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_access_time(col: Column) -> Column:
    """'dd/Mon/yyyy:HH:mm:ss ±HHMM' -> UTC wall clock as TIMESTAMP_NTZ, or null."""
    month_index = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                   F.regexp_extract(col, ACCESS_TIME_PATTERN, 2))
    local_text = F.concat(
        F.regexp_extract(col, ACCESS_TIME_PATTERN, 3), F.lit("-"),
        F.lpad(month_index.cast("string"), 2, "0"), F.lit("-"),
        F.regexp_extract(col, ACCESS_TIME_PATTERN, 1), F.lit(" "),
        F.regexp_extract(col, ACCESS_TIME_PATTERN, 4))
    local = local_text.try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(col, ACCESS_TIME_PATTERN, 5) == "-", -1).otherwise(1)
    offset_minutes = sign * (F.regexp_extract(col, ACCESS_TIME_PATTERN, 6).cast("int") * 60
                             + F.regexp_extract(col, ACCESS_TIME_PATTERN, 7).cast("int"))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(col.rlike(ACCESS_TIME_PATTERN) & (month_index > 0), utc)


def wall_micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970, by its wall clock and in no time zone."""
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86400).cast("bigint") + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
