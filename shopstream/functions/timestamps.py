"""Event time parsing.

An event time is ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``, an optional
fraction of 1-6 digits, then ``Z``, ``+HH:MM``/``-HH:MM`` or nothing (UTC). Any
other text, an impossible calendar date or time, or NULL gives NULL. The text
is first checked against that shape, then given an explicit offset and cast, so
the result never depends on the session time zone and malformed text never
raises under ANSI mode. Every event passes here, and a cast takes a small part
of the time that parsing by a format pattern does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted event-time text: date, time, optional fraction, optional offset.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP instant of an event-time string, NULL when invalid.

    One regular expression checks the shape. A missing offset becomes ``Z``; the cast
    then rejects impossible dates, times and offsets.
    """
    has_offset = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    with_offset = F.concat(text, F.when(has_offset, F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), with_offset.try_cast(T.TimestampType()))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(ts)
    whole_days = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", whole_days, F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.call_function("div", F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def event_time_sql(col: str) -> str:
    """Reference SQL (DuckDB) of :func:`parse_event_time` for column ``col``."""
    pat = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
    p = f"regexp_extract({col}, '{pat}', ['d', 't', 'f', 'z'])"
    return (
        f"CASE WHEN regexp_matches({col}, '{pat}') THEN make_timestamp(epoch_us(try_strptime("
        f"{p}.d || 'T' || {p}.t || '.' || rpad(substr({p}.f, 2), 6, '0') || "
        f"CASE WHEN {p}.z IN ('', 'Z') THEN '+00:00' ELSE {p}.z END, '%Y-%m-%dT%H:%M:%S.%f%z'))) END"
    )
