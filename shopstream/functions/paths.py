"""Landing paths: ``events/year=YYYY/month=MM/day=DD/hour=HH/minute=mm/<file>``.

The path records when a file was written, not when its events happened.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schema import PATH_PARTS

_PART_PATTERNS = {
    "year": r"(?:^|/)year=(\d{4})(?:/|$)",
    "month": r"(?:^|/)month=(\d{2})(?:/|$)",
    "day": r"(?:^|/)day=(\d{2})(?:/|$)",
    "hour": r"(?:^|/)hour=(\d{2})(?:/|$)",
    "minute": r"(?:^|/)minute=(\d{2})(?:/|$)",
}


def path_part(path: Column, name: str) -> Column:
    """One zero-padded path part as a string, NULL when the path lacks it."""
    return F.nullif(F.regexp_extract(path, _PART_PATTERNS[name], 1), F.lit(""))


def path_parts(path: Column) -> list[Column]:
    """year, month, day, hour and minute columns of a landing path."""
    return [path_part(path, p).alias(p) for p in PATH_PARTS]


def write_minute(path: Column) -> Column:
    """The UTC minute a landing file was written, from its path parts."""
    y, mo, d, h, mi = (path_part(path, p) for p in PATH_PARTS)
    text = F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit("T"), h, F.lit(":"), mi, F.lit(":00+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def partition_path(parts: list[Column]) -> Column:
    """``year=.../month=.../day=.../hour=.../minute=...`` from the five parts."""
    pieces = []
    for name, col in zip(PATH_PARTS, parts):
        if pieces:
            pieces.append(F.lit("/"))
        pieces.extend([F.lit(f"{name}="), col])
    return F.concat(*pieces)


def landing_date(path: Column) -> Column:
    """The UTC day a landing file was written, from its path parts."""
    return F.try_to_date(F.concat_ws("-", *(path_part(path, part) for part in ("year", "month", "day"))), "yyyy-MM-dd")
