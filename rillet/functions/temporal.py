"""Zone-independent rendering of epoch numbers and instants as text.

Spark formats ``TIMESTAMP`` values in the session time zone, and
``date_format`` even shifts a ``TIMESTAMP_NTZ`` that falls into the session
zone's daylight-saving gap.  The helpers here work from whole epoch
seconds with integer arithmetic and ``date_from_unix_date``, which never
consult a zone, so their text is the same in every session.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Divisors from an epoch unit to whole seconds.
UNIT_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Exact integer division rounded toward the past (-1 div 1000 is -1)."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def epoch_seconds(col: Column | str, unit: str) -> Column:
    """Whole epoch seconds of an epoch number in ``unit`` (s, ms, us, ns)."""
    c = _col(col).cast("long")
    per = UNIT_PER_SECOND[unit]
    return c if per == 1 else floor_div(c, per)


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def _fields(seconds: Column) -> dict[str, Column]:
    """Calendar fields of epoch seconds read as a UTC wall clock."""
    day = floor_div(seconds, SECONDS_PER_DAY).cast("int")
    tod = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    date = F.date_from_unix_date(day)
    return {
        "date": date,
        "yyyy": F.lpad(F.year(date).cast("string"), 4, "0"),
        "MM": _two(F.month(date)),
        "dd": _two(F.dayofmonth(date)),
        "HH": _two(F.call_function("div", tod, F.lit(3600))),
        "mm": _two(F.pmod(F.call_function("div", tod, F.lit(60)), F.lit(60))),
        "ss": _two(F.pmod(tod, F.lit(60))),
    }


def epoch_text(col: Column | str, unit: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch number read as a UTC wall clock.

    Fractions are truncated toward the past, so -1 microsecond renders as
    ``1969-12-31 23:59:59``.  No zone shift is applied.
    """
    f = _fields(epoch_seconds(col, unit))
    return F.concat(f["date"].cast("string"), F.lit(" "), f["HH"], F.lit(":"), f["mm"], F.lit(":"), f["ss"])


def epoch_day_text(col: Column | str) -> Column:
    """``yyyy-MM-dd`` of a count of days since 1970-01-01."""
    return F.date_from_unix_date(_col(col).cast("int")).cast("string")


_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|.", re.S)


def epoch_pattern(col: Column | str, unit: str, pattern: str = "yyyyMMddHH") -> Column:
    """Render an epoch number by a date pattern, in UTC, zone-independently.

    Supports the fields ``yyyy MM dd HH mm ss``; quoted text and any other
    characters are copied as they are.
    """
    f = _fields(epoch_seconds(col, unit))
    parts = []
    for tok in _TOKEN.findall(pattern):
        if tok in f:
            parts.append(f[tok])
        elif tok.startswith("'") and len(tok) > 1:
            parts.append(F.lit(tok[1:-1]))
        else:
            parts.append(F.lit(tok))
    return F.concat(*parts)


def timestamp_pattern(col: Column | str, pattern: str = "yyyyMMddHH") -> Column:
    """Render a ``TIMESTAMP`` instant by a date pattern in UTC."""
    return epoch_pattern(F.unix_micros(_col(col)), "us", pattern)


_ISO_UTC = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def iso_utc_to_zone_text(col: Column | str, zone: str) -> Column:
    """Render ISO UTC text (``yyyy-MM-ddTHH:mm:ss[.fff]Z``) as the wall clock
    ``yyyy-MM-dd HH:mm:ss`` of that instant in ``zone``; fractions dropped.

    The shift goes through ``convert_timezone`` between two named zones on
    a ``TIMESTAMP_NTZ``, so the session zone plays no part.  Text that is
    not such an instant gives null.
    """
    c = _col(col)
    wall_utc = F.regexp_replace(F.substring(c, 1, 19), "T", " ").try_cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_utc)
    return F.when(c.rlike(_ISO_UTC), F.substring(local.cast("string"), 1, 19))
