"""Wall-clock conversions between zones and whole-day differences.

All values are ``timestamp_ntz`` wall-clock times, so results never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import KYIV, NEW_YORK, UTC


def _convert(src: str, dst: str, ts: Column) -> Column:
    return F.convert_timezone(F.lit(src), F.lit(dst), ts)


def wall_to_utc(ts: Column, zone: str) -> Column:
    """Read a wall-clock time in ``zone`` and return the UTC wall-clock time of that instant.

    A time skipped by a spring change is read with the offset in force before
    it. A time repeated in autumn is the *later* of its two instants: the
    conversion is redone one day later, where the offset after the change
    holds, and that result is kept when it maps back to the same wall time.
    """
    plain = _convert(zone, UTC, ts)
    later = _convert(zone, UTC, ts + F.expr("INTERVAL 1 DAY")) - F.expr("INTERVAL 1 DAY")
    return F.when(_convert(UTC, zone, later) == ts, later).otherwise(plain)


def utc_to_wall(ts: Column, zone: str) -> Column:
    """UTC wall-clock time to the wall-clock time of the same instant in ``zone``."""
    return _convert(UTC, zone, ts)


def kyiv_to_utc(ts: Column) -> Column:
    return wall_to_utc(ts, KYIV)


def kyiv_to_new_york(ts: Column) -> Column:
    return utc_to_wall(kyiv_to_utc(ts), NEW_YORK)


def kyiv_to_utc_as_written(ts: Column) -> Column:
    """The reversed conversion: the Kyiv value read as UTC, shown in Kyiv."""
    return utc_to_wall(ts, KYIV)


def kyiv_to_new_york_as_written(ts: Column) -> Column:
    """The reversed conversion: the previous result read as New York
    wall time and shown as UTC wall time."""
    return wall_to_utc(kyiv_to_utc_as_written(ts), NEW_YORK)


def whole_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Negative when ``end`` is earlier; NULL when either side is NULL.
    """
    return F.extract(F.lit("DAY"), end - start).cast("int")
