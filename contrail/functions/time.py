"""Time helpers that never depend on the session time zone.

Epoch seconds are the interchange format: dates are derived from them with
integer arithmetic, and wall-clock text goes through ``TIMESTAMP_NTZ`` so the
only zone involved is the one named explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Records of the last four days are still being landed and are held back.
SETTLE_LAG_DAYS = 4


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_epoch(value) -> int:
    """Epoch seconds of 00:00 UTC of a date."""
    return (as_date(value) - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def settle_cutoff_epoch(as_of, lag_days: int = SETTLE_LAG_DAYS) -> int:
    """Epoch seconds of 00:00 UTC of ``as_of`` minus ``lag_days`` days."""
    return date_epoch(as_of) - lag_days * SECONDS_PER_DAY


def epoch_utc_date(c) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def utc_midnight_epoch(c) -> Column:
    """Epoch seconds of 00:00 UTC of the day holding epoch seconds ``c``."""
    return F.floor(_col(c) / SECONDS_PER_DAY) * SECONDS_PER_DAY


def timestamp_epoch(c) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.unix_seconds(_col(c))


def epoch_to_ntz(c) -> Column:
    """Epoch seconds as the UTC wall clock, a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(c), _epoch_ntz())


def epoch_to_local(c, tz: str = "UTC") -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text in zone ``tz``.

    NULL stays NULL.  Whole seconds carry no fraction, so the text cast of a
    ``TIMESTAMP_NTZ`` has exactly that form.
    """
    wall = epoch_to_ntz(c)
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return wall.cast("string")


def local_to_epoch(c, tz: str = "UTC") -> Column:
    """Read the UTC wall clock of instant ``c`` as a local time of zone ``tz``.

    Returns whole epoch seconds.  With ``tz='UTC'`` this is the plain epoch.
    """
    wall_seconds = F.unix_seconds(_col(c))
    if tz == "UTC":
        return wall_seconds
    wall = epoch_to_ntz(wall_seconds)
    as_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    return F.timestamp_diff("SECOND", _epoch_ntz(), as_utc)
