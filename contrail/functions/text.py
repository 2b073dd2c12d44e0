"""Case mapping of codes.

IATA and ICAO codes and aircraft addresses are ASCII by definition, so they
are case-mapped with a plain character translation.  This avoids the
general Unicode case-mapping tables, whose one-time set-up costs tens of
seconds per executor JVM in Spark 4.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c) -> Column:
    """Upper-case the ASCII letters of a code."""
    return F.translate(_col(c), _LOWER, _UPPER)


def ascii_lower(c) -> Column:
    """Lower-case the ASCII letters of a code."""
    return F.translate(_col(c), _UPPER, _LOWER)


def normalize_code(c) -> Column:
    """A code trimmed of spaces and upper-cased."""
    return ascii_upper(F.trim(_col(c)))
