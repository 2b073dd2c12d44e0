"""Column functions for offer payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local date-time with a UTC offset ('Z' or +HH:MM), whole seconds only.
OFFSET_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
_OFFSET_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offer_id_suffix(c) -> Column:
    """Text of an item id from its first ``!`` on, ``!`` included.

    ``''`` when the id has no ``!``; NULL stays NULL.
    """
    return F.regexp_extract(_col(c), "!.*", 0)


def parse_offset_timestamp(c) -> Column:
    """ISO text with a UTC offset to an instant; the offset is not kept.

    Text without an offset, with fractional seconds or of any other shape
    gives NULL instead of failing.
    """
    c = _col(c)
    return F.when(
        c.rlike(_OFFSET_TIMESTAMP_SHAPE),
        F.try_to_timestamp(c, F.lit(OFFSET_TIMESTAMP_PATTERN)),
    )
