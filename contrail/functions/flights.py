"""Column functions for flight-tracking records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_callsign(c="callsign") -> Column:
    """Strip the space padding of a callsign.

    A blank callsign becomes ``''``; NULL stays NULL.
    """
    return F.trim(_col(c))


def airline_icao(c="callsign") -> Column:
    """First three characters of the trimmed callsign, not validated.

    A callsign is the operating airline's ICAO code followed by the flight
    number, so this is the airline code for airline flights (and noise for
    private registrations).
    """
    return F.substring(trim_callsign(c), 1, 3)


def is_hex_address(c="icao24") -> Column:
    """True when the aircraft address is exactly six hexadecimal digits."""
    return _col(c).rlike("^[0-9A-Fa-f]{6}$")
