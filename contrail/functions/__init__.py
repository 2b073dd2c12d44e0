"""Column functions: ``Column -> Column`` building blocks for the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation, and none depends on the session time zone.
"""

from contrail.functions.time import (
    epoch_to_local,
    epoch_utc_date,
    local_to_epoch,
    settle_cutoff_epoch,
    timestamp_epoch,
    utc_midnight_epoch,
)
from contrail.functions.flights import airline_icao, trim_callsign
from contrail.functions.offers import offer_id_suffix, parse_offset_timestamp
from contrail.functions.codelists import (
    clean_airport_name,
    month_number,
    normalize_dash,
    split_period,
    strip_digits,
)

__all__ = [
    "airline_icao",
    "clean_airport_name",
    "epoch_to_local",
    "epoch_utc_date",
    "local_to_epoch",
    "month_number",
    "normalize_dash",
    "offer_id_suffix",
    "parse_offset_timestamp",
    "settle_cutoff_epoch",
    "split_period",
    "strip_digits",
    "timestamp_epoch",
    "trim_callsign",
    "utc_midnight_epoch",
]
