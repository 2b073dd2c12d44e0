"""Cleaning, settling and de-duplication of flight-tracking records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import ascii_lower

from contrail.functions.flights import airline_icao, is_hex_address, trim_callsign
from contrail.functions.time import epoch_to_local, settle_cutoff_epoch
from contrail.schemas import FLIGHT_RECORD_COLUMNS
from contrail.sources.flights import is_unparsable

# Columns of a de-duplicated flight, in order.
FLIGHT_COLUMNS = [
    "icao24",
    "firstSeen",
    "lastSeen",
    "estDepartureAirport",
    "estArrivalAirport",
    "callsign",
    "source_file",
]


def clean_flights(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clean flights: trimmed callsign, times as wall-clock text, airline code.

    Keeps every row, repeats and unparsable rows included.  ``firstSeen`` and
    ``lastSeen`` become ``yyyy-MM-dd HH:mm:ss`` text in zone ``tz`` and
    ``airlineIcao`` is appended.  Only the 12 record fields are output.
    """
    out = []
    for c in FLIGHT_RECORD_COLUMNS:
        if c in ("firstSeen", "lastSeen"):
            out.append(epoch_to_local(c, tz).alias(c))
        elif c == "callsign":
            out.append(trim_callsign(c).alias(c))
        else:
            out.append(F.col(c))
    return records.select(*out, airline_icao("callsign").alias("airlineIcao"))


def settled_only(records: DataFrame, as_of, lag_days: int = 4, time_col: str = "firstSeen") -> DataFrame:
    """Records that took off strictly before 00:00 UTC of ``as_of - lag_days``.

    The most recent days are still being landed; holding them back keeps
    partial days out of counts.  Rows with NULL time are excluded.
    """
    return records.where(F.col(time_col) < F.lit(settle_cutoff_epoch(as_of, lag_days)))


def flight_key() -> list[Column]:
    """The flight key: lower-cased aircraft address and take-off second."""
    return [ascii_lower("icao24").alias("icao24"), F.col("firstSeen")]


def _version_rank() -> Column:
    """Sort key of a landed version; the smallest wins.

    Larger ``lastSeen`` first (NULL last), then a known arrival airport,
    then a known departure airport, then the smaller landed file.
    """
    return F.struct(
        F.col("lastSeen").isNull().alias("k0"),
        (-F.col("lastSeen")).alias("k1"),
        F.col("estArrivalAirport").isNull().alias("k2"),
        F.col("estDepartureAirport").isNull().alias("k3"),
        F.col("source_file").alias("k4"),
    )


def dedup_flights(records: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(lower(icao24), firstSeen)``: the most complete, latest version.

    With ``within``, one row per key and value of those columns, which stay.
    Implemented as an aggregate of ``min_by`` so copies collapse on the
    map side before the shuffle: a flight landed thousands of times costs
    one row per map task, not one overloaded reducer.
    """
    payload = F.struct(
        "lastSeen", "estDepartureAirport", "estArrivalAirport", "callsign", "source_file"
    )
    best = (
        records.where(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull())
        .groupBy(*within, *flight_key())
        .agg(F.min_by(payload, _version_rank()).alias("v"))
    )
    return best.select(
        *within,
        "icao24",
        "firstSeen",
        "v.lastSeen",
        "v.estDepartureAirport",
        "v.estArrivalAirport",
        trim_callsign("v.callsign").alias("callsign"),
        "v.source_file",
    )


def quarantine_reason() -> Column:
    """The first data rule a landed record breaks, or NULL when accepted."""
    return (
        F.when(is_unparsable(), F.lit("unparsable"))
        .when(F.col("icao24").isNull() | F.col("firstSeen").isNull(), F.lit("missing_key"))
        .when(~is_hex_address("icao24"), F.lit("bad_icao24"))
        .when(
            F.col("lastSeen").isNotNull() & (F.col("lastSeen") < F.col("firstSeen")),
            F.lit("negative_duration"),
        )
    )


def label_quarantine(records: DataFrame) -> DataFrame:
    """Every record with ``reason``: the first rule it breaks, NULL if accepted."""
    return records.select(
        "source_file", "icao24", "firstSeen", "lastSeen", "callsign",
        quarantine_reason().alias("reason"),
    )


def null_count(df: DataFrame, column: str = "callsign") -> DataFrame:
    """One row ``cnt``: rows whose ``column`` is NULL (0 for empty input)."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("cnt"))
