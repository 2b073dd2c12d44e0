"""Streaming queries over the stored tables, read as streams of landed files.

Each function runs its stream to completion from a fresh checkpoint and
returns the result table as it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import codelists as cl
from contrail.operators.offers import flatten_offers
from contrail.operators.resolution import resolve_codes
from contrail.plans import sql as sq
from contrail.plans.codelists import airline_lines, airport_lines
from contrail.plans.defaults import CODE_LIST_DATE
from contrail.plans.flights import FLIGHTS_CLEAN_SQL
from contrail.plans.history import RESOLVE_OFFER_CODES_SQL
from contrail.session import run_folder
from contrail.sources.offers import parsed_pages
from contrail.streaming import jobs
from contrail.streaming.sources import table_stream

SIGHTINGS = "flight_sightings"


def flights_incremental(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean landed flight records incrementally into an append-only table."""
    run = run_folder(spark, "flights_incremental")
    jobs.incremental_flights(table_stream(spark, root, SIGHTINGS, max_files_per_trigger),
                             f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_offer_segments(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten landed offer pages into legs incrementally, once per page."""
    run = run_folder(spark, "stream_offer_segments")
    jobs.offer_segments_stream(table_stream(spark, root, "offer_pages", max_files_per_trigger),
                               f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_airport_hourly_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures per airport and UTC hour, accepting records that land late."""
    run = run_folder(spark, "stream_airport_hourly_departures")
    jobs.hourly_departures_partials(table_stream(spark, root, SIGHTINGS), f"{run}/out", f"{run}/checkpoint")
    return jobs.hourly_departures(spark, f"{run}/out")


def stream_flights_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Records and latest landing per flight key, kept current as records stream in."""
    run = run_folder(spark, "stream_flights_dedup")
    jobs.flight_keys_partials(table_stream(spark, root, SIGHTINGS), f"{run}/out", f"{run}/checkpoint")
    return jobs.flight_keys(spark, f"{run}/out")


def stream_callsign_activity(spark: SparkSession, root: str) -> DataFrame:
    """Running per-callsign summary kept in the state store as records stream in."""
    run = run_folder(spark, "stream_callsign_activity")
    jobs.callsign_activity_updates(table_stream(spark, root, SIGHTINGS), f"{run}/out", f"{run}/checkpoint")
    return jobs.callsign_activity(spark, f"{run}/out")


def stream_unflown_alerts(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, match_hours: int = 6, wait_days: int = 6,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Offered departures that no flight record had shown by the end of their waiting time."""
    run = run_folder(spark, "stream_unflown_alerts")
    pages = table_stream(spark, root, "offer_pages", max_files_per_trigger)
    legs = resolve_codes(
        flatten_offers(parsed_pages(pages), keep=("landed_at",)),
        cl.airports_snapshot(airport_lines(spark, root), extract_date),
        cl.airlines_snapshot(airline_lines(spark, root), extract_date),
    )
    records = table_stream(spark, root, SIGHTINGS, max_files_per_trigger)
    jobs.unflown_alert_updates(legs, records, f"{run}/out", f"{run}/checkpoint", wait_days, match_hours)
    return jobs.unflown_alerts(spark, f"{run}/out", match_hours)


# Plain-SQL statements of the same results over the stored tables.

FLIGHTS_INCREMENTAL_SQL = FLIGHTS_CLEAN_SQL

STREAM_AIRPORT_HOURLY_DEPARTURES_SQL = """
SELECT estDepartureAirport AS airport,
       make_timestamp(CAST(floor(firstSeen / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(firstSeen / 3600) * 3600 AS BIGINT) + 3600) * 1000000) AS window_end,
       count(*) AS departures
FROM flight_sightings WHERE estDepartureAirport IS NOT NULL AND firstSeen IS NOT NULL
GROUP BY 1, 2, 3"""

STREAM_FLIGHTS_DEDUP_SQL = """
SELECT lower(icao24) AS icao24, firstSeen, count(*) AS records, max(lastSeen) AS last_seen_max
FROM flight_sightings WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL GROUP BY 1, 2"""

STREAM_CALLSIGN_ACTIVITY_SQL = """
SELECT trim(callsign) AS callsign, count(*) AS records,
       make_timestamp(min(firstSeen) * 1000000) AS first_seen, make_timestamp(max(firstSeen) * 1000000) AS last_seen
FROM flight_sightings WHERE trim(callsign) <> '' AND firstSeen IS NOT NULL GROUP BY 1"""

STREAM_OFFER_SEGMENTS_SQL = (
    f"WITH {sq.PARSED_PAGES},{sq.LEGS} SELECT source_file, {sq.SEGMENT_SELECT} FROM legs"
)

STREAM_UNFLOWN_ALERTS_SQL = f"""
WITH legs AS ({RESOLVE_OFFER_CODES_SQL.replace(sq.SEGMENT_SELECT, "landed_at, " + sq.SEGMENT_SELECT)}),
offered AS (
  SELECT DISTINCT airlineCode, flightId, departureAirportCode, arrivalAirportCode, departureDate, expectedCallsign,
         departureAirportIcao, arrivalAirportIcao, {sq.utc_date("epoch(departureDate)")} + 6 AS deadline
  FROM legs WHERE landed_at < departureDate AND expectedCallsign IS NOT NULL
    AND departureAirportIcao IS NOT NULL AND arrivalAirportIcao IS NOT NULL)
SELECT airlineCode, flightId, departureAirportCode, arrivalAirportCode, departureDate, expectedCallsign, deadline
FROM offered o
WHERE deadline < (SELECT max(extracted_at) FROM flight_sightings) AND NOT EXISTS (
  SELECT 1 FROM flight_sightings s
  WHERE trim(s.callsign) = o.expectedCallsign AND s.icao24 IS NOT NULL AND s.extracted_at <= o.deadline
    AND coalesce(s.estDepartureAirport, o.departureAirportIcao) = o.departureAirportIcao
    AND coalesce(s.estArrivalAirport, o.arrivalAirportIcao) = o.arrivalAirportIcao
    AND abs(s.firstSeen - epoch(o.departureDate)) <= 6 * 3600)"""
