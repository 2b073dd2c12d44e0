"""Queries that follow each offered departure to its outcome."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import codelists as cl
from contrail.operators import departures as dp
from contrail.operators import itineraries
from contrail.operators import resolution as rs
from contrail.operators.offers import flatten_offers, offer_segments, project_segments
from contrail.plans import sql as sq
from contrail.plans.codelists import AIRLINES_SNAPSHOT_SQL, airline_lines, airport_lines
from contrail.plans.defaults import AS_OF, CODE_LIST_DATE, LOOKBACK_DAYS
from contrail.plans.flights import AIRCRAFT_ROTATIONS_SQL, aircraft_rotations, deduped, sightings
from contrail.plans.history import RESOLVE_OFFER_CODES_SQL, offer_flight_history, resolve_offer_codes
from contrail.plans.offers import parsed
from contrail.session import checkpoint_root, run_folder
from contrail.sinks.parquet import replace_partitions
from contrail.sources.offers import parsed_pages
from contrail.sources.tables import read_table

MATCH_HOURS = 6
SPLIT_DATE = _dt.date(2024, 3, 1)


def _resolve(spark: SparkSession, root: str, legs: DataFrame, extract_date) -> DataFrame:
    return rs.resolve_codes(
        legs, cl.airports_snapshot(airport_lines(spark, root), extract_date), cl.airlines_snapshot(airline_lines(spark, root), extract_date)
    )


def _outcomes(spark: SparkSession, root: str, extract_date, as_of, match_hours: int) -> DataFrame:
    departures = dp.offered_departures(resolve_offer_codes(spark, root, extract_date), as_of)
    return dp.departure_outcomes(departures, sightings(spark, root), match_hours)


def offered_departure_outcomes(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF,
                               match_hours: int = MATCH_HOURS) -> DataFrame:
    """Whether every offered departure of the past took off, and how late."""
    return _outcomes(spark, root, extract_date, as_of, match_hours).select(*dp.DEPARTURE, "expectedCallsign", "outcome", "delay_minutes")


def codeshare_matches(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, max_minutes: int = 60) -> DataFrame:
    """Offered flights that are only seen under their operating carrier's callsign."""
    pages = parsed_pages(read_table(spark, root, "codeshare_offer_pages"))
    legs = offer_segments(pages).withColumn("operatingFlightId", F.col("seg.operatingFlightId"))
    resolved = _resolve(spark, root, project_segments(legs, keep=["operatingFlightId"]), extract_date)
    named = dp.operating_callsigns(resolved, cl.airlines_snapshot(airline_lines(spark, root), extract_date))
    return dp.codeshare_matches(named, sightings(spark, root), max_minutes).select(
        *rs.OFFERED_FLIGHT, "operatingCallsign", "expectedCallsign", "sightings", "last_seen"
    )


def curated_offer_reliability(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF, match_hours: int = MATCH_HOURS,
                              output: str | None = None, first_date=None, last_date=None) -> DataFrame:
    """Keep the curated table of outcomes per landing date and airline up to date.

    Computes the landing dates from ``first_date`` to ``last_date`` (all by
    default) and replaces their folders under ``output``; other dates stay.
    Run again once late flight records have landed, it corrects those dates.
    Returns the whole table as it then stands.
    """
    out = output or run_folder(spark, "offer_reliability")
    pages = parsed(spark, root)
    if first_date is not None:
        pages = pages.where(F.col("extracted_at") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        pages = pages.where(F.col("extracted_at") <= F.lit(last_date).cast("date"))
    legs = _resolve(spark, root, flatten_offers(pages, keep=("extracted_at",)), extract_date)
    departures = dp.offered_departures(legs, as_of, collect=["extracted_at"])
    table = dp.offer_reliability(dp.departure_outcomes(departures, sightings(spark, root), match_hours))
    replace_partitions(table, out, ["extracted_at"])
    return spark.read.schema(table.schema).parquet(out).select(*table.columns)


def unflown_departure_risk(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF, match_hours: int = MATCH_HOURS,
                           split_date=SPLIT_DATE) -> DataFrame:
    """Chance that each departure from ``split_date`` on does not fly, beside what happened."""
    checkpoint_root(spark)
    # Read twice: to learn from and to score.
    outcomes = _outcomes(spark, root, extract_date, as_of, match_hours).checkpoint()
    return dp.unflown_risk(outcomes, sightings(spark, root), split_date, match_hours)


def flown_alternatives(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF, match_hours: int = MATCH_HOURS,
                       min_connection: int = 45, max_hours: int = 24) -> DataFrame:
    """For every offered departure that did not fly, the flown connection that arrives first."""
    checkpoint_root(spark)
    outcomes = _outcomes(spark, root, extract_date, as_of, match_hours).where("outcome = 'not_flown'").checkpoint()
    airlines = cl.airlines_snapshot(airline_lines(spark, root), extract_date).where("icao IS NOT NULL").select("icao").distinct()
    usable = deduped(spark, root).where(
        "estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL AND lastSeen > firstSeen"
    ).join(airlines, F.substring("callsign", 1, 3) == F.col("icao"), "left_semi")
    return dp.flown_alternatives(outcomes, usable, min_connection, max_hours)


def unrecorded_flight_evidence(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF,
                               match_hours: int = MATCH_HOURS) -> DataFrame:
    """Aircraft whose movements suggest that a departure flew without being tracked."""
    departures = dp.offered_departures(resolve_offer_codes(spark, root, extract_date), as_of, collect=["airlineIcao"])
    outcomes = dp.departure_outcomes(departures, sightings(spark, root), match_hours)
    return dp.unrecorded_flight_evidence(
        outcomes.withColumn("airlineIcao", F.get("airlineIcao", F.lit(0))), aircraft_rotations(spark, root)
    )


def airline_code_inference(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE) -> DataFrame:
    """ICAO codes that airlines without a unique one in the airline list really fly under."""
    airlines = cl.airlines_snapshot(airline_lines(spark, root), extract_date)
    return rs.infer_airline_codes(resolve_offer_codes(spark, root, extract_date), sightings(spark, root), airlines)


def flyable_offers(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Whether every offered itinerary can be flown as sold."""
    history = offer_flight_history(spark, root, extract_date, as_of, lookback_days)
    return itineraries.flyable_offers(parsed(spark, root), history)


# Plain-SQL statements of the same results over the stored tables.

_CUTOFF = rs.settle_cutoff_epoch(AS_OF)
_RESOLVABLE = "expectedCallsign IS NOT NULL AND departureAirportIcao IS NOT NULL AND arrivalAirportIcao IS NOT NULL"
_KEY = ", ".join(dp.DEPARTURE)


def _outcome_rows(legs: str) -> str:
    return f"""
legs AS ({legs}),
offered AS (SELECT row_number() OVER () AS n, *, epoch(departureDate) AS d FROM (
  SELECT DISTINCT {_KEY}, expectedCallsign, departureAirportIcao, arrivalAirportIcao FROM legs WHERE epoch(departureDate) < {_CUTOFF})),
matched AS (
  SELECT o.n, arg_min(s.firstSeen - o.d, (abs(s.firstSeen - o.d), s.firstSeen)) AS late
  FROM offered o JOIN flight_sightings s ON trim(s.callsign) = o.expectedCallsign AND s.icao24 IS NOT NULL
   AND coalesce(s.estDepartureAirport, o.departureAirportIcao) = o.departureAirportIcao
   AND coalesce(s.estArrivalAirport, o.arrivalAirportIcao) = o.arrivalAirportIcao
   AND abs(s.firstSeen - o.d) <= {MATCH_HOURS * 3600}
  GROUP BY o.n),
outcomes AS (
  SELECT o.*, CASE WHEN NOT ({_RESOLVABLE}) THEN 'unresolved' WHEN m.n IS NULL THEN 'not_flown' ELSE 'flown' END AS outcome,
         CAST(floor(m.late / 60) AS BIGINT) AS delay_minutes
  FROM offered o LEFT JOIN matched m USING (n))"""


OFFERED_DEPARTURE_OUTCOMES_SQL = f"""
WITH {_outcome_rows(RESOLVE_OFFER_CODES_SQL)}
SELECT {_KEY}, expectedCallsign, outcome, delay_minutes FROM outcomes"""

# Legs with the page they come from, for its landing date.
_LEGS_OF_PAGES = RESOLVE_OFFER_CODES_SQL.replace(sq.SEGMENT_SELECT, "source_file, " + sq.SEGMENT_SELECT)

CURATED_OFFER_RELIABILITY_SQL = f"""
WITH {_outcome_rows(_LEGS_OF_PAGES)},
landed AS (
  SELECT DISTINCT p.extracted_at, o.n, o.airlineCode, o.outcome
  FROM legs l JOIN offer_pages p USING (source_file)
  JOIN outcomes o ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM o.{c}" for c in dp.DEPARTURE)})
SELECT extracted_at, airlineCode, count(*) AS departures, count(*) FILTER (WHERE outcome = 'flown') AS flown,
       count(*) FILTER (WHERE outcome = 'not_flown') AS not_flown, count(*) FILTER (WHERE outcome = 'unresolved') AS unresolved,
       CAST(count(*) FILTER (WHERE outcome = 'not_flown') AS DOUBLE) / nullif(count(*) FILTER (WHERE outcome <> 'unresolved'), 0) AS not_flown_share
FROM landed GROUP BY ALL"""

_CODESHARE_LEGS = RESOLVE_OFFER_CODES_SQL.replace("FROM offer_pages", "FROM codeshare_offer_pages").replace(
    sq.SEGMENT_SELECT, "s ->> 'operatingFlightId' AS operatingFlightId, upper(trim(s ->> 'operatedBy')) AS carrier, " + sq.SEGMENT_SELECT
)
_OPERATING_NUMBER = "ltrim(substr(operatingFlightId, length(carrier) + 1), '0')"

CODESHARE_MATCHES_SQL = f"""
WITH legs AS ({_CODESHARE_LEGS}),
carriers AS (SELECT upper(trim(iata)) AS code, min(icao) AS icao FROM ({AIRLINES_SNAPSHOT_SQL}) WHERE icao IS NOT NULL
             GROUP BY 1 HAVING count(DISTINCT icao) = 1),
named AS (
  SELECT legs.*, epoch(departureDate) % 86400 AS offered, c.icao || {_OPERATING_NUMBER} AS operatingCallsign
  FROM legs JOIN carriers c ON c.code = carrier
  WHERE starts_with(operatingFlightId, carrier) AND regexp_full_match({_OPERATING_NUMBER}, '[0-9]+')
    AND expectedCallsign NOT IN (SELECT trim(callsign) FROM flight_sightings WHERE callsign IS NOT NULL))
SELECT airlineCode, flightId, departureAirportCode, arrivalAirportCode, operatingCallsign, expectedCallsign,
       count(DISTINCT (lower(s.icao24), s.firstSeen)) AS sightings, make_timestamp(max(s.firstSeen) * 1000000) AS last_seen
FROM named n JOIN flight_sightings s ON trim(s.callsign) = n.operatingCallsign AND s.icao24 IS NOT NULL
 AND coalesce(s.estDepartureAirport, departureAirportIcao) = departureAirportIcao
 AND coalesce(s.estArrivalAirport, arrivalAirportIcao) = arrivalAirportIcao
 AND least(abs(s.firstSeen % 86400 - offered), 86400 - abs(s.firstSeen % 86400 - offered)) <= 3600
GROUP BY ALL"""

UNRECORDED_FLIGHT_EVIDENCE_SQL = f"""
WITH {_outcome_rows(RESOLVE_OFFER_CODES_SQL)},
icao AS (SELECT DISTINCT airlineCode, airlineIcao FROM legs),
gaps AS (SELECT *, next_firstSeen - ground_seconds AS landed FROM ({AIRCRAFT_ROTATIONS_SQL})
         WHERE estArrivalAirport <> next_estDepartureAirport)
SELECT {", ".join("o." + c for c in dp.DEPARTURE)}, count(DISTINCT g.icao24) AS aircraft,
       count(DISTINCT g.icao24) FILTER (WHERE starts_with(g.callsign, i.airlineIcao) OR starts_with(g.next_callsign, i.airlineIcao)) AS own_airline_aircraft,
       CAST(floor(min(g.ground_seconds) / 60) AS BIGINT) AS shortest_gap_minutes
FROM outcomes o JOIN icao i ON i.airlineCode = o.airlineCode
LEFT JOIN gaps g ON g.estArrivalAirport = o.departureAirportIcao AND g.next_estDepartureAirport = o.arrivalAirportIcao
 AND o.d >= g.landed AND o.d < g.next_firstSeen
WHERE o.outcome = 'not_flown' GROUP BY ALL"""

AIRLINE_CODE_INFERENCE_SQL = f"""
WITH legs AS ({RESOLVE_OFFER_CODES_SQL}),
open_flights AS (
  SELECT DISTINCT upper(trim(airlineCode)) AS airline_iata, ltrim(substr(flightId, length(airlineCode) + 1), '0') AS number,
         departureAirportIcao AS dep, arrivalAirportIcao AS arr
  FROM legs WHERE airlineIcao IS NULL AND departureAirportIcao IS NOT NULL AND arrivalAirportIcao IS NOT NULL
    AND starts_with(flightId, airlineCode) AND regexp_full_match(ltrim(substr(flightId, length(airlineCode) + 1), '0'), '[0-9]+')),
support AS (
  SELECT airline_iata, substr(trim(s.callsign), 1, 3) AS candidate_icao, count(DISTINCT (number, dep, arr)) AS flights
  FROM open_flights o JOIN flight_sightings s ON s.estDepartureAirport = dep AND s.estArrivalAirport = arr
   AND length(trim(s.callsign)) = 3 + length(number) AND substr(trim(s.callsign), 4) = number
  GROUP BY 1, 2),
listed AS (SELECT DISTINCT upper(trim(iata)) AS iata, icao FROM ({AIRLINES_SNAPSHOT_SQL}))
SELECT airline_iata, candidate_icao, flights, (SELECT count(*) FROM open_flights o WHERE o.airline_iata = s.airline_iata) AS open_flights,
       EXISTS (SELECT 1 FROM listed l WHERE l.iata = s.airline_iata AND l.icao = s.candidate_icao) AS listed,
       NOT EXISTS (SELECT 1 FROM support t WHERE t.airline_iata = s.airline_iata AND t.candidate_icao <> s.candidate_icao AND t.flights >= s.flights) AS chosen
FROM support s"""
