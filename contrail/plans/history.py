"""Queries that join offers with code lists and flown flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import codelists as cl
from contrail.operators import flights as fl
from contrail.operators import resolution as rs
from contrail.plans import sql as sq
from contrail.plans.codelists import AIRLINES_SNAPSHOT_SQL, AIRPORTS_SNAPSHOT_SQL, airline_lines, airport_lines
from contrail.plans.defaults import AS_OF, CODE_LIST_DATE, LOOKBACK_DAYS
from contrail.plans.flights import sightings
from contrail.plans.offers import OFFERS_TO_SEGMENTS_SQL, segments
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table


def resolve_offer_codes(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE) -> DataFrame:
    """Every offered leg with ICAO airport codes, airline code and expected callsign."""
    return rs.resolve_codes(
        segments(spark, root),
        cl.airports_snapshot(airport_lines(spark, root), extract_date),
        cl.airlines_snapshot(airline_lines(spark, root), extract_date),
    )


def offer_flight_history(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                         as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Status of every distinct offered flight: seen, not seen or unresolved."""
    return rs.offer_history(resolve_offer_codes(spark, root, extract_date), sightings(spark, root),
                            as_of, lookback_days)


def unflown_offers(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                   as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Offered legs whose flight was not seen flying on its route recently."""
    checkpoint_root(spark)
    # Parsed once, read twice: by the history and by the final semi-join.
    resolved = resolve_offer_codes(spark, root, extract_date).checkpoint()
    history = rs.offer_history(resolved, sightings(spark, root), as_of, lookback_days)
    return rs.unflown_offers(resolved, history)


def offered_vs_flown_by_airline(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                                as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per airline, offered flights seen flying, not seen and unresolved."""
    return rs.offered_vs_flown_by_airline(
        offer_flight_history(spark, root, extract_date, as_of, lookback_days)
    )


def route_supply_vs_offers(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                           as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per ICAO airport pair, distinct callsigns flown recently against those offered."""
    return rs.route_supply_vs_offers(resolve_offer_codes(spark, root, extract_date),
                                     sightings(spark, root), as_of, lookback_days)


def unknown_airline_callsigns(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE) -> DataFrame:
    """Records whose callsign prefix is not a known airline ICAO code."""
    known = (
        cl.airlines_snapshot(airline_lines(spark, root), extract_date)
        .where(F.col("icao").isNotNull())
        .select(F.col("icao").alias("prefix"))
        .distinct()
    )
    cs = F.trim("callsign")
    recs = read_table(spark, root, "flight_sightings").select(cs.alias("callsign")).where(
        F.col("callsign").isNotNull() & (F.col("callsign") != "")
    )
    return (
        recs.select("callsign", F.substring("callsign", 1, 3).alias("prefix"))
        .join(known, "prefix", "left_anti")
        .groupBy("prefix")
        .agg(F.count("*").alias("records"), F.countDistinct("callsign").alias("callsigns"))
    )


# Plain-SQL statements of the same results over the stored tables, built
# from the statements of the offer legs and the code-list snapshots.

_LO, _HI = rs.lookback_window(AS_OF, LOOKBACK_DAYS)


def _code_map(source: str) -> str:
    return (f"SELECT upper(trim(iata)) AS code, CASE WHEN count(DISTINCT icao) = 1 THEN min(icao) END AS icao "
            f"FROM ({source}) WHERE icao IS NOT NULL GROUP BY 1")


_NUMBER = "ltrim(substr(flightId, length(airlineCode) + 1), '0')"

RESOLVE_OFFER_CODES_SQL = f"""
WITH seg AS ({OFFERS_TO_SEGMENTS_SQL}),
apm AS ({_code_map(AIRPORTS_SNAPSHOT_SQL)}),
alm AS ({_code_map(AIRLINES_SNAPSHOT_SQL)})
SELECT seg.*, d.icao AS departureAirportIcao, a.icao AS arrivalAirportIcao, l.icao AS airlineIcao,
       CASE WHEN l.icao IS NOT NULL AND starts_with(flightId, airlineCode)
                 AND regexp_full_match({_NUMBER}, '[0-9]+') THEN l.icao || {_NUMBER} END AS expectedCallsign
FROM seg
LEFT JOIN apm d ON upper(trim(seg.departureAirportCode)) = d.code
LEFT JOIN apm a ON upper(trim(seg.arrivalAirportCode)) = a.code
LEFT JOIN alm l ON upper(trim(seg.airlineCode)) = l.code"""

_KEY = ["airlineCode", "flightId", "departureAirportCode", "arrivalAirportCode"]
_KEY_MATCH = " AND ".join(f"o.{c} IS NOT DISTINCT FROM m.{c}" for c in _KEY)
_RESOLVABLE = "o.expectedCallsign IS NOT NULL AND o.departureAirportIcao IS NOT NULL AND o.arrivalAirportIcao IS NOT NULL"

OFFER_FLIGHT_HISTORY_SQL = f"""
WITH r AS ({RESOLVE_OFFER_CODES_SQL}),
o AS (SELECT DISTINCT airlineCode, flightId, departureAirportCode, arrivalAirportCode, expectedCallsign,
             departureAirportIcao, arrivalAirportIcao FROM r),
m AS (
  SELECT o.airlineCode, o.flightId, o.departureAirportCode, o.arrivalAirportCode,
         count(DISTINCT CASE WHEN s.icao24 IS NOT NULL THEN lower(s.icao24) || '|' || CAST(s.firstSeen AS VARCHAR) END) AS n,
         max(s.firstSeen) AS last_t
  FROM o JOIN flight_sightings s
    ON trim(s.callsign) = o.expectedCallsign AND s.firstSeen >= {_LO} AND s.firstSeen < {_HI}
   AND (s.estDepartureAirport IS NULL OR s.estDepartureAirport = o.departureAirportIcao)
   AND (s.estArrivalAirport IS NULL OR s.estArrivalAirport = o.arrivalAirportIcao)
  WHERE o.departureAirportIcao IS NOT NULL AND o.arrivalAirportIcao IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT o.airlineCode, o.flightId, o.departureAirportCode, o.arrivalAirportCode, o.expectedCallsign,
       CASE WHEN {_RESOLVABLE} THEN coalesce(m.n, 0) ELSE 0 END AS sightings,
       CASE WHEN {_RESOLVABLE} THEN make_timestamp(m.last_t * 1000000) END AS last_seen,
       CASE WHEN NOT ({_RESOLVABLE}) THEN 'unresolved' WHEN coalesce(m.n, 0) > 0 THEN 'seen' ELSE 'not_seen' END AS status
FROM o LEFT JOIN m ON {_KEY_MATCH}"""

UNFLOWN_OFFERS_SQL = f"""
WITH r AS ({RESOLVE_OFFER_CODES_SQL}), h AS ({OFFER_FLIGHT_HISTORY_SQL})
SELECT id_number, departureAirportCode, departureDate, arrivalAirportCode, arrivalDate, airlineCode, flightId, expectedCallsign
FROM r WHERE EXISTS (
  SELECT 1 FROM h WHERE h.status = 'not_seen' AND {" AND ".join(f"h.{c} = r.{c}" for c in _KEY)})"""

OFFERED_VS_FLOWN_BY_AIRLINE_SQL = f"""
WITH h AS ({OFFER_FLIGHT_HISTORY_SQL})
SELECT airlineCode, count(*) AS offered, count(*) FILTER (WHERE status = 'seen') AS seen,
       count(*) FILTER (WHERE status = 'not_seen') AS not_seen, count(*) FILTER (WHERE status = 'unresolved') AS unresolved,
       CAST(count(*) FILTER (WHERE status = 'not_seen') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status IN ('seen', 'not_seen')), 0) AS not_seen_share
FROM h GROUP BY airlineCode"""

ROUTE_SUPPLY_VS_OFFERS_SQL = f"""
WITH r AS ({RESOLVE_OFFER_CODES_SQL}),
flown AS (
  SELECT DISTINCT estDepartureAirport AS departure_icao, estArrivalAirport AS arrival_icao, trim(callsign) AS cs
  FROM flight_sightings
  WHERE firstSeen >= {_LO} AND firstSeen < {_HI} AND estDepartureAirport IS NOT NULL
    AND estArrivalAirport IS NOT NULL AND trim(callsign) <> ''
),
offered AS (
  SELECT DISTINCT departureAirportIcao AS departure_icao, arrivalAirportIcao AS arrival_icao, expectedCallsign AS cs
  FROM r WHERE expectedCallsign IS NOT NULL AND departureAirportIcao IS NOT NULL AND arrivalAirportIcao IS NOT NULL
),
pairs AS (SELECT departure_icao, arrival_icao FROM flown UNION SELECT departure_icao, arrival_icao FROM offered)
SELECT p.departure_icao, p.arrival_icao,
  (SELECT count(*) FROM flown f WHERE f.departure_icao = p.departure_icao AND f.arrival_icao = p.arrival_icao) AS flown_callsigns,
  (SELECT count(*) FROM offered o WHERE o.departure_icao = p.departure_icao AND o.arrival_icao = p.arrival_icao) AS offered_callsigns,
  (SELECT count(*) FROM flown f JOIN offered o USING (departure_icao, arrival_icao, cs)
    WHERE f.departure_icao = p.departure_icao AND f.arrival_icao = p.arrival_icao) AS in_both
FROM pairs p"""

UNKNOWN_AIRLINE_CALLSIGNS_SQL = f"""
WITH known AS (SELECT DISTINCT icao FROM ({AIRLINES_SNAPSHOT_SQL}) WHERE icao IS NOT NULL),
c AS (SELECT trim(callsign) AS callsign, substr(trim(callsign), 1, 3) AS prefix FROM flight_sightings
      WHERE trim(callsign) <> '')
SELECT prefix, count(*) AS records, count(DISTINCT callsign) AS callsigns
FROM c WHERE prefix NOT IN (SELECT icao FROM known) GROUP BY prefix"""


def offer_schedule_check(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                         as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Whether each offered leg's UTC departure hour is one its callsign flies at."""
    return rs.offer_schedule_check(resolve_offer_codes(spark, root, extract_date),
                                   fl.dedup_flights(sightings(spark, root)), as_of, lookback_days)


OFFER_SCHEDULE_CHECK_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS},
r AS ({RESOLVE_OFFER_CODES_SQL}),
legs AS (
  SELECT DISTINCT id_number, flightId, departureAirportCode, departureDate, expectedCallsign, departureAirportIcao,
         CAST(floor(epoch(departureDate) / 3600) % 24 AS INTEGER) AS offered_hour
  FROM r WHERE expectedCallsign IS NOT NULL AND departureAirportIcao IS NOT NULL AND departureDate IS NOT NULL
),
hours AS (
  SELECT DISTINCT callsign AS cs, estDepartureAirport AS dep, CAST(floor(firstSeen / 3600) % 24 AS INTEGER) AS hour
  FROM flights_dedup WHERE firstSeen >= {_LO} AND firstSeen < {_HI} AND callsign IS NOT NULL AND callsign <> ''
),
f AS (
  SELECT l.id_number, l.flightId, l.departureAirportCode, l.departureDate, l.expectedCallsign, l.departureAirportIcao,
         l.offered_hour, list_sort(list(DISTINCT h.hour)) AS flown_hours
  FROM legs l JOIN hours h ON h.cs = l.expectedCallsign AND (h.dep IS NULL OR h.dep = l.departureAirportIcao)
  GROUP BY ALL
)
SELECT l.id_number, l.flightId, l.departureAirportCode, l.departureDate, l.expectedCallsign, l.offered_hour,
       f.flown_hours, CASE WHEN f.flown_hours IS NOT NULL THEN list_contains(f.flown_hours, l.offered_hour) END AS matches
FROM legs l LEFT JOIN f ON l.id_number IS NOT DISTINCT FROM f.id_number AND l.flightId = f.flightId
  AND l.departureAirportCode = f.departureAirportCode AND l.departureDate = f.departureDate
  AND l.expectedCallsign = f.expectedCallsign AND l.departureAirportIcao = f.departureAirportIcao
  AND l.offered_hour = f.offered_hour"""
