"""Shared fragments of the plain-SQL statements of the queries.

Each query module keeps, beside its code, a SQL statement stating the same
result over the stored tables (registered as views under their names) for
an independent engine such as DuckDB.  The statements never nest data or
reuse the Spark code, so they check it independently.
"""

from contrail.functions.time import settle_cutoff_epoch
from contrail.plans.defaults import AS_OF


def utc_date(expr: str) -> str:
    """UTC calendar date of epoch seconds ``expr``."""
    return f"(DATE '1970-01-01' + CAST(floor({expr} / 86400) AS INTEGER))"


def utc_text(expr: str) -> str:
    """Epoch seconds ``expr`` as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    return f"strftime(make_timestamp(CAST({expr} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def epoch_ts(expr: str) -> str:
    """Epoch seconds ``expr`` as a timestamp."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000000)"


CUTOFF = settle_cutoff_epoch(AS_OF)

# The newest, most complete version of each flight.
DEDUPLICATED_FLIGHTS = """
flights_dedup AS (
  SELECT icao24, firstSeen, lastSeen, estDepartureAirport, estArrivalAirport, callsign, source_file
  FROM (
    SELECT lower(icao24) AS icao24, firstSeen, lastSeen, estDepartureAirport, estArrivalAirport,
           trim(callsign) AS callsign, source_file,
           row_number() OVER (
             PARTITION BY lower(icao24), firstSeen
             ORDER BY lastSeen DESC NULLS LAST, estArrivalAirport IS NULL,
                      estDepartureAirport IS NULL, source_file) AS rn
    FROM flight_sightings
    WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL
  ) WHERE rn = 1
)"""

RECORD_FIELDS = [
    "icao24", "firstSeen", "estDepartureAirport", "lastSeen", "estArrivalAirport", "callsign",
    "estDepartureAirportHorizDistance", "estDepartureAirportVertDistance",
    "estArrivalAirportHorizDistance", "estArrivalAirportVertDistance",
    "departureAirportCandidatesCount", "arrivalAirportCandidatesCount",
]

ALL_FIELDS_NULL = " AND ".join(f"{c} IS NULL" for c in RECORD_FIELDS)

# Pages whose body is a JSON object, as JSON.
PARSED_PAGES = """
parsed AS (
  SELECT source_file, extracted_at, landed_at, body, CAST(body AS JSON) AS j
  FROM offer_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)"""

OFFSET_TIME_SHAPE = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$'"


def offset_time(expr: str) -> str:
    """ISO text with an offset to an instant, NULL for any other shape."""
    return (f"CASE WHEN regexp_matches({expr}, {OFFSET_TIME_SHAPE}) "
            f"THEN CAST({expr} AS TIMESTAMPTZ) END")


# Every leg of every route of every route choice of every item.
LEGS = """
items AS (
  SELECT p.source_file, p.extracted_at, p.landed_at, unnest(from_json(p.j -> 'items', '["JSON"]')) AS it
  FROM parsed p
),
choices AS (
  SELECT source_file, landed_at, it -> 'item' ->> 'id' AS id,
         unnest(from_json(it -> 'item' -> 'routeChoices', '["JSON"]')) AS rc
  FROM items
),
routes AS (
  SELECT source_file, landed_at, id, unnest(from_json(rc -> 'routes', '["JSON"]')) AS r FROM choices
),
legs AS (
  SELECT source_file, landed_at, id, unnest(from_json(r -> 'segments', '["JSON"]')) AS s FROM routes
)"""

SEGMENT_SELECT = f"""
  CASE WHEN id IS NULL THEN NULL WHEN strpos(id, '!') = 0 THEN '' ELSE substr(id, strpos(id, '!')) END AS id_number,
  s -> 'departure' ->> 'airportCode' AS departureAirportCode,
  {offset_time("s -> 'departure' ->> 'date'")} AS departureDate,
  s -> 'arrival' ->> 'airportCode' AS arrivalAirportCode,
  {offset_time("s -> 'arrival' ->> 'date'")} AS arrivalDate,
  s ->> 'duration' AS duration,
  s ->> 'airlineCode' AS airlineCode,
  s ->> 'flightId' AS flightId,
  s ->> 'operatedBy' AS operatedBy,
  s ->> 'cabinType' AS cabinType,
  s ->> 'equipmentCode' AS equipmentCode,
  CAST(s ->> 'nightFlight' AS BOOLEAN) AS nightFlight,
  CAST(s ->> 'daysDifference' AS BIGINT) AS dayDifference"""
