"""Queries over landed offer response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import offer_analytics as oa
from contrail.plans import sql as sq
from contrail.operators.offers import flatten_offers
from contrail.operators.searches import missing_page_offsets, page_offsets
from contrail.session import run_folder
from contrail.sinks.landing import OFFER_SOURCE, land_offers
from contrail.sinks.parquet import write_compacted
from contrail.sources.offers import parsed_pages, scan_offer_pages as _scan_pages
from contrail.sources.tables import read_table

OFFER_PAGES = "offer_pages"


def pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed offer response pages."""
    return read_table(spark, root, OFFER_PAGES)


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages whose body is a JSON object, with ``page`` parsed."""
    return parsed_pages(pages(spark, root))


def segments(spark: SparkSession, root: str) -> DataFrame:
    """Flattened offer legs of every landed page (not written)."""
    return flatten_offers(parsed(spark, root))


def offers_to_segments(spark: SparkSession, root: str, output: str | None = None,
                       files: int | None = None) -> DataFrame:
    """Flatten every landed page into legs and replace ``output`` with Parquet.

    ``files`` fixes the number of output files; unset, the output is
    rebalanced into evenly sized files.
    """
    out = output or run_folder(spark, "offers_to_segments")
    write_compacted(segments(spark, root), out, files)
    return spark.read.parquet(out)


def scan_offer_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page with its search id, pagination and item count."""
    return _scan_pages(pages(spark, root))


def offer_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per offered itinerary on each landed page, with fare and shape."""
    return oa.offer_items(parsed(spark, root))


def offer_page_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Result-page offsets every search must fetch, from its landed first page."""
    return page_offsets(parsed(spark, root))


def missing_offer_pages(spark: SparkSession, root: str) -> DataFrame:
    """Expected result pages of every search that were never landed."""
    return missing_page_offsets(parsed(spark, root))


def route_offer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offered legs, distinct flight numbers and airlines per offered airport pair."""
    return oa.route_offer_counts(segments(spark, root))


def cheapest_offer_per_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest fare per searched origin, destination and landing day."""
    return oa.cheapest_offer_per_route_day(parsed(spark, root))


def offer_fare_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Fare summary per airline over items sold by a single airline."""
    return oa.offer_fare_by_airline(parsed(spark, root))


def offer_price_history_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Daily lowest, median and highest fare per airport pair and departure day."""
    return oa.offer_price_history(parsed(spark, root))


def fare_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fare changes of each offered itinerary across landed pages."""
    return oa.fare_changes(parsed(spark, root))


def offered_connections(spark: SparkSession, root: str) -> DataFrame:
    """Connections inside offered itineraries with connecting airport and layover."""
    return oa.offered_connections(parsed(spark, root))


def offer_leg_observations(spark: SparkSession, root: str) -> DataFrame:
    """First and last landing, and page count, of every offered leg of every item."""
    return oa.offer_leg_observations(parsed(spark, root))


def offer_page_quality(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts of landed offer pages per landing date."""
    return oa.offer_page_quality(pages(spark, root))


def offer_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of pages carrying each top-level field per landing date."""
    return oa.offer_schema_drift(pages(spark, root))


def land_offer_pages(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Land every page body into the raw zone and read the landed lines back."""
    out = output or run_folder(spark, "land_offer_pages")
    land_offers(pages(spark, root), out)
    landed = spark.read.text(out)
    return landed.where(F.col("source") == OFFER_SOURCE).select(
        F.col("extracted_at").cast("date").alias("extracted_at"), F.col("value").alias("body")
    )


# Plain-SQL statements of the same results over the stored tables.

_P = sq.PARSED_PAGES
_PL = f"{sq.PARSED_PAGES},{sq.LEGS}"

OFFERS_TO_SEGMENTS_SQL = f"WITH {_PL} SELECT {sq.SEGMENT_SELECT} FROM legs"

SCAN_OFFER_PAGES_SQL = f"""
WITH {_P}
SELECT o.source_file, o.landed_at, p.j ->> 'searchId' AS searchId,
       CAST(p.j -> 'pagination' ->> 'currentPage' AS BIGINT) AS currentPage,
       CAST(p.j -> 'pagination' ->> 'itemsCount' AS BIGINT) AS itemsCount,
       CAST(p.j -> 'pagination' ->> 'itemsPerPage' AS BIGINT) AS itemsPerPage,
       CAST(p.j -> 'pagination' ->> 'pageCount' AS BIGINT) AS pageCount,
       CASE WHEN json_type(p.j -> 'items') = 'ARRAY' THEN CAST(json_array_length(p.j -> 'items') AS INTEGER) END AS n_items
FROM offer_pages o LEFT JOIN parsed p USING (source_file)"""

_FIRST_PAGE_OFFSETS = f"""
first_pages AS (
  SELECT j ->> 'searchId' AS searchId,
         CAST(j -> 'pagination' ->> 'itemsCount' AS BIGINT) AS n,
         CAST(j -> 'pagination' ->> 'pageCount' AS BIGINT) AS pc
  FROM parsed
  WHERE j ->> 'searchId' IS NOT NULL AND CAST(j -> 'pagination' ->> 'currentPage' AS BIGINT) = 1
),
offsets AS (
  SELECT DISTINCT searchId, CAST(o AS INTEGER) AS page_offset
  FROM first_pages, LATERAL (SELECT unnest(generate_series(0, CASE WHEN pc > 1 AND n > 10 THEN n - 1 ELSE 0 END, 10)) AS o)
)"""

OFFER_PAGE_OFFSETS_SQL = f"WITH {_P}, {_FIRST_PAGE_OFFSETS} SELECT searchId, page_offset FROM offsets"

MISSING_OFFER_PAGES_SQL = f"""
WITH {_P}, {_FIRST_PAGE_OFFSETS},
landed AS (
  SELECT j ->> 'searchId' AS searchId, (CAST(j -> 'pagination' ->> 'currentPage' AS BIGINT) - 1) * 10 AS page_offset
  FROM parsed
)
SELECT o.searchId, o.page_offset FROM offsets o
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.searchId = o.searchId AND l.page_offset = o.page_offset)"""

ROUTE_OFFER_COUNTS_SQL = f"""
WITH {_PL}, seg AS (SELECT {sq.SEGMENT_SELECT} FROM legs)
SELECT upper(trim(departureAirportCode)) AS departureAirportCode, upper(trim(arrivalAirportCode)) AS arrivalAirportCode,
       count(*) AS legs, count(DISTINCT flightId) AS flights, count(DISTINCT airlineCode) AS airlines
FROM seg WHERE departureAirportCode IS NOT NULL AND arrivalAirportCode IS NOT NULL
GROUP BY 1, 2"""

_FARES = """
fares AS (
  SELECT p.source_file, p.extracted_at, p.landed_at,
         p.j -> 'origin' ->> 'airportCode' AS origin, p.j -> 'destination' ->> 'airportCode' AS destination,
         f.it -> 'item' ->> 'id' AS item_id,
         from_json(f.it -> 'item' -> 'airlines', '["VARCHAR"]') AS airlines,
         CAST(f.it -> 'item' -> 'priceDetail' -> 'mainFare' ->> 'amount' AS BIGINT) AS amount,
         f.it -> 'item' -> 'priceDetail' ->> 'currencyCode' AS currency
  FROM parsed p, LATERAL (SELECT unnest(from_json(p.j -> 'items', '["JSON"]')) AS it) f
)"""

CHEAPEST_OFFER_PER_ROUTE_DAY_SQL = f"""
WITH {_P}, {_FARES}, m AS (
  SELECT extracted_at, origin, destination, min(amount) AS min_fare, count(DISTINCT item_id) AS offers
  FROM fares WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT m.extracted_at, m.origin, m.destination, m.min_fare,
       (SELECT min(currency) FROM fares f WHERE f.extracted_at = m.extracted_at AND f.origin IS NOT DISTINCT FROM m.origin
          AND f.destination IS NOT DISTINCT FROM m.destination AND f.amount = m.min_fare) AS currency,
       (SELECT min(item_id) FROM fares f WHERE f.extracted_at = m.extracted_at AND f.origin IS NOT DISTINCT FROM m.origin
          AND f.destination IS NOT DISTINCT FROM m.destination AND f.amount = m.min_fare) AS item_id,
       m.offers
FROM m"""

OFFER_FARE_BY_AIRLINE_SQL = f"""
WITH {_P}, {_FARES}, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, source_file) AS rn
    FROM fares WHERE item_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT airlines[1] AS airlineCode, count(*) AS items, avg(amount) AS avg_fare,
       min(amount) AS min_fare, max(amount) AS max_fare
FROM latest WHERE len(airlines) = 1 AND amount IS NOT NULL GROUP BY 1"""

FARE_CHANGES_SQL = f"""
WITH {_P}, {_FARES}, o AS (
  SELECT item_id, landed_at, amount,
         lag(amount) OVER (PARTITION BY item_id ORDER BY landed_at, amount) AS prev
  FROM fares WHERE item_id IS NOT NULL AND amount IS NOT NULL
)
SELECT item_id, landed_at, prev AS previous_fare, amount AS fare, amount - prev AS fare_change
FROM o WHERE prev IS NOT NULL AND prev <> amount"""

OFFER_ITEMS_SQL = f"""
WITH {_P}, it AS (
  SELECT p.source_file, p.landed_at, p.j ->> 'searchId' AS searchId,
         unnest(from_json(p.j -> 'items', '["JSON"]')) AS it,
         unnest(generate_series(0, CAST(json_array_length(p.j -> 'items') AS BIGINT) - 1)) AS pos
  FROM parsed p WHERE json_type(p.j -> 'items') = 'ARRAY'
), rc AS (
  SELECT it.*, from_json(it -> 'item' -> 'routeChoices', '["JSON"]') AS choices FROM it
)
SELECT source_file, landed_at, searchId, it -> 'item' ->> 'id' AS item_id, CAST(pos AS INTEGER) AS pos,
       CAST(it -> 'item' -> 'priceDetail' -> 'mainFare' ->> 'amount' AS BIGINT) AS fare,
       CAST(it -> 'item' -> 'priceDetail' ->> 'adultTotal' AS BIGINT) AS total,
       it -> 'item' -> 'priceDetail' ->> 'currencyCode' AS currency,
       from_json(it -> 'item' -> 'airlines', '["VARCHAR"]') AS airlines,
       CAST(coalesce(len(choices), 0) AS INTEGER) AS route_choices,
       CAST(coalesce(list_sum([coalesce(list_sum([coalesce(json_array_length(r -> 'segments'), 0)
                     for r in coalesce(from_json(c -> 'routes', '["JSON"]'), [])]), 0) for c in coalesce(choices, [])]), 0) AS INTEGER) AS segments
FROM rc"""

OFFER_PAGE_QUALITY_SQL = f"""
WITH {_P}, f AS (
  SELECT o.extracted_at, p.source_file IS NOT NULL AS ok,
         row_number() OVER (PARTITION BY o.body ORDER BY o.landed_at, o.source_file) AS rn,
         coalesce(json_array_length(p.j -> 'items'), 0) AS n_items,
         coalesce(len(list_filter(coalesce(from_json(p.j -> 'items', '["JSON"]'), []),
              lambda x: coalesce(json_array_length(x -> 'item' -> 'routeChoices'), 0) = 0)), 0) AS n_no_routes
  FROM offer_pages o LEFT JOIN parsed p USING (source_file)
)
SELECT extracted_at, count(*) AS pages, count(*) FILTER (WHERE NOT ok) AS unparsable,
       count(*) FILTER (WHERE ok AND n_items = 0) AS empty_pages,
       count(*) FILTER (WHERE rn > 1) AS repeated_bodies,
       CAST(coalesce(sum(n_items) FILTER (WHERE ok), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(n_no_routes) FILTER (WHERE ok), 0) AS BIGINT) AS items_without_routes
FROM f GROUP BY extracted_at"""

OFFER_SCHEMA_DRIFT_SQL = f"""
WITH {_P}, k AS (SELECT extracted_at, unnest(list_distinct(json_keys(j))) AS field_name FROM parsed),
t AS (SELECT extracted_at, count(*) AS total FROM parsed GROUP BY 1)
SELECT k.extracted_at, field_name, count(*) AS pages, count(*) / any_value(t.total) AS share
FROM k JOIN t USING (extracted_at) GROUP BY 1, 2"""

OFFERED_CONNECTIONS_SQL = f"""
WITH {_P}, items AS (
  SELECT unnest(from_json(j -> 'items', '["JSON"]')) AS it FROM parsed
), choices AS (
  SELECT it -> 'item' ->> 'id' AS id, unnest(from_json(it -> 'item' -> 'routeChoices', '["JSON"]')) AS rc FROM items
), routes AS (
  SELECT id, from_json(r -> 'segments', '["JSON"]') AS segs
  FROM (SELECT id, unnest(from_json(rc -> 'routes', '["JSON"]')) AS r FROM choices)
), pairs AS (
  SELECT id, segs[i] AS a, segs[i + 1] AS b
  FROM (SELECT id, segs, unnest(generate_series(1, len(segs) - 1)) AS i FROM routes WHERE len(segs) >= 2)
)
SELECT id AS item_id, a -> 'departure' ->> 'airportCode' AS from_airport,
       a -> 'arrival' ->> 'airportCode' AS connection_airport,
       b -> 'departure' ->> 'airportCode' AS next_departure_airport,
       b -> 'arrival' ->> 'airportCode' AS to_airport,
       CAST(floor((epoch({sq.offset_time("b -> 'departure' ->> 'date'")}) - epoch({sq.offset_time("a -> 'arrival' ->> 'date'")})) / 60) AS BIGINT) AS layover_minutes
FROM pairs"""

OFFER_LEG_OBSERVATIONS_SQL = f"""
WITH {_PL}, seg AS (SELECT source_file, landed_at, id AS item_id, {sq.SEGMENT_SELECT} FROM legs)
SELECT item_id, flightId, departureAirportCode, departureDate, arrivalAirportCode,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(DISTINCT source_file) AS pages
FROM seg GROUP BY ALL"""

LAND_OFFER_PAGES_SQL = "SELECT extracted_at, body FROM offer_pages"

OFFER_PRICE_HISTORY_BY_ROUTE_SQL = f"""
WITH {_P},
items AS (SELECT extracted_at, j, unnest(from_json(j -> 'items', '["JSON"]')) -> 'item' AS it FROM parsed),
starts AS (
  SELECT extracted_at, upper(trim(j -> 'origin' ->> 'airportCode')) AS origin,
         upper(trim(j -> 'destination' ->> 'airportCode')) AS destination,
         it -> 'priceDetail' ->> 'currencyCode' AS currency, it ->> 'id' AS item_id,
         CAST(it -> 'priceDetail' -> 'mainFare' ->> 'amount' AS BIGINT) AS amount,
         list_min(list_transform(from_json(it -> 'routeChoices' -> 0 -> 'routes', '["JSON"]'),
                                 lambda r: TRY_CAST(regexp_extract(r -> 'segments' -> 0 -> 'departure' ->> 'date', '^\\d{{4}}-\\d{{2}}-\\d{{2}}') AS DATE))) AS departure_day
  FROM items
),
fares AS (
  SELECT DISTINCT * FROM starts
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_day IS NOT NULL AND item_id IS NOT NULL AND amount IS NOT NULL
)
SELECT origin, destination, departure_day, currency, extracted_at, CAST(departure_day - extracted_at AS INTEGER) AS days_before,
       count(*) AS offers, min(amount) AS min_fare, median(amount) AS median_fare, max(amount) AS max_fare
FROM fares GROUP BY ALL"""
