"""Queries that plan and check collection: windows, cursors and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import searches as se
from contrail.operators import windows as wi
from contrail.plans import sql as sq
from contrail.plans.defaults import AS_OF
from contrail.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def airport_window_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Seven-day per-airport collection windows each saved cursor still needs."""
    return wi.airport_windows(_t(spark, root, "collector_cursors"), as_of)


def global_window_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Two-hour all-flights collection windows from the saved global cursor."""
    return wi.global_windows(_t(spark, root, "collector_cursors"), as_of)


def fan_out_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every requested all-flights window for every tracked airport and direction."""
    return wi.fan_out_windows(_t(spark, root, "window_requests"), _t(spark, root, "collector_cursors"))


def validate_airport_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-airport window requests with the first rule each breaks."""
    return wi.validate_airport_windows(_t(spark, root, "window_requests"))


def validate_global_windows(spark: SparkSession, root: str) -> DataFrame:
    """All-flights window requests with the first rule each breaks."""
    return wi.validate_global_windows(_t(spark, root, "window_requests"))


def local_to_epoch(spark: SparkSession, root: str, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Window bounds read as wall-clock times of zone ``tz``, as epoch seconds."""
    return wi.window_bounds_epoch(_t(spark, root, "window_requests"), tz)


def validate_searches(spark: SparkSession, root: str) -> DataFrame:
    """Configured searches with the first search rule each breaks."""
    return se.validate_searches(_t(spark, root, "search_requests"))


def normalize_searches(spark: SparkSession, root: str) -> DataFrame:
    """Configured searches as request parameters: default passengers, text dates."""
    return se.normalize_searches(_t(spark, root, "search_requests"))


def zip_search_batches(spark: SparkSession, root: str) -> DataFrame:
    """Search batches of seven parallel lists paired by position."""
    return se.zip_searches(_t(spark, root, "search_batches"))


def rejected_search_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose parallel lists differ in length, reported for repair."""
    return se.rejected_batches(_t(spark, root, "search_batches"))


def search_plan(spark: SparkSession, root: str) -> DataFrame:
    """Search batches as normalized, validated searches, one per list position."""
    return se.search_plan(_t(spark, root, "search_batches"))


def search_demand(spark: SparkSession, root: str) -> DataFrame:
    """Configured searches per normalized airport pair and travel month."""
    return se.search_demand(_t(spark, root, "search_requests"))


# Plain-SQL statements of the same results over the stored tables.

_CUT = sq.CUTOFF

AIRPORT_WINDOW_PLAN_SQL = f"""
WITH c AS (
  SELECT cursor_id, airport, direction, CAST(floor(epoch(cursor_at) / 86400) * 86400 AS BIGINT) AS m
  FROM collector_cursors WHERE kind = 'airport' AND epoch_us(cursor_at) < CAST({_CUT} AS BIGINT) * 1000000
), w AS (SELECT cursor_id, airport, direction, unnest(generate_series(m, {_CUT} - 1, 604800)) AS b FROM c)
SELECT cursor_id, airport, direction, make_timestamp(b * 1000000) AS window_begin,
       make_timestamp(least(b + 604800, CAST({_CUT} AS BIGINT)) * 1000000) AS window_end
FROM w"""

GLOBAL_WINDOW_PLAN_SQL = f"""
WITH c AS (
  SELECT cursor_id, epoch_us(cursor_at) AS m FROM collector_cursors
  WHERE kind = 'global' AND epoch_us(cursor_at) < CAST({_CUT} AS BIGINT) * 1000000
), w AS (SELECT cursor_id, unnest(generate_series(m, CAST({_CUT} AS BIGINT) * 1000000 - 1, 7201000000)) AS b FROM c)
SELECT cursor_id, make_timestamp(b) AS window_begin,
       make_timestamp(least(b + 7200000000, CAST({_CUT} AS BIGINT) * 1000000)) AS window_end
FROM w"""

FAN_OUT_WINDOWS_SQL = """
WITH w AS (SELECT DISTINCT window_begin, window_end FROM window_requests WHERE kind = 'global'),
a AS (SELECT DISTINCT airport FROM collector_cursors WHERE airport IS NOT NULL),
d AS (SELECT unnest(['arrival', 'departure']) AS direction)
SELECT airport, direction, window_begin, window_end FROM w, a, d"""

VALIDATE_AIRPORT_WINDOWS_SQL = """
SELECT request_id, CAST(floor(epoch(window_begin)) AS BIGINT) AS begin_epoch,
       CAST(floor(epoch(window_end)) AS BIGINT) AS end_epoch,
       CASE WHEN direction IS NULL OR direction NOT IN ('arrival', 'departure') THEN 'invalid_direction'
            WHEN window_begin > window_end THEN 'begin_after_end'
            WHEN epoch_us(window_end) - epoch_us(window_begin) > 604800000000 THEN 'span_too_long'
            WHEN window_begin > requested_at THEN 'begin_in_future'
       END AS error
FROM window_requests WHERE kind = 'airport'"""

VALIDATE_GLOBAL_WINDOWS_SQL = """
SELECT request_id, CAST(floor(epoch(window_begin)) AS BIGINT) AS begin_epoch,
       CAST(floor(epoch(window_end)) AS BIGINT) AS end_epoch,
       CASE WHEN window_begin > window_end THEN 'begin_after_end'
            WHEN epoch_us(window_end) - epoch_us(window_begin) > 7200000000 THEN 'span_too_long'
       END AS error
FROM window_requests WHERE kind = 'global'"""

LOCAL_TO_EPOCH_SQL = """
SELECT request_id,
       CAST(floor(epoch(timezone('America/Sao_Paulo', CAST(date_trunc('second', timezone('UTC', window_begin)) AS TIMESTAMP)))) AS BIGINT) AS begin_epoch,
       CAST(floor(epoch(timezone('America/Sao_Paulo', CAST(date_trunc('second', timezone('UTC', window_end)) AS TIMESTAMP)))) AS BIGINT) AS end_epoch
FROM window_requests"""

_SEARCH_ERROR = """
       CASE WHEN return_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date > return_date
                 THEN 'departure_after_return'
            WHEN from_airport_iata = to_airport_iata THEN 'same_origin_destination'
       END"""

VALIDATE_SEARCHES_SQL = f"SELECT search_id, {_SEARCH_ERROR} AS error FROM search_requests"

_NORMALIZED = """from_airport_iata, to_airport_iata,
       strftime(departure_date, '%Y-%m-%d') AS departure_date, strftime(return_date, '%Y-%m-%d') AS return_date,
       CAST(coalesce(adults, 1) AS INTEGER) AS adults, CAST(coalesce(children, 0) AS INTEGER) AS children,
       CAST(coalesce(infants, 0) AS INTEGER) AS infants"""

NORMALIZE_SEARCHES_SQL = f"SELECT search_id, {_NORMALIZED} FROM search_requests"

ZIP_SEARCH_BATCHES_SQL = """
WITH b AS (
  SELECT * FROM search_batches
  WHERE len(from_airports) = len(to_airports) AND len(from_airports) = len(departure_dates)
    AND len(from_airports) = len(return_dates) AND len(from_airports) = len(adults)
    AND len(from_airports) = len(children) AND len(from_airports) = len(infants)
), p AS (SELECT b.*, unnest(generate_series(1, len(from_airports))) AS i FROM b WHERE len(from_airports) > 0)
SELECT batch_id, CAST(i - 1 AS INTEGER) AS pos, from_airports[i] AS from_airport_iata,
       to_airports[i] AS to_airport_iata, departure_dates[i] AS departure_date,
       return_dates[i] AS return_date, adults[i] AS adults, children[i] AS children, infants[i] AS infants
FROM p"""

SEARCH_PLAN_SQL = f"""
WITH z AS ({ZIP_SEARCH_BATCHES_SQL})
SELECT batch_id, pos, {_NORMALIZED}, {_SEARCH_ERROR} AS error FROM z"""

SEARCH_DEMAND_SQL = """
WITH s AS (
  SELECT upper(trim(from_airport_iata)) AS from_iata, upper(trim(to_airport_iata)) AS to_iata,
         departure_date, return_date, coalesce(adults, 1) + coalesce(children, 0) + coalesce(infants, 0) AS p
  FROM search_requests
)
SELECT from_iata, to_iata, CAST(date_trunc('month', departure_date) AS DATE) AS travel_month,
       count(*) AS searches, count(return_date) AS round_trips, CAST(sum(p) AS BIGINT) AS passengers
FROM s WHERE departure_date IS NOT NULL AND from_iata IS NOT NULL AND to_iata IS NOT NULL AND from_iata <> to_iata
GROUP BY ALL"""
