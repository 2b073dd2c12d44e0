"""Queries on when flights are operated and when they were collected."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import schedules as sc
from contrail.plans import sql as sq
from contrail.plans.flights import deduped, sightings
from contrail.sources.tables import read_table

COLLECTED_FROM = _dt.date(2024, 1, 1)


def flight_operating_periods(spark: SparkSession, root: str, max_gap_days: int = 14) -> DataFrame:
    """When, on which weekdays and on which route each callsign was operated."""
    return sc.flight_operating_periods(deduped(spark, root), max_gap_days)


def flight_collection_gaps(spark: SparkSession, root: str, start_date=COLLECTED_FROM) -> DataFrame:
    """Days that each airport collector passed without landing a flight."""
    return sc.flight_collection_gaps(read_table(spark, root, "collector_cursors"), sightings(spark, root), start_date)


def retimed_flights(spark: SparkSession, root: str, change_cost: int = 720) -> DataFrame:
    """Periods in which each callsign left an airport at one usual time of day."""
    return sc.retimed_flights(deduped(spark, root), change_cost)


# Plain-SQL statements of the same results over the stored tables.

FLIGHT_OPERATING_PERIODS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS},
f AS (SELECT *, {sq.utc_date("firstSeen")} AS day FROM flights_dedup WHERE callsign <> ''),
marked AS (SELECT *, CASE WHEN day - lag(day) OVER w > 14 THEN 1 ELSE 0 END AS begins FROM f
           WINDOW w AS (PARTITION BY callsign ORDER BY firstSeen, icao24)),
p AS (SELECT *, sum(begins) OVER (PARTITION BY callsign ORDER BY firstSeen, icao24) AS period FROM marked),
dep AS (SELECT callsign, period, estDepartureAirport AS a, row_number() OVER (PARTITION BY callsign, period ORDER BY count(*) DESC, estDepartureAirport) AS r
        FROM p WHERE estDepartureAirport IS NOT NULL GROUP BY 1, 2, 3),
arr AS (SELECT callsign, period, estArrivalAirport AS a, row_number() OVER (PARTITION BY callsign, period ORDER BY count(*) DESC, estArrivalAirport) AS r
        FROM p WHERE estArrivalAirport IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.callsign, min(day) AS first_day, max(day) AS last_day, count(*) AS flights, list_sort(list(DISTINCT isodow(day))) AS weekdays,
       any_value(dep.a) AS departure_icao, any_value(arr.a) AS arrival_icao
FROM p LEFT JOIN dep ON dep.callsign = p.callsign AND dep.period = p.period AND dep.r = 1
LEFT JOIN arr ON arr.callsign = p.callsign AND arr.period = p.period AND arr.r = 1
GROUP BY p.callsign, p.period"""

FLIGHT_COLLECTION_GAPS_SQL = f"""
WITH c AS (SELECT airport, direction, CAST(max(cursor_at) AS DATE) AS until FROM collector_cursors
           WHERE kind = 'airport' AND airport IS NOT NULL AND direction IN ('arrival', 'departure') GROUP BY 1, 2),
calendar AS (SELECT airport, direction, CAST(unnest(generate_series(DATE '{COLLECTED_FROM}', until - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM c),
covered AS (SELECT DISTINCT airport, direction, {sq.utc_date("CASE direction WHEN 'departure' THEN firstSeen ELSE lastSeen END")} AS day FROM flight_sightings),
missing AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY airport, direction ORDER BY day) AS INTEGER) AS run
            FROM calendar ANTI JOIN covered USING (airport, direction, day))
SELECT airport, direction, min(day) AS gap_begin, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM missing GROUP BY airport, direction, run"""
