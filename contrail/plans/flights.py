"""Queries over landed flight-tracking records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import ascii_lower

from contrail.operators import flights as fl
from contrail.operators import traffic as tr
from contrail.operators.upsert import compact_flights, compaction_report, merge_landings, read_flights
from contrail.plans import sql as sq
from contrail.plans.defaults import AS_OF
from contrail.session import run_folder
from contrail.sinks.parquet import write_parquet
from contrail.sources.flights import is_unparsable, record_columns
from contrail.sources.tables import read_table

SIGHTINGS = "flight_sightings"


def sightings(spark: SparkSession, root: str) -> DataFrame:
    """The landed flight-tracking records."""
    return read_table(spark, root, SIGHTINGS)


def deduped(spark: SparkSession, root: str) -> DataFrame:
    """One record per aircraft and take-off, the best landed version."""
    return fl.dedup_flights(sightings(spark, root))


def flights_clean(spark: SparkSession, root: str, tz: str = "UTC", output: str | None = None) -> DataFrame:
    """Clean every landed record and replace the output folder with Snappy Parquet."""
    out = output or run_folder(spark, "flights_clean")
    write_parquet(fl.clean_flights(record_columns(sightings(spark, root)), tz), out)
    return spark.read.parquet(out)


def flights_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One record per aircraft and take-off."""
    return deduped(spark, root)


def settled_flights(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Records that took off before the settling cutoff."""
    return fl.settled_only(sightings(spark, root), as_of)


def null_callsign_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of records without a callsign."""
    return fl.null_count(sightings(spark, root), "callsign")


def flight_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts per landing date.

    Rows are first combined per ``(landing date, flight key)``, which both
    counts repeats and shrinks the data before the per-date aggregate.
    """
    s = sightings(spark, root)
    cs = F.col("callsign")
    per_key = s.groupBy("extracted_at", ascii_lower("icao24").alias("k1"), F.col("firstSeen").alias("k2")).agg(
        F.count("*").alias("rows"),
        F.count_if(is_unparsable()).alias("unparsable"),
        F.count_if(cs.isNull()).alias("null_callsign"),
        F.count_if(cs.isNotNull() & (F.trim(cs) == "")).alias("blank_callsign"),
        F.count_if(F.col("estDepartureAirport").isNull()).alias("null_departure"),
        F.count_if(F.col("estArrivalAirport").isNull()).alias("null_arrival"),
        F.count_if(F.col("lastSeen") < F.col("firstSeen")).alias("negative_duration"),
    )
    keyed = F.col("k1").isNotNull() & F.col("k2").isNotNull()
    return per_key.groupBy("extracted_at").agg(
        F.sum("rows").cast("long").alias("records"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("unparsable", "null_callsign", "blank_callsign", "null_departure", "null_arrival", "negative_duration")],
        F.sum(F.when(keyed, F.col("rows") - 1).otherwise(0)).cast("long").alias("repeated"),
    )


def quarantine_flight_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Label every record; accepted rows go to ``clean/``, the rest to ``quarantine/``."""
    out = output or run_folder(spark, "quarantine_flight_records")
    labelled = fl.label_quarantine(sightings(spark, root))
    write_parquet(labelled.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_parquet(labelled.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    accepted = spark.read.parquet(f"{out}/clean").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(f"{out}/quarantine"))


def route_daily_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights and distinct aircraft per UTC day and estimated route."""
    return tr.route_daily_flights(deduped(spark, root))


def airline_daily_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights and distinct callsigns per UTC day and callsign airline prefix."""
    return tr.airline_daily_flights(deduped(spark, root))


def airport_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures and arrivals per airport from distinct flights."""
    return tr.airport_daily_traffic(deduped(spark, root))


def callsign_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each callsign was first and last seen flying, and how often."""
    return tr.callsign_last_seen(deduped(spark, root))


def discontinued_callsigns(spark: SparkSession, root: str, as_of=AS_OF, recent_days: int = 14,
                           history_days: int = 60, min_flights: int = 5) -> DataFrame:
    """Callsigns that flew regularly before a recent period and not during it."""
    return tr.discontinued_callsigns(deduped(spark, root), as_of, recent_days, history_days, min_flights)


def new_callsigns(spark: SparkSession, root: str, as_of=AS_OF, recent_days: int = 14) -> DataFrame:
    """Callsigns first seen flying within the recent period."""
    return tr.new_callsigns(deduped(spark, root), as_of, recent_days)


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with the same aircraft's next flight and the ground time between."""
    return tr.aircraft_rotations(deduped(spark, root))


def aircraft_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Ground time per airport between an aircraft's arrival and next departure there."""
    return tr.aircraft_turnarounds(aircraft_rotations(spark, root))


def flight_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flight time count, mean, deviation and extremes per estimated route."""
    return tr.flight_duration_stats(deduped(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile flight time per estimated route."""
    return tr.approx_duration_quantiles(deduped(spark, root))


def approx_distinct_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft departing each airport per UTC day (HLL sketch)."""
    return tr.approx_distinct_aircraft(sightings(spark, root))


def aircraft_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Flights, airborne hours and airline prefixes per aircraft and take-off day."""
    return tr.aircraft_daily_utilization(deduped(spark, root))


def late_landed_flights(spark: SparkSession, root: str, late_days: int = 6) -> DataFrame:
    """How many days after take-off records land, per take-off date, to tune the settling lag."""
    return tr.late_landed_flights(sightings(spark, root), late_days)


def top_callsigns(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Callsigns with the most records, every tie at the cut included."""
    return tr.top_callsigns(sightings(spark, root), k)


# Plain-SQL statements of the same results over the stored tables.

FLIGHTS_DEDUP_SQL = f"WITH {sq.DEDUPLICATED_FLIGHTS} SELECT * FROM flights_dedup"

SETTLED_FLIGHTS_SQL = f"SELECT * FROM flight_sightings WHERE firstSeen < {sq.CUTOFF}"

NULL_CALLSIGN_COUNT_SQL = "SELECT count(*) FILTER (WHERE callsign IS NULL) AS cnt FROM flight_sightings"

FLIGHTS_CLEAN_SQL = f"""
SELECT icao24, {sq.utc_text('firstSeen')} AS firstSeen, estDepartureAirport,
       {sq.utc_text('lastSeen')} AS lastSeen, estArrivalAirport, trim(callsign) AS callsign,
       estDepartureAirportHorizDistance, estDepartureAirportVertDistance,
       estArrivalAirportHorizDistance, estArrivalAirportVertDistance,
       departureAirportCandidatesCount, arrivalAirportCandidatesCount,
       substr(trim(callsign), 1, 3) AS airlineIcao
FROM flight_sightings"""

FLIGHT_QUALITY_REPORT_SQL = f"""
SELECT extracted_at,
       count(*) AS records,
       count(*) FILTER (WHERE {sq.ALL_FIELDS_NULL}) AS unparsable,
       count(*) FILTER (WHERE callsign IS NULL) AS null_callsign,
       count(*) FILTER (WHERE callsign IS NOT NULL AND trim(callsign) = '') AS blank_callsign,
       count(*) FILTER (WHERE estDepartureAirport IS NULL) AS null_departure,
       count(*) FILTER (WHERE estArrivalAirport IS NULL) AS null_arrival,
       count(*) FILTER (WHERE lastSeen < firstSeen) AS negative_duration,
       count(*)
         - count(DISTINCT CASE WHEN icao24 IS NOT NULL AND firstSeen IS NOT NULL
                               THEN lower(icao24) || '|' || CAST(firstSeen AS VARCHAR) END)
         - count(*) FILTER (WHERE icao24 IS NULL OR firstSeen IS NULL) AS repeated
FROM flight_sightings GROUP BY extracted_at"""

QUARANTINE_FLIGHT_RECORDS_SQL = f"""
SELECT source_file, icao24, firstSeen, lastSeen, callsign,
       CASE WHEN {sq.ALL_FIELDS_NULL} THEN 'unparsable'
            WHEN icao24 IS NULL OR firstSeen IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(icao24, '[0-9A-Fa-f]{{6}}') THEN 'bad_icao24'
            WHEN lastSeen IS NOT NULL AND lastSeen < firstSeen THEN 'negative_duration'
       END AS reason
FROM flight_sightings"""

ROUTE_DAILY_FLIGHTS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT {sq.utc_date('firstSeen')} AS flight_date, estDepartureAirport, estArrivalAirport,
       count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM flights_dedup WHERE estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL
GROUP BY ALL"""

AIRLINE_DAILY_FLIGHTS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT {sq.utc_date('firstSeen')} AS flight_date, substr(callsign, 1, 3) AS airlineIcao,
       count(*) AS flights, count(DISTINCT callsign) AS callsigns
FROM flights_dedup WHERE callsign IS NOT NULL AND callsign <> ''
GROUP BY ALL"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS},
ev AS (
  SELECT {sq.utc_date('firstSeen')} AS traffic_date, estDepartureAirport AS airport, 1 AS dep, 0 AS arr
  FROM flights_dedup WHERE estDepartureAirport IS NOT NULL
  UNION ALL
  SELECT {sq.utc_date('lastSeen')}, estArrivalAirport, 0, 1
  FROM flights_dedup WHERE estArrivalAirport IS NOT NULL AND lastSeen IS NOT NULL
)
SELECT traffic_date, airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM ev GROUP BY ALL"""

CALLSIGN_LAST_SEEN_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT callsign, count(*) AS flights, {sq.epoch_ts('min(firstSeen)')} AS first_seen,
       {sq.epoch_ts('max(firstSeen)')} AS last_seen,
       count(DISTINCT {sq.utc_date('firstSeen')}) AS days_seen
FROM flights_dedup WHERE callsign IS NOT NULL AND callsign <> '' GROUP BY callsign"""

DISCONTINUED_CALLSIGNS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT callsign,
       count(*) FILTER (WHERE firstSeen >= {sq.CUTOFF - 60 * 86400} AND firstSeen < {sq.CUTOFF - 14 * 86400}) AS flights_before,
       {sq.epoch_ts(f'max(firstSeen) FILTER (WHERE firstSeen < {sq.CUTOFF - 14 * 86400})')} AS last_seen
FROM flights_dedup WHERE callsign IS NOT NULL AND callsign <> ''
GROUP BY callsign
HAVING flights_before >= 5
   AND count(*) FILTER (WHERE firstSeen >= {sq.CUTOFF - 14 * 86400} AND firstSeen < {sq.CUTOFF}) = 0"""

NEW_CALLSIGNS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT callsign, {sq.epoch_ts('min(firstSeen)')} AS first_seen,
       count(*) FILTER (WHERE firstSeen < {sq.CUTOFF}) AS flights
FROM flights_dedup WHERE callsign IS NOT NULL AND callsign <> ''
GROUP BY callsign
HAVING min(firstSeen) >= {sq.CUTOFF - 14 * 86400} AND min(firstSeen) < {sq.CUTOFF}"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT icao24, firstSeen, callsign, estArrivalAirport,
       lead(firstSeen) OVER w AS next_firstSeen,
       lead(callsign) OVER w AS next_callsign,
       lead(estDepartureAirport) OVER w AS next_estDepartureAirport,
       lead(firstSeen) OVER w - lastSeen AS ground_seconds
FROM flights_dedup WINDOW w AS (PARTITION BY icao24 ORDER BY firstSeen)"""

AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH r AS ({AIRCRAFT_ROTATIONS_SQL})
SELECT estArrivalAirport AS airport, count(*) AS turnarounds, avg(ground_seconds) AS avg_ground_seconds,
       min(ground_seconds) AS min_ground_seconds, max(ground_seconds) AS max_ground_seconds
FROM r WHERE estArrivalAirport IS NOT NULL AND estArrivalAirport = next_estDepartureAirport
  AND ground_seconds BETWEEN 0 AND 86400
GROUP BY estArrivalAirport"""

FLIGHT_DURATION_STATS_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT estDepartureAirport, estArrivalAirport, count(*) AS flights,
       avg(lastSeen - firstSeen) AS avg_seconds, stddev_samp(lastSeen - firstSeen) AS stddev_seconds,
       min(lastSeen - firstSeen) AS min_seconds, max(lastSeen - firstSeen) AS max_seconds
FROM flights_dedup
WHERE estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL AND lastSeen >= firstSeen
GROUP BY ALL"""

LATE_LANDED_FLIGHTS_SQL = f"""
SELECT {sq.utc_date('firstSeen')} AS flight_date, count(*) AS records,
       count(*) FILTER (WHERE extracted_at - {sq.utc_date('firstSeen')} > 6) AS late_records,
       count(*) FILTER (WHERE extracted_at - {sq.utc_date('firstSeen')} <= 4) AS settled_by_4,
       CAST(max(extracted_at - {sq.utc_date('firstSeen')}) AS INTEGER) AS max_lag_days
FROM flight_sightings WHERE firstSeen IS NOT NULL GROUP BY 1"""

TOP_CALLSIGNS_SQL = """
WITH c AS (
  SELECT trim(callsign) AS callsign, count(*) AS records FROM flight_sightings
  WHERE trim(callsign) <> '' GROUP BY 1
), r AS (SELECT callsign, records, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS records_rank FROM c)
SELECT * FROM r WHERE records_rank <= 100"""

AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
WITH {sq.DEDUPLICATED_FLIGHTS}
SELECT icao24, {sq.utc_date('firstSeen')} AS flight_date, count(*) AS flights,
       sum(lastSeen - firstSeen) / 3600.0 AS airborne_hours,
       list_sort(coalesce(list(DISTINCT substr(callsign, 1, 3)) FILTER (WHERE callsign <> ''), [])) AS airlines
FROM flights_dedup WHERE lastSeen IS NOT NULL AND lastSeen >= firstSeen
GROUP BY ALL"""


def flights_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge every landing date's records into a keyed flight table, in one pass."""
    table = output or run_folder(spark, "flights_upsert")
    merge_landings(table, sightings(spark, root))
    return read_flights(spark, table)


def flight_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landing date, rewrite the table as a base by take-off date, and report both per date."""
    table = run_folder(spark, "flight_table")
    merge_landings(table, sightings(spark, root))
    compact_flights(spark, table)
    return compaction_report(spark, table)


FLIGHT_TABLE_COMPACTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT lower(icao24) AS icao24, firstSeen, extracted_at FROM flight_sightings
  WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL
)
SELECT {sq.utc_date('firstSeen')} AS flight_date, count(*) AS delta_rows, count(DISTINCT (icao24, firstSeen)) AS base_rows,
       count(*) - count(DISTINCT (icao24, firstSeen)) AS replaced_rows, min(extracted_at) AS first_landed, max(extracted_at) AS last_landed
FROM d GROUP BY 1"""
