"""Traffic analytics over de-duplicated flights.

Inputs are rows of :func:`contrail.operators.flights.dedup_flights` unless a
function says it reads raw records.  Dates are UTC calendar dates derived
from epoch seconds, so results do not depend on the session time zone.
Every aggregate combines rows on the map side, so a hot airport or callsign
is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import ascii_lower

from contrail.functions.time import SECONDS_PER_DAY, epoch_utc_date, settle_cutoff_epoch
from contrail.operators.sequences import with_next


def _nonempty_callsign(df: DataFrame, c: str = "callsign") -> DataFrame:
    return df.where(F.col(c).isNotNull() & (F.col(c) != ""))


def route_daily_flights(flights: DataFrame) -> DataFrame:
    """Flights and distinct aircraft per UTC day and estimated route."""
    return (
        flights.where(F.col("estDepartureAirport").isNotNull() & F.col("estArrivalAirport").isNotNull())
        .groupBy(epoch_utc_date("firstSeen").alias("flight_date"), "estDepartureAirport", "estArrivalAirport")
        .agg(F.count("*").alias("flights"), F.countDistinct("icao24").alias("aircraft"))
    )


def airline_daily_flights(flights: DataFrame) -> DataFrame:
    """Flights and distinct callsigns per UTC day and callsign prefix."""
    return (
        _nonempty_callsign(flights)
        .groupBy(epoch_utc_date("firstSeen").alias("flight_date"),
                 F.substring("callsign", 1, 3).alias("airlineIcao"))
        .agg(F.count("*").alias("flights"), F.countDistinct("callsign").alias("callsigns"))
    )


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures (by take-off date) and arrivals (by landing date) per airport.

    Each flight emits up to two events in one pass; one aggregate counts both.
    """
    events = F.array(
        F.struct(
            F.col("estDepartureAirport").alias("airport"),
            epoch_utc_date("firstSeen").alias("traffic_date"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.when(F.col("lastSeen").isNotNull(), F.col("estArrivalAirport")).alias("airport"),
            epoch_utc_date("lastSeen").alias("traffic_date"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    return (
        flights.select(F.inline(events))
        .where(F.col("airport").isNotNull())
        .groupBy("traffic_date", "airport")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )


def callsign_last_seen(flights: DataFrame) -> DataFrame:
    """Per callsign: flights, first and last take-off, distinct flying days."""
    return (
        _nonempty_callsign(flights)
        .groupBy("callsign")
        .agg(
            F.count("*").alias("flights"),
            F.timestamp_seconds(F.min("firstSeen")).alias("first_seen"),
            F.timestamp_seconds(F.max("firstSeen")).alias("last_seen"),
            F.countDistinct(epoch_utc_date("firstSeen")).alias("days_seen"),
        )
    )


def discontinued_callsigns(
    flights: DataFrame, as_of, recent_days: int = 14, history_days: int = 60, min_flights: int = 5
) -> DataFrame:
    """Callsigns that flew at least ``min_flights`` times in the earlier period
    and not at all in the recent period before the settling cutoff."""
    cutoff = settle_cutoff_epoch(as_of)
    recent = cutoff - recent_days * SECONDS_PER_DAY
    earlier = cutoff - history_days * SECONDS_PER_DAY
    t = F.col("firstSeen")
    return (
        _nonempty_callsign(flights.where((t >= earlier) & (t < cutoff)))
        .groupBy("callsign")
        .agg(
            F.count_if(t < recent).alias("flights_before"),
            F.count_if(t >= recent).alias("flights_recent"),
            F.max(F.when(t < recent, t)).alias("last_before"),
        )
        .where((F.col("flights_before") >= min_flights) & (F.col("flights_recent") == 0))
        .select("callsign", "flights_before", F.timestamp_seconds("last_before").alias("last_seen"))
    )


def new_callsigns(flights: DataFrame, as_of, recent_days: int = 14) -> DataFrame:
    """Callsigns whose first take-off ever lies in the recent period."""
    cutoff = settle_cutoff_epoch(as_of)
    recent = cutoff - recent_days * SECONDS_PER_DAY
    t = F.col("firstSeen")
    return (
        _nonempty_callsign(flights)
        .groupBy("callsign")
        .agg(F.min(t).alias("first"), F.count_if(t < cutoff).alias("flights"))
        .where((F.col("first") >= recent) & (F.col("first") < cutoff))
        .select("callsign", F.timestamp_seconds("first").alias("first_seen"), "flights")
    )


def aircraft_rotations(flights: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Each flight paired with the same aircraft's next flight and ground time.

    The next flight is looked up per aircraft and week of take-off, bridged
    across weeks (:func:`contrail.operators.sequences.with_next`), so an
    address shared by many flights does not load one task.
    """
    bucket = F.floor(F.col("firstSeen") / (bucket_days * SECONDS_PER_DAY))
    paired = with_next(flights, "icao24", ["firstSeen"], ["callsign", "estDepartureAirport"], bucket, "n")
    return paired.select(
        "icao24",
        "firstSeen",
        "callsign",
        "estArrivalAirport",
        F.col("n.firstSeen").alias("next_firstSeen"),
        F.col("n.callsign").alias("next_callsign"),
        F.col("n.estDepartureAirport").alias("next_estDepartureAirport"),
        (F.col("n.firstSeen") - F.col("lastSeen")).alias("ground_seconds"),
    )


def aircraft_turnarounds(rotations: DataFrame, max_ground_seconds: int = 86_400) -> DataFrame:
    """Ground time per airport of consecutive flights arriving at and leaving it."""
    g = F.col("ground_seconds")
    return (
        rotations.where(
            F.col("estArrivalAirport").isNotNull()
            & (F.col("estArrivalAirport") == F.col("next_estDepartureAirport"))
            & g.between(0, max_ground_seconds)
        )
        .groupBy(F.col("estArrivalAirport").alias("airport"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.avg(g).alias("avg_ground_seconds"),
            F.min(g).alias("min_ground_seconds"),
            F.max(g).alias("max_ground_seconds"),
        )
    )


def _durations(flights: DataFrame) -> DataFrame:
    return flights.where(
        F.col("estDepartureAirport").isNotNull()
        & F.col("estArrivalAirport").isNotNull()
        & F.col("lastSeen").isNotNull()
        & (F.col("lastSeen") >= F.col("firstSeen"))
    ).withColumn("duration", F.col("lastSeen") - F.col("firstSeen"))


def flight_duration_stats(flights: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and extremes of flight time per route."""
    d = F.col("duration")
    return (
        _durations(flights)
        .groupBy("estDepartureAirport", "estArrivalAirport")
        .agg(
            F.count("*").alias("flights"),
            F.avg(d).alias("avg_seconds"),
            F.stddev_samp(d).alias("stddev_seconds"),
            F.min(d).alias("min_seconds"),
            F.max(d).alias("max_seconds"),
        )
    )


def approx_duration_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of flight time per route.

    ``percentile_approx`` keeps a bounded quantile summary per route, merged
    across tasks; its rank error is at most ``1/accuracy`` of the route's
    flights, so routes with fewer flights than ``accuracy`` are exact.
    """
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        _durations(flights)
        .groupBy("estDepartureAirport", "estArrivalAirport")
        .agg(F.count("*").alias("flights"), q.alias("q"))
        .select(
            "estDepartureAirport",
            "estArrivalAirport",
            "flights",
            F.get("q", 0).cast("double").alias("p50_seconds"),
            F.get("q", 1).cast("double").alias("p90_seconds"),
        )
    )


def approx_distinct_aircraft(records: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct aircraft departing each airport per UTC day.

    An HLL sketch per group (about 1.6 % standard error at ``lg_config_k``
    12); small groups are held as exact coupon lists inside the sketch.
    Sketches merge across tasks, so a hot airport costs one small sketch per
    map task.
    """
    return (
        records.where(
            F.col("estDepartureAirport").isNotNull()
            & F.col("icao24").isNotNull()
            & F.col("firstSeen").isNotNull()
        )
        .groupBy(F.col("estDepartureAirport").alias("airport"),
                 epoch_utc_date("firstSeen").alias("flight_date"))
        .agg(F.hll_sketch_agg(ascii_lower("icao24"), lg_config_k).alias("sketch"))
        .select("airport", "flight_date",
                F.hll_sketch_estimate("sketch").cast("double").alias("aircraft_estimate"))
    )


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Flights, airborne hours and airline prefixes per aircraft and take-off day."""
    prefix = F.substring("callsign", 1, 3)
    return (
        flights.where(F.col("lastSeen").isNotNull() & (F.col("lastSeen") >= F.col("firstSeen")))
        .groupBy("icao24", epoch_utc_date("firstSeen").alias("flight_date"))
        .agg(
            F.count("*").alias("flights"),
            (F.sum(F.col("lastSeen") - F.col("firstSeen")) / 3600.0).alias("airborne_hours"),
            F.array_sort(
                F.collect_set(F.when(F.col("callsign") != "", prefix))
            ).alias("airlines"),
        )
    )


def late_landed_flights(records: DataFrame, late_days: int = 6, settle_days: int = 4) -> DataFrame:
    """How many days after take-off records land, per UTC take-off date."""
    lag = F.datediff("extracted_at", "flight_date")
    return (
        records.where(F.col("firstSeen").isNotNull())
        .select(epoch_utc_date("firstSeen").alias("flight_date"), "extracted_at")
        .groupBy("flight_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag > late_days).alias("late_records"),
            F.count_if(lag <= settle_days).alias("settled_by_4"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def top_callsigns(records: DataFrame, k: int = 100) -> DataFrame:
    """Callsigns with the most records; every tie at the cut is included.

    The rank is computed from the histogram of record counts (one row per
    distinct count, which is small), not by sorting all callsigns in one task.
    """
    counts = (
        _nonempty_callsign(records.select(F.trim("callsign").alias("callsign")))
        .groupBy("callsign")
        .agg(F.count("*").alias("records"))
    )
    hist = counts.groupBy("records").agg(F.count("*").alias("n"))
    w = Window.orderBy(F.desc("records")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        "records",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("records_rank"),
    )
    # The cut: the smallest count whose rank is at most k.
    keep = ranked.where(F.col("records_rank") <= k)
    return counts.join(keep, "records").select("callsign", "records", "records_rank")
