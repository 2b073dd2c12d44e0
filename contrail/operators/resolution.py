"""Resolving offered legs to ICAO codes and matching them with flown flights.

Offers use IATA airport and airline codes; flight tracking uses ICAO codes
and radio callsigns.  The code-list dimensions bridge the two.  They are
small (one row per code in the world), so Catalyst's size-based broadcast
turns their joins into map-side lookups; beyond the broadcast threshold the
same plan runs as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import normalize_code, ascii_lower

from contrail.functions.time import SECONDS_PER_DAY, settle_cutoff_epoch
from contrail.operators.codelists import unique_code_map
from contrail.operators.offers import SEGMENT_COLUMNS

OFFERED_FLIGHT = ["airlineCode", "flightId", "departureAirportCode", "arrivalAirportCode"]


def _norm(c) -> Column:
    return normalize_code(c)


def flight_number(airline_code: Column, flight_id: Column) -> Column:
    """``flightId`` without its leading airline code and leading zeros.

    NULL when the id does not start with the airline code, or the number is
    empty or not all digits.
    """
    number = F.regexp_replace(F.substr(flight_id, F.length(airline_code) + 1), "^0+", "")
    return F.when(flight_id.startswith(airline_code) & number.rlike("^[0-9]+$"), number)


def expected_callsign(airline_icao: Column, airline_code: Column, flight_id: Column) -> Column:
    """Airline ICAO code plus the flight number; NULL when either is unknown."""
    return F.concat(airline_icao, flight_number(airline_code, flight_id))


def resolve_codes(segments: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``departureAirportIcao``, ``arrivalAirportIcao``, ``airlineIcao`` and
    ``expectedCallsign`` to every offered leg; the row count is unchanged.

    A code maps only when its dimension rows carry exactly one distinct ICAO
    code; missing and ambiguous codes give NULL.
    """
    airport_map = unique_code_map(airports)
    airline_map = unique_code_map(airlines)
    dep = airport_map.select(F.col("code").alias("_dep"), F.col("icao").alias("departureAirportIcao"))
    arr = airport_map.select(F.col("code").alias("_arr"), F.col("icao").alias("arrivalAirportIcao"))
    al = airline_map.select(F.col("code").alias("_al"), F.col("icao").alias("airlineIcao"))
    keyed = segments.select(
        "*",
        _norm("departureAirportCode").alias("_dk"),
        _norm("arrivalAirportCode").alias("_ak"),
        _norm("airlineCode").alias("_lk"),
    )
    joined = (
        keyed.join(dep, F.col("_dk") == F.col("_dep"), "left")
        .join(arr, F.col("_ak") == F.col("_arr"), "left")
        .join(al, F.col("_lk") == F.col("_al"), "left")
    )
    extra = [c for c in segments.columns if c not in SEGMENT_COLUMNS]
    return joined.select(
        *extra,
        *SEGMENT_COLUMNS,
        "departureAirportIcao",
        "arrivalAirportIcao",
        "airlineIcao",
        expected_callsign(F.col("airlineIcao"), F.col("airlineCode"), F.col("flightId")).alias(
            "expectedCallsign"
        ),
    )


def lookback_window(as_of, lookback_days: int) -> tuple[int, int]:
    """``[cutoff - lookback_days, cutoff)`` in epoch seconds."""
    cutoff = settle_cutoff_epoch(as_of)
    return cutoff - lookback_days * SECONDS_PER_DAY, cutoff


def offered_flights(resolved: DataFrame) -> DataFrame:
    """Distinct offered flights with their derived codes."""
    return resolved.select(
        *OFFERED_FLIGHT, "expectedCallsign", "departureAirportIcao", "arrivalAirportIcao"
    ).distinct()


def offer_history(resolved: DataFrame, records: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Recent sightings of every distinct offered flight and its status.

    A record matches an offered flight when its trimmed callsign is the
    expected callsign, it took off in the look-back window, and each of its
    estimated airports is NULL or the offered ICAO airport.  Records are
    first reduced to distinct ``(callsign, airports, aircraft, take-off)``
    so repeated landings cost nothing in the join, which is an equi-join on
    the callsign with the airport test as a residual condition.
    """
    lo, hi = lookback_window(as_of, lookback_days)
    offered = offered_flights(resolved)
    resolvable = (
        F.col("expectedCallsign").isNotNull()
        & F.col("departureAirportIcao").isNotNull()
        & F.col("arrivalAirportIcao").isNotNull()
    )
    sightings = (
        records.where((F.col("firstSeen") >= lo) & (F.col("firstSeen") < hi))
        .select(
            F.trim("callsign").alias("cs"),
            F.col("estDepartureAirport").alias("dep"),
            F.col("estArrivalAirport").alias("arr"),
            ascii_lower("icao24").alias("aircraft"),
            F.col("firstSeen").alias("t"),
        )
        .where(F.col("cs").isNotNull() & (F.col("cs") != ""))
        .distinct()
    )
    cond = (
        resolvable
        & (F.col("cs") == F.col("expectedCallsign"))
        & (F.col("dep").isNull() | (F.col("dep") == F.col("departureAirportIcao")))
        & (F.col("arr").isNull() | (F.col("arr") == F.col("arrivalAirportIcao")))
    )
    counted = (
        offered.join(sightings, cond, "left")
        .groupBy(*offered.columns)
        .agg(F.count_distinct("aircraft", "t").alias("sightings"), F.max("t").alias("last_t"))
    )
    return counted.select(
        *OFFERED_FLIGHT,
        "expectedCallsign",
        "sightings",
        F.timestamp_seconds("last_t").alias("last_seen"),
        F.when(~resolvable, "unresolved").when(F.col("sightings") > 0, "seen").otherwise("not_seen").alias("status"),
    )


def unflown_offers(resolved: DataFrame, history: DataFrame) -> DataFrame:
    """Offered legs whose flight has status ``not_seen``."""
    not_seen = history.where(F.col("status") == "not_seen").select(*OFFERED_FLIGHT)
    return resolved.join(not_seen, OFFERED_FLIGHT, "left_semi").select(
        "id_number", "departureAirportCode", "departureDate", "arrivalAirportCode",
        "arrivalDate", "airlineCode", "flightId", "expectedCallsign",
    )


def offered_vs_flown_by_airline(history: DataFrame) -> DataFrame:
    """Per airline: offered flights and how many were seen, not seen, unresolved."""
    s = F.col("status")
    return (
        history.groupBy("airlineCode")
        .agg(
            F.count("*").alias("offered"),
            F.count_if(s == "seen").alias("seen"),
            F.count_if(s == "not_seen").alias("not_seen"),
            F.count_if(s == "unresolved").alias("unresolved"),
        )
        .select(
            "*",
            (F.col("not_seen") / F.nullif(F.col("seen") + F.col("not_seen"), F.lit(0))).alias(
                "not_seen_share"
            ),
        )
    )


def route_supply_vs_offers(resolved: DataFrame, records: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Distinct flown and offered callsigns per ICAO airport pair, and their overlap.

    Both sides are reduced to distinct ``(pair, callsign)`` and combined by
    one aggregate, with no join.
    """
    lo, hi = lookback_window(as_of, lookback_days)
    cs = F.trim("callsign")
    flown = records.where(
        (F.col("firstSeen") >= lo) & (F.col("firstSeen") < hi)
        & F.col("estDepartureAirport").isNotNull() & F.col("estArrivalAirport").isNotNull()
        & cs.isNotNull() & (cs != "")
    ).select(
        F.col("estDepartureAirport").alias("departure_icao"),
        F.col("estArrivalAirport").alias("arrival_icao"),
        cs.alias("cs"),
        F.lit(1).alias("flown"),
        F.lit(0).alias("offered"),
    )
    offered = resolved.where(
        F.col("expectedCallsign").isNotNull()
        & F.col("departureAirportIcao").isNotNull()
        & F.col("arrivalAirportIcao").isNotNull()
    ).select(
        F.col("departureAirportIcao").alias("departure_icao"),
        F.col("arrivalAirportIcao").alias("arrival_icao"),
        F.col("expectedCallsign").alias("cs"),
        F.lit(0).alias("flown"),
        F.lit(1).alias("offered"),
    )
    per_callsign = (
        flown.unionByName(offered)
        .groupBy("departure_icao", "arrival_icao", "cs")
        .agg(F.max("flown").alias("f"), F.max("offered").alias("o"))
    )
    return per_callsign.groupBy("departure_icao", "arrival_icao").agg(
        F.sum("f").cast("long").alias("flown_callsigns"),
        F.sum("o").cast("long").alias("offered_callsigns"),
        F.sum(F.col("f") * F.col("o")).cast("long").alias("in_both"),
    )


def offer_schedule_check(resolved: DataFrame, flights: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Offered legs against the hours their callsign actually departs.

    For every resolved leg with a departure time, ``flown_hours`` lists the
    distinct UTC hours at which de-duplicated flights with the expected
    callsign took off from the offered departure airport (or an unknown
    one) in the look-back window; ``matches`` says whether the offered UTC
    hour is among them, NULL when the callsign was not seen there at all.
    Flown hours are reduced to one row per callsign, airport and hour before
    the join, so the join side is bounded by 24 hours per route.
    """
    lo, hi = lookback_window(as_of, lookback_days)
    hours = (
        flights.where((F.col("firstSeen") >= lo) & (F.col("firstSeen") < hi)
                      & F.col("callsign").isNotNull() & (F.col("callsign") != ""))
        .select(
            F.col("callsign").alias("cs"),
            F.col("estDepartureAirport").alias("dep"),
            (F.floor(F.col("firstSeen") / 3600) % 24).cast("int").alias("hour"),
        )
        .distinct()
    )
    legs = resolved.where(
        F.col("expectedCallsign").isNotNull() & F.col("departureAirportIcao").isNotNull()
        & F.col("departureDate").isNotNull()
    ).select(
        "id_number", "flightId", "departureAirportCode", "departureDate", "expectedCallsign",
        "departureAirportIcao",
        (F.floor(F.unix_seconds("departureDate") / 3600) % 24).cast("int").alias("offered_hour"),
    )
    key = ["id_number", "flightId", "departureAirportCode", "departureDate", "expectedCallsign",
           "departureAirportIcao", "offered_hour"]
    distinct_legs = legs.select(*key).distinct()
    cond = (F.col("cs") == F.col("expectedCallsign")) & (
        F.col("dep").isNull() | (F.col("dep") == F.col("departureAirportIcao"))
    )
    flown = distinct_legs.join(hours, cond, "left").groupBy(*key).agg(F.array_sort(F.collect_set("hour")).alias("hours"))
    return flown.withColumn("flown_hours", F.when(F.size("hours") > 0, F.col("hours"))).select(
        "id_number", "flightId", "departureAirportCode", "departureDate", "expectedCallsign", "offered_hour",
        "flown_hours",
        F.when(F.col("flown_hours").isNotNull(), F.array_contains("flown_hours", F.col("offered_hour"))).alias("matches"),
    )


def infer_airline_codes(resolved: DataFrame, records: DataFrame, airlines: DataFrame) -> DataFrame:
    """ICAO codes that offered airlines without a unique one seem to fly under.

    An open flight is an offered flight number of such an airline between two
    known airports.  A callsign of three characters and that number, seen on
    just that route, speaks for the three characters as the airline's code.
    The code that most open flights speak for is chosen, unless two tie.
    """
    route = ["number", "dep", "arr"]
    open_flights = resolved.where(
        F.col("airlineIcao").isNull() & F.col("departureAirportIcao").isNotNull() & F.col("arrivalAirportIcao").isNotNull()
    ).select(
        _norm("airlineCode").alias("airline_iata"),
        flight_number(F.col("airlineCode"), F.col("flightId")).alias("number"),
        F.col("departureAirportIcao").alias("dep"),
        F.col("arrivalAirportIcao").alias("arr"),
    ).where("number IS NOT NULL").distinct()
    cs = F.trim("callsign")
    flown = records.select(
        F.substring(cs, 1, 3).alias("candidate_icao"), F.substr(cs, F.lit(4)).alias("number"),
        F.col("estDepartureAirport").alias("dep"), F.col("estArrivalAirport").alias("arr"),
    ).where("dep IS NOT NULL AND arr IS NOT NULL AND number <> ''").distinct()
    support = open_flights.join(flown, route).groupBy("airline_iata", "candidate_icao").agg(F.count("*").alias("flights"))
    candidates = Window.partitionBy("airline_iata")
    most = F.max("flights").over(candidates)
    support = support.withColumn("leads", F.col("flights") == most)
    known = airlines.select(_norm("iata").alias("airline_iata"), F.col("icao").alias("candidate_icao"), F.lit(True).alias("known")).distinct()
    return (
        support.join(open_flights.groupBy("airline_iata").agg(F.count("*").alias("open_flights")), "airline_iata")
        .join(known, ["airline_iata", "candidate_icao"], "left")
        .select(
            "airline_iata", "candidate_icao", "flights", "open_flights", F.coalesce("known", F.lit(False)).alias("listed"),
            (F.col("leads") & (F.count_if("leads").over(candidates) == 1)).alias("chosen"),
        )
    )
