import os

import pytest
from pyspark.sql import functions as F

from contrail.functions.time import settle_cutoff_epoch
from contrail.operators.offers import SEGMENT_COLUMNS
from contrail.operators.resolution import offer_history, resolve_codes, route_supply_vs_offers, unflown_offers
from contrail.plans import history as q
from tests.sql_check import assert_same_rows

CASES = [
    (q.resolve_offer_codes, q.RESOLVE_OFFER_CODES_SQL),
    (q.offer_flight_history, q.OFFER_FLIGHT_HISTORY_SQL),
    (q.unflown_offers, q.UNFLOWN_OFFERS_SQL),
    (q.offered_vs_flown_by_airline, q.OFFERED_VS_FLOWN_BY_AIRLINE_SQL),
    (q.route_supply_vs_offers, q.ROUTE_SUPPLY_VS_OFFERS_SQL),
    (q.unknown_airline_callsigns, q.UNKNOWN_AIRLINE_CALLSIGNS_SQL),
    (q.offer_schedule_check, q.OFFER_SCHEDULE_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)


def test_statuses_are_mixed(spark, sf001):
    counts = {r.status: r["count"] for r in q.offer_flight_history(spark, sf001).groupBy("status").count().collect()}
    assert set(counts) == {"seen", "not_seen", "unresolved"}


def test_offered_flights_against_sightings_worked_by_hand(spark):
    """Sightings count inside the window, on the route or with an unknown airport, once per aircraft and take-off."""
    end = settle_cutoff_epoch("2024-04-01")
    start = end - 30 * 86_400
    # Made-up offered flights: airline, flight, airports, expected callsign and ICAO airports (ZZZ maps to none).
    offered = spark.createDataFrame(
        [
            ("XA", "XA007", "AAA", "BBB", "XAA7", "KAAA", "KBBB"),
            ("XA", "XA007", "AAA", "BBB", "XAA7", "KAAA", "KBBB"),
            ("XA", "XA8", "AAA", "BBB", "XAA8", "KAAA", "KBBB"),
            ("XA", "XA7", "ZZZ", "BBB", "XAA7", None, "KBBB"),
            (None, None, "AAA", "BBB", None, "KAAA", "KBBB"),
        ],
        "airlineCode string, flightId string, departureAirportCode string, arrivalAirportCode string, "
        "expectedCallsign string, departureAirportIcao string, arrivalAirportIcao string",
    )
    records = spark.createDataFrame(
        [
            ("abc", start, "XAA7    ", "KAAA", None),
            ("ABC", start, "XAA7", None, None),
            ("abc", end - 1, "XAA7", "KAAA", "KBBB"),
            ("abc", end, "XAA7", "KAAA", "KBBB"),
            ("abc", start - 1, "XAA8", "KAAA", "KBBB"),
            ("abc", start + 5, "XAA8", "KCCC", "KBBB"),
            (None, start + 9, "XAA8", "KAAA", "KBBB"),
        ],
        "icao24 string, firstSeen long, callsign string, estDepartureAirport string, estArrivalAirport string",
    )
    got = {(r.flightId, r.departureAirportCode): (r.sightings, r.status) for r in offer_history(offered, records, "2024-04-01").collect()}
    assert got == {
        ("XA007", "AAA"): (2, "seen"),
        ("XA8", "AAA"): (0, "not_seen"),
        ("XA7", "ZZZ"): (0, "unresolved"),
        (None, "AAA"): (0, "unresolved"),
    }


def test_codes_resolved_by_hand(spark):
    """Codes match in any case and padding; an ambiguous or unknown one gives none, nor does an odd flight number."""
    # Made-up legs and code lists: XB has two ICAO codes, BBB only one, given twice.
    legs = [("XA", "XA007", "aaa ", "BBB"), ("xa", "xa10", "AAA", "ZZZ"), ("XB", "XB1", "AAA", "BBB"), ("XA", "XC7", "AAA", "BBB"),
            ("XA", "XA7B", "AAA", "BBB"), ("XA", "XA000", "AAA", "BBB"), (None, None, None, None)]
    columns = ["airlineCode", "flightId", "departureAirportCode", "arrivalAirportCode"]
    rest = [F.lit(None).cast("string").alias(c) for c in SEGMENT_COLUMNS if c not in columns]
    segments = spark.createDataFrame(legs, ", ".join(f"{c} string" for c in columns)).select("*", *rest)
    airports = spark.createDataFrame([("AAA", "KAAA"), ("BBB", "KBBB"), ("BBB", "KBBB"), ("BBB", None)], "iata string, icao string")
    airlines = spark.createDataFrame([("XA ", "XAA"), ("XB", "XBB"), ("XB", "YBB"), (None, "ZZZ")], "iata string, icao string")
    rows = resolve_codes(segments, airports, airlines).collect()
    assert len(rows) == len(legs)
    got = {r.flightId: (r.departureAirportIcao, r.arrivalAirportIcao, r.airlineIcao, r.expectedCallsign) for r in rows}
    assert got == {
        "XA007": ("KAAA", "KBBB", "XAA", "XAA7"), "xa10": ("KAAA", None, "XAA", "XAA10"), "XB1": ("KAAA", "KBBB", None, None),
        "XC7": ("KAAA", "KBBB", "XAA", None), "XA7B": ("KAAA", "KBBB", "XAA", None), "XA000": ("KAAA", "KBBB", "XAA", None),
        None: (None, None, None, None),
    }


def test_unflown_legs_and_supply_by_hand(spark):
    """Every leg of an unseen flight is listed; a route counts distinct callsigns on either side."""
    end = settle_cutoff_epoch("2024-04-01")
    key = "airlineCode string, flightId string, departureAirportCode string, arrivalAirportCode string"
    legs = [("XA", f"XA{n}", "AAA", "BBB", str(i), None, None, f"XAA{n}", "KAAA", "KBBB") for i, n in enumerate([1, 2, 2, 3])]
    resolved = spark.createDataFrame(legs, key + ", id_number string, departureDate timestamp, arrivalDate timestamp, "
                                                 "expectedCallsign string, departureAirportIcao string, arrivalAirportIcao string")
    seen = [("a", end - 5, "XAA1", "KAAA", "KBBB"), ("b", end - 9, "XAA1 ", "KAAA", "KBBB"), ("a", end - 7, "YBB1", "KAAA", "KBBB"),
            ("a", end - 5, "XAA2", "KBBB", "KAAA"), ("a", end, "XAA3", "KAAA", "KBBB")]
    records = spark.createDataFrame(seen, "icao24 string, firstSeen long, callsign string, estDepartureAirport string, estArrivalAirport string")
    unflown = unflown_offers(resolved, offer_history(resolved, records, "2024-04-01"))
    assert sorted((r.flightId, r.id_number) for r in unflown.collect()) == [("XA2", "1"), ("XA2", "2"), ("XA3", "3")]
    supply = route_supply_vs_offers(resolved, records, "2024-04-01").collect()
    assert sorted(map(tuple, supply)) == [("KAAA", "KBBB", 2, 3, 1), ("KBBB", "KAAA", 1, 0, 0)]
