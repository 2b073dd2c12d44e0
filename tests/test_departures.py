"""Outcomes of offered departures, with rows made up for the tests."""

import datetime as dt
import itertools
import json
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.operators import departures as dp
from contrail.operators.resolution import infer_airline_codes
from contrail.plans import departures as q
from contrail.plans.history import offer_flight_history
from tests.sql_check import assert_same_rows

CASES = [
    (q.offered_departure_outcomes, q.OFFERED_DEPARTURE_OUTCOMES_SQL),
    (q.curated_offer_reliability, q.CURATED_OFFER_RELIABILITY_SQL),
    (q.codeshare_matches, q.CODESHARE_MATCHES_SQL),
    (q.unrecorded_flight_evidence, q.UNRECORDED_FLIGHT_EVIDENCE_SQL),
    (q.airline_code_inference, q.AIRLINE_CODE_INFERENCE_SQL),
]

SIGHTING = "icao24 string, firstSeen long, callsign string, estDepartureAirport string, estArrivalAirport string"
OFFERED = ("airlineCode string, flightId string, departureAirportCode string, arrivalAirportCode string, departureDate timestamp, "
           "expectedCallsign string, departureAirportIcao string, arrivalAirportIcao string")
NOON = int(dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _offer(flight, seconds=NOON, callsign=None, dep="KAAA", arr="KBBB"):
    return ("XA", flight, "AAA", "BBB", _at(seconds) if seconds is not None else None, callsign or flight.replace("XA", "XAA"), dep, arr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)


def test_outcomes_worked_by_hand(spark):
    """Both edges of the window count, the closest take-off gives the delay, and of two equally close ones the earlier."""
    reach = 6 * 3600
    records = [
        ("abc", NOON - 90, "XAA1    ", "KAAA", None), ("ABC", NOON - 90, "XAA1", None, "KBBB"), ("abc", NOON + 90, "XAA1", "KAAA", "KBBB"),
        ("abc", NOON - reach, "XAA2", None, None), ("abc", NOON + reach, "XAA3", None, None),
        ("abc", NOON - reach - 1, "XAA4", None, None), ("abc", NOON + reach + 1, "XAA4", None, None),
        ("abc", NOON, "XAA5", "KCCC", "KBBB"), (None, NOON, "XAA5", "KAAA", "KBBB"), ("abc", None, "XAA5", "KAAA", "KBBB"),
    ]
    offers = [_offer(f"XA{i}") for i in range(1, 6)] + [_offer("XA1"), _offer("XA6", dep=None), _offer("XA1", NOON + 30 * 86400), _offer("XA7", None)]
    resolved = spark.createDataFrame(offers, OFFERED)
    departures = dp.offered_departures(resolved, "2024-03-20")
    rows = dp.departure_outcomes(departures, spark.createDataFrame(records, SIGHTING)).collect()
    assert {r.flightId: (r.outcome, r.delay_minutes) for r in rows} == {
        "XA1": ("flown", -2), "XA2": ("flown", -360), "XA3": ("flown", 360), "XA4": ("not_flown", None),
        "XA5": ("not_flown", None), "XA6": ("unresolved", None),
    }
    assert len(rows) == 6


def test_codeshares_match_across_midnight(spark):
    night = NOON + 12 * 3600
    legs = spark.createDataFrame(
        [(*_offer("XA1", night - 600), "YBB1"), (*_offer("XA1", night - 600), "YBB1"), (*_offer("XA2", night + 600), "YBB2"),
         (*_offer("XA3", night), "YBB3"), (*_offer("XA4", night), "YBB1"), (*_offer("XA5", None), "YBB1")],
        OFFERED + ", operatingCallsign string",
    )
    records = [
        ("abc", night + 600 + 86400, "YBB1", "KAAA", None), ("ABC", night + 600 + 86400, "YBB1 ", None, None),  # one take-off, 20 minutes later
        ("abc", night - 3000, "YBB2", None, None), ("abc", night - 3001, "YBB2", None, None),  # exactly 60 minutes, and a second more
        ("abc", night + 7200, "YBB3", None, None),
        (None, night, "XAA4", None, None),  # seen under its own callsign
    ]
    rows = dp.codeshare_matches(legs, spark.createDataFrame(records, SIGHTING)).collect()
    assert {(r.flightId, r.operatingCallsign): r.sightings for r in rows} == {("XA1", "YBB1"): 1, ("XA2", "YBB2"): 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_risk_is_no_worse_than_the_plain_rule(spark, data_dir, scale):
    """Against predicting that a flight flies exactly if it was seen on its route in the 30 days before."""
    root = os.path.join(data_dir, scale)
    risk = q.unflown_departure_risk(spark, root)
    plain = offer_flight_history(spark, root, as_of=q.SPLIT_DATE + dt.timedelta(days=4)).select(*dp.OFFERED_FLIGHT, "status")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in dp.OFFERED_FLIGHT]
    missed, unseen = F.col("not_flown").cast("int"), (F.col("status") != "seen").cast("int")
    n, ours, rule, low, high = risk.alias("r").join(plain.alias("p"), same).agg(
        F.count("*"), F.avg((F.col("risk") - missed) ** 2), F.avg((unseen - missed) ** 2), F.min("risk"), F.max("risk")
    ).first()
    assert n == risk.count() > 0 and ours <= rule and 0 <= low <= high <= 1


def test_later_sightings_change_no_risk(spark, sf001):
    outcomes = q._outcomes(spark, sf001, q.CODE_LIST_DATE, q.AS_OF, 6)
    records = q.sightings(spark, sf001)
    split = dp.date_epoch(q.SPLIT_DATE)
    earlier = records.where(F.col("firstSeen") < split)
    known = dp.departure_outcomes(outcomes.drop("outcome", "delay_minutes"), earlier)
    key = lambda rows: sorted(str(r) for r in rows.drop("not_flown").collect())
    assert key(dp.unflown_risk(outcomes, records, q.SPLIT_DATE)) == key(dp.unflown_risk(known, earlier, q.SPLIT_DATE))


def _every_chain(flights, origin, target, ready, connection, latest):
    """Best (arrival, flights) over all chains of up to four flights."""
    found = []
    for n in range(1, 5):
        for chain in itertools.permutations(flights, n):
            legal = chain[0][0] >= ready and chain[0][2] == origin and chain[-1][3] == target and chain[-1][1] <= latest
            if legal and all(a[3] == b[2] and b[0] >= a[1] + connection for a, b in zip(chain, chain[1:])):
                found.append((chain[-1][1], n))
    return min(found, default=None)


def test_soonest_equals_trying_every_chain():
    rng = random.Random(8)
    hits = 0
    for _ in range(150):
        flights = []
        for i in range(8):
            start = rng.randrange(0, 40)
            flights.append((start, start + rng.randrange(1, 12), *rng.sample("ABCD", 2), f"F{i}"))
        flights.sort()
        best = dp.soonest([f for f in flights if f[0] >= 3], "A", "B", 3, 2, 38)
        expected = _every_chain(flights, "A", "B", 3, 2, 38)
        assert (best and (best[0], len(best[1]))) == expected
        hits += expected is not None and expected[1] > 1
    assert hits > 10


def test_one_pass_over_the_flights_answers_all_questions_of_some_targets(monkeypatch):
    """Questions may grow with the flights, so none may look through the flights by itself."""
    passes = []
    work = dp.Timetable.arrivals
    monkeypatch.setattr(dp.Timetable, "arrivals", lambda self, targets: passes.append(len(targets)) or work(self, targets))
    rng = random.Random(3)
    airports = [f"K{i:03}" for i in range(30)]
    columns = ["firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport", "callsign"]
    flights = [(t, t + rng.randrange(600, 9000), *rng.sample(airports, 2), f"F{i}") for i, t in enumerate(rng.choices(range(NOON, NOON + 172800), k=3000))]
    questions = [(*rng.sample(airports, 2), t) for t in rng.choices(range(NOON, NOON + 86400), k=5000)]
    found = dp.earliest_arrivals(pd.DataFrame(questions, columns=["origin", "target", "ready"]), pd.DataFrame(flights, columns=columns), 2700, 86400)
    assert passes == [30] and len(found) > 4500
    by_name = {f[4]: f for f in flights}
    for row in found.itertuples():
        at, free = row.origin, row.ready
        for start, end, a, b, _ in map(by_name.get, row.callsigns):
            assert a == at and start >= free
            at, free = b, end + 2700
        assert (at, end, len(row.callsigns)) == (row.target, row.arrival, row.flights)


def test_alternatives_worked_by_hand(spark):
    """A connection over midnight beats a later direct flight; one minute too little to change planes doesn't count."""
    h = 3600
    offers = [_offer("XA1", NOON + 9 * h), _offer("XA2", NOON + 9 * h, dep="KBBB"), _offer("XA3", NOON - 72 * h)]
    outcomes = spark.createDataFrame([(*o, "not_flown") for o in offers] + [(*_offer("XA4", NOON + 9 * h), "flown")], OFFERED + ", outcome string")
    flights = spark.createDataFrame(
        [
            ("XAA9", NOON + 9 * h, NOON + 11 * h, "KAAA", "KCCC"),
            ("XAA10", NOON + 11 * h + 44 * 60, NOON + 12 * h, "KCCC", "KBBB"),
            ("XAA11", NOON + 11 * h + 45 * 60, NOON + 14 * h, "KCCC", "KBBB"),
            ("XAA12", NOON + 13 * h, NOON + 15 * h, "KAAA", "KBBB"),
            ("XAA13", NOON + 8 * h, NOON + 10 * h, "KAAA", "KBBB"),
        ],
        "callsign string, firstSeen long, lastSeen long, estDepartureAirport string, estArrivalAirport string",
    )
    rows = dp.flown_alternatives(outcomes, flights).select("flightId", F.unix_seconds("arrival"), "flights", "callsigns").collect()
    assert sorted(map(tuple, rows)) == [("XA1", NOON + 14 * h, 2, ["XAA9", "XAA11"]), ("XA2", None, None, None), ("XA3", None, None, None)]


def test_tracking_gaps_worked_by_hand(spark):
    """The offered time may be that of the landing, not that of the next take-off; a gap of months counts."""
    outcomes = spark.createDataFrame(
        [(*_offer("XA1"), "XAA", "not_flown"), (*_offer("XA2", dep="KBBB"), "XAA", "not_flown"), (*_offer("XA3"), "XAA", "flown")],
        OFFERED + ", airlineIcao string, outcome string",
    )
    day = 86400
    gaps = [
        ("a", "XAA9", "YBB1", "KAAA", "KBBB", NOON + 61, 61), ("a", "YBB1", None, "KAAA", "KBBB", NOON + 70 * day, 90 * day),
        ("b", None, "YBB2", "KAAA", "KBBB", NOON + day, 2 * day), ("c", "XAA1", "XAA2", "KAAA", "KBBB", NOON, day),
        ("d", "XAA1", "XAA2", "KAAA", "KCCC", NOON + 9, 99), ("e", "XAA1", "XAA2", "KBBB", "KBBB", NOON + 9, 99),
    ]
    rotations = spark.createDataFrame(gaps, "icao24 string, callsign string, next_callsign string, estArrivalAirport string, "
                                            "next_estDepartureAirport string, next_firstSeen long, ground_seconds long")
    rows = dp.unrecorded_flight_evidence(outcomes, rotations).collect()
    assert {(r.flightId, r.aircraft, r.own_airline_aircraft, r.shortest_gap_minutes) for r in rows} == {("XA1", 2, 1, 1), ("XA2", 0, 0, None)}


def test_inferred_codes_worked_by_hand(spark):
    legs = [("xa ", f"xa {n}", "KAAA", "KBBB", None) for n in ("007", "8", "8", "9")] + [("XB", "XB1", "KAAA", "KBBB", None), ("XC", "XC2", "KAAA", "KBBB", "XCC")]
    resolved = spark.createDataFrame(legs, "airlineCode string, flightId string, departureAirportIcao string, arrivalAirportIcao string, airlineIcao string")
    seen = ["XAA7 ", "XAA8", "YAA8", "XAA80", "YBB1", "ZBB1", "XCC2"]
    records = spark.createDataFrame([(c, "KAAA", "KBBB") for c in seen] + [("YAA9", "KAAA", None)], "callsign string, estDepartureAirport string, estArrivalAirport string")
    airlines = spark.createDataFrame([("XA", "YAA")], "iata string, icao string")
    assert sorted(map(tuple, infer_airline_codes(resolved, records, airlines).collect())) == [
        ("XA", "XAA", 2, 3, False, True), ("XA", "YAA", 1, 3, True, False),
        ("XB", "YBB", 1, 1, False, False), ("XB", "ZBB", 1, 1, False, False),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_itineraries_equal_walking_each_page(spark, data_dir, scale):
    """Against plain loops over the pages' JSON, with the statuses of single flights given."""
    root = os.path.join(data_dir, scale)
    status = {tuple(r)[:4]: r.status for r in offer_flight_history(spark, root).select(*dp.OFFERED_FLIGHT, "status").collect()}
    expected = {}
    for page in spark.read.parquet(f"{root}/offer_pages.parquet").select("source_file", "body").collect():
        try:
            items = json.loads(page.body)["items"] or []
        except (ValueError, KeyError, TypeError):
            continue
        for pos, item in enumerate(items):
            directions, lost, counts = [], set(), [0, 0]
            for choice in item["item"].get("routeChoices") or []:
                routes = []
                for route in choice.get("routes") or []:
                    flights = [(s["airlineCode"], s["flightId"], s["departure"]["airportCode"], s["arrival"]["airportCode"]) for s in route.get("segments") or []]
                    found = {status[f] for f in flights}
                    lost |= {f[1] for f in flights if status[f] == "not_seen"}
                    routes.append("unflown" if "not_seen" in found else "flyable" if found == {"seen"} else "unknown")
                counts = [counts[0] + len(routes), counts[1] + routes.count("flyable")]
                directions.append("flyable" if "flyable" in routes else "unknown" if "unknown" in routes or not routes else "unflown")
            verdict = "unflown" if "unflown" in directions else "unknown" if "unknown" in directions or not directions else "flyable"
            expected[page.source_file, pos] = (item["item"]["id"], verdict, *counts, sorted(lost))
    rows = q.flyable_offers(spark, root).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.source_file, r.pos): tuple(r)[2:] for r in rows} == expected
