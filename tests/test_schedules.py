"""Timetables and collection gaps, with rows made up for the tests."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators import schedules as sc
from contrail.plans import schedules as q
from tests.sql_check import assert_same_rows

DAY = 86_400
START = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())  # a Monday
FLIGHT = "icao24 string, firstSeen long, callsign string, estDepartureAirport string, estArrivalAirport string"
CASES = [
    (q.flight_operating_periods, q.FLIGHT_OPERATING_PERIODS_SQL),
    (q.flight_collection_gaps, q.FLIGHT_COLLECTION_GAPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)


def test_operating_periods_worked_by_hand(spark):
    """Fourteen days without a flight stay in a period, fifteen end it; ties between airports go to the smallest code."""
    days = [(0, "KB", "KX"), (0, "KA", None), (14, None, None), (29, None, "KZ"), (30, None, "KY"), (30, None, "KY")]
    flights = [(f"{i}", START + d * DAY + i, "XAA1", a, b) for i, (d, a, b) in enumerate(days)]
    flights += [("a", START, "", "KA", "KB"), ("b", START, None, "KA", "KB")]
    got = sc.flight_operating_periods(spark.createDataFrame(flights, FLIGHT)).orderBy("first_day").collect()
    first = dt.date(2024, 1, 1)
    assert [tuple(r) for r in got] == [
        ("XAA1", first, first + dt.timedelta(14), 3, [1], "KA", "KX"),
        ("XAA1", first + dt.timedelta(29), first + dt.timedelta(30), 3, [2, 3], None, "KY"),
    ]


def test_collection_gaps_worked_by_hand(spark):
    def cursor(day):
        return dt.datetime(2024, 1, day, 13, tzinfo=dt.timezone.utc)

    cursors = spark.createDataFrame(
        [("airport", "KA", "departure", cursor(5)), ("airport", "KA", "departure", cursor(9)), ("airport", "KA", "arrival", cursor(4)),
         ("airport", "KB", "arrival", cursor(1)), ("global", None, None, cursor(9)), ("airport", "KC", "departure", cursor(3))],
        "kind string, airport string, direction string, cursor_at timestamp",
    )
    records = spark.createDataFrame(
        [("KA", "departure", START + 2 * DAY, START + 5 * DAY), ("KA", "departure", START + 3 * DAY, None), ("KA", "departure", START + 8 * DAY, None),
         ("KC", "departure", START, None), ("KC", "departure", START + DAY, None), ("KA", "all", START, START)],
        "airport string, direction string, firstSeen long, lastSeen long",
    )
    rows = sc.flight_collection_gaps(cursors, records, "2024-01-01").collect()
    assert sorted((r.airport, r.direction, r.gap_begin.day, r.gap_end.day, r.days) for r in rows) == [
        ("KA", "arrival", 1, 3, 3),  # landed nothing: one row
        ("KA", "departure", 1, 2, 2),
        ("KA", "departure", 5, 8, 4),
    ]


def _every_cut(minutes, cost):
    """The best cut by trying all of them."""
    apart = lambda a, b: min(abs(a - b), 1440 - abs(a - b))
    found = []
    for n in range(len(minutes)):
        for cuts in itertools.combinations(range(1, len(minutes)), n):
            total, periods = n * cost, []
            for a, b in zip((0, *cuts), (*cuts, len(minutes))):
                least, usual = min((sum(apart(x, m) for x in minutes[a:b]), m) for m in {*minutes, 0, 1439})
                total += least
                periods.append((a, b, usual))
            found.append((total, n, [a - b for a, b, _ in periods], periods))
    return min(found)[3]


def test_periods_equal_trying_every_cut():
    rng = random.Random(6)
    for _ in range(60):
        minutes = [rng.choice([5, 1435, 600, 610, 720]) + rng.randrange(3) for _ in range(rng.randrange(1, 8))]
        cost = rng.choice([3, 40, 500])
        got, expected = sc.time_periods(np.array(minutes), cost), _every_cut(minutes, cost)
        assert [p[:2] for p in got] == [p[:2] for p in expected], (minutes, cost)
        for begin, end, usual in got:
            apart = np.abs(np.array(minutes[begin:end])[:, None] - np.arange(1440))
            assert usual == np.minimum(apart, 1440 - apart).sum(0).argmin()


def test_a_steady_row_is_settled_without_a_search(monkeypatch):
    """Most callsigns keep their time; none of their flights may cost a step of the search for changes."""
    minutes = np.array([600, 610, 590] * 20)
    assert sc.time_periods(minutes, 399) == [(0, 60, 600)]
    monkeypatch.setattr(np, "packbits", None)
    assert sc.time_periods(minutes, 400) == [(0, 60, 600)]


def test_retimed_flights_do_not_depend_on_batches(spark):
    rows = [("a", START + d * DAY + (d // 7 % 2) * 8 * 3600 + n, f"XAA{n}", "KA", None) for n in range(1, 4) for d in range(28)]
    whole = sc.retimed_flights(spark.createDataFrame(rows, FLIGHT), 300).collect()
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, 3)
    try:
        cut = sc.retimed_flights(spark.createDataFrame(rows, FLIGHT), 300).collect()
    finally:
        spark.conf.set(batch, usual)
    assert sorted(map(str, cut)) == sorted(map(str, whole)) and len(whole) == 12 and sum(r.flights for r in whole) == 84


def test_retimed_flights_worked_by_hand(spark):
    """A flight moved over midnight is found; one late flight and a steady callsign give no new period."""
    rows = [("a", START + d * DAY + 23 * 3600 + 59 * 60 + (0 if d != 4 else 3 * 3600), "XAA1", "KA", None) for d in range(10)]
    rows += [("a", START + d * DAY + 90 * 60 + 59, "XAA1", "KA", None) for d in range(11, 31)]
    rows += [("a", START + d * DAY + 5, "XAA2", "KA", None) for d in range(3)] + [("a", START, "XAA2", None, None), ("a", START, "", "KA", None)]
    got = sc.retimed_flights(spark.createDataFrame(rows, FLIGHT)).orderBy("callsign", "period")
    assert [tuple(r) for r in got.select("callsign", "period", F.unix_seconds("first_flight"), "flights", "usual_minute", "shift_minutes").collect()] == [
        ("XAA1", 1, START + 1439 * 60, 10, 1439, None),
        ("XAA1", 2, START + 11 * DAY + 90 * 60 + 59, 20, 90, 91),
        ("XAA2", 1, START + 5, 3, 0, None),
    ]
