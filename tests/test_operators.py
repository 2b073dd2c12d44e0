"""Operators on small rows built here, covering the edge cases of each rule.

Every row, page and code in this file is made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.operators import codelists as cl
from contrail.operators import searches as se
from contrail.operators import windows as wi
from contrail.operators.flights import dedup_flights
from contrail.operators.offers import flatten_offers
from contrail.sources.codelists import parse_csv_lines
from contrail.sources.offers import parsed_pages

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_global_windows_stride_and_last_window(spark):
    cur = spark.createDataFrame([(1, "global", _ts(2024, 1, 1))], "cursor_id bigint, kind string, cursor_at timestamp")
    rows = wi.global_windows(cur, "2024-01-06").orderBy("window_begin").collect()
    assert len(rows) == 12
    assert rows[-1].window_begin.astimezone(UTC) == _ts(2024, 1, 1, 22, 0, 11)
    assert rows[-1].window_end.astimezone(UTC) == _ts(2024, 1, 2)
    assert rows[1].window_begin.astimezone(UTC) == _ts(2024, 1, 1, 2, 0, 1)


def test_airport_windows_share_boundaries(spark):
    cur = spark.createDataFrame(
        [(1, "airport", "XAAA", "arrival", _ts(2024, 1, 1, 13, 5)), (2, "airport", "XBBB", "departure", _ts(2024, 2, 1))],
        "cursor_id bigint, kind string, airport string, direction string, cursor_at timestamp",
    )
    rows = wi.airport_windows(cur, "2024-01-31").orderBy("window_begin").collect()
    got = [(r.window_begin.astimezone(UTC).day, r.window_end.astimezone(UTC).day) for r in rows]
    assert got == [(1, 8), (8, 15), (15, 22), (22, 27)]


def test_window_validation_order_and_bounds(spark):
    b = _ts(2024, 1, 1)
    rows = [
        (1, "global", None, None, b, b + dt.timedelta(seconds=7200), b),
        (2, "global", None, None, b, b + dt.timedelta(seconds=7201), b),
        (3, "global", None, None, b + dt.timedelta(days=9), b + dt.timedelta(days=9, hours=1), b),
        (4, "airport", "X", "Arrival", b, b, b),
        (5, "airport", "X", "arrival", b + dt.timedelta(seconds=5), b, b),
        (6, "airport", "X", "departure", b, b + dt.timedelta(seconds=604800), b),
        (7, "airport", "X", "departure", b, b + dt.timedelta(seconds=604801), b),
        (8, "airport", "X", "departure", b + dt.timedelta(seconds=1), b + dt.timedelta(seconds=2), b),
        (9, "airport", "X", None, b, b, b),
    ]
    req = spark.createDataFrame(rows, "request_id bigint, kind string, airport string, direction string, "
                                      "window_begin timestamp, window_end timestamp, requested_at timestamp")
    g = {r.request_id: r.error for r in wi.validate_global_windows(req).collect()}
    a = {r.request_id: r.error for r in wi.validate_airport_windows(req).collect()}
    assert g == {1: None, 2: "span_too_long", 3: None}
    assert a == {4: "invalid_direction", 5: "begin_after_end", 6: None, 7: "span_too_long",
                 8: "begin_in_future", 9: "invalid_direction"}


def test_search_rules_and_batches(spark):
    d = dt.date
    batches = spark.createDataFrame(
        [
            (1, ["AAA", "BBB"], ["AAA", "CCC"], [d(2024, 1, 2), d(2024, 1, 5)], [d(2024, 1, 1), d(2024, 1, 5)],
             [None, 2], [None, 0], [1, None]),
            (2, ["AAA"], ["BBB", "CCC"], [d(2024, 1, 2)], [None], [1], [0], [0]),
            (3, [], [], [], [], [], [], []),
        ],
        "batch_id bigint, from_airports array<string>, to_airports array<string>, departure_dates array<date>, "
        "return_dates array<date>, adults array<int>, children array<int>, infants array<int>",
    )
    plan = {(r.batch_id, r.pos): r for r in se.search_plan(batches).collect()}
    assert set(plan) == {(1, 0), (1, 1)}
    assert plan[(1, 0)].error == "departure_after_return"
    assert (plan[(1, 0)].adults, plan[(1, 0)].children, plan[(1, 0)].infants) == (1, 0, 1)
    assert plan[(1, 1)].error is None and plan[(1, 1)].departure_date == "2024-01-05"
    assert [r.batch_id for r in se.rejected_batches(batches).collect()] == [2]


def _page(search, current, count, pages):
    return json.dumps({"searchId": search, "pagination": {"currentPage": current, "itemsCount": count,
                                                          "itemsPerPage": 10, "pageCount": pages}, "items": []})


def test_page_offsets(spark):
    bodies = [_page(f"s{n}", 1, n, 3) for n in (0, 10, 11, 20, 25)] + [_page("single", 1, 25, 1),
                                                                       _page("s25", 1, 25, 3), _page("p2", 2, 25, 3)]
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {}
    for r in se.page_offsets(parsed_pages(pages)).collect():
        got.setdefault(r.searchId, set()).add(r.page_offset)
    assert {k: len(v) for k, v in got.items()} == {"s0": 1, "s10": 1, "s11": 2, "s20": 2, "s25": 3, "single": 1}


def test_flatten_edge_cases(spark):
    seg = {"departure": {"airportCode": "aaa", "date": "2024-03-08T04:29:00Z"},
           "arrival": {"airportCode": "BBB", "date": "2024-03-08T04:29:00"}, "flightId": "XX0001",
           "airlineCode": "XX", "daysDifference": 1}
    bodies = [
        json.dumps({"items": [{"item": {"id": "p!R!0", "routeChoices": [{"routes": [{"segments": [seg, seg]}]}]}},
                              {"item": {"id": "nobang", "routeChoices": None}},
                              {"item": {"id": "e", "routeChoices": [{"routes": []}, {"routes": [{"segments": []}]}]}}]}),
        '{"items": [',  # truncated body, made up for the test
        "[1, 2]",
    ]
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = flatten_offers(parsed_pages(pages)).collect()
    assert len(rows) == 2
    assert rows[0].id_number == "!R!0" and rows[0].departureAirportCode == "aaa"
    assert rows[0].arrivalDate is None and rows[0].dayDifference == 1


def test_csv_width_is_independent_of_projection(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a,b,c,d,e,f"), ("f", 2, "a,b,c,d,e"), ("f", 3, "a,b,c,d,e,f,g"),
         ("f", 4, '"say ""hi"", ok",b,c,d,e,f'), ("f", 5, "-AB-,-AB-,-AB-,-AB-,-AB-,-AB-"), ("f", 6, "")],
        "source_file string, line_no int, line string",
    )
    parsed = parse_csv_lines(lines, width=6, comment="-")
    assert parsed.count() == 2
    assert parsed.select("f1").count() == 2
    assert sorted(r.f1 for r in parsed.collect()) == ["a", 'say "hi", ok']


def test_unique_code_map_drops_ambiguous(spark):
    dim = spark.createDataFrame([("AAA", "XA1"), ("AAA", "XA2"), (" bbb", "XB"), ("BBB", "XB"), ("CCC", None)],
                                "iata string, icao string")
    got = {r.code: r.icao for r in cl.unique_code_map(dim).collect()}
    assert got == {"AAA": None, "BBB": "XB"}


def test_dedup_prefers_latest_then_complete(spark):
    rows = [
        ("ABC123", 100, 200, None, None, "X1  ", "f2"),
        ("abc123", 100, 300, None, None, "X1  ", "f3"),
        ("abc123", 100, 300, "DEP", "ARR", "X1  ", "f9"),
        ("abc123", 100, None, "DEP", "ARR", "X1", "f0"),
        (None, 100, 500, None, None, None, "f1"),
    ]
    df = spark.createDataFrame(rows, "icao24 string, firstSeen bigint, lastSeen bigint, estDepartureAirport string, "
                                     "estArrivalAirport string, callsign string, source_file string")
    got = dedup_flights(df).collect()
    assert len(got) == 1
    assert (got[0].icao24, got[0].lastSeen, got[0].source_file, got[0].callsign) == ("abc123", 300, "f9", "X1")


def test_dimension_history_merge_equals_batch(spark):
    rows = [
        (dt.date(2024, 1, 1), "AAA", "XA", "A", None, None, None),
        (dt.date(2024, 1, 1), "BBB", "XB", "B", None, None, None),
        (dt.date(2024, 2, 1), "AAA", "XA", "A renamed", None, None, None),
        (dt.date(2024, 3, 1), "AAA", "XA", "A renamed", None, None, None),
        (dt.date(2024, 3, 1), "BBB", "XB", "B", None, None, None),
    ]
    dim = spark.createDataFrame(rows, "extracted_at date, iata string, icao string, airportName string, "
                                      "locationServed string, timezone string, daylightSavingPeriod string")
    batch = cl.dimension_history(dim)
    got = sorted(batch.collect(), key=lambda r: (r.iata, r.valid_from, r.airportName))
    assert [(r.iata, r.airportName, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in got] == [
        ("AAA", "A", 1, 2, False), ("AAA", "A renamed", 2, None, True),
        ("BBB", "B", 1, 2, False), ("BBB", "B", 3, None, True),
    ]
    history = None
    for d in (dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)):
        snap = dim.where(F.col("extracted_at") == d).drop("extracted_at")
        if history is None:
            history = cl.dimension_history(dim.where(F.col("extracted_at") == d))
        else:
            history = cl.merge_dimension_history(history, snap, d)
    assert sorted(tuple(r) for r in history.select(batch.columns).collect()) == sorted(tuple(r) for r in got)


def test_next_row_bridges_buckets_for_a_hot_key(spark):
    from contrail.operators.traffic import aircraft_rotations

    # One made-up aircraft flying every 2 days for 60 days, plus a second one.
    rows = [("hot", 86400 * 2 * i, 86400 * 2 * i + 3600, f"C{i}", "A", "B") for i in range(30)]
    rows += [("other", 0, 100, "Z", None, None)]
    df = spark.createDataFrame(rows, "icao24 string, firstSeen bigint, lastSeen bigint, callsign string, "
                                     "estDepartureAirport string, estArrivalAirport string")
    got = {(r.icao24, r.firstSeen): r for r in aircraft_rotations(df).collect()}
    for i in range(29):
        r = got[("hot", 86400 * 2 * i)]
        assert r.next_firstSeen == 86400 * 2 * (i + 1) and r.next_callsign == f"C{i + 1}"
        assert r.ground_seconds == 86400 * 2 - 3600
    assert got[("hot", 86400 * 58)].next_firstSeen is None
    assert got[("other", 0)].next_firstSeen is None


def test_flatten_with_positions_tells_repeated_legs_apart(spark):
    seg = {"departure": {"airportCode": "AAA"}, "arrival": {"airportCode": "BBB"}, "flightId": "XX1"}
    body = json.dumps({"items": [{"item": {"id": "a!1", "routeChoices": [{"routes": [{"segments": [seg, seg]}]}]}}]})
    pages = spark.createDataFrame([(body,)], "body string")
    rows = flatten_offers(parsed_pages(pages), positions=True).collect()
    assert [(r.item_pos, r.choice_pos, r.route_pos, r.leg_pos) for r in rows] == [(0, 0, 0, 0), (0, 0, 0, 1)]
    assert flatten_offers(parsed_pages(pages)).count() == 2
