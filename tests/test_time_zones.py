"""Query results do not depend on the session time zone."""

import os

import pytest

from contrail.plans import collection, flights, history, offers, streams
from tests.sql_check import assert_same_rows

CASES = [
    (flights.flights_clean, flights.FLIGHTS_CLEAN_SQL),
    (flights.route_daily_flights, flights.ROUTE_DAILY_FLIGHTS_SQL),
    (flights.airport_daily_traffic, flights.AIRPORT_DAILY_TRAFFIC_SQL),
    (flights.callsign_last_seen, flights.CALLSIGN_LAST_SEEN_SQL),
    (flights.late_landed_flights, flights.LATE_LANDED_FLIGHTS_SQL),
    (collection.global_window_plan, collection.GLOBAL_WINDOW_PLAN_SQL),
    (collection.airport_window_plan, collection.AIRPORT_WINDOW_PLAN_SQL),
    (collection.validate_airport_windows, collection.VALIDATE_AIRPORT_WINDOWS_SQL),
    (collection.local_to_epoch, collection.LOCAL_TO_EPOCH_SQL),
    (collection.normalize_searches, collection.NORMALIZE_SEARCHES_SQL),
    (collection.search_demand, collection.SEARCH_DEMAND_SQL),
    (offers.offers_to_segments, offers.OFFERS_TO_SEGMENTS_SQL),
    (offers.offered_connections, offers.OFFERED_CONNECTIONS_SQL),
    (history.offer_flight_history, history.OFFER_FLIGHT_HISTORY_SQL),
    (streams.stream_airport_hourly_departures, streams.STREAM_AIRPORT_HOURLY_DEPARTURES_SQL),
]


@pytest.fixture(params=["America/Sao_Paulo", "Asia/Kolkata"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_any_session_zone(spark, data_dir, zone, query, sql):
    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(query(spark, root), root, sql)
