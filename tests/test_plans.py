"""Physical plans have the intended shape."""

import os
import tempfile

import pytest

from contrail.operators.offers import flatten_offers
from contrail.plans import codelists, collection, flights, history, offers
from contrail.plans.jobs import _lines
from contrail.sources.offers import parsed_pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_needs_no_shuffle(spark, sf001):
    pages = offers.pages(spark, sf001)
    assert "Exchange" not in _plan(flatten_offers(parsed_pages(pages)))


@pytest.mark.parametrize(
    "query,table",
    [
        (history.offer_flight_history, "offer_pages"),
        (offers.offer_page_quality, "offer_pages"),
        (offers.offer_schema_drift, "offer_pages"),
        (offers.missing_offer_pages, "offer_pages"),
        (offers.fare_changes, "offer_pages"),
        (flights.aircraft_rotations, "flight_sightings"),
        (flights.aircraft_turnarounds, "flight_sightings"),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_the_large_table_is_read_once(spark, sf001, query, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(query(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum("FileScan" in line and f"/{table}.parquet" in line for line in plan.splitlines()) == 1


def test_code_resolution_broadcasts_dimensions(spark, sf001):
    plan = _plan(history.resolve_offer_codes(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_flight_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(flights.route_daily_flights(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_file" in scan and "callsign" in scan and "direction" not in scan
    assert "isnotnull(icao24" in scan


def test_raw_code_lists_prune_to_one_extraction_date(spark, sf001):
    raw = tempfile.mkdtemp(prefix="raw-")
    for date in ("2024-01-05", "2024-02-02"):
        d = os.path.join(raw, f"extracted_at={date}")
        os.makedirs(d)
        with open(os.path.join(d, "tb_0.csv"), "w", encoding="utf-8") as fh:
            fh.write("IATA,ICAO,Airline,Call sign,Country/Region,Comments\nAB,ABC,Air,CALL,Land,\n")
    plan = _plan(_lines(spark, raw, "text", "2024-02-02"))
    assert "PartitionFilters: [isnotnull(extracted_at" in plan and "2024-02-02" in plan


def test_python_runs_only_for_html(spark, sf001):
    checked = [flights.flights_dedup, flights.top_callsigns, offers.offer_items, collection.search_plan,
               history.offer_flight_history, codelists.airports_snapshot]
    for q in checked:
        plan = _plan(q(spark, sf001))
        assert "Python" not in plan and "MapInPandas" not in plan, q.__name__
    assert "MapInPandas" in _plan(codelists.extract_html_tables(spark, sf001))
