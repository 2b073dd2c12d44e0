import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import flights as q
from contrail.schemas import FLIGHT_RECORD
from tests.sql_check import assert_same_rows

CASES = [
    (q.flights_dedup, q.FLIGHTS_DEDUP_SQL),
    (q.flight_table_compaction, q.FLIGHT_TABLE_COMPACTION_SQL),
    (q.settled_flights, q.SETTLED_FLIGHTS_SQL),
    (q.null_callsign_count, q.NULL_CALLSIGN_COUNT_SQL),
    (q.flights_clean, q.FLIGHTS_CLEAN_SQL),
    (q.flight_quality_report, q.FLIGHT_QUALITY_REPORT_SQL),
    (q.quarantine_flight_records, q.QUARANTINE_FLIGHT_RECORDS_SQL),
    (q.route_daily_flights, q.ROUTE_DAILY_FLIGHTS_SQL),
    (q.airline_daily_flights, q.AIRLINE_DAILY_FLIGHTS_SQL),
    (q.airport_daily_traffic, q.AIRPORT_DAILY_TRAFFIC_SQL),
    (q.callsign_last_seen, q.CALLSIGN_LAST_SEEN_SQL),
    (q.discontinued_callsigns, q.DISCONTINUED_CALLSIGNS_SQL),
    (q.new_callsigns, q.NEW_CALLSIGNS_SQL),
    (q.aircraft_rotations, q.AIRCRAFT_ROTATIONS_SQL),
    (q.aircraft_turnarounds, q.AIRCRAFT_TURNAROUNDS_SQL),
    (q.flight_duration_stats, q.FLIGHT_DURATION_STATS_SQL),
    (q.late_landed_flights, q.LATE_LANDED_FLIGHTS_SQL),
    (q.top_callsigns, q.TOP_CALLSIGNS_SQL),
    (q.aircraft_daily_utilization, q.AIRCRAFT_DAILY_UTILIZATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)


def test_quality_and_quarantine_by_hand(spark, tmp_path):
    """Made-up landed records, each with one fault or a repeat."""
    day = dt.date(2024, 3, 1)
    rows = [
        ("abc123", 100, 200, "XAA1", "KAAA", "KBBB"),
        ("ABC123", 100, 200, "XAA1", "KAAA", "KBBB"),  # the same flight landed again
        (None, None, None, None, None, None),  # a line that did not parse
        ("abc123", None, 200, "   ", None, "KBBB"),
        ("abc12", 100, 200, None, "KAAA", None),
        ("abcdef", 100, 99, "XAA2", "KAAA", "KBBB"),
        ("abcdef", 300, None, "XAA2", "KAAA", "KBBB"),
    ]
    given = ["icao24", "firstSeen", "lastSeen", "callsign", "estDepartureAirport", "estArrivalAirport"]
    records = spark.createDataFrame(rows, "icao24 string, firstSeen long, lastSeen long, callsign string, estDepartureAirport string, estArrivalAirport string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_RECORD if f.name not in given]
    landed = records.select("*", *rest, F.lit(day).alias("extracted_at"), F.lit("f").alias("source_file"))
    landed.write.parquet(f"{tmp_path}/flight_sightings.parquet")
    report = q.flight_quality_report(spark, str(tmp_path)).collect()
    assert [r.asDict() for r in report] == [{
        "extracted_at": day, "records": 7, "unparsable": 1, "null_callsign": 2, "blank_callsign": 1, "null_departure": 2,
        "null_arrival": 2, "negative_duration": 1, "repeated": 1,
    }]
    reasons = [(r.icao24, r.firstSeen, r.reason) for r in q.quarantine_flight_records(spark, str(tmp_path)).collect()]
    assert sorted(reasons, key=str) == sorted([
        ("abc123", 100, None), ("ABC123", 100, None), ("abcdef", 300, None), (None, None, "unparsable"),
        ("abc123", None, "missing_key"), ("abc12", 100, "bad_icao24"), ("abcdef", 100, "negative_duration"),
    ], key=str)
