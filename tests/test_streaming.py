"""Streaming jobs resume after a stop and land every record exactly once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators.flights import clean_flights
from contrail.schemas import FLIGHT_RECORD_COLUMNS
from contrail.streaming import jobs
from contrail.streaming.sources import parquet_stream
from tests.sql_check import _norm


def _bag(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _landed(spark, records, n_files):
    """Split records into ``n_files`` landed Parquet files, returned as folders."""
    folders = []
    parts = records.randomSplit([1.0] * n_files, seed=7)
    for i, part in enumerate(parts):
        d = tempfile.mkdtemp(prefix=f"land-{i}-")
        part.coalesce(1).write.mode("overwrite").parquet(d)
        folders.append(d)
    return folders


def _move_in(src_folder, dst_folder, i):
    for name in os.listdir(src_folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_folder, name), os.path.join(dst_folder, f"part-{i}-{name}"))


def test_incremental_flights_resume_without_loss_or_repeat(spark, sf0001):
    records = spark.read.parquet(os.path.join(sf0001, "flight_sightings.parquet"))
    schema = records.schema
    land = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="run-")
    folders = _landed(spark, records, 3)
    for i, f in enumerate(folders[:2]):
        _move_in(f, land, i)
    stream = parquet_stream(spark, land, schema, max_files_per_trigger=1)
    jobs.incremental_flights(stream, f"{run}/out", f"{run}/cp")
    # A restart with nothing new adds nothing.
    jobs.incremental_flights(parquet_stream(spark, land, schema, max_files_per_trigger=1),
                             f"{run}/out", f"{run}/cp")
    _move_in(folders[2], land, 2)
    jobs.incremental_flights(parquet_stream(spark, land, schema, max_files_per_trigger=1),
                             f"{run}/out", f"{run}/cp")
    got = spark.read.parquet(f"{run}/out")
    want = clean_flights(records.select(*FLIGHT_RECORD_COLUMNS))
    assert _bag(got) == _bag(want)


def test_partial_counts_survive_restarts(spark, sf0001):
    records = spark.read.parquet(os.path.join(sf0001, "flight_sightings.parquet"))
    land = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="run-")
    folders = _landed(spark, records, 3)
    for i, f in enumerate(folders):
        _move_in(f, land, i)
        jobs.flight_keys_partials(parquet_stream(spark, land, records.schema), f"{run}/out", f"{run}/cp")
        jobs.hourly_departures_partials(parquet_stream(spark, land, records.schema), f"{run}/hours", f"{run}/cp2")
        jobs.callsign_activity_updates(parquet_stream(spark, land, records.schema), f"{run}/cs", f"{run}/cp3")
    keys = jobs.flight_keys(spark, f"{run}/out")
    want = (
        records.where(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull())
        .groupBy(F.lower("icao24").alias("icao24"), "firstSeen")
        .agg(F.count("*").alias("records"), F.max("lastSeen").alias("last_seen_max"))
    )
    assert _bag(keys) == _bag(want)
    hours = jobs.hourly_departures(spark, f"{run}/hours")
    assert hours.agg(F.sum("departures")).first()[0] == records.where(
        F.col("estDepartureAirport").isNotNull() & F.col("firstSeen").isNotNull()
    ).count()
    cs = jobs.callsign_activity(spark, f"{run}/cs")
    want_cs = (
        records.where((F.trim("callsign") != "") & F.col("firstSeen").isNotNull())
        .groupBy(F.trim("callsign").alias("callsign"))
        .agg(F.count("*").alias("records"),
             F.timestamp_seconds(F.min("firstSeen")).alias("first_seen"),
             F.timestamp_seconds(F.max("firstSeen")).alias("last_seen"))
    )
    assert _bag(cs) == _bag(want_cs)


# The flights and dates below are made up for the test.
LEG = ("landed_at timestamp, airlineCode string, flightId string, departureAirportCode string, arrivalAirportCode string, departureDate timestamp, "
       "expectedCallsign string, departureAirportIcao string, arrivalAirportIcao string")
RECORD = "icao24 string, firstSeen long, callsign string, estDepartureAirport string, estArrivalAirport string, extracted_at date"


def _march(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def _leg(flight, day, landed=1):
    return (_march(landed), "XA", f"XA{flight}", "AAA", "BBB", _march(day), f"XAA{flight}", "KAAA", "KBBB")


def _record(flight, day, landed, hour=12):
    return ("abc", int(_march(day, hour).timestamp()), f"XAA{flight} ", "KAAA", None, dt.date(2024, 3, landed))


@pytest.mark.parametrize("ahead", ["offers", "records", "neither"])
def test_unflown_alerts_over_several_batches(spark, ahead):
    """Deadlines are 6 days after take-off; 1 flew, 2 never did, 3 was landed too late, 4 is still awaited, 5 was offered after it left."""
    offers = [[_leg(1, 3), _leg(2, 3), _leg(5, 3, landed=4)], [_leg(3, 4), _leg(4, 20), _leg(2, 3)], [_leg(2, 3), _leg(1, 3)]]
    records = [[_record(1, 3, 5, hour=18)], [_record(9, 9, 10)], [_record(3, 4, 11), _record(9, 10, 12)]]
    root = tempfile.mkdtemp(prefix="alerts-")
    steps = {
        "offers": [(o, []) for o in offers] + [([], r) for r in records],
        "records": [([], r) for r in records] + [(o, []) for o in offers],
        "neither": list(zip(offers, records)),
    }[ahead]
    for i, (new_offers, new_records) in enumerate(steps):
        for name, rows, schema in (("legs", new_offers, LEG), ("records", new_records, RECORD)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        legs, seen = (spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in (("legs", LEG), ("records", RECORD)))
        jobs.unflown_alert_updates(legs, seen, f"{root}/out", f"{root}/checkpoint")  # resumes after each stop
    got = jobs.unflown_alerts(spark, f"{root}/out").collect()
    assert sorted((r.flightId, r.deadline.day) for r in got) == [("XA2", 9), ("XA3", 10)]
    waiting = spark.read.parquet(f"{root}/out/waiting").where(f"turn = {(i % 2)}")
    assert "XA4" in {r.flightId for r in waiting.collect()}
