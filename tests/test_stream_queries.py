import os

import pytest

from contrail.plans import streams as q
from tests.sql_check import assert_same_rows

CASES = [
    (q.flights_incremental, q.FLIGHTS_INCREMENTAL_SQL),
    (q.stream_offer_segments, q.STREAM_OFFER_SEGMENTS_SQL),
    (q.stream_airport_hourly_departures, q.STREAM_AIRPORT_HOURLY_DEPARTURES_SQL),
    (q.stream_flights_dedup, q.STREAM_FLIGHTS_DEDUP_SQL),
    (q.stream_callsign_activity, q.STREAM_CALLSIGN_ACTIVITY_SQL),
    (q.stream_unflown_alerts, q.STREAM_UNFLOWN_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query", [q.stream_offer_segments, q.flights_incremental])
def test_a_run_reads_all_landed_files_together(spark, sf001, tmp_path, monkeypatch, query):
    """One file at a time would leave all cores but one idle."""
    for name in ("offer_pages", q.SIGHTINGS):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = query(spark, sf001).count()
    monkeypatch.setattr(q, "run_folder", lambda spark, name: f"{tmp_path}/run")
    assert query(spark, str(tmp_path)).count() == expected > 0
    assert [f for f in os.listdir(tmp_path / "run/checkpoint/commits") if f.isdigit()] == ["0"]
