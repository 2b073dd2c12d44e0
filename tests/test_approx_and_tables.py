"""Approximate answers within their stated error, the merge-on-read flight
table, and the landed CSV files of HTML tables."""

import csv
import datetime as dt
import glob
import io
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from contrail.operators.upsert import compact_flights, merge_flights, merge_landings, read_flights
from contrail.plans import codelists, flights
from tests.sql_check import _norm, duckdb_rows


def _bag(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_distinct_aircraft_estimate_within_error(spark, sf001):
    got = {(r.airport, r.flight_date): r.aircraft_estimate for r in flights.approx_distinct_aircraft(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT estDepartureAirport, CAST(DATE '1970-01-01' + CAST(floor(firstSeen / 86400) AS INTEGER) AS DATE),
               count(DISTINCT lower(icao24))
        FROM flight_sightings WHERE estDepartureAirport IS NOT NULL AND icao24 IS NOT NULL AND firstSeen IS NOT NULL
        GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for airport, day, n in exact:
        est = got[(airport, day)]
        if n < 10:
            assert est == n
        else:
            assert abs(est - n) <= 0.1 * n


def test_duration_quantiles_within_error(spark, sf001):
    got = {(r.estDepartureAirport, r.estArrivalAirport): r for r in flights.approx_duration_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"WITH {flights.sq.DEDUPLICATED_FLIGHTS} SELECT estDepartureAirport, estArrivalAirport, "
                                 "lastSeen - firstSeen FROM flights_dedup WHERE estDepartureAirport IS NOT NULL "
                                 "AND estArrivalAirport IS NOT NULL AND lastSeen >= firstSeen")
    df = pd.DataFrame(rows, columns=["d", "a", "s"])
    assert len(got) == df.groupby(["d", "a"]).ngroups
    for (d, a), g in df.groupby(["d", "a"]):
        v = np.sort(g.s.to_numpy())
        for q, field in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            exact = v[int(np.ceil(q * len(v))) - 1]
            est = getattr(got[(d, a)], field)
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9
        assert got[(d, a)].flights == len(v)


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    s = flights.sightings(spark, sf001)
    dates = [r[0] for r in s.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    table = tempfile.mkdtemp(prefix="upsert-")
    for d in reversed(dates):
        merge_flights(spark, table, s.where(F.col("extracted_at") == d), d)
    first = _bag(read_flights(spark, table))
    merge_flights(spark, table, s.where(F.col("extracted_at") == dates[3]), dates[3])
    assert _bag(read_flights(spark, table)) == first
    assert first == _bag(flights.flights_dedup(spark, sf001))
    assert _bag(compact_flights(spark, table)) == first


def test_landing_dates_merge_on_top_of_a_compacted_base(spark, sf001, tmp_path):
    s = flights.sightings(spark, sf001)
    late = F.col("extracted_at") >= "2024-02-10"
    table = str(tmp_path)
    merge_landings(table, s.where(~late))
    before = _bag(read_flights(spark, table))
    compact_flights(spark, table)
    assert _bag(read_flights(spark, table)) == before  # nothing new has landed yet
    merge_landings(table, s.where(late))
    want = _bag(flights.flights_dedup(spark, sf001))
    assert _bag(read_flights(spark, table)) == want
    for _ in range(2):
        assert _bag(compact_flights(spark, table)) == want
    merge_landings(table, s.where(~late))
    assert _bag(read_flights(spark, table)) == want


def test_html_tables_land_as_one_csv_file_per_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-")
    lines = codelists.html_tables_to_csv(spark, sf001, output=out)
    rows = codelists.extract_html_tables(spark, sf001)
    assert lines.count() == rows.count()
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(sf001, "wiki_pages.parquet")).collect()}
    want = {}
    for r in rows.collect():
        want.setdefault((r.page_id, r.table_idx), []).append((r.row_idx, r.cells))
    for (page_id, table_idx), cells in want.items():
        p = pages[page_id]
        base = (f"{out}/airports/extracted_at={p.extracted_at}/letter={p.letter}" if p.letter
                else f"{out}/other/extracted_at={p.extracted_at}")
        files = glob.glob(f"{base}/table_idx={table_idx}/page_id={page_id}/*.csv")
        assert len(files) == 1, (page_id, table_idx, files)
        with open(files[0], encoding="utf-8") as fh:
            parsed = list(csv.reader(io.StringIO(fh.read())))
        assert parsed == [c for _, c in sorted(cells)]


def test_landed_airport_tables_feed_the_airports_job(spark, sf001):
    from contrail.operators import codelists as cl
    from contrail.plans.jobs import run_job

    out = tempfile.mkdtemp(prefix="csv-")
    lines = codelists.html_tables_to_csv(spark, sf001, output=out)
    pages = spark.read.parquet(os.path.join(sf001, "wiki_pages.parquet"))
    date = pages.where(F.col("letter").isNotNull()).select("extracted_at").first()[0]
    got = run_job(spark, "airports_snapshot", {
        "source_data_path": f"{out}/airports", "output_data_path": tempfile.mkdtemp(prefix="dim-"),
        "extract_date": date.isoformat(), "processed_at": "2024-04-01",
    })
    # The same lines, kept in memory with paths in the landed layout.
    in_memory = lines.join(pages.select("page_id", "extracted_at", "letter"), "page_id").where(
        F.col("letter").isNotNull()
    ).select(
        F.format_string("/extracted_at=%s/letter=%s/table_idx=%d/t.csv", F.col("extracted_at").cast("string"), "letter", "table_idx")
        .alias("source_file"), "line_no", "line",
    )
    want = cl.airports_snapshot(in_memory, date)
    assert got.count() > 0
    assert _bag(got) == _bag(want)
