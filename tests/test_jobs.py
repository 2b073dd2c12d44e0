"""The batch jobs read raw landed files and give the same result as the
queries over the stored tables."""

import os
import tempfile

from pyspark.sql import functions as F

from contrail.plans import codelists, flights
from contrail.plans.jobs import run_job
from contrail.schemas import FLIGHT_RECORD_COLUMNS
from tests.sql_check import _norm


def _bag(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_flights_job_from_json_lines(spark, sf001):
    raw = tempfile.mkdtemp(prefix="raw-")
    recs = flights.sightings(spark, sf001)
    recs.select(F.to_json(F.struct(*FLIGHT_RECORD_COLUMNS)).alias("value")).write.mode("overwrite").text(raw)
    out = tempfile.mkdtemp(prefix="out-")
    got = run_job(spark, "flights_clean", {"source_data_path": raw, "output_data_path": out,
                                           "tz": "America/Sao_Paulo"})
    want = flights.flights_clean(spark, sf001, tz="America/Sao_Paulo")
    assert _bag(got) == _bag(want)


def test_airport_job_from_csv_files(spark, sf001):
    raw = tempfile.mkdtemp(prefix="raw-")
    lines = codelists.airport_lines(spark, sf001).toPandas()
    for path, group in lines.groupby("source_file"):
        target = os.path.join(raw, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(group.sort_values("line_no").line) + "\n")
    out = tempfile.mkdtemp(prefix="out-")
    got = run_job(spark, "airports_snapshot", {"source_data_path": raw, "output_data_path": out,
                                               "extract_date": "2024-02-02", "processed_at": "2024-04-01"})
    want = codelists.airports_snapshot(spark, sf001, "2024-02-02", "2024-04-01")
    assert _bag(got) == _bag(want)
    assert os.path.isdir(os.path.join(out, "processed_at=2024-04-01"))


def test_command_line_runs_a_job(sf001):
    import glob
    import json
    import subprocess
    import sys

    import pyarrow.parquet as pq

    work = tempfile.mkdtemp(prefix="cli-")
    config = os.path.join(work, "job.json")
    with open(config, "w", encoding="utf-8") as fh:
        json.dump({"source_data_path": os.path.join(sf001, "offer_pages.parquet"), "source_format": "parquet",
                   "output_data_path": os.path.join(work, "segments"), "files": 1}, fh)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "contrail", "--job", "offers_to_segments", "--config", config],
                   cwd=repo, check=True, capture_output=True, timeout=600)
    files = glob.glob(os.path.join(work, "segments", "*.parquet"))
    assert len(files) == 1
    assert pq.ParquetFile(files[0]).metadata.num_rows > 0
