"""The batch jobs of the lake and a launcher that runs one by name.

Each job reads raw landed data from ``source_data_path``, transforms it and
writes the processed zone under ``output_data_path``:

* ``offers_to_segments``: landed offer pages (JSON Lines) to offer legs.
* ``flights_clean``: landed flight records (JSON Lines) to clean flights.
* ``airports_snapshot``: saved airport CSV files of one extraction date to
  the airport dimension under ``processed_at=P``.
* ``airlines_snapshot``: the same for airlines.

Sources may also be stored tables (``source_format="parquet"``), as in the
lake's table folder.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import codelists as cl
from contrail.operators.flights import clean_flights
from contrail.operators.offers import flatten_offers
from contrail.plans.defaults import CODE_LIST_DATE, PROCESSED_AT
from contrail.session import run_folder
from contrail.sinks.parquet import write_compacted, write_parquet, write_snapshot
from contrail.sources.flights import record_columns, scan_flight_lines
from contrail.sources.offers import parsed_pages, read_offer_lines


def _lines(spark: SparkSession, path: str, fmt: str, extract_date=None) -> DataFrame:
    """Saved CSV lines ``(source_file, line_no, line)`` from a table or from files.

    Files are read with partition discovery, so an ``extract_date`` prunes
    the scan to that date's ``extracted_at=D`` folders.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    raw = spark.read.option("lineSep", "\n").text(path)
    if extract_date is not None and "extracted_at" in raw.columns:
        raw = raw.where(F.col("extracted_at") == F.lit(str(extract_date)).cast("date"))
    # A file is read whole by one task, so numbering within a file keeps its order.
    with_file = raw.select(F.input_file_name().alias("source_file"), F.col("value").alias("line"),
                           F.monotonically_increasing_id().alias("_i"))
    w = Window.partitionBy("source_file").orderBy("_i")
    return with_file.select("source_file", F.row_number().over(w).cast("int").alias("line_no"), "line")


def offers_job(spark: SparkSession, source: str, output: str, source_format: str = "json",
               files: int | None = None) -> DataFrame:
    """Landed offer pages to offer legs in ``files`` Parquet files (rebalanced when unset)."""
    pages = spark.read.parquet(source) if source_format == "parquet" else read_offer_lines(spark, source)
    write_compacted(flatten_offers(parsed_pages(pages)), output, files)
    return spark.read.parquet(output)


def flights_job(spark: SparkSession, source: str, output: str, source_format: str = "json",
                tz: str = "UTC") -> DataFrame:
    """Landed flight records to clean flights, times shown in zone ``tz``."""
    records = spark.read.parquet(source) if source_format == "parquet" else scan_flight_lines(spark, source)
    write_parquet(clean_flights(record_columns(records), tz), output)
    return spark.read.parquet(output)


def airports_job(spark: SparkSession, source: str, output: str, source_format: str = "text",
                 extract_date=CODE_LIST_DATE, processed_at=PROCESSED_AT) -> DataFrame:
    """Saved airport CSV of one extraction date to the dimension under ``processed_at=P``."""
    dim = cl.airports_snapshot(_lines(spark, source, source_format, extract_date), extract_date)
    return spark.read.parquet(write_snapshot(dim, output, processed_at))


def airlines_job(spark: SparkSession, source: str, output: str, source_format: str = "text",
                 extract_date=CODE_LIST_DATE, processed_at=PROCESSED_AT) -> DataFrame:
    """Saved airline CSV of one extraction date to the dimension under ``processed_at=P``."""
    dim = cl.airlines_snapshot(_lines(spark, source, source_format, extract_date), extract_date)
    return spark.read.parquet(write_snapshot(dim, output, processed_at))


JOBS: dict[str, Callable[..., DataFrame]] = {
    "offers_to_segments": offers_job,
    "flights_clean": flights_job,
    "airports_snapshot": airports_job,
    "airlines_snapshot": airlines_job,
}


def run_job(spark: SparkSession, name: str, config: dict) -> DataFrame:
    """Run job ``name`` with ``config`` holding ``source_data_path``,
    ``output_data_path`` and any of the job's optional settings."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    cfg = dict(config)
    source = cfg.pop("source_data_path")
    output = cfg.pop("output_data_path")
    return JOBS[name](spark, source, output, **cfg)


def job_entry_point(spark: SparkSession, root: str) -> DataFrame:
    """Run every batch job by name over the stored tables under ``root``.

    Returns one row per job with its name, output folder and row count.
    """
    out = run_folder(spark, "jobs")
    configs = {
        "offers_to_segments": {"source_data_path": f"{root}/offer_pages.parquet", "source_format": "parquet"},
        "flights_clean": {"source_data_path": f"{root}/flight_sightings.parquet", "source_format": "parquet"},
        "airports_snapshot": {"source_data_path": f"{root}/airport_list_lines.parquet", "source_format": "parquet"},
        "airlines_snapshot": {"source_data_path": f"{root}/airline_list_lines.parquet", "source_format": "parquet"},
    }
    rows = []
    for name, cfg in configs.items():
        cfg["output_data_path"] = f"{out}/{name}"
        rows.append((name, cfg["output_data_path"], run_job(spark, name, cfg).count()))
    return spark.createDataFrame(rows, "job string, output_data_path string, rows bigint")


def main(argv=None) -> None:
    """Command line: ``python -m contrail --job NAME --config FILE``."""
    p = argparse.ArgumentParser(prog="contrail", description="Run a batch job of the flight lake.")
    p.add_argument("--job", required=True, choices=sorted(JOBS))
    p.add_argument("--config", required=True, help="JSON file with source_data_path and output_data_path")
    args = p.parse_args(argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    spark = (
        SparkSession.builder.appName(f"contrail-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run_job(spark, args.job, config)
