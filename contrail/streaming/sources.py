"""Streaming readers of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import FLIGHT_RECORD


def json_flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON Lines flight records, with the fixed 12-field schema."""
    r = spark.readStream.schema(FLIGHT_RECORD).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.json(path)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``path`` (optionally only names matching ``file_glob``)."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table's files read as a stream of landed files.

    The table is a folder of part files or a single file under ``root``.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    first = table.select("_metadata.file_name").first()
    if first and first[0] == f"{name}.parquet":
        return parquet_stream(spark, root, table.schema, first[0], max_files_per_trigger)
    return parquet_stream(spark, path, table.schema, None, max_files_per_trigger)


def offer_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON Lines offer pages as a stream of ``body`` lines.

    Each row also carries ``source_file``, the landed file it came from.
    """
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path).select(F.col("value").alias("body"), F.input_file_name().alias("source_file"))
