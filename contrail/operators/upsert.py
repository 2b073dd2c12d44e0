"""A flight table kept current by merging landing dates into it.

The table is keyed by ``(lower(icao24), firstSeen)`` and stored merge-on-read:
each merge adds the best version of every incoming key to its landing date's
delta folder (``landing=D``).  Merging records again adds versions that
change no result, and a merge never rewrites stored data.  Reading the
table resolves every key to its best version with the ranking of
:func:`contrail.operators.flights.dedup_flights`, an aggregate combined
map-side, so the table equals the de-duplicated records whatever the merge
order or batch sizes, and it is readable between merges.

:func:`compact_flights` rewrites the resolved table as a base partitioned by
UTC take-off date.  The table's folder keeps a record of its parts: each
compaction begins a new generation, whose base replaces all that was merged
before, and later merges go on top of it.  A compaction that stops halfway
leaves no record, so the table stays as it was.  One job writes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.time import epoch_utc_date
from contrail.operators.flights import FLIGHT_COLUMNS, dedup_flights

LANDING = "landing"
_PART = "generation int, kind string, folder string"


def _parts(spark: SparkSession, table: str) -> dict[int, dict[str, str]]:
    """Folder of the base and the deltas of each generation."""
    try:
        rows = spark.read.schema(_PART).parquet(f"{table}/parts").collect()  # a few rows per compaction
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    parts: dict[int, dict[str, str]] = {0: {}}
    for generation, kind, folder in rows:
        parts.setdefault(generation, {})[kind] = f"{table}/{folder}"
    return parts


def _record(spark: SparkSession, table: str, generation: int, kind: str, folder: str) -> None:
    spark.createDataFrame([(generation, kind, folder)], _PART).coalesce(1).write.mode("append").parquet(f"{table}/parts")


def merge_landings(table: str, records: DataFrame, landed: str = "extracted_at") -> None:
    """Merge records of any number of landing dates, each into its date's delta.

    Every merge adds one row per flight key and date; earlier merges of the
    same date stay, so batches can be of any size and come in any order.
    """
    table, spark = table.rstrip("/"), records.sparkSession
    parts = _parts(spark, table)
    generation = max(parts)
    folder = f"deltas-{generation}"
    (
        dedup_flights(records, within=(landed,))
        .withColumnRenamed(landed, LANDING)
        .write.mode("append")
        .partitionBy(LANDING)
        .parquet(f"{table}/{folder}")
    )
    if "deltas" not in parts[generation]:
        _record(spark, table, generation, "deltas", folder)


def merge_flights(spark: SparkSession, table: str, incoming: DataFrame, landing_date) -> None:
    """Merge a batch of one landing date into the table."""
    merge_landings(table, incoming.withColumn("extracted_at", F.lit(str(landing_date)).cast("date")))


def read_flights(spark: SparkSession, table: str) -> DataFrame:
    """The current table: the best version of every flight key in its base and the deltas merged since."""
    parts = _parts(spark, table.rstrip("/"))
    folders = list(parts[max(parts)].values())
    if not folders:
        raise ValueError(f"nothing was merged into {table}")
    versions = [spark.read.parquet(f).select(*FLIGHT_COLUMNS) for f in folders]
    return dedup_flights(versions[0].unionByName(versions[1]) if len(versions) > 1 else versions[0]).select(*FLIGHT_COLUMNS)


def compact_flights(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the table as a base partitioned by UTC take-off date, which reads and merges use from then on."""
    table = table.rstrip("/")
    generation, folder = max(_parts(spark, table)) + 1, f"base-{uuid.uuid4().hex}"
    (
        read_flights(spark, table)
        .withColumn("flight_date", epoch_utc_date("firstSeen"))
        .hint("rebalance", "flight_date")
        .write.partitionBy("flight_date")
        .parquet(f"{table}/{folder}")
    )
    _record(spark, table, generation, "base", folder)
    return spark.read.parquet(f"{table}/{folder}").select(*FLIGHT_COLUMNS)


def compaction_report(spark: SparkSession, table: str) -> DataFrame:
    """What the table's last compaction read from deltas and wrote, per take-off date."""
    parts = _parts(spark, table.rstrip("/"))
    read = (
        spark.read.parquet(parts[max(parts) - 1]["deltas"])
        .groupBy("icao24", "firstSeen", LANDING)
        .agg(F.lit(1).alias("rows"))
        .groupBy(epoch_utc_date("firstSeen").alias("flight_date"))
        .agg(F.sum("rows").alias("delta_rows"), F.min(LANDING).alias("first_landed"), F.max(LANDING).alias("last_landed"))
    )
    written = spark.read.parquet(parts[max(parts)]["base"]).groupBy("flight_date").agg(F.count("*").alias("base_rows"))
    return read.join(written, "flight_date").select(
        "flight_date", "delta_rows", "base_rows", (F.col("delta_rows") - F.col("base_rows")).alias("replaced_rows"), "first_landed", "last_landed"
    )


__all__ = ["compact_flights", "compaction_report", "merge_flights", "merge_landings", "read_flights"]
