"""Streaming jobs over landed flight records and offer pages.

Two patterns keep state bounded without dropping late records:

* Stateless jobs (cleaning, flattening) append to a Parquet sink, whose
  commit log makes every micro-batch land exactly once.
* Counts that must accept records arriving weeks late are kept as
  per-batch partial aggregates: each micro-batch is combined on its own and
  written under its batch id (a retried batch overwrites its own folder), and
  readers sum the partials.  No state store grows with the key space, and
  partials can be re-aggregated at any time.

Keyed running state (:func:`callsign_activity`) uses Spark's state store,
one small row per callsign.

:func:`unflown_alert_updates` waits for something not to happen, in two streams
of which either may be ahead.  What it waits for is handed from one
micro-batch to the next as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import ascii_lower
from contrail.functions.time import SECONDS_PER_DAY
from contrail.operators.departures import DEPARTURE, unseen_departures
from contrail.operators.flights import clean_flights
from contrail.operators.offers import flatten_offers
from contrail.schemas import FLIGHT_RECORD_COLUMNS
from contrail.sources.offers import parsed_pages

HOUR = 3600


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def incremental_flights(records: DataFrame, output: str, checkpoint: str) -> None:
    """Clean streamed records (UTC times) into an append-only Parquet table."""
    cleaned = clean_flights(records.select(*FLIGHT_RECORD_COLUMNS), "UTC")
    _run(cleaned.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def offer_segments_stream(pages: DataFrame, output: str, checkpoint: str) -> None:
    """Flatten streamed offer pages into legs, each carrying its page's file."""
    legs = flatten_offers(parsed_pages(pages), keep=("source_file",))
    _run(legs.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def _partials_sink(aggregate, output: str):
    """``foreachBatch`` writer of one partial aggregate per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def _hourly(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("estDepartureAirport").isNotNull() & F.col("firstSeen").isNotNull())
        .groupBy(F.col("estDepartureAirport").alias("airport"),
                 (F.floor(F.col("firstSeen") / HOUR) * HOUR).alias("hour"))
        .agg(F.count("*").alias("departures"))
    )


def hourly_departures_partials(records: DataFrame, output: str, checkpoint: str) -> None:
    """Per micro-batch departure counts per airport and UTC hour."""
    _run(records.writeStream.foreachBatch(_partials_sink(_hourly, output)), checkpoint)


def hourly_departures(spark: SparkSession, output: str) -> DataFrame:
    """Departures per airport and hour over everything streamed so far."""
    return (
        spark.read.parquet(output)
        .groupBy("airport", "hour")
        .agg(F.sum("departures").cast("long").alias("departures"))
        .select(
            "airport",
            F.timestamp_seconds("hour").alias("window_start"),
            F.timestamp_seconds(F.col("hour") + HOUR).alias("window_end"),
            "departures",
        )
    )


def _flight_keys(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull())
        .groupBy(ascii_lower("icao24").alias("icao24"), "firstSeen")
        .agg(F.count("*").alias("records"), F.max("lastSeen").alias("last_seen_max"))
    )


def flight_keys_partials(records: DataFrame, output: str, checkpoint: str) -> None:
    """Per micro-batch record counts and latest ``lastSeen`` per flight key."""
    _run(records.writeStream.foreachBatch(_partials_sink(_flight_keys, output)), checkpoint)


def flight_keys(spark: SparkSession, output: str) -> DataFrame:
    """One row per flight key over everything streamed so far."""
    return (
        spark.read.parquet(output)
        .groupBy("icao24", "firstSeen")
        .agg(F.sum("records").cast("long").alias("records"), F.max("last_seen_max").alias("last_seen_max"))
    )


def callsign_activity_updates(records: DataFrame, output: str, checkpoint: str) -> None:
    """Running per-callsign summary in the state store; each micro-batch's
    updated rows are written under its batch id."""
    cs = F.trim("callsign")
    running = (
        records.where(cs.isNotNull() & (cs != "") & F.col("firstSeen").isNotNull())
        .groupBy(cs.alias("callsign"))
        .agg(
            F.count("*").alias("records"),
            F.min("firstSeen").alias("first"),
            F.max("firstSeen").alias("last"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}"
        )

    _run(running.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def callsign_activity(spark: SparkSession, output: str) -> DataFrame:
    """The latest running summary of every callsign."""
    latest = (
        spark.read.parquet(output)
        .groupBy("callsign")
        .agg(F.max_by(F.struct("records", "first", "last"), "batch").alias("s"))
    )
    return latest.select(
        "callsign",
        F.col("s.records").alias("records"),
        F.timestamp_seconds("s.first").alias("first_seen"),
        F.timestamp_seconds("s.last").alias("last_seen"),
    )


_WAITING = (
    "airlineCode string, flightId string, departureAirportCode string, arrivalAirportCode string, departureDate timestamp, "
    "expectedCallsign string, departureAirportIcao string, arrivalAirportIcao string, deadline date"
)
_LANDED = "cs string, dep string, arr string, t long, landed date"


def _awaited(legs: DataFrame, wait_days: int) -> DataFrame:
    """Resolved legs that were offered before they depart, with the date their waiting time ends."""
    day = F.floor(F.unix_seconds("departureDate") / SECONDS_PER_DAY).cast("int")
    return legs.where(
        "landed_at < departureDate AND expectedCallsign IS NOT NULL AND departureAirportIcao IS NOT NULL AND arrivalAirportIcao IS NOT NULL"
    ).select(*DEPARTURE, "expectedCallsign", "departureAirportIcao", "arrivalAirportIcao", F.date_from_unix_date(day + wait_days).alias("deadline"))


def _sighted(records: DataFrame) -> DataFrame:
    """Records as sightings; those that show no flight keep only the date they ``landed``."""
    usable = F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull() & (F.trim("callsign") != "")
    fields = {"cs": F.trim("callsign"), "dep": F.col("estDepartureAirport"), "arr": F.col("estArrivalAirport"), "t": F.col("firstSeen")}
    return records.select(*(F.when(usable, c).alias(name) for name, c in fields.items()), F.col("extracted_at").alias("landed"))


def unflown_alert_updates(legs: DataFrame, records: DataFrame, output: str, checkpoint: str, wait_days: int = 6, match_hours: int = 6) -> None:
    """Write an alert for each offered departure that stays unseen until its deadline.

    ``legs`` are streamed resolved legs with the ``landed_at`` of their page,
    ``records`` streamed flight records with ``extracted_at``.  A departure
    is judged once a record has landed after its deadline.  Until then it
    waits in one of two tables that micro-batches write in turn, so a
    retried batch finds what it started from, and a judged departure is gone
    two batches later.  Sightings stay on file, since a page may be read
    long after the flights it offers.
    """
    offers, flights = (side.select(F.struct("*").alias(name)) for side, name in ((_awaited(legs, wait_days), "offered"), (_sighted(records), "seen")))
    both = offers.unionByName(flights, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def carried(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{output}/{name}/turn={(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], schema)

        def carry(df: DataFrame, name: str, schema: str) -> DataFrame:
            path = f"{output}/{name}/turn={batch_id % 2}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(schema).parquet(path)

        batch.persist()
        try:
            seen = batch.where("seen IS NOT NULL").select("seen.*")
            seen.where("cs IS NOT NULL").groupBy("cs", "dep", "arr", "t").agg(F.min("landed").alias("landed")).write.mode("overwrite").parquet(
                f"{output}/sightings/batch={batch_id}"
            )
            before = carried("latest", "landed date")
            reached = before.first()[0] if batch_id else None
            latest = carry(before.unionByName(seen.select("landed")).agg(F.max("landed").alias("landed")), "latest", "landed date").first()[0]
            still = carried("waiting", _WAITING)
            if reached is not None:
                still = still.where(F.col("deadline") >= F.lit(reached))
            offered = batch.where("offered IS NOT NULL").select("offered.*")
            waiting = carry(still.unionByName(offered).dropDuplicates(DEPARTURE), "waiting", _WAITING)
        finally:
            batch.unpersist()
        due = waiting.where(F.col("deadline") < F.lit(latest).cast("date"))
        if batch_id:  # pages repeat, also after their departures were judged
            told = spark.read.schema(f"{_WAITING}, batch long").parquet(f"{output}/alerts").where(F.col("batch") < batch_id)
            due = due.join(told.select(*DEPARTURE), DEPARTURE, "left_anti").select(*waiting.columns)
        unseen_departures(due, _sightings_on_file(spark, output), match_hours).write.mode("overwrite").parquet(f"{output}/alerts/batch={batch_id}")

    _run(both.writeStream.foreachBatch(write), checkpoint)


def _sightings_on_file(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_LANDED).parquet(f"{output}/sightings")


def unflown_alerts(spark: SparkSession, output: str, match_hours: int = 6) -> DataFrame:
    """All alerts so far, but for those that a record in time refutes which was read out of turn."""
    alerts = spark.read.schema(_WAITING).parquet(f"{output}/alerts")
    return unseen_departures(alerts, _sightings_on_file(spark, output), match_hours).select(*DEPARTURE, "expectedCallsign", "deadline")
