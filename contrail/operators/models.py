"""Learned lookups: flight time and missing arrival airports.

Both models are conditional statistics learned with grouped aggregates over
the training flights, backed off from specific to general keys.  Training
is a handful of hash aggregates and scoring a handful of equi-joins against
model tables bounded by the number of callsigns and routes, so both scale
with the flights like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import as_date, date_epoch


def _hour(c: str = "firstSeen") -> Column:
    return (F.floor(F.col(c) / 3600) % 24).cast("int")


def _weekday(c: str = "firstSeen") -> Column:
    # 1970-01-01 was a Thursday; 0 = Monday.
    return ((F.floor(F.col(c) / 86400) + 3) % 7).cast("int")


def _median(c: str) -> Column:
    return F.percentile_approx(c, 0.5, 100_000).cast("double")


DURATION_LEVELS = [
    # (key columns, least training flights for the key to be used)
    (["callsign", "estDepartureAirport", "estArrivalAirport", "weekday", "hour"], 5),
    (["callsign", "estDepartureAirport", "estArrivalAirport", "hour"], 5),
    (["callsign", "estDepartureAirport", "estArrivalAirport"], 3),
    (["callsign"], 1),
    (["estDepartureAirport", "estArrivalAirport"], 1),
]


def duration_model_tables(train: DataFrame) -> list[DataFrame]:
    """Median flight time per key of every level, for keys with enough flights."""
    tables = []
    for i, (keys, min_n) in enumerate(DURATION_LEVELS):
        tables.append(
            train.groupBy(*keys)
            .agg(_median("duration").alias(f"m{i}"), F.count("*").alias("n"))
            .where(F.col("n") >= min_n)
            .drop("n")
        )
    return tables


def predict_duration(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``: the median of the most specific known key,
    else the overall training median."""
    out = rows
    for i, ((keys, _), table) in enumerate(zip(DURATION_LEVELS, duration_model_tables(train))):
        out = out.join(table, keys, "left")
    overall = train.agg(_median("duration")).scalar()
    levels = [F.col(f"m{i}") for i in range(len(DURATION_LEVELS))]
    return out.withColumn("predicted_seconds", F.greatest(F.coalesce(*levels, overall), F.lit(0.0)))


def flight_duration_model(flights: DataFrame, split_date="2024-03-15") -> DataFrame:
    """Train on flights before ``split_date`` and score the later ones."""
    split = date_epoch(as_date(split_date))
    eligible = flights.where(
        F.col("callsign").isNotNull() & (F.col("callsign") != "")
        & F.col("estDepartureAirport").isNotNull() & F.col("estArrivalAirport").isNotNull()
        & (F.col("lastSeen") - F.col("firstSeen") > 0)
        & (F.col("lastSeen") - F.col("firstSeen") <= 86_400)
    ).select(
        "icao24", "firstSeen", "callsign", "estDepartureAirport", "estArrivalAirport",
        _hour().alias("hour"), _weekday().alias("weekday"),
        (F.col("lastSeen") - F.col("firstSeen")).alias("duration"),
    )
    train = eligible.where(F.col("firstSeen") < split)
    held = eligible.where(F.col("firstSeen") >= split)
    return predict_duration(held, train).select(
        "icao24", "firstSeen", F.col("duration").alias("actual_seconds"), "predicted_seconds"
    )


ARRIVAL_LEVELS = [
    # (key columns, least training flights for the key to be used)
    (["callsign", "estDepartureAirport", "weekday", "hour"], 5),
    (["callsign", "estDepartureAirport", "hour"], 3),
    (["callsign", "estDepartureAirport"], 1),
    (["callsign"], 1),
]


def arrival_mode_table(train: DataFrame, keys: list[str], min_n: int, name: str) -> DataFrame:
    """Most frequent training arrival (ties: smallest code) per key with at least ``min_n`` flights."""
    counts = train.groupBy(*keys, "estArrivalAirport").agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("estArrivalAirport").alias("a"))).alias("best"), F.sum("n").alias("flights")
    ).where(F.col("flights") >= min_n).select(*keys, F.col("best.a").alias(name))


def arrival_airport_imputation(flights: DataFrame) -> DataFrame:
    """Predict the arrival airport of held-out flights and of flights missing one.

    Held out: flights with a known arrival whose take-off second is a
    multiple of 10.  Training: the other flights with a known arrival.
    """
    base = flights.where(F.col("callsign").isNotNull() & (F.col("callsign") != "")).select(
        "icao24", "firstSeen", "callsign", "estDepartureAirport", "estArrivalAirport", _hour().alias("hour"), _weekday().alias("weekday")
    )
    known = F.col("estArrivalAirport").isNotNull()
    holdout = known & (F.col("firstSeen") % 10 == 0)
    train = base.where(known & ~holdout)
    targets = base.where(holdout | ~known).withColumn("is_holdout", holdout)
    out = targets
    for i, (keys, min_n) in enumerate(ARRIVAL_LEVELS):
        out = out.join(arrival_mode_table(train, keys, min_n, f"p{i}"), keys, "left")
    return out.select(
        "icao24",
        "firstSeen",
        "is_holdout",
        F.coalesce(*[F.col(f"p{i}") for i in range(len(ARRIVAL_LEVELS))]).alias("predicted_arrival"),
        F.when(F.col("is_holdout"), F.col("estArrivalAirport")).alias("actual_arrival"),
    )
