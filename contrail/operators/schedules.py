"""Timetables inferred from flown flights, and days that collectors missed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.time import as_date, epoch_utc_date

MINUTES = 1440


def flight_operating_periods(flights: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """When, on which weekdays and on which route each callsign was operated.

    A period is a run of flying days with at most ``max_gap_days`` from one to
    the next.  Flights are first counted per callsign, day and route, so a
    callsign's history is as long as the calendar, however often it flew.
    The usual airports are the most frequent known ones, each on its own
    (ties: the smallest code).
    """
    days = (
        flights.where("callsign <> ''")
        .groupBy("callsign", epoch_utc_date("firstSeen").alias("day"), F.col("estDepartureAirport").alias("dep"), F.col("estArrivalAirport").alias("arr"))
        .agg(F.count("*").alias("n"))
    )
    order = Window.partitionBy("callsign").orderBy("day")
    begins = F.date_diff("day", F.lag("day").over(order)) > max_gap_days
    periods = days.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("period", F.sum("begins").over(order))
    ends = F.array(*(F.struct(F.lit(k == "dep").alias("leaving"), F.col(k).alias("airport")) for k in ("dep", "arr")))
    airports = (
        periods.select("callsign", "period", "day", "n", F.inline(ends))
        .groupBy("callsign", "period", "leaving", "airport")
        .agg(
            F.sum("n").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"),
            F.collect_set((F.weekday("day") + 1).cast("int")).alias("weekdays"),
        )
    )

    def usual(leaving: bool):
        wanted = F.col("airport").isNotNull() & (F.col("leaving") == leaving)
        return F.min_by("airport", F.when(wanted, F.struct(-F.col("n"), F.col("airport"))))

    return airports.groupBy("callsign", "period").agg(
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
        F.sum(F.when(F.col("leaving"), F.col("n"))).alias("flights"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("weekdays")))).alias("weekdays"),
        usual(True).alias("departure_icao"),
        usual(False).alias("arrival_icao"),
    ).drop("period")


def flight_collection_gaps(cursors: DataFrame, records: DataFrame, start_date) -> DataFrame:
    """Runs of days that an airport collector passed without landing a flight.

    A collector (airport and direction) should have covered every UTC day from
    ``start_date`` to the day before its latest cursor.  Departures cover the
    day of take-off, arrivals that of landing.
    """
    start = F.lit(as_date(start_date))
    collectors = (
        cursors.where("kind = 'airport' AND airport IS NOT NULL AND direction IN ('arrival', 'departure')")
        .groupBy("airport", "direction")
        .agg(epoch_utc_date(F.unix_seconds(F.max("cursor_at"))).alias("until"))
    )
    seen = F.when(F.col("direction") == "departure", F.col("firstSeen")).when(F.col("direction") == "arrival", F.col("lastSeen"))
    covered = (
        records.select("airport", "direction", epoch_utc_date(seen).alias("day"))
        .distinct()
        .join(collectors, ["airport", "direction"])
        .where((F.col("day") >= start) & (F.col("day") < F.col("until")))
        .select("airport", "direction", "day")
    )
    # A gap lies between two neighbours of the covered days and the days just outside the calendar.
    outside = collectors.select("airport", "direction", F.explode(F.array(F.date_sub(start, 1), "until")).alias("day"))
    following = F.lead("day").over(Window.partitionBy("airport", "direction").orderBy("day"))
    return (
        covered.unionByName(outside.join(collectors.where(F.col("until") > start), ["airport", "direction"], "left_semi"))
        .withColumn("next", following)
        .where(F.date_diff("next", "day") > 1)
        .select("airport", "direction", F.date_add("day", 1).alias("gap_begin"), F.date_sub("next", 1).alias("gap_end"),
                (F.date_diff("next", "day") - 1).alias("days"))
    )


#: Minutes from midnight to every time of day, the shorter way round.
_FROM_MIDNIGHT = np.minimum(np.arange(MINUTES), MINUTES - np.arange(MINUTES))


def time_periods(minutes: np.ndarray, change_cost: int) -> list[tuple[int, int, int]]:
    """Cut a row of departure minutes into periods with one usual minute each.

    Returns ``(begin, end, usual minute)`` of the cut with the least sum of
    distances plus ``change_cost`` per change (ties: fewest periods, then the
    longest first one, and so on; of equally good minutes the smallest).

    The best minute of a period is one of its own departures' or midnight, so
    only those are tried.  A row that one minute explains for less than a
    change costs is one period.  Else, going backwards, the least cost of what
    remains is kept for every minute that may be the usual one now: either it
    stays, or a change to the best one is paid.
    """
    tried, kind = np.unique(np.append(minutes, 0), return_inverse=True)
    kind = kind[:-1]
    apart = _FROM_MIDNIGHT[(tried[:, None] - tried) % MINUTES]
    alone = apart @ np.bincount(kind, minlength=len(tried))
    if alone.min() <= change_cost:
        return [(0, len(minutes), int(tried[alone.argmin()]))]
    unit = len(minutes) + 1  # costs count in these, so that a period more breaks ties between equal costs
    change = change_cost * unit + 1
    apart = apart * unit
    stays = np.zeros((len(minutes), -(-len(tried) // 8)), dtype=np.uint8)
    best = np.zeros_like(stays)
    cost = apart[kind[-1]]
    least = cost.min()
    best[-1] = np.packbits(cost == least)
    for i in range(len(minutes) - 2, -1, -1):
        changed = least + change
        stays[i + 1] = np.packbits(cost <= changed)
        cost = np.minimum(cost, changed) + apart[kind[i]]
        least = cost.min()
        best[i] = np.packbits(cost == least)
    periods, begin = [], 0
    while begin < len(minutes):
        usual, end = np.unpackbits(best[begin]).astype(bool), begin + 1
        while end < len(minutes):
            longer = usual & np.unpackbits(stays[end]).astype(bool)
            if not longer.any():
                break
            usual, end = longer, end + 1
        periods.append((begin, end, int(tried[usual.argmax()])))
        begin = end
    return periods


def retimed_flights(flights: DataFrame, change_cost: int = 720) -> DataFrame:
    """Periods in which a callsign left an airport at one usual time of day.

    A new period begins only where it explains the departures better by more
    than ``change_cost`` minutes in all, so a late flight makes none.
    Flights arrive in order, many callsigns at a time; the take-off times of
    one callsign at one airport, a few for each day, are held at once.
    """
    key = ["callsign", "estDepartureAirport"]

    def cut(flights: pd.DataFrame, begins: np.ndarray) -> pd.DataFrame:
        seconds, rows = flights["firstSeen"].to_numpy(), []
        for first, last in zip(begins.tolist(), (*begins[1:].tolist(), len(flights))):
            before = None
            for number, (begin, end, usual) in enumerate(time_periods(seconds[first:last] // 60 % MINUTES, change_cost), 1):
                shift = None if before is None else (usual - before + MINUTES // 2 - 1) % MINUTES - MINUTES // 2 + 1
                rows.append((first, number, seconds[first + begin], seconds[first + end - 1], end - begin, usual, shift))
                before = usual
        found = pd.DataFrame(rows, columns=["row", "period", "first", "last", "flights", "usual_minute", "shift_minutes"])
        found["shift_minutes"] = found["shift_minutes"].astype("Int32")
        names = flights[key].iloc[found.pop("row")].set_axis(["callsign", "airport"], axis=1).reset_index(drop=True)
        return pd.concat([names, found], axis=1)

    def cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for flights in batches:
            if held is not None:
                flights = pd.concat([held, flights], ignore_index=True)
            begins = np.flatnonzero((flights[key] != flights[key].shift()).any(axis=1))
            if len(begins) > 1:
                yield cut(flights.iloc[: begins[-1]], begins[:-1])
            held = flights.iloc[begins[-1] :] if len(begins) else None  # may go on in the next batch
        if held is not None:
            yield cut(held, np.array([0]))

    periods = (
        flights.where("callsign <> '' AND estDepartureAirport IS NOT NULL")
        .select(*key, "firstSeen", "icao24")
        .repartition(*key)
        .sortWithinPartitions(*key, "firstSeen", "icao24")
        .mapInPandas(cut_all, "callsign string, airport string, period int, first long, last long, flights long, usual_minute int, shift_minutes int")
    )
    return periods.select(
        "callsign", "airport", "period", F.timestamp_seconds("first").alias("first_flight"), F.timestamp_seconds("last").alias("last_flight"),
        "flights", "usual_minute", "shift_minutes",
    )
