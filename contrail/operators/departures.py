"""What became of offered departures: flown, late, never flown, or flown by a partner.

An offered departure is one flight of one day, where :mod:`contrail.operators.resolution`
looks at flight numbers over weeks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import ascii_lower, normalize_code
from contrail.functions.time import SECONDS_PER_DAY, date_epoch, settle_cutoff_epoch
from contrail.operators.codelists import unique_code_map
from contrail.operators.nearby import bucket_of, buckets_near
from contrail.operators.resolution import OFFERED_FLIGHT, expected_callsign

DEPARTURE = [*OFFERED_FLIGHT, "departureDate"]
_DERIVED = ["expectedCallsign", "departureAirportIcao", "arrivalAirportIcao"]
_RESOLVED = " AND ".join(f"{c} IS NOT NULL" for c in _DERIVED)

HOUR, MINUTE = 3600, 60


def callsign_sightings(records: DataFrame) -> DataFrame:
    """Distinct sightings of aircraft under a callsign: ``cs``, ``dep``, ``arr``, ``aircraft`` and take-off ``t``."""
    return (
        records.where(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull() & (F.trim("callsign") != ""))
        .select(
            F.trim("callsign").alias("cs"),
            F.col("estDepartureAirport").alias("dep"),
            F.col("estArrivalAirport").alias("arr"),
            ascii_lower("icao24").alias("aircraft"),
            F.col("firstSeen").alias("t"),
        )
        .distinct()
    )


def _on_route() -> Column:
    """A sighting's airports are the offered ones or unknown."""
    return (F.col("dep").isNull() | (F.col("dep") == F.col("departureAirportIcao"))) & (
        F.col("arr").isNull() | (F.col("arr") == F.col("arrivalAirportIcao"))
    )


def offered_departures(resolved: DataFrame, as_of, collect: Sequence[str] = ()) -> DataFrame:
    """Distinct offered departures before the settling cutoff of ``as_of``.

    With ``collect``, each one also carries the set of those columns' values
    among its legs, as arrays of the same names.
    """
    legs = resolved.where(F.unix_seconds("departureDate") < settle_cutoff_epoch(as_of))
    key = [*DEPARTURE, *_DERIVED]
    if not collect:
        return legs.select(*key).distinct()
    return legs.groupBy(*key).agg(*(F.collect_set(c).alias(c) for c in collect))


def departure_outcomes(departures: DataFrame, records: DataFrame, match_hours: int = 6) -> DataFrame:
    """Whether each offered departure took off, and how late.

    A sighting of the expected callsign on the route counts up to
    ``match_hours`` before or after the offered time; the closest one gives
    ``delay_minutes`` (of two equally close ones the earlier).  Departures
    without a callsign or a known airport are ``unresolved``.
    """
    reach = match_hours * HOUR
    offered = F.unix_seconds("departureDate")
    # Unresolved departures get a callsign that no aircraft has, so that they don't all meet in one task.
    callsign = F.when(F.expr(_RESOLVED), F.col("expectedCallsign")).otherwise(F.concat(F.lit("?"), F.hex(F.xxhash64(*DEPARTURE))))
    asked = departures.withColumn("cs", callsign).withColumn("bucket", F.explode(buckets_near(offered, reach)))
    seen = callsign_sightings(records).select("cs", "dep", "arr", "t", bucket_of(F.col("t"), reach).alias("bucket")).alias("s")
    same = (
        (F.col("a.cs") == F.col("s.cs")) & (F.col("a.bucket") == F.col("s.bucket"))
        & F.expr(_RESOLVED) & _on_route() & (F.abs(F.col("t") - offered) <= reach)
    )
    late = F.col("t") - offered
    found = (
        asked.alias("a")
        .join(seen, same, "left")
        .groupBy(*(F.col(f"a.{c}") for c in departures.columns))
        .agg(F.min(F.when(F.col("t").isNotNull(), F.struct(F.abs(late).alias("far"), late.alias("late")))).alias("closest"))
    )
    outcome = F.when(~F.expr(_RESOLVED), "unresolved").when(F.col("closest").isNotNull(), "flown").otherwise("not_flown")
    return found.select(
        *departures.columns, outcome.alias("outcome"), F.floor(F.col("closest.late") / MINUTE).alias("delay_minutes")
    )


def unseen_departures(departures: DataFrame, landed: DataFrame, match_hours: int = 6) -> DataFrame:
    """The departures that no record landed by their ``deadline`` shows taking off.

    ``landed`` are sightings (``cs``, ``dep``, ``arr``, ``t``) with the date on
    which each first ``landed``.
    """
    reach = match_hours * HOUR
    offered = F.unix_seconds("departureDate")
    seen = landed.withColumn("_bucket", F.explode(buckets_near(F.col("t"), reach)))
    same = (
        (F.col("expectedCallsign") == F.col("cs")) & (bucket_of(offered, reach) == F.col("_bucket"))
        & _on_route() & (F.abs(F.col("t") - offered) <= reach) & (F.col("landed") <= F.col("deadline"))
    )
    return departures.join(seen, same, "left_anti")


def offer_reliability(outcomes: DataFrame) -> DataFrame:
    """Outcomes counted per landing date of the offers (array ``extracted_at``) and airline."""
    o = F.col("outcome")
    return (
        outcomes.select(F.explode("extracted_at").alias("extracted_at"), "airlineCode", "outcome")
        .groupBy("extracted_at", "airlineCode")
        .agg(F.count("*").alias("departures"), *(F.count_if(o == k).alias(k) for k in ("flown", "not_flown", "unresolved")))
        .withColumn("not_flown_share", F.col("not_flown") / F.nullif(F.col("flown") + F.col("not_flown"), F.lit(0)))
    )


def operating_callsigns(legs: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``operatingCallsign``, from the carrier and flight number that operate each leg."""
    codes = unique_code_map(airlines).select(F.col("code").alias("_operator"), F.col("icao").alias("_icao"))
    carrier = normalize_code("operatedBy")
    joined = legs.join(codes, carrier == F.col("_operator"), "left")
    return joined.withColumn("operatingCallsign", expected_callsign(F.col("_icao"), carrier, F.col("operatingFlightId"))).drop("_operator", "_icao")


def codeshare_matches(legs: DataFrame, records: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Offered flights that fly only under their operating carrier's callsign.

    ``legs`` are resolved legs with ``operatingCallsign``.  Legs whose own
    callsign was ever seen are left out.  A sighting of the operating
    callsign on the route counts when its UTC time of day is at most
    ``max_minutes`` from the offered one; 23:50 and 00:10 are 20 minutes apart.
    """
    reach = max_minutes * MINUTE
    key = [*OFFERED_FLIGHT, "operatingCallsign", "expectedCallsign"]
    seen = callsign_sightings(records).withColumn("at", F.pmod("t", F.lit(SECONDS_PER_DAY)))
    known = records.select(F.trim("callsign").alias("expectedCallsign")).where("expectedCallsign IS NOT NULL").distinct()
    own = legs.where(f"{_RESOLVED} AND operatingCallsign IS NOT NULL AND departureDate IS NOT NULL").join(known, "expectedCallsign", "left_anti")
    at = F.pmod(F.unix_seconds("departureDate"), F.lit(SECONDS_PER_DAY))
    around = F.array(*(at + day * SECONDS_PER_DAY for day in (-1, 0, 1)))  # the same time seen from the day before and after
    asked = (
        own.select(*key, "departureAirportIcao", "arrivalAirportIcao", F.explode(around).alias("offered"))
        .distinct()
        .where((F.col("offered") >= -reach) & (F.col("offered") < SECONDS_PER_DAY + reach))
        .withColumn("bucket", F.explode(buckets_near(F.col("offered"), reach)))
    )
    same = (
        (F.col("operatingCallsign") == F.col("cs")) & (F.col("bucket") == bucket_of(F.col("at"), reach))
        & _on_route() & (F.abs(F.col("at") - F.col("offered")) <= reach)
    )
    return (
        asked.join(seen, same)
        .groupBy(*key)
        .agg(F.count_distinct("aircraft", "t").alias("sightings"), F.timestamp_seconds(F.max("t")).alias("last_seen"))
    )


# The chance that an offered departure won't fly.

#: Days of flying that a forecast looks back on.
HISTORY_DAYS = 30
#: Departures that a rate needs to weigh as much as the coarser rate behind it.
PRIOR_WEIGHT = 10
#: From coarse to fine: what the rates of departures that did not fly are learned for.
RATE_LEVELS = [["seen"], ["seen", "days"], ["seen", "days", "weekdays"]]


def flying_habits(departures: DataFrame, records: DataFrame, before: int, match_hours: int) -> DataFrame:
    """How regularly each departure's callsign flew its route in the ``HISTORY_DAYS`` days before epoch ``before``.

    Adds ``seen`` (at all), ``days`` (quarters of the days it took off within
    ``match_hours`` of the offered time of day, rounded up) and ``weekdays``
    (how often it did so on the departure's weekday, up to four).
    """
    recent = records.where((F.col("firstSeen") >= before - HISTORY_DAYS * SECONDS_PER_DAY) & (F.col("firstSeen") < before))
    sightings = callsign_sightings(recent).select("cs", "dep", "arr", "t").distinct()
    offered = F.unix_seconds("departureDate")
    apart = F.pmod(F.col("t") - offered, F.lit(SECONDS_PER_DAY))
    near = F.least(apart, SECONDS_PER_DAY - apart) <= match_hours * HOUR
    # Days between the offered time and the same time on the sighting's day.
    away = F.round((F.col("t") - offered) / SECONDS_PER_DAY).cast("long")
    return (
        departures.join(sightings, (F.col("cs") == F.col("expectedCallsign")) & _on_route(), "left")
        .groupBy(*departures.columns)
        .agg(
            (F.count("t") > 0).alias("seen"),
            F.ceil(F.count_distinct(F.when(near, away)) * 4 / HISTORY_DAYS).alias("days"),
            F.least(F.count_distinct(F.when(near & (away % 7 == 0), away)), F.lit(4)).alias("weekdays"),
        )
    )


def not_flown_rates(habits: DataFrame) -> list[DataFrame]:
    """Departures and those that did not fly, for every level of ``RATE_LEVELS``."""
    return [
        habits.groupBy(*level).agg(F.count("*").alias(f"n{i}"), F.count_if(F.col("outcome") == "not_flown").alias(f"missed{i}"))
        for i, level in enumerate(RATE_LEVELS)
    ]


def unflown_risk(outcomes: DataFrame, records: DataFrame, split_date, match_hours: int = 6) -> DataFrame:
    """The chance that each departure from ``split_date`` on does not fly, from what was known before.

    The rates are learned as they will be used: from habits up to a date one
    history before the split, and the outcomes between the two.  Each rate
    is drawn towards the next coarser one, the more so the fewer departures
    it rests on; the coarsest are drawn towards "flies if it was seen".
    """
    split = date_epoch(split_date)
    offered = F.unix_seconds("departureDate")
    judged = outcomes.where("outcome IN ('flown', 'not_flown')")
    learned_from = split - HISTORY_DAYS * SECONDS_PER_DAY
    past = judged.where((offered >= learned_from) & (offered < split - match_hours * HOUR))
    columns = [*DEPARTURE, *_DERIVED, "outcome"]
    scored = flying_habits(judged.where(offered >= split).select(*columns), records, split, match_hours)
    risk = F.when(F.col("seen"), 0.0).otherwise(1.0)
    for i, rates in enumerate(not_flown_rates(flying_habits(past.select(*columns), records, learned_from, match_hours))):
        scored = scored.join(rates, RATE_LEVELS[i], "left")
        n, missed = (F.coalesce(f"{c}{i}", F.lit(0)) for c in ("n", "missed"))
        risk = (missed + PRIOR_WEIGHT * risk) / (n + PRIOR_WEIGHT)
    return scored.select(*DEPARTURE, (F.col("outcome") == "not_flown").alias("not_flown"), risk.alias("risk"))


# Flights that tracking may have missed.

WEEK = 7 * SECONDS_PER_DAY


def unrecorded_flight_evidence(outcomes: DataFrame, rotations: DataFrame) -> DataFrame:
    """Aircraft that vanished at an unflown departure's origin and reappeared at its destination.

    ``outcomes`` also carry ``airlineIcao`` and ``rotations`` are an aircraft's
    consecutive flights.  A gap counts when the offered time lies between the
    landing and the next take-off.  Gaps may last for months, so each is filed
    in every week that it touches.
    """
    offered = F.unix_seconds("departureDate")
    missed = outcomes.where("outcome = 'not_flown'")
    landed = (F.col("next_firstSeen") - F.col("ground_seconds")).alias("lastSeen")
    gaps = rotations.where("ground_seconds > 0 AND estArrivalAirport <> next_estDepartureAirport").select("*", landed).select(
        "icao24", "callsign", "next_callsign", "estArrivalAirport", "next_estDepartureAirport", "lastSeen", "next_firstSeen", "ground_seconds",
        F.explode(F.sequence(F.floor(F.col("lastSeen") / WEEK), F.floor(F.col("next_firstSeen") / WEEK))).alias("week"),
    )
    spans = (
        (F.col("departureAirportIcao") == F.col("estArrivalAirport")) & (F.col("arrivalAirportIcao") == F.col("next_estDepartureAirport"))
        & (F.floor(offered / WEEK) == F.col("week")) & (offered >= F.col("lastSeen")) & (offered < F.col("next_firstSeen"))
    )
    own = F.coalesce(F.col("callsign").startswith(F.col("airlineIcao")), F.lit(False)) | F.coalesce(
        F.col("next_callsign").startswith(F.col("airlineIcao")), F.lit(False)
    )
    return missed.join(gaps, spans, "left").groupBy(*DEPARTURE).agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(own, F.col("icao24"))).alias("own_airline_aircraft"),
        F.floor(F.min("ground_seconds") / MINUTE).alias("shortest_gap_minutes"),
    )


# Flights that would have brought the customer there instead.

#: Parts that a day's questions are split into, by target.
QUESTION_PARTS = 4
#: Targets that the connections of a day are worked out for at once.
TARGET_BLOCK = 64


class Timetable:
    """The flights of a few days, to find the earliest arrivals at some targets.

    Flights are held by airport and take-off.  ``best[i, t]`` is the earliest
    arrival at target ``t`` of all chains that leave flight ``i``'s airport no
    earlier than it does, with the fewest flights of such a chain as the lower
    digits.  It follows from later flights alone, so one pass backwards in
    time settles every question, however many there are.
    """

    def __init__(self, flights: pd.DataFrame, connection: int):
        ends = pd.concat([flights["estDepartureAirport"], flights["estArrivalAirport"]])
        codes, airports = pd.factorize(ends)
        self.airports = pd.Index(airports)
        order = np.lexsort((flights["firstSeen"], codes[: len(flights)]))
        self.origin, self.to = codes[: len(flights)][order], codes[len(flights) :][order]
        self.callsign = flights["callsign"].to_numpy()[order]
        leaves, lands = (flights[c].to_numpy(np.int64)[order] for c in ("firstSeen", "lastSeen"))
        self.zero = int(leaves.min())
        self.leaves, self.lands = leaves - self.zero, lands - self.zero
        self.span = int(self.lands.max()) + connection + 1
        self.keys = self.origin * self.span + self.leaves
        self.unit = len(self.airports) + 2  # a best chain visits no airport twice
        # Flights that take off within this time can't follow each other.
        self.apart = int((self.lands - self.leaves).min()) + connection
        self.next = self.first_from(self.to, self.lands + connection)

    def first_from(self, airport: np.ndarray, ready: np.ndarray) -> np.ndarray:
        """The first flight from each airport at or after a time; the number of flights if there is none."""
        found = np.searchsorted(self.keys, airport * self.span + np.clip(ready, 0, self.span - 1))
        there = np.append(self.origin, -1)[found] == airport
        return np.where(there & (ready < self.span), found, len(self.keys))

    def arrivals(self, targets: np.ndarray) -> np.ndarray:
        """``best`` for these airports; values from ``never`` on mean that there is no chain."""
        n, column = len(self.keys), np.full(len(self.airports), -1)
        column[targets] = np.arange(len(targets))
        kind = np.int32 if self.span * self.unit < np.iinfo(np.int32).max // 2 else np.int64
        self.never = np.iinfo(kind).max // 2
        best = np.full((n + 1, len(targets)), self.never, dtype=kind)
        by_time = np.argsort(self.leaves, kind="stable")
        times, end = self.leaves[by_time], n
        while end:
            begin = int(np.searchsorted(times, times[end - 1] - self.apart, "right"))
            rows = np.sort(by_time[begin:end])
            found = best[self.next[rows]] + 1
            ends_here = np.flatnonzero(column[self.to[rows]] >= 0)
            found[ends_here, column[self.to[rows[ends_here]]]] = self.lands[rows[ends_here]] * self.unit + 1
            # The least of each flight and the later ones from its airport: those settled before, then those of this step.
            later = np.flatnonzero(np.append(self.origin, -1)[rows + 1] == self.origin[rows])
            found[later] = np.minimum(found[later], best[rows[later] + 1])
            step, same = 1, np.arange(0)
            while step < len(rows):
                same = np.flatnonzero(self.origin[rows[:-step]] == self.origin[rows[step:]])
                if not len(same):
                    break
                found[same] = np.minimum(found[same], found[same + step])
                step *= 2
            best[rows] = found
            end = begin
        return best

    def chain(self, best: np.ndarray, first: int, target: int) -> list[str]:
        """Callsigns of the chain behind ``best[first, target]``."""
        callsigns = []
        while True:
            value = best[first, target]
            last = int(np.searchsorted(self.origin, self.origin[first], "right"))
            # The value grows with the take-off; the last flight that has it is the one to take.
            taken = bisect_right(range(first, last), value, key=lambda i: best[i, target]) + first - 1
            callsigns.append(self.callsign[taken])
            if value % self.unit == 1:
                return callsigns
            first = self.next[taken]


def earliest_arrivals(questions: pd.DataFrame, flights: pd.DataFrame, connection: int, reach: int) -> pd.DataFrame:
    """For each question (``origin``, ``target``, ``ready``) the earliest arrival within ``reach`` seconds.

    Gives the time of ``arrival``, the fewest ``flights`` that reach it and
    their ``callsigns``; questions without an answer are left out.
    """
    found = []
    if len(questions) and len(flights):
        table = Timetable(flights, connection)
        origin, target = (table.airports.get_indexer(questions[c]) for c in ("origin", "target"))
        asked = np.flatnonzero((origin >= 0) & (target >= 0))
        ready = questions["ready"].to_numpy(np.int64) - table.zero
        first = table.first_from(origin, ready)
        targets = np.unique(target[asked])
        for start in range(0, len(targets), TARGET_BLOCK):
            block = targets[start : start + TARGET_BLOCK]
            best = table.arrivals(block)
            rows = asked[np.isin(target[asked], block)]
            columns = np.searchsorted(block, target[rows])
            values = best[first[rows], columns]
            reached = (values < table.never) & (values // table.unit <= ready[rows] + reach)
            for row, column, value in zip(rows[reached].tolist(), columns[reached].tolist(), values[reached].tolist()):
                found.append((row, value // table.unit + table.zero, value % table.unit, table.chain(best, first[row], column)))
    answers = pd.DataFrame(found, columns=["row", "arrival", "flights", "callsigns"])
    asked = questions[["origin", "target", "ready"]].iloc[answers["row"].astype(int)].reset_index(drop=True)
    return pd.concat([asked, answers.drop(columns="row")], axis=1)


def soonest(flights: list[tuple], origin: str, target: str, ready: int, connection: int, latest: int) -> tuple[int, list[str]] | None:
    """Earliest arrival and the callsigns of the fewest flights that reach it, for one question.

    ``flights`` are ``(take-off, landing, from, to, callsign)``.
    """
    legs = pd.DataFrame(flights, columns=["firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport", "callsign"])
    question = pd.DataFrame({"origin": [origin], "target": [target], "ready": [ready]})
    found = earliest_arrivals(question, legs, connection, latest - ready)
    return (int(found["arrival"][0]), found["callsigns"][0]) if len(found) else None


def flown_alternatives(outcomes: DataFrame, flights: DataFrame, min_connection: int = 45, max_hours: int = 24) -> DataFrame:
    """For departures that did not fly, the flown connection that arrives first.

    ``flights`` are usable flights (both airports, a landing after the
    take-off).  Questions meet the flights of their own day and as many after
    it as ``max_hours`` can reach, so a task holds a few days of flights
    however long the history is.
    """
    connection, reach = min_connection * MINUTE, max_hours * HOUR
    days = -(-reach // SECONDS_PER_DAY)
    missed = outcomes.where("outcome = 'not_flown'").select(*DEPARTURE, *_DERIVED[1:])
    ready = F.unix_seconds("departureDate")
    asked = missed.select(
        F.col("departureAirportIcao").alias("origin"), F.col("arrivalAirportIcao").alias("target"), ready.alias("ready")
    ).where("origin != target").distinct()
    questions = asked.withColumn("day", F.floor(F.col("ready") / SECONDS_PER_DAY)).withColumn(
        "part", F.pmod(F.xxhash64("target"), F.lit(QUESTION_PARTS))
    )
    day = F.floor(F.col("firstSeen") / SECONDS_PER_DAY)
    timetable = flights.where(F.col("lastSeen") - F.col("firstSeen") <= reach).select(
        F.explode(F.sequence(day - days, day)).alias("day"), "firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport", "callsign"
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(QUESTION_PARTS - 1).cast("long"))))

    def answer(questions: pd.DataFrame, timetable: pd.DataFrame) -> pd.DataFrame:
        return earliest_arrivals(questions, timetable, connection, reach)

    key = ["day", "part"]
    answers = questions.groupBy(*key).cogroup(timetable.groupBy(*key)).applyInPandas(
        answer, "origin string, target string, ready long, arrival long, flights int, callsigns array<string>"
    )
    same = (F.col("departureAirportIcao") == F.col("origin")) & (F.col("arrivalAirportIcao") == F.col("target")) & (ready == F.col("ready"))
    return missed.join(answers, same, "left").select(*DEPARTURE, F.timestamp_seconds("arrival").alias("arrival"), "flights", "callsigns")
