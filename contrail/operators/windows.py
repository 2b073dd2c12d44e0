"""Flight-collection windows: planning from saved cursors and validation.

The collectors fetch flights in bounded windows: at most two hours for all
flights, at most seven days for one airport and direction.  Plans are
computed from saved cursors up to the settling cutoff; each cursor's
windows are generated inside its row with ``sequence``, so planning is a
narrow, shuffle-free step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import SECONDS_PER_DAY, local_to_epoch, settle_cutoff_epoch

GLOBAL_WINDOW_SECONDS = 7_200
AIRPORT_WINDOW_SECONDS = 7 * SECONDS_PER_DAY
DIRECTIONS = ("arrival", "departure")


def global_windows(cursors: DataFrame, as_of) -> DataFrame:
    """Two-hour windows from each global cursor up to the cutoff.

    A window ends at the earlier of ``begin + 7200 s`` and the cutoff; the
    next begins one second after that end, so windows are closed, disjoint
    and 7,201 s apart.  A cursor at or after the cutoff gives no rows.
    """
    cutoff_us = settle_cutoff_epoch(as_of) * 1_000_000
    step_us = (GLOBAL_WINDOW_SECONDS + 1) * 1_000_000
    begin = F.unix_micros("cursor_at")
    starts = F.sequence(begin, F.lit(cutoff_us - 1), F.lit(step_us))
    return (
        cursors.where((F.col("kind") == "global") & (begin < cutoff_us))
        .select("cursor_id", F.explode(starts).alias("b"))
        .select(
            "cursor_id",
            F.timestamp_micros("b").alias("window_begin"),
            F.timestamp_micros(
                F.least(F.col("b") + GLOBAL_WINDOW_SECONDS * 1_000_000, F.lit(cutoff_us))
            ).alias("window_end"),
        )
    )


def airport_windows(cursors: DataFrame, as_of) -> DataFrame:
    """Seven-day windows per airport cursor, from its UTC midnight to the cutoff.

    Window ``k`` begins at the cursor date's midnight plus ``7k`` days and
    ends at the earlier of ``begin + 7 days`` and the cutoff, so neighbours
    share a boundary.
    """
    cutoff = settle_cutoff_epoch(as_of)
    at = F.unix_seconds("cursor_at")
    midnight = F.floor(at / SECONDS_PER_DAY) * SECONDS_PER_DAY
    starts = F.sequence(midnight, F.lit(cutoff - 1), F.lit(AIRPORT_WINDOW_SECONDS))
    return (
        cursors.where((F.col("kind") == "airport") & (at < cutoff))
        .select("cursor_id", "airport", "direction", F.explode(starts).alias("b"))
        .select(
            "cursor_id",
            "airport",
            "direction",
            F.timestamp_seconds("b").alias("window_begin"),
            F.timestamp_seconds(F.least(F.col("b") + AIRPORT_WINDOW_SECONDS, F.lit(cutoff))).alias("window_end"),
        )
    )


def fan_out_windows(requests: DataFrame, cursors: DataFrame) -> DataFrame:
    """Every requested all-flights window for every tracked airport and direction.

    The airport list is the set of collector airports, bounded by the number
    of airports in the world, and the result is the product by definition;
    ``explode`` adds the two directions.
    """
    windows = (
        requests.where(F.col("kind") == "global")
        .select("window_begin", "window_end")
        .distinct()
    )
    airports = cursors.where(F.col("airport").isNotNull()).select("airport").distinct()
    return (
        windows.crossJoin(airports)
        .select("airport", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction"),
                "window_begin", "window_end")
    )


def _span_micros() -> Column:
    return F.unix_micros("window_end") - F.unix_micros("window_begin")


def airport_window_error() -> Column:
    """First broken rule of a per-airport window request, or NULL."""
    return (
        F.when(~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), F.lit("invalid_direction"))
        .when(F.col("window_begin") > F.col("window_end"), F.lit("begin_after_end"))
        .when(_span_micros() > AIRPORT_WINDOW_SECONDS * 1_000_000, F.lit("span_too_long"))
        .when(F.col("window_begin") > F.col("requested_at"), F.lit("begin_in_future"))
    )


def global_window_error() -> Column:
    """First broken rule of an all-flights window request, or NULL.

    There is no check against the request time.
    """
    return (
        F.when(F.col("window_begin") > F.col("window_end"), F.lit("begin_after_end"))
        .when(_span_micros() > GLOBAL_WINDOW_SECONDS * 1_000_000, F.lit("span_too_long"))
    )


def _validated(requests: DataFrame, kind: str, error: Column) -> DataFrame:
    return requests.where(F.col("kind") == kind).select(
        "request_id",
        F.unix_seconds("window_begin").alias("begin_epoch"),
        F.unix_seconds("window_end").alias("end_epoch"),
        error.alias("error"),
    )


def validate_airport_windows(requests: DataFrame) -> DataFrame:
    """Per-airport window requests with their first broken rule."""
    return _validated(requests, "airport", airport_window_error())


def validate_global_windows(requests: DataFrame) -> DataFrame:
    """All-flights window requests with their first broken rule."""
    return _validated(requests, "global", global_window_error())


def window_bounds_epoch(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Window bounds read as wall-clock times of zone ``tz``, as epoch seconds."""
    return requests.select(
        "request_id",
        local_to_epoch("window_begin", tz).alias("begin_epoch"),
        local_to_epoch("window_end", tz).alias("end_epoch"),
    )
