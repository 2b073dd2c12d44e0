"""Whether whole offered itineraries can be flown as sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.resolution import OFFERED_FLIGHT


def flyable_offers(parsed: DataFrame, history: DataFrame) -> DataFrame:
    """One verdict per offered item: ``flyable``, ``unflown`` or ``unknown``.

    ``parsed`` are parsed pages with ``source_file`` and ``history`` gives
    each offered flight's status.  A route needs all its flights, a direction
    any of its routes, and the item all its directions.  What has no flights,
    routes or directions is ``unknown``.
    """
    places = ["source_file", "pos", "item_id", "choice_pos", "route_pos"]
    items = parsed.select("source_file", F.posexplode("page.items").alias("pos", "it"))
    choices = items.select("source_file", "pos", F.col("it.item.id").alias("item_id"), F.posexplode_outer("it.item.routeChoices").alias("choice_pos", "rc"))
    routes = choices.select(*places[:4], F.posexplode_outer("rc.routes").alias("route_pos", "route"))
    legs = routes.select(*places, F.posexplode_outer("route.segments").alias("leg_pos", "seg")).select(
        *places, "leg_pos", F.col("seg.airlineCode").alias("airlineCode"), F.col("seg.flightId").alias("flightId"),
        F.col("seg.departure.airportCode").alias("departureAirportCode"), F.col("seg.arrival.airportCode").alias("arrivalAirportCode"),
    )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"h.{c}")) for c in OFFERED_FLIGHT]
    flown = legs.alias("l").join(history.select(*OFFERED_FLIGHT, "status").alias("h"), same, "left")
    is_leg, status = F.col("leg_pos").isNotNull(), F.col("status")
    by_route = flown.groupBy(*places).agg(
        F.count_if(is_leg & (status == "not_seen")).alias("missing"),
        (F.count_if(is_leg) > 0).alias("has_legs"),
        F.count_if(is_leg & (status != "seen")).alias("doubtful"),
        F.collect_set(F.when(is_leg & (status == "not_seen"), F.col("l.flightId"))).alias("unflown"),
    )
    flyable = F.col("route_pos").isNotNull() & F.col("has_legs") & (F.col("doubtful") == 0)
    unflown = F.col("route_pos").isNotNull() & (F.col("missing") > 0)
    by_direction = by_route.groupBy(*places[:4]).agg(
        F.count("route_pos").alias("routes"),
        F.count_if(flyable).alias("flyable"),
        F.count_if(unflown).alias("missing"),
        F.flatten(F.collect_list("unflown")).alias("unflown"),
    )
    is_direction = F.col("choice_pos").isNotNull()
    lost = is_direction & (F.col("routes") > 0) & (F.col("missing") == F.col("routes"))
    return (
        by_direction.groupBy(*places[:3])
        .agg(
            F.when(F.count_if(lost) > 0, "unflown")
            .when((F.count_if(is_direction) == 0) | (F.count_if(F.col("flyable") == 0) > 0), "unknown")
            .otherwise("flyable").alias("verdict"),
            F.sum("routes").cast("int").alias("routes"),
            F.sum("flyable").cast("int").alias("flyable_routes"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("unflown")))).alias("unflown_flights"),
        )
    )
