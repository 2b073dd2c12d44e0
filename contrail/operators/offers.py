"""Flattening of nested offer pages.

A page nests four arrays deep::

    page -> items[] -> item.routeChoices[] -> routes[] -> segments[]

Each level is one ``explode``; the explodes are narrow, so the whole flattening
runs inside the scan stage with no shuffle.  ``explode`` gives nothing for a
NULL or empty array, and repeated elements stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.offers import offer_id_suffix, parse_offset_timestamp

# Output columns of a flattened offer leg, in order.
SEGMENT_COLUMNS = [
    "id_number",
    "departureAirportCode",
    "departureDate",
    "arrivalAirportCode",
    "arrivalDate",
    "duration",
    "airlineCode",
    "flightId",
    "operatedBy",
    "cabinType",
    "equipmentCode",
    "nightFlight",
    "dayDifference",
]


def explode_items(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``it`` per element of ``page.items``."""
    return parsed.select(*keep, F.explode("page.items").alias("it"))


def explode_route_choices(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``rc`` per route choice, carrying the item id as ``id``."""
    return items.select(
        *keep, F.col("it.item.id").alias("id"), F.explode("it.item.routeChoices").alias("rc")
    )


def explode_routes(choices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``route`` per route of a route choice."""
    return choices.select(*keep, "id", F.explode("rc.routes").alias("route"))


def explode_segments(routes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``seg`` per leg of a route."""
    return routes.select(*keep, "id", F.explode("route.segments").alias("seg"))


def offer_segments(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Items, route choices, routes and legs exploded: ``keep + (id, seg)``."""
    keep = list(keep)
    return explode_segments(
        explode_routes(explode_route_choices(explode_items(parsed, keep), keep), keep), keep
    )


def project_segments(segments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lift leg fields to the 13 flat segment columns."""
    s = "seg"
    return segments.select(
        *keep,
        offer_id_suffix("id").alias("id_number"),
        F.col(f"{s}.departure.airportCode").alias("departureAirportCode"),
        parse_offset_timestamp(f"{s}.departure.date").alias("departureDate"),
        F.col(f"{s}.arrival.airportCode").alias("arrivalAirportCode"),
        parse_offset_timestamp(f"{s}.arrival.date").alias("arrivalDate"),
        F.col(f"{s}.duration").alias("duration"),
        F.col(f"{s}.airlineCode").alias("airlineCode"),
        F.col(f"{s}.flightId").alias("flightId"),
        F.col(f"{s}.operatedBy").alias("operatedBy"),
        F.col(f"{s}.cabinType").alias("cabinType"),
        F.col(f"{s}.equipmentCode").alias("equipmentCode"),
        F.col(f"{s}.nightFlight").alias("nightFlight"),
        F.col(f"{s}.daysDifference").alias("dayDifference"),
    )


def flatten_offers(parsed: DataFrame, keep: Sequence[str] = (), positions: bool = False) -> DataFrame:
    """Parsed pages to one row per offered flight leg (13 columns + ``keep``).

    With ``positions`` each leg also carries the 0-based positions of its
    item, route choice, route and leg (``posexplode``), which tells repeated
    legs apart.
    """
    if not positions:
        return project_segments(offer_segments(parsed, keep), keep)
    keep = list(keep)
    pos = ["item_pos", "choice_pos", "route_pos", "leg_pos"]
    items = parsed.select(*keep, F.posexplode("page.items").alias("item_pos", "it"))
    choices = items.select(*keep, "item_pos", F.col("it.item.id").alias("id"),
                           F.posexplode("it.item.routeChoices").alias("choice_pos", "rc"))
    routes = choices.select(*keep, *pos[:2], "id", F.posexplode("rc.routes").alias("route_pos", "route"))
    legs = routes.select(*keep, *pos[:3], "id", F.posexplode("route.segments").alias("leg_pos", "seg"))
    return project_segments(legs, keep + pos)


def segment_pairs(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per pair of consecutive legs of a route: ``keep + (id, a, b)``.

    Pairs are built inside the row with array functions, so a long route costs
    no window or shuffle.
    """
    keep = list(keep)
    routes = explode_routes(explode_route_choices(explode_items(parsed, keep), keep), keep)
    segs = F.col("route.segments")
    pairs = F.transform(
        F.sequence(F.lit(0), F.array_size(segs) - 2),
        lambda i: F.struct(F.get(segs, i).alias("a"), F.get(segs, i + 1).alias("b")),
    )
    return routes.where(F.array_size(segs) >= 2).select(
        *keep, "id", F.explode(pairs).alias("pair")
    ).select(*keep, "id", "pair.a", "pair.b")


def item_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item with its 0-based position ``pos`` and element ``it``."""
    return parsed.select(*keep, F.posexplode("page.items").alias("pos", "it"))
