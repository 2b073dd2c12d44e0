"""Queries over the observed route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import network as nw
from contrail.plans.flights import deduped, sightings
from contrail.session import checkpoint_root


def busiest_departure_airport(spark: SparkSession, root: str) -> str | None:
    """The airport most records depart from (ties: smallest code)."""
    row = (
        sightings(spark, root)
        .where(F.col("estDepartureAirport").isNotNull())
        .groupBy("estDepartureAirport")
        .count()
        .orderBy(F.desc("count"), "estDepartureAirport")
        .first()
    )
    return row[0] if row else None


def airport_reachability(spark: SparkSession, root: str, origin: str | None = None, max_legs: int = 4) -> DataFrame:
    """Airports reachable from ``origin`` (default: the busiest departure airport)."""
    checkpoint_root(spark)
    origin = origin or busiest_departure_airport(spark, root)
    return nw.reachability(nw.route_edges(sightings(spark, root)), origin, max_legs)


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the observed route network, labelled by smallest code."""
    checkpoint_root(spark)
    return nw.connected_components(nw.route_edges(sightings(spark, root)))


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    """Damped random-walk importance score of every airport in the route network."""
    checkpoint_root(spark)
    return nw.airport_rank(nw.route_edges(deduped(spark, root)))


# Plain-SQL statements of the same results over the stored tables.

_EDGES = """
edges AS (
  SELECT DISTINCT estDepartureAirport AS src, estArrivalAirport AS dst FROM flight_sightings
  WHERE estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL AND estDepartureAirport <> estArrivalAirport
)"""

AIRPORT_REACHABILITY_SQL = f"""
WITH RECURSIVE {_EDGES},
origin AS (
  SELECT estDepartureAirport AS airport FROM flight_sightings WHERE estDepartureAirport IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
walk(airport, legs) AS (
  SELECT airport, 0 FROM origin
  UNION
  SELECT e.dst, w.legs + 1 FROM walk w JOIN edges e ON e.src = w.airport WHERE w.legs < 4
)
SELECT airport, CAST(min(legs) AS INTEGER) AS legs FROM walk
WHERE airport <> (SELECT airport FROM origin) GROUP BY airport"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(airport, other) AS (
  SELECT src, src FROM und
  UNION
  SELECT r.airport, u.dst FROM reach r JOIN und u ON u.src = r.other
),
comp AS (SELECT airport, min(other) AS component FROM reach GROUP BY airport)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""
