"""Learned models over de-duplicated flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import models as md
from contrail.plans.flights import deduped
from contrail.session import checkpoint_root


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated flights, stored since every level of a model reads them."""
    checkpoint_root(spark)
    return deduped(spark, root).checkpoint()


def flight_duration_model(spark: SparkSession, root: str, split_date="2024-03-15") -> DataFrame:
    """Flight time predicted from callsign, route and time, scored on later flights."""
    return md.flight_duration_model(_stored(spark, root), split_date)


def arrival_airport_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing and held-out arrival airports predicted from callsign, departure and time."""
    return md.arrival_airport_imputation(_stored(spark, root))
