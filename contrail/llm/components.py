"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import saved


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _to_smallest_parent(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` links column ``a`` with column ``b`` (same orderable type);
    direction, repeats and loops do not matter, rows with a null end are
    ignored.  Returns ``node`` and ``component``.  Each round moves edges
    towards the smallest node of their surroundings, so the number of rounds
    grows with the logarithm of the graph's size; it ends when a round
    changes no edge.  Every round is written to the checkpoint folder.
    """
    now = saved(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "components",
    )
    mark = None
    while True:
        state = now.agg(
            F.count("*").alias("edges"),
            F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("total"),
        ).first()
        if state == mark or state["edges"] == 0:
            break
        mark = state
        now = saved(_to_smallest_parent(_to_smallest_neighbour(now)), "components")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
