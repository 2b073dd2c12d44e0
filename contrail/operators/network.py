"""The observed route network: reachability, connected parts and airport rank.

Nodes are airports and edges observed routes, so the graph is bounded by
the number of airports and routes in the world, while the flights it is
built from grow without bound.  Edges are built with one aggregate over the
flights; every algorithm then iterates joins over the small edge table.
Each iteration's result is checkpointed to the session's checkpoint folder,
which cuts the lineage so that plans stay small and a lost executor costs
one iteration, not the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def route_edges(records: DataFrame) -> DataFrame:
    """Directed routes ``(src, dst, w)``: rows between two different known airports."""
    return (
        records.where(
            F.col("estDepartureAirport").isNotNull()
            & F.col("estArrivalAirport").isNotNull()
            & (F.col("estDepartureAirport") != F.col("estArrivalAirport"))
        )
        .groupBy(F.col("estDepartureAirport").alias("src"), F.col("estArrivalAirport").alias("dst"))
        .agg(F.count("*").alias("w"))
    )


def reachability(edges: DataFrame, origin: str, max_legs: int = 4) -> DataFrame:
    """Fewest legs from ``origin`` to every airport reachable in ``max_legs``.

    Breadth-first search: each round joins the newly reached airports with
    the edges and keeps airports not reached before.
    """
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = edges.sparkSession.createDataFrame([(origin, 0)], "airport string, legs int")
    frontier = reached
    for legs in range(1, max_legs + 1):
        step = (
            frontier.join(links, frontier["airport"] == links["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(legs).alias("legs"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.where(F.col("airport") != origin)


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every airport with the smallest airport code of its connected part.

    Minimum-label propagation over undirected edges: each round every node
    takes the smallest label among itself and its neighbours, until no label
    changes (the number of rounds is the diameter of the network).
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.distinct().checkpoint()
    labels = und.select(F.col("src").alias("airport")).distinct().select(
        "airport", F.col("airport").alias("component")
    ).checkpoint()
    for _ in range(max_rounds):
        proposals = und.join(labels, und["src"] == labels["airport"]).select(
            F.col("dst").alias("airport"), "component"
        )
        new = (
            labels.unionByName(proposals)
            .groupBy("airport")
            .agg(F.min("component").alias("component"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("component", "old"), "airport").where(
            F.col("component") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def airport_rank(edges: DataFrame, tolerance: float = 1e-15, max_rounds: int = 1000) -> DataFrame:
    """Damped random-walk score (PageRank) of every airport, with its rank.

    ``score(v) = (1-d)/N + d * (sum_u score(u) w(u,v)/W(u) + dangling/N)``
    where ``dangling`` is the score of airports with no outgoing route.
    Power iteration until no score moves by more than ``tolerance``.
    ``score_rank`` is 1 plus the number of airports with a higher score
    rounded to 12 decimals.
    """
    spark = edges.sparkSession
    nodes = (
        edges.select(F.col("src").alias("airport"))
        .unionByName(edges.select(F.col("dst").alias("airport")))
        .distinct()
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    nodes = nodes.join(out_w.select(F.col("src").alias("airport"), F.lit(False).alias("dangling")),
                       "airport", "left").select("airport", F.col("dangling").isNull().alias("dangling")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, score double, score_rank int")
    ranks = nodes.select("airport", "dangling", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        # One pass over the previous ranks: each node sends its share along
        # its out-links and keeps its own old score, and one aggregate per
        # airport adds it all up, so every round reads the ranks once.
        sent = ranks.join(links, ranks["airport"] == links["src"], "left").select(
            F.explode(
                F.array(
                    F.struct(F.col("dst").alias("airport"), (F.col("score") * F.col("p")).alias("c"),
                             F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("dangling")),
                    F.struct(F.col("airport"), F.lit(0.0).alias("c"), F.col("score").alias("old"), F.col("dangling")),
                )
            ).alias("m")
        ).select("m.*").where(F.col("airport").isNotNull())
        new = (
            sent.groupBy("airport")
            .agg(F.sum("c").alias("c"), F.max("old").alias("old"), F.max("dangling").alias("dangling"))
            .select(
                "airport",
                "dangling",
                ((1 - DAMPING) / n + DAMPING * (F.col("c") + F.lit(dangling_mass / n))).alias("score"),
                "old",
            )
        )
        # The round's largest change and the dangling airports' new score
        # are observed while the checkpoint is written: one job per round.
        obs = Observation()
        new = new.observe(
            obs,
            F.max(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).checkpoint()
        stats = obs.get
        ranks = new.drop("old")
        dangling_mass = stats["dangling"] or 0.0
        if stats["delta"] <= tolerance:
            break
    else:
        raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
    rounded = F.round("score", 12)
    hist = ranks.groupBy(rounded.alias("r")).agg(F.count("*").alias("k"))
    above = Window.orderBy(F.desc("r")).rowsBetween(Window.unboundedPreceding, -1)
    rank_of = hist.select("r", (F.coalesce(F.sum("k").over(above), F.lit(0)) + 1).cast("int").alias("score_rank"))
    return ranks.join(rank_of, rounded == F.col("r")).select("airport", "score", "score_rank")
