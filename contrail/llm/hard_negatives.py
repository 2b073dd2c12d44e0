"""Hard negatives for training on embeddings, found with a multiway hyperplane tree.

Every split of the tree has a few split points, and each vector belongs to
the nearest one.  For each split point the tree stores the range of distances
to the vectors of every sibling subtree.  A search looks for scores (inner
products) in a window; seen from the anchor these vectors lie in a ring of
distances, and the triangle inequality turns the ring into a range of
distances from each split point.  A sibling whose stored range misses it can
hold no result and is left out.  The leaves that remain are compared in full,
so results are exact.

The tree is fitted on a bounded sample; all vectors are filed in it, and the
stored ranges cover all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import saved

#: Vectors that the tree's split points are chosen from.
SAMPLE = 4096
#: Split points of a node, and levels of nodes.
DEGREE, DEPTH = 8, 2
#: Vectors of a leaf, and anchors, that are compared in one task.
LEAF_BLOCK, ANCHOR_BLOCK = 16384, 1024

_EXACT = 1 << 53


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (points * points).sum(1)[None, :] - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Split points of every node, and the distance ranges to its subtrees."""

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or a leaf's as its complement
        self.leaves = 0
        self.root = self._grow(sample, DEPTH)

    def _grow(self, x: np.ndarray, depth: int) -> int:
        points = self._split_points(x) if depth and len(x) else x[:0]
        if len(points) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        nearest = _distances(x, points).argmin(1)
        self.children[node] = [self._grow(x[nearest == j], depth - 1) for j in range(len(points))]
        return node

    @staticmethod
    def _split_points(x: np.ndarray) -> np.ndarray:
        """Points far from each other: each next one is the farthest from those before."""
        chosen = [int(_distances(x, x.mean(0, keepdims=True)).argmax())]
        away = ((x - x[chosen[0]]) ** 2).sum(1)
        while len(chosen) < DEGREE and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, ((x - x[chosen[-1]]) ** 2).sum(1))
        return x[chosen]

    def _walk(self, x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Node, child, rows of ``x`` that belong there and their distances to the node's split points."""
        open_nodes = [(self.root, np.arange(len(x)))] if self.root >= 0 else []
        while open_nodes:
            node, rows = open_nodes.pop()
            away = _distances(x[rows], self.points[node])
            nearest = away.argmin(1)
            for j, child in enumerate(self.children[node]):
                own = nearest == j
                if own.any():
                    yield node, j, rows[own], away[own]
                    if child >= 0:
                        open_nodes.append((child, rows[own]))

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), dtype=np.int32)
        for node, j, rows, _ in self._walk(x):
            if self.children[node][j] < 0:
                leaf[rows] = ~self.children[node][j]
        return leaf

    def ranges_of(self, x: np.ndarray) -> pd.DataFrame:
        """Least and greatest distance from each split point to the vectors below each child; point -1 has their lengths."""
        found = []
        lengths = np.sqrt((x * x).sum(1))
        for node, j, rows, away in self._walk(x):
            found.append((node, j, -1, lengths[rows].min(), lengths[rows].max()))
            found += [(node, j, i, low, high) for i, (low, high) in enumerate(zip(away.min(0), away.max(0)))]
        return pd.DataFrame(found, columns=["node", "child", "point", "low", "high"])

    def set_ranges(self, ranges: list) -> None:
        self.low = [np.full((len(p) + 1, len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p) + 1, len(p)), -np.inf) for p in self.points]
        for node, child, point, low, high in ranges:
            self.low[node][point, child], self.high[node][point, child] = low, high

    def visits(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors (as row numbers) and leaves that may hold a score from ``least`` to ``most`` for them."""
        if self.root < 0:
            return np.arange(len(anchors)), np.zeros(len(anchors), dtype=np.int32)
        length = (anchors * anchors).sum(1)
        rows_of, leaves = [], []
        open_nodes = [(self.root, np.arange(len(anchors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            away = _distances(anchors[rows], self.points[node])
            slack = 1e-6 * (1 + away.max(initial=0))
            low, high = self.low[node], self.high[node]
            for j, child in enumerate(self.children[node]):
                if low[-1, j] > high[-1, j]:
                    continue  # nothing is filed there
                inner = np.sqrt(np.maximum(length[rows] + low[-1, j] ** 2 - 2 * most[rows], 0))[:, None]
                outer_square = length[rows] + high[-1, j] ** 2 - 2 * least[rows]
                outer = np.sqrt(np.maximum(outer_square, 0))[:, None]
                nearest = np.maximum(inner - away, away - outer) - slack
                meets = (nearest <= high[:-1, j]) & (away + outer + slack >= low[:-1, j])
                left = rows[meets.all(1) & (outer_square >= -slack) & (least[rows] <= most[rows])]
                if len(left) and child >= 0:
                    open_nodes.append((child, left))
                elif len(left):
                    rows_of.append(left)
                    leaves.append(np.full(len(left), ~child, dtype=np.int32))
        return np.concatenate([*rows_of, np.zeros(0, int)]), np.concatenate([*leaves, np.zeros(0, np.int32)])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i4").reshape(len(vectors), -1).astype(float) if len(vectors) else np.zeros((0, 1))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _first(scores: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest fitting scores; of equal ones the earlier."""
    places = np.flatnonzero(fits)
    if len(places) > count:
        own = scores[places]
        edge = np.partition(own, len(own) - count)[len(own) - count]
        above = places[own > edge]
        return np.concatenate([above, places[own == edge][: count - len(above)]])
    return places


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (32-bit integers, little-endian) of the rows that take part.

    Each component becomes ``floor(scale * x)``.  Rows without an id, a label
    or a vector, or with a null or non-finite component, take no part.
    Shorter vectors count as if filled with zeros; of repeated ids one row counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select("vec_id", "label", whole.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    return saved(rows, "vectors")


def _packed(rows: DataFrame) -> DataFrame:
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [np.pad(v, (0, size - len(v))).astype("<i4").tobytes() for v in batch["vector"]]
            yield batch

    return rows.mapInPandas(pack, "vec_id long, label long, vector binary")


def _top(rows: DataFrame, per: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "found")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its best rows of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on ``vec_id`` and ``label``.  A score is the inner product of
    integer vectors (see ``usable_vectors``), and of equal scores the smaller
    id comes first.  An anchor's positives are its first ``positives`` other
    rows of the same label.  For each positive, the negatives are the first
    ``negatives`` rows of other labels that score from ``least`` to ``most``
    percent of it.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; an empty
    table, or one label alone, gives none.
    """
    spark = vectors.sparkSession
    rows = _packed(usable_vectors(vectors, scale))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    tree = HyperplaneTree(_matrix(sample["vector"]))
    sent = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=sent.value.leaf_of(_matrix(batch["vector"])))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sent.value.ranges_of(_matrix(batch["vector"]))

    filed = saved(rows.mapInPandas(file, "vec_id long, label long, vector binary, leaf int"), "filed-vectors")
    ranges = filed.select("vector").mapInPandas(measure, "node int, child int, point int, low double, high double")
    tree.set_ranges(ranges.groupBy("node", "child", "point").agg(F.min("low"), F.max("high")).collect())
    ranged = spark.sparkContext.broadcast(tree)

    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_BLOCK).cast("int").alias("blocks"))
    asked = filed.where(anchors)
    asked_blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(asked_blocks)).cast("int")
    held = (
        filed.join(F.broadcast(blocks), "leaf")  # one row per leaf of the tree
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))
        .select(*(F.col(c).alias(c) for c in ("leaf", "block", "part", "vec_id", "label", "vector")))  # apart from the anchors' columns
    )

    def search(queries: DataFrame, compare: Callable, schema: str) -> DataFrame:
        """Compare anchors with all blocks of the leaves they visit."""
        sides = queries.join(F.broadcast(blocks), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        key = ["leaf", "block", "part"]
        return sides.withColumn("part", part).groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(compare, schema)

    def best_of_label(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        ids, labels, found = block["vec_id"].to_numpy(), block["label"].to_numpy(), []
        scores = _scores(_matrix(queries["vector"]), _matrix(block["vector"])) if len(queries) and len(block) else []
        for anchor, label, own in zip(queries["vec_id"], queries["label"], scores):
            at = _first(own, (labels == label) & (ids != anchor), positives)
            found.append(pd.DataFrame({"vec_id": anchor, "found": ids[at], "score": own[at]}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "found": [], "score": []})

    def others_near(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        ids, labels, found = block["vec_id"].to_numpy(), block["label"].to_numpy(), []
        scores = _scores(_matrix(queries["vector"]), _matrix(block["vector"])) if len(queries) and len(block) else []
        for anchor, label, bests, own in zip(queries["vec_id"], queries["label"], queries["bests"], scores):
            other = labels != label
            for best in bests:
                at = _first(own, other & (100 * own >= least * best) & (100 * own <= most * best), negatives)
                found.append(pd.DataFrame({"vec_id": anchor, "best": best, "found": ids[at], "score": own[at]}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "best": [], "found": [], "score": []})

    def visit(columns: list[str], window: Callable) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at, leaf = ranged.value.visits(_matrix(batch["vector"]), *window(batch))
                yield batch[columns].iloc[at].assign(leaf=leaf)

        return run

    def above_bound(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return batch["bound"].fillna(-np.inf).to_numpy(float), np.full(len(batch), np.inf)

    def around_bests(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        bests = [b[b >= 0] for b in batch["bests"]]
        return (
            np.array([least * b.min() / 100 if len(b) else np.inf for b in bests]),
            np.array([most * b.max() / 100 if len(b) else -np.inf for b in bests]),
        )

    pairs = "vec_id long, found long, score long"
    home = search(asked.select("vec_id", "label", "vector", "leaf"), best_of_label, pairs)
    # The anchor's own leaf already gives a score that its last positive can't fall below.
    bound = _top(home, ["vec_id"], positives).where(F.col("rank") == positives).select("vec_id", F.col("score").alias("bound"))
    bounded = asked.select("vec_id", "label", "vector").join(bound, "vec_id", "left")
    visits = bounded.mapInPandas(visit(["vec_id", "label", "vector"], above_bound), "vec_id long, label long, vector binary, leaf int")
    best = saved(_top(search(visits, best_of_label, pairs), ["vec_id"], positives), "positives")

    bests = best.groupBy("vec_id").agg(F.collect_set("score").alias("bests"))
    near = asked.select("vec_id", "label", "vector").join(bests, "vec_id")
    kind = "vec_id long, label long, vector binary, bests array<long>"
    visits = near.mapInPandas(visit(["vec_id", "label", "vector", "bests"], around_bests), kind + ", leaf int")
    others = _top(search(visits, others_near, "vec_id long, best long, found long, score long"), ["vec_id", "best"], negatives)
    return best.select("vec_id", F.col("found").alias("positive_id"), F.col("score").alias("best")).join(others, ["vec_id", "best"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        F.col("best").alias("positive_score"), F.col("score").alias("negative_score"),
    )
