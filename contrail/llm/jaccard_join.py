"""Exact Jaccard self-join of documents on word shingles, reduced to linked groups.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``MATCH`` percent, so the number of shingles that only one of them has
is at most ``slack`` (a fixed share of their sizes).  The join finds all such
pairs without comparing all documents:

1. Sizes are cut into bands.  Each band divides the universe of shingle
   hashes into segments, and a document has one key per segment: the hash of
   the shingles it has there.  A document also takes part in the band below
   if a smaller partner can be there.
2. Pigeonhole: differences touch at most ``slack`` segments, so linked
   documents share at least (filled segments - slack) keys.  The number of
   segments per band is the one with the least expected cost.  A document
   with too few filled segments adds its one-deletion neighbourhood (each
   segment with one shingle left out): two such documents then meet unless
   they differ at least twice in each segment, which the slack excludes.
3. Keys that only one set has go.  What remains tells which documents have
   enough common keys at all, and each of these leaves out as many of its
   most frequent keys as the pigeonhole allows.  Passages that very many
   documents share are frequent keys, so they make no candidates.
4. Documents that share a remaining key form candidate clusters.  Clusters
   are compared exactly, in blocks, by counting common shingles; only the
   groups of linked documents leave a task, never the pairs.

Documents with equal sets are one node throughout.  Segment keys and sets
travel as arrays of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import erfc, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.storage import saved, shuffle_parts
from contrail.llm.words import chunks, mix, shingle_sets

MATCH = 75
#: Up to this set size every shingle is a segment of its own.
SINGLES = 60
#: Text shingled at once; its arrays stay in a core's cache.
TEXT_BYTES = 1 << 18
#: Keys gathered by a map task before it hands them over.
FLUSH = 1 << 21
#: A compared block holds at most about this many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1500, 3_000_000
#: Rows of a block's matrix that are computed at once.
STRIPE = 256

#: Marks keys of the band below a set's own.
_LOWER = 1 << 15
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def slack(total: int) -> int:
    """Most shingles that only one of two linked sets of ``total`` shingles together can have."""
    return total * (100 - MATCH) // (100 + MATCH)


def largest_partner(size: int) -> int:
    return size * 100 // MATCH


@lru_cache(maxsize=None)
def band_tops(limit: int = 1 << 40) -> np.ndarray:
    """Largest set size of each band; a partner is in the same or the next band."""
    tops, size = [0], 1
    while size < limit:
        tops.append(largest_partner(largest_partner(size)))
        size = tops[-1] + 1
    return np.array(tops[1:])


@lru_cache(maxsize=None)
def segments(top: int) -> int:
    """Number of segments for the band of sets up to ``top`` shingles, by expected keys.

    More segments mean more keys for each set; fewer make it likelier that
    a set has too few filled segments and pays for one-deletion keys.
    """
    base = slack(top + largest_partner(top)) + 1
    sizes = np.linspace(top * MATCH**2 // 100**2 + 1, largest_partner(top), 6)

    def keys(m: int) -> float:
        cost = 0.0
        for n in sizes:
            empty = exp(-n / m)
            filled, spread = m * (1 - empty), sqrt(m * empty * (1 - (1 + n / m) * empty)) + 1e-9
            allowed = slack(int(n) + (top if n > top else largest_partner(int(n))))
            cost += filled + n * erfc((filled - allowed) / spread / sqrt(2)) / 2
        return cost

    return min((base * k // 40 + 1 for k in range(36, 80)), key=keys)


def _keys_in_band(tokens: np.ndarray, band: int, most: int) -> tuple[np.ndarray, int]:
    """Segment keys of one set (sorted hashes) in a band, and how many of them a partner shares at least."""
    top = int(band_tops()[band])
    salt = mix(np.array([band + 1], dtype=np.uint64))[0]
    if top <= SINGLES:
        return mix(tokens ^ salt), len(tokens) - most
    m = np.uint64(segments(top))
    where = ((tokens >> np.uint64(32)) * m) >> np.uint64(32)
    first = np.flatnonzero(np.diff(where, prepend=m))
    parts = mix(tokens ^ salt)
    sums = np.add.reduceat(parts, first)
    tags = mix(where[first] ^ salt)
    keys = mix(sums ^ tags)
    if len(keys) > most:
        return keys, len(keys) - most
    lengths = np.diff(first, append=len(tokens))
    left_out = mix((np.repeat(sums, lengths) - parts) ^ np.repeat(tags, lengths))
    return np.concatenate([keys, left_out[np.repeat(lengths, lengths) > 1]]), 1


def document_keys(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, int, bool]]:
    """(keys, least number shared with a partner, whether it is the band below) of one set."""
    n = len(tokens)
    band = int(np.searchsorted(band_tops(), n))
    yield *_keys_in_band(tokens, band, slack(n + largest_partner(n))), False
    if band and -(-n * MATCH // 100) <= band_tops()[band - 1]:
        yield *_keys_in_band(tokens, band - 1, slack(n + int(band_tops()[band - 1]))), True


def set_hash(tokens: np.ndarray) -> int:
    """Identity of a set of shingles; 0 is the empty set."""
    if not len(tokens):
        return 0
    return int(mix(np.array([np.add.reduce(mix(tokens)) + np.uint64(len(tokens))], dtype=np.uint64)).view(np.int64)[0]) or 1


# Arrays of equal length travel as binary columns, one row per destination part.


def _deal(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    starts, lengths = _runs(part[order])
    row = {"part": pa.array(part[order][starts])}
    for name, values in columns.items():
        row[name] = pa.array([v.tobytes() for v in np.split(values[order], starts[1:])], pa.binary())
    yield pa.RecordBatch.from_pydict(row)


def _gather(table: pa.Table, **types) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(k).to_pylist()), dtype=t) for k, t in types.items()]


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)


def _grouped(rows: DataFrame, work, columns: str) -> DataFrame:
    """Apply ``work`` (Arrow table to record batches) to the rows of each part."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, columns.split(","))])

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(work(table), schema)

    return rows.groupBy("part").applyInArrow(run, columns)


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """doc_id, number of distinct shingles and set identity of every document."""

    def run(batches):
        for batch, texts in chunks(batches, size_limit=TEXT_BYTES):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "node"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def _segment_keys(docs: DataFrame, parts: int) -> DataFrame:
    def run(batches):
        held, size = [], 0

        def flush():
            keys = np.concatenate([k for k, _, _ in held])
            lengths = [len(k) for k, _, _ in held]
            nodes = np.repeat(np.array([n for _, n, _ in held], dtype=np.int64), lengths)
            shared = np.repeat(np.array([s for _, _, s in held], dtype=np.uint16), lengths)
            return _deal(_part_of(keys, parts), {"keys": keys, "nodes": nodes, "shared": shared})

        for _, texts in chunks(batches, size_limit=TEXT_BYTES):
            for tokens in shingle_sets(texts):
                if len(tokens):
                    node = set_hash(tokens)
                    for keys, shared, lower in document_keys(tokens):
                        held.append((keys, node, min(shared, _LOWER - 1) + _LOWER * lower))
                        size += len(keys)
            if size >= FLUSH:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    return docs.select("text").mapInArrow(run, "part int, keys binary, nodes binary, shared binary")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    return starts, np.diff(starts, append=len(values))


def _common_keys(parts: int):
    """Keys of at least two sets, with the number of sets, dealt out by set."""

    def run(table):
        keys, nodes, shared = _gather(table, keys=np.uint64, nodes=np.int64, shared=np.uint16)
        order = np.argsort(keys, kind="stable")
        starts, lengths = _runs(keys[order])
        order = order[np.repeat(lengths > 1, lengths)]
        keys, nodes, shared = keys[order], nodes[order], shared[order]
        if not len(keys):
            return
        order = np.lexsort((shared, nodes, keys))
        keys, nodes, shared = keys[order], nodes[order], shared[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, shared = keys[new], nodes[new], shared[new]
        _, lengths = _runs(keys)
        often = np.repeat(lengths, lengths)
        keep = often > 1
        yield from _deal(
            _part_of(mix(nodes[keep].view(np.uint64)), parts),
            {"keys": keys[keep], "nodes": nodes[keep], "shared": shared[keep], "often": often[keep].astype(np.uint32)},
        )

    return run


def _cheapest_keys(parts: int):
    """Of each set with enough common keys, the keys that it can't do without, dealt out by key."""

    def run(table):
        keys, nodes, shared, often = _gather(table, keys=np.uint64, nodes=np.int64, shared=np.uint16, often=np.uint32)
        order = np.lexsort((keys, often, shared, nodes))
        keys, nodes, shared = keys[order], nodes[order], shared[order]
        entry = mix(nodes.view(np.uint64)) ^ shared
        starts, lengths = _runs(entry)
        needed = (shared[starts] % _LOWER).astype(np.int64)
        keep = np.arange(len(keys)) - np.repeat(starts, lengths) < np.repeat(lengths - needed + 1, lengths)
        yield from _deal(_part_of(keys[keep], parts), {"keys": keys[keep], "nodes": nodes[keep]})

    return run


def _candidate_links(table):
    """Link every set to the smallest set with the same key."""
    keys, nodes = _gather(table, keys=np.uint64, nodes=np.int64)
    order = np.lexsort((nodes, keys))
    starts, lengths = _runs(keys[order])
    nodes = nodes[order]
    links = np.unique(np.stack([nodes, np.repeat(nodes[starts], lengths)], axis=1), axis=0)
    links = links[links[:, 0] != links[:, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets link, as a square matrix; exact."""
    k = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(k), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    _, lengths = _runs(tokens[order])
    seen = np.repeat(lengths > 1, lengths)
    column = np.repeat(np.cumsum(lengths > 1) - 1, lengths)[seen]
    owner = owner[order][seen]
    common = np.zeros((k, k), dtype=np.float32)
    stripes = [slice(i, i + STRIPE) for i in range(0, k, STRIPE)]  # so that only two matrices are held whole
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8_000_000 // k))
    for start in range(0, columns, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((k, width), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        for rows in stripes:
            common[rows] += has[rows] @ has.T
    links = np.empty((k, k), dtype=bool)
    for rows in stripes:
        both = common[rows].astype(np.int64)
        links[rows] = 100 * both >= MATCH * (sizes[rows, None] + sizes[None, :] - both)
    np.fill_diagonal(links, False)
    return links


def _groups(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that it is connected with."""
    label = np.full(len(links), -1)
    for i in range(len(links)):
        if label[i] < 0:
            label[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(links[front].any(axis=0) & (label < 0))
                label[front] = i
    return label


def _compared(table):
    """Exact links inside each cluster or between its two blocks."""
    clusters = np.array(table.column("cluster").to_pylist(), dtype=np.int64)
    nodes = np.array(table.column("node").to_pylist(), dtype=np.int64)
    order = np.lexsort((nodes, clusters))
    new = np.diff(nodes[order], prepend=~nodes[order[:1]]) != 0
    order = order[new]  # a row that the table repeats counts once; its copies are in docs
    starts, lengths = _runs(clusters[order])
    tokens, docs, block, within = (table.column(k).to_pylist() for k in ("tokens", "docs", "block", "within"))
    out = []
    for start, n in zip(starts.tolist(), lengths.tolist()):
        rows = order[start : start + n]
        links = linked([np.frombuffer(tokens[i], dtype=np.uint64) for i in rows])
        if not within[rows[0]]:  # two blocks; links inside either are found where it meets itself
            side = np.array([block[i] for i in rows])
            links &= side[:, None] != side[None, :]
        copies = np.array([docs[i] for i in rows], dtype=np.int64)
        partners = np.array([copies[row].sum() for row in links])
        out.append((nodes[rows], nodes[rows][_groups(links)], partners))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["node", "peer", "links"])


def _candidate_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The shingles of one document of each candidate set."""

    def run(batches):
        for batch, texts in chunks(batches, size_limit=TEXT_BYTES):
            sets = shingle_sets(texts)
            keep = [i for i, (s, n) in enumerate(zip(sets, batch.column("node").to_pylist())) if set_hash(s) == n]
            rest = batch.select(["node", "cluster", "docs", "blocks"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([sets[i].tobytes() for i in keep], pa.binary())], [*rest.schema.names, "tokens"])

    # Most documents have no candidate: their texts go before the others are shuffled.
    wanted = saved(members.select("doc_id"), "candidate-ids")
    return (
        docs.select("doc_id", "text")
        .join(wanted, "doc_id", "left_semi")
        .join(members, "doc_id")
        .mapInArrow(run, "node long, cluster long, docs long, blocks int, tokens binary")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose word shingles match, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are compared without regard to the case of A to Z.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable by links, its own included) and ``n_links`` (documents
    that it links with directly).  Documents without words, null texts
    included, have no shingles and stay alone.  Repeated rows and equal
    texts link with each other.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    parts = shuffle_parts(docs)
    profiles = saved(shingle_profiles(docs), "shingle-profiles")
    sets = profiles.where("node != 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("docs"), F.first("n_shingles").alias("n")
    )
    common = _grouped(_segment_keys(docs, parts), _common_keys(parts), "part int, keys binary, nodes binary, shared binary, often binary")
    cheap = _grouped(common, _cheapest_keys(parts), "part int, keys binary, nodes binary")
    clusters = connected_components(_grouped(cheap, _candidate_links, "a long, b long"), "a", "b")

    members = saved(sets.join(clusters.withColumnRenamed("component", "cluster"), "node"), "candidates")
    sizes = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    # A cluster of several blocks is compared block by block, each pair of blocks in a part of its own.
    spread = F.pmod(F.xxhash64("cluster"), F.lit(8 * parts))
    rows = (
        _candidate_sets(docs, members.join(sizes, "cluster").select("doc_id", "node", "cluster", "docs", "blocks"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
        .select(
            F.when(F.col("blocks") == 1, spread).otherwise(F.col("pair")).alias("part"),
            "cluster", "node", "docs", "tokens", "block", (F.col("block") == F.col("other")).alias("within"),
        )
    )
    links = saved(_grouped(rows, _compared, "node long, peer long, links long"), "links")
    groups = connected_components(links, "node", "peer").withColumnRenamed("component", "group")
    degree = links.groupBy("node").agg(F.sum("links").alias("partners"))

    per_set = sets.join(groups, "node", "left").join(degree, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = per_set.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = per_set.join(first, "group").select("node", "component_id", (F.coalesce("partners", F.lit(0)) + F.col("docs") - 1).alias("n_links"))
    return profiles.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every linked group, the one with the smallest doc_id.

    Rows without a doc_id all stay.
    """
    # Most documents stay, so the join has the others: while those are few, no text is shuffled for it.
    first = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    dropped = saved(first.where("NOT first").select("doc_id"), "dropped-documents")
    return docs.join(dropped, "doc_id", "left_anti")
