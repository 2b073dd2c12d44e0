"""Equal shards of documents along a Hilbert curve over their metadata.

Neighbours on the curve are close in every dimension, so a shard covers a
small range of each one and readers can skip shards by any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

DIMENSIONS = ("lang", "source", "n_chars")
#: Each dimension is cut into 2 to this power cells of about equal numbers of rows.
CELL_BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits`` bits a coordinate (one row per dimension)."""
    x = [c.astype(np.uint64) for c in cells]
    zero, one = np.uint64(0), np.uint64(1)
    for level in range(bits - 1, 0, -1):  # undo the rotations from the largest squares down
        bit, low = one << np.uint64(level), (one << np.uint64(level)) - one
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, zero, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(inverted, low, swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):  # Gray code
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & one, (one << np.uint64(level)) - one, zero)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << one) | (((c ^ turn) >> np.uint64(level)) & one)
    return index.astype(np.int64)


def _number(docs: DataFrame, name: str) -> Column:
    """A dimension as a number in the same order; strings count by their first seven bytes."""
    if docs.schema[name].dataType.simpleString() != "string":
        return F.col(name).cast("double")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")


def hilbert_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Place every document in one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` has ``doc_id``, ``text`` and the dimensions (strings or
    numbers); other columns are ignored.  Returns ``doc_id``, ``size``
    (UTF-8 bytes of the text plus 8), ``text_crc32``, ``curve``, ``shard``
    and ``slot``, the place in the shard from 0.  Along the curve ties go by
    text checksum and doc_id, so equal texts with equal metadata are
    neighbours.  Nulls come first in a dimension, null texts are empty,
    repeated rows each get a slot and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    numbers = [_number(docs, d).alias(f"_{i}") for i, d in enumerate(dimensions)]
    shares = [k / (1 << CELL_BITS) for k in range(1, 1 << CELL_BITS)]
    cuts = docs.select(numbers).agg(*(F.percentile_approx(f"_{i}", shares, 10_000) for i in range(len(numbers)))).first()
    edges = [np.array(c if c else [], dtype=float) for c in cuts]

    @F.pandas_udf("long")
    def curve(point: pd.DataFrame) -> pd.Series:
        cells = [np.where(v.isna(), 0, np.searchsorted(e, v.to_numpy(float), side="right")) for e, (_, v) in zip(edges, point.items())]
        return pd.Series(hilbert_index(np.array(cells), CELL_BITS))

    text = F.coalesce("text", F.lit(""))
    ordered = (
        docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.struct(numbers).alias("point"))
        .select("doc_id", "size", "text_crc32", curve("point").alias("curve"))
        .orderBy("curve", "text_crc32", "doc_id")
        .checkpoint()
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    # One row per partition: where its rows begin in the whole order.
    counts = ordered.groupBy("_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    begins = counts.select("_part", before.alias("_begin"), F.sum("n").over(Window.partitionBy()).alias("_total"))
    place = F.col("_begin") + F.col("_row")
    return (
        ordered.join(F.broadcast(begins), "_part")
        .withColumn("shard", F.expr(f"cast(({shards} * (_begin + _row)) div _total as int)"))
        .withColumn("slot", place - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
        .drop("_part", "_row", "_begin", "_total")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, in slot order."""
    (
        docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
