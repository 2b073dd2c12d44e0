"""Next-element lookups along an ordered sequence, safe for hot keys.

``lead`` over a window partitioned by one key sends all of a key's rows to
one task.  Here the window is partitioned by the key *and* a bucket of the
ordering value, so a key with a huge history is spread over many tasks.  Only
the last row of a bucket looks further: the first and last rows of all
buckets, at most two per key and bucket, go through a window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    name: str = "next",
) -> DataFrame:
    """Add struct column ``name`` holding ``order`` and ``carry`` of the next row
    of the same ``key`` in ``order``; NULL for a key's last row.

    ``bucket`` must be a non-decreasing function of the ordering (for
    example the week of a timestamp).  Rows that tie on ``key`` and ``order``
    must be equal, as either may come first.
    """
    following = F.lead(F.struct(*order, *carry))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = (
        df.withColumn("_bucket", bucket)
        .withColumn(name, following.over(within))
        .withColumn("_is_first", F.row_number().over(within) == 1)
        .withColumn("_is_last", F.col(name).isNull())
    )
    across = Window.partitionBy(key).orderBy(*order, "_is_last")
    lasts = rows.where("_is_first OR _is_last").withColumn(name, following.over(across)).where("_is_last")
    # Both parts need the same columns, so they read one shuffle of the input.
    return rows.where("NOT _is_last").unionByName(lasts).drop("_bucket", "_is_first", "_is_last")
