"""Joins of events that lie close in time.

Time is cut into buckets twice as wide as the allowed distance.  One side is
filed in its bucket and the other in every bucket its window touches, at most
two, so an equality join finds all pairs and a key with a long history is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_of(seconds: Column, reach: int) -> Column:
    """The bucket that holds a time."""
    return F.floor(seconds / (2 * max(reach, 1)))


def buckets_near(seconds: Column, reach: int) -> Column:
    """The buckets that hold times at most ``reach`` seconds away."""
    return F.sequence(bucket_of(seconds - reach, reach), bucket_of(seconds + reach, reach))
