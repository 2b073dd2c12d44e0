"""Exact duplicates by a 128-bit content hash, confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import saved

#: Runs of white space other than a single space; each becomes one space.
_TO_ONE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _TO_ONE_SPACE, " ")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find documents whose texts are equal up to white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Rows
    are grouped by the content hash together with the text itself, so texts
    that only share a hash stay apart, and copies are combined before the
    shuffle however many there are.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (smallest doc_id with that text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Null and empty texts are equal; a text of white space only equals a
    single space.  Rows that repeat a doc_id with the same text get the same
    decision.  An empty table gives an empty result.
    """
    hashed = docs.select("doc_id", normalised().alias("body")).select(
        "doc_id", "body", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")
    )
    groups = (
        hashed.groupBy("hash", "text_sha256", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("body")
    )
    return hashed.drop("body").join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every text, all columns as they were.

    Rows without a doc_id can't be chosen by it: one of each text stays, also
    if a document with an id has that text.
    """
    # Most documents stay, so the join has the others: while those are few, no text is shuffled for it.
    kept = exact_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count_if("kept").alias("rows"))
    unusual = saved(kept.where("rows != 1"), "dropped-documents")
    once = docs.where("doc_id IS NOT NULL").join(unusual, "doc_id", "left_anti")
    # Only rows that an id can't tell apart are compared by their text again.
    others = docs.join(unusual.where("rows > 1"), "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
    body = max(docs.columns, key=len) + "_body"  # longer than every other name, so it is free
    return once.unionByName(others.withColumn(body, F.sha2(normalised(), 256)).dropDuplicates(["doc_id", body]).drop(body))
