"""Landed offer response pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import CORRUPT_BODY, OFFER_PAGE

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_BODY}


def parse_body(body="body"):
    """Parse a page body with the declared narrow schema.

    A body that is not a JSON object (truncated, not JSON, an array) gives
    NULL in every field but the corrupt one.
    """
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, OFFER_PAGE, _JSON_OPTIONS)


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``page`` (the parsed body) and ``parsed`` (body is a JSON object).

    A value of an unexpected type is NULL in its own field; the rest of the
    page stays.  The one-element ``explode`` keeps the parse in one place of
    the plan, so each body is parsed once however many fields are used.
    """
    known = [F.col(f"page.{f.name}").isNotNull() for f in OFFER_PAGE if f.name != CORRUPT_BODY]
    filled = reduce(lambda a, b: a | b, known)
    # Only bodies with an odd value, and those that gave no field at all, are looked at again.
    clean = filled & F.col(f"page.{CORRUPT_BODY}").isNull()
    is_object = F.when(clean, True).otherwise(F.json_object_keys(body).isNotNull())
    return pages.withColumn("page", F.explode(F.array(parse_body(body)))).withColumn("parsed", F.coalesce(is_object, F.lit(False)))


def parsed_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Only the pages whose body is a JSON object, with ``page`` parsed."""
    return parse_pages(pages, body).where("parsed").drop("parsed")


def scan_offer_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with its search id, pagination and item count.

    Unparsable bodies keep their row with NULL in every parsed column.
    """
    p = parse_pages(pages)
    ok = F.col("parsed")

    def field(name):
        return F.when(ok, F.col(f"page.{name}"))

    return p.select(
        "source_file",
        "landed_at",
        field("searchId").alias("searchId"),
        field("pagination.currentPage").alias("currentPage"),
        field("pagination.itemsCount").alias("itemsCount"),
        field("pagination.itemsPerPage").alias("itemsPerPage"),
        field("pagination.pageCount").alias("pageCount"),
        F.when(ok, F.array_size("page.items")).cast("int").alias("n_items"),
    )


def read_offer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON Lines offer pages as text, one row per page."""
    return spark.read.text(path).withColumnRenamed("value", "body")
