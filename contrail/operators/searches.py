"""Offer searches: pairing configured lists, defaults, validation, page plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import normalize_code

# The seven parallel lists of a search batch and the search column each fills.
BATCH_LISTS = [
    ("from_airports", "from_airport_iata"),
    ("to_airports", "to_airport_iata"),
    ("departure_dates", "departure_date"),
    ("return_dates", "return_date"),
    ("adults", "adults"),
    ("children", "children"),
    ("infants", "infants"),
]

# Passenger counts used when a search does not give them.
DEFAULT_ADULTS = 1
DEFAULT_CHILDREN = 0
DEFAULT_INFANTS = 0

PAGE_SIZE = 10


def equal_lengths() -> Column:
    """True when the seven lists of a batch have the same length."""
    sizes = [F.array_size(src) for src, _ in BATCH_LISTS]
    cond = F.lit(True)
    for s in sizes[1:]:
        cond = cond & (s == sizes[0])
    return cond & sizes[0].isNotNull()


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Batches whose lists differ in length, with each list's length."""
    return batches.where(~F.coalesce(equal_lengths(), F.lit(False))).select(
        "batch_id", *[F.array_size(src).alias(f"{src}_length") for src, _ in BATCH_LISTS]
    )


def zip_searches(batches: DataFrame) -> DataFrame:
    """One search row per batch and list position ``pos`` (0-based).

    Batches with lists of unequal length give no rows (see
    :func:`rejected_batches`); nothing is padded.
    """
    zipped = F.arrays_zip(*[F.col(src).alias(dst) for src, dst in BATCH_LISTS])
    return (
        batches.where(F.coalesce(equal_lengths(), F.lit(False)))
        .select("batch_id", F.posexplode(zipped).alias("pos", "s"))
        .select("batch_id", F.col("pos").cast("int"), *[F.col(f"s.{dst}").alias(dst) for _, dst in BATCH_LISTS])
    )


def normalize_searches(searches: DataFrame, keep=("search_id",), extra=()) -> DataFrame:
    """Request parameters: dates as ``yyyy-MM-dd`` text and default passengers.

    Codes are copied as given; ``keep`` columns lead and ``extra`` trail.
    """
    return searches.select(
        *keep,
        "from_airport_iata",
        "to_airport_iata",
        F.date_format("departure_date", "yyyy-MM-dd").alias("departure_date"),
        F.date_format("return_date", "yyyy-MM-dd").alias("return_date"),
        F.coalesce("adults", F.lit(DEFAULT_ADULTS)).cast("int").alias("adults"),
        F.coalesce("children", F.lit(DEFAULT_CHILDREN)).cast("int").alias("children"),
        F.coalesce("infants", F.lit(DEFAULT_INFANTS)).cast("int").alias("infants"),
        *extra,
    )


def search_error() -> Column:
    """First broken search rule, or NULL.  A rule with a NULL operand holds not.

    Departure after return is rejected first, then the same origin and
    destination (compared as given).  A same-day return passes.
    """
    dep, ret = F.col("departure_date"), F.col("return_date")
    return (
        F.when(ret.isNotNull() & dep.isNotNull() & (dep > ret), F.lit("departure_after_return"))
        .when(F.col("from_airport_iata") == F.col("to_airport_iata"), F.lit("same_origin_destination"))
    )


def validate_searches(searches: DataFrame, keep=("search_id",)) -> DataFrame:
    """Every search with ``error``, the first rule it breaks."""
    return searches.select(*keep, search_error().alias("error"))


def search_plan(batches: DataFrame) -> DataFrame:
    """Batches to normalized, validated searches, one per list position."""
    labelled = zip_searches(batches).withColumn("error", search_error())
    return normalize_searches(labelled, keep=("batch_id", "pos"), extra=("error",))


def _expected_offsets() -> Column:
    """Every offset that a search must fetch, by the pagination of its first page; NULL on other pages."""
    count = F.col("page.pagination.itemsCount")
    multi = F.col("page.pagination.pageCount") > 1
    last = F.when(multi & count.isNotNull() & (count > PAGE_SIZE), count - 1).otherwise(F.lit(0))
    offsets = F.sequence(F.lit(0), (F.floor(last / PAGE_SIZE) * PAGE_SIZE).cast("int"), F.lit(PAGE_SIZE))
    return F.when(F.col("page.pagination.currentPage") == 1, offsets)


def page_offsets(pages: DataFrame) -> DataFrame:
    """Result-page offsets a search must fetch, from its first page.

    Offset 0 always; when the search has more than one page, every multiple
    of the page size below ``itemsCount`` too.  Distinct per search.
    """
    return (
        pages.where(F.col("page.searchId").isNotNull())
        .select(F.col("page.searchId").alias("searchId"), F.explode(_expected_offsets()).alias("page_offset"))
        .distinct()
    )


def missing_page_offsets(pages: DataFrame) -> DataFrame:
    """The :func:`page_offsets` at which no page was landed.

    Each page gives its own offset and, if it is a first page, those its
    search must fetch; one aggregate then finds offsets that only the latter name.
    """
    own = F.array(((F.col("page.pagination.currentPage") - 1) * PAGE_SIZE).cast("int"))
    expected = F.coalesce(_expected_offsets(), F.array().cast("array<int>"))
    seen = F.concat(
        F.transform(own, lambda o: F.struct(o.alias("page_offset"), F.lit(True).alias("landed"))),
        F.transform(expected, lambda o: F.struct(o.alias("page_offset"), F.lit(False).alias("landed"))),
    )
    return (
        pages.where(F.col("page.searchId").isNotNull())
        .select(F.col("page.searchId").alias("searchId"), F.inline(seen))
        .where(F.col("page_offset").isNotNull())
        .groupBy("searchId", "page_offset")
        .agg(F.bool_or("landed").alias("landed"))
        .where(~F.col("landed"))
        .drop("landed")
    )


def search_demand(searches: DataFrame) -> DataFrame:
    """Searches, round trips and passengers per normalized pair and travel month."""
    f = normalize_code("from_airport_iata")
    t = normalize_code("to_airport_iata")
    passengers = (
        F.coalesce("adults", F.lit(DEFAULT_ADULTS))
        + F.coalesce("children", F.lit(DEFAULT_CHILDREN))
        + F.coalesce("infants", F.lit(DEFAULT_INFANTS))
    )
    return (
        searches.select(
            f.alias("from_iata"), t.alias("to_iata"), "departure_date", "return_date",
            passengers.alias("passengers"),
        )
        .where(
            F.col("departure_date").isNotNull() & F.col("from_iata").isNotNull()
            & F.col("to_iata").isNotNull() & (F.col("from_iata") != F.col("to_iata"))
        )
        .groupBy("from_iata", "to_iata", F.trunc("departure_date", "month").alias("travel_month"))
        .agg(
            F.count("*").alias("searches"),
            F.count("return_date").alias("round_trips"),
            F.sum("passengers").cast("long").alias("passengers"),
        )
    )
