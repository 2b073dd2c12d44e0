"""Airport and airline dimensions built from scraped code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import normalize_code

from contrail.functions.codelists import (
    clean_airport_name,
    month_number,
    normalize_dash,
    split_period,
    strip_digits,
)
from contrail.sources.codelists import (
    extraction_date,
    only_csv_files,
    only_extraction,
    parse_csv_lines,
)

AIRPORT_FIELDS = ["iata", "icao", "airportName", "locationServed", "timezone", "daylightSavingPeriod"]
AIRLINE_FIELDS = ["iata", "icao", "airline", "callsign", "country_region", "comments"]
AIRPORT_STATE = ["icao", "airportName", "locationServed", "timezone", "daylightSavingPeriod"]


def bind_fields(fields: DataFrame, names, keep=()) -> DataFrame:
    """Bind positional fields ``f1..fN`` to ``names``."""
    return fields.select(*keep, *[F.col(f"f{i}").alias(n) for i, n in enumerate(names, start=1)])


def drop_header_rows(df: DataFrame, key: str = "iata", label: str = "IATA",
                     keep_null_key: bool = False) -> DataFrame:
    """Drop the header row of every concatenated file and rows without a key.

    With ``keep_null_key`` rows without a key (carriers with only an ICAO
    code) are kept.
    """
    if keep_null_key:
        return df.where(~F.col(key).eqNullSafe(F.lit(label)))
    return df.where(F.col(key).isNotNull() & (F.col(key) != label))


def clean_airports(airports: DataFrame) -> DataFrame:
    """Clean names and derive the daylight-saving start and end months."""
    period = normalize_dash("daylightSavingPeriod")
    start, end = split_period(period)
    return airports.select(
        *[c for c in airports.columns if c not in ("airportName", "daylightSavingPeriod")],
        clean_airport_name("airportName").alias("airportName"),
        period.alias("daylightSavingPeriod"),
        month_number(start).alias("monthDaylightSavingStart"),
        month_number(strip_digits(end)).alias("monthDaylightSavingEnd"),
    )


def airport_lines_to_dimension(lines: DataFrame, keep=()) -> DataFrame:
    """Saved airport CSV lines to cleaned airport rows (8 columns + ``keep``)."""
    fields = parse_csv_lines(only_csv_files(lines), width=6, trim=False, comment="-",
                             keep=("source_file", "line_no"))
    bound = bind_fields(fields.withColumn("extracted_at", extraction_date("source_file")),
                        AIRPORT_FIELDS, keep=keep)
    return clean_airports(drop_header_rows(bound)).select(
        *keep, *AIRPORT_FIELDS, "monthDaylightSavingStart", "monthDaylightSavingEnd"
    )


def airline_lines_to_dimension(lines: DataFrame, keep=()) -> DataFrame:
    """Saved airline CSV lines to airline rows (6 trimmed columns + ``keep``)."""
    fields = parse_csv_lines(only_csv_files(lines), width=6, trim=True,
                             keep=("source_file", "line_no"))
    bound = bind_fields(fields.withColumn("extracted_at", extraction_date("source_file")),
                        AIRLINE_FIELDS, keep=keep)
    return drop_header_rows(bound)


def airports_snapshot(lines: DataFrame, extract_date) -> DataFrame:
    """The cleaned airport dimension of one extraction date."""
    return airport_lines_to_dimension(only_extraction(lines, extract_date))


def airlines_snapshot(lines: DataFrame, extract_date) -> DataFrame:
    """The airline dimension of one extraction date."""
    return airline_lines_to_dimension(only_extraction(lines, extract_date))


def code_conflicts(dimension: DataFrame) -> DataFrame:
    """IATA codes carrying two or more distinct ICAO codes per extraction date.

    ``dimension`` holds ``extracted_at``, ``iata``, ``icao`` and ``name``.
    """
    return (
        dimension.groupBy("extracted_at", "iata")
        .agg(
            F.array_sort(F.collect_set("icao")).alias("icao_codes"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.count("*").alias("row_count"),
        )
        .where(F.array_size("icao_codes") >= 2)
    )


def unique_code_map(dimension: DataFrame, key: str = "iata", value: str = "icao") -> DataFrame:
    """``code -> value`` where the trimmed, upper-cased code has exactly one
    distinct non-NULL value; ambiguous codes map to NULL."""
    return (
        dimension.where(F.col(value).isNotNull())
        .groupBy(normalize_code(key).alias("code"))
        .agg(F.when(F.count_distinct(value) == 1, F.min(value)).alias(value))
    )


def dimension_history(
    dimension: DataFrame, dates: DataFrame | None = None, key: str = "iata", state=AIRPORT_STATE
) -> DataFrame:
    """Versions of each code's content across extraction dates.

    ``dimension`` holds ``extracted_at``, ``key`` and the ``state`` columns.
    A code's state at a date is the set of its distinct rows; a version is
    a run of consecutive extraction dates with the same state.  ``valid_to``
    is the first extraction date after the run, NULL for a run reaching the
    last date.  ``dates`` lists every extraction date (``extracted_at``),
    including dates where a list gave no rows; by default the dates of
    ``dimension``.
    """
    dates = (dates if dates is not None else dimension).select("extracted_at").distinct()
    w_dates = Window.orderBy("extracted_at")
    dates = dates.select(
        "extracted_at",
        F.row_number().over(w_dates).alias("date_idx"),
        F.lead("extracted_at").over(w_dates).alias("next_date"),
    )
    states = (
        dimension.groupBy(key, "extracted_at")
        .agg(F.array_sort(F.collect_set(F.struct(*state))).alias("state"))
        .join(dates, "extracted_at")
    )
    w = Window.partitionBy(key).orderBy("date_idx")
    starts = states.select(
        "*",
        (
            F.coalesce(F.lag("date_idx").over(w) != F.col("date_idx") - 1, F.lit(True))
            | (F.lag("state").over(w) != F.col("state"))
        ).alias("is_start"),
    )
    versions = starts.select(
        "*", F.sum(F.col("is_start").cast("int")).over(w).alias("version")
    )
    runs = versions.groupBy(key, "version").agg(
        F.min_by("extracted_at", "date_idx").alias("valid_from"),
        F.max_by("next_date", "date_idx").alias("valid_to"),
        F.first("state").alias("state"),
    )
    return runs.select(
        key, F.explode("state").alias("s"), "valid_from", "valid_to",
    ).select(
        key, *[F.col(f"s.{c}").alias(c) for c in state], "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_dimension_history(
    history: DataFrame, snapshot: DataFrame, extract_date, key: str = "iata", state=AIRPORT_STATE
) -> DataFrame:
    """Merge one new extraction date into a history table.

    Current versions whose state changed, or whose code vanished, are closed
    at ``extract_date``; changed and new codes open a version there.  The
    result equals :func:`dimension_history` over all dates so far.
    """
    d = F.lit(extract_date).cast("date")
    new_state = snapshot.groupBy(key).agg(
        F.array_sort(F.collect_set(F.struct(*state))).alias("state")
    )
    current = history.where("is_current").groupBy(key, "valid_from").agg(
        F.array_sort(F.collect_set(F.struct(*state))).alias("state")
    )
    cmp = current.alias("c").join(new_state.alias("n"), key, "full_outer")
    unchanged = F.col("c.state").isNotNull() & F.col("n.state").isNotNull() & (
        F.col("c.state") == F.col("n.state")
    )
    closed_keys = cmp.where(F.col("c.state").isNotNull() & ~unchanged).select(key)
    opened = cmp.where(F.col("n.state").isNotNull() & ~F.coalesce(unchanged, F.lit(False))).select(
        key, F.explode("n.state").alias("s")
    ).select(key, *[F.col(f"s.{c}").alias(c) for c in state], d.alias("valid_from"),
             F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = history.where("is_current").join(closed_keys, key, "left_semi").select(
        key, *state, "valid_from", d.alias("valid_to"), F.lit(False).alias("is_current")
    )
    kept = history.join(
        closed_keys.select(key, F.lit(True).alias("_closed")), key, "left"
    ).where(~F.col("is_current") | F.col("_closed").isNull()).drop("_closed")
    return kept.unionByName(closing).unionByName(opened)
