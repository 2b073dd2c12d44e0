"""Queries over scraped airport and airline code lists and list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import codelists as cl
from contrail.plans.defaults import CODE_LIST_DATE, PROCESSED_AT
from contrail.session import run_folder
from contrail.sinks.landing import land_tables
from contrail.sinks.parquet import write_snapshot
from contrail.sources import codelists as src
from contrail.sources.html import extract_html_tables as _extract
from contrail.sources.tables import read_table

AIRPORT_LINES = "airport_list_lines"
AIRLINE_LINES = "airline_list_lines"
WIKI_PAGES = "wiki_pages"


def airport_lines(spark: SparkSession, root: str) -> DataFrame:
    """The saved airport list CSV lines."""
    return read_table(spark, root, AIRPORT_LINES)


def airline_lines(spark: SparkSession, root: str) -> DataFrame:
    """The saved airline list CSV lines."""
    return read_table(spark, root, AIRLINE_LINES)


def scan_airport_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every saved airport line as six positional fields (comments and wrong widths dropped)."""
    return src.scan_airport_lines(airport_lines(spark, root))


def scan_airline_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every saved airline line as six trimmed positional fields (wrong widths dropped)."""
    return src.scan_airline_lines(airline_lines(spark, root))


def airports_snapshot(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                      processed_at=PROCESSED_AT, output: str | None = None) -> DataFrame:
    """Clean airport dimension of one extraction date, written under ``processed_at=P``."""
    out = output or run_folder(spark, "airports_snapshot")
    dim = cl.airports_snapshot(airport_lines(spark, root), extract_date)
    path = write_snapshot(dim, out, processed_at)
    return spark.read.parquet(path)


def airlines_snapshot(spark: SparkSession, root: str, extract_date=CODE_LIST_DATE,
                      processed_at=PROCESSED_AT, output: str | None = None) -> DataFrame:
    """Airline dimension of one extraction date, written under ``processed_at=P``."""
    out = output or run_folder(spark, "airlines_snapshot")
    dim = cl.airlines_snapshot(airline_lines(spark, root), extract_date)
    path = write_snapshot(dim, out, processed_at)
    return spark.read.parquet(path)


def airport_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """IATA airport codes with several ICAO codes, per extraction date."""
    dim = cl.airport_lines_to_dimension(airport_lines(spark, root), keep=("extracted_at",))
    return cl.code_conflicts(dim.withColumn("name", F.col("airportName"))).select(
        "extracted_at", "iata", "icao_codes", "row_count"
    )


def airline_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """IATA airline codes with several ICAO codes, per extraction date."""
    dim = cl.airline_lines_to_dimension(airline_lines(spark, root), keep=("extracted_at",))
    return cl.code_conflicts(dim.withColumn("name", F.col("airline"))).select(
        "extracted_at", "iata", "icao_codes", F.col("names").alias("airlines")
    )


def airport_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the airport list across all extraction dates."""
    lines = airport_lines(spark, root)
    dim = cl.airport_lines_to_dimension(lines, keep=("extracted_at",))
    dates = lines.select(src.extraction_date("source_file").alias("extracted_at")).where(
        F.col("extracted_at").isNotNull()
    )
    return cl.dimension_history(dim, dates)


def extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every HTML table of the stored list pages, as cell texts."""
    return _extract(read_table(spark, root, WIKI_PAGES))


def html_tables_to_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Land every table of the list pages as CSV; airport pages by letter,
    other pages under their own root."""
    out = output or run_folder(spark, "html_tables_to_csv")
    pages = read_table(spark, root, WIKI_PAGES)
    rows = _extract(pages).checkpoint()
    return land_tables(rows, pages, f"{out}/airports", f"{out}/other")


# Plain-SQL statements of the same results over the stored tables.  CSV
# fields are split with a regular expression: every field follows a comma
# once the line is prefixed with one, and is either quoted (with doubled
# inner quotes) or runs to the next comma.

_FIELD = r""",(\s*"(?:[^"]|"")*"\s*|[^,]*)"""
_FIELD_NO_TRIM = r""",("(?:[^"]|"")*"|[^,]*)"""


def _fields_sql(table: str, where: str, trim: bool) -> str:
    pattern = _FIELD if trim else _FIELD_NO_TRIM
    clean = "trim(x, ' \t')" if trim else "x"
    return f"""
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(',' || line, '{pattern}', 1),
           lambda x: CASE WHEN length({clean}) >= 2 AND starts_with({clean}, '"') AND ends_with({clean}, '"')
                          THEN nullif(replace(substr({clean}, 2, length({clean}) - 2), '""', '"'), '')
                          ELSE nullif({clean}, '') END) AS v
  FROM {table} WHERE line <> '' AND {where}"""


def _month(expr: str) -> str:
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    whens = " ".join(f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(months, start=1))
    return f"(CASE {expr} {whens} END)"


SCAN_AIRPORT_LINES_SQL = f"""
WITH f AS ({_fields_sql('airport_list_lines', "NOT starts_with(line, '-')", False)})
SELECT source_file, line_no, v[1] AS f1, v[2] AS f2, v[3] AS f3, v[4] AS f4, v[5] AS f5, v[6] AS f6
FROM f WHERE len(v) = 6"""

SCAN_AIRLINE_LINES_SQL = f"""
WITH f AS ({_fields_sql('airline_list_lines', "ends_with(source_file, '.csv')", True)})
SELECT source_file, line_no, v[1] AS f1, v[2] AS f2, v[3] AS f3, v[4] AS f4, v[5] AS f5, v[6] AS f6
FROM f WHERE len(v) = 6"""


def _airports_sql(where: str, keep: str = "") -> str:
    return f"""
WITH f AS ({_fields_sql('airport_list_lines', "NOT starts_with(line, '-') AND ends_with(source_file, '.csv') AND " + where, False)}),
b AS (
  SELECT {keep} v[1] AS iata, v[2] AS icao, v[3] AS airportName, v[4] AS locationServed, v[5] AS timezone,
         replace(v[6], '–', '-') AS daylightSavingPeriod
  FROM f WHERE len(v) = 6 AND v[1] IS NOT NULL AND v[1] <> 'IATA'
)
SELECT {"extracted_at," if keep else ""} iata, icao, replace(replace(replace(airportName, '[', ''), '1', ''), ']', '') AS airportName,
       locationServed, timezone, daylightSavingPeriod,
       {_month("string_split(daylightSavingPeriod, '-')[1]")} AS monthDaylightSavingStart,
       {_month("regexp_replace(string_split(daylightSavingPeriod, '-')[2], '[0-9]', '', 'g')")} AS monthDaylightSavingEnd
FROM b"""


def _airlines_sql(where: str, keep: str = "") -> str:
    return f"""
WITH f AS ({_fields_sql('airline_list_lines', "ends_with(source_file, '.csv') AND " + where, True)})
SELECT {keep} v[1] AS iata, v[2] AS icao, v[3] AS airline, v[4] AS callsign, v[5] AS country_region, v[6] AS comments
FROM f WHERE len(v) = 6 AND v[1] IS NOT NULL AND v[1] <> 'IATA'"""


_DATE = f"'%/extracted_at={CODE_LIST_DATE.isoformat()}/%'"
_EXTRACTED = "CAST(regexp_extract(source_file, '/extracted_at=([0-9-]+)/', 1) AS DATE) AS extracted_at,"

AIRPORTS_SNAPSHOT_SQL = _airports_sql(f"source_file LIKE {_DATE}")
AIRLINES_SNAPSHOT_SQL = _airlines_sql(f"source_file LIKE {_DATE}")

AIRPORT_CODE_CONFLICTS_SQL = f"""
WITH d AS ({_airports_sql('true', _EXTRACTED)})
SELECT extracted_at, iata, list_sort(list(DISTINCT icao) FILTER (WHERE icao IS NOT NULL)) AS icao_codes,
       count(*) AS row_count
FROM d GROUP BY extracted_at, iata HAVING count(DISTINCT icao) >= 2"""

AIRLINE_CODE_CONFLICTS_SQL = f"""
WITH d AS ({_airlines_sql('true', _EXTRACTED)})
SELECT extracted_at, iata, list_sort(list(DISTINCT icao) FILTER (WHERE icao IS NOT NULL)) AS icao_codes,
       list_sort(list(DISTINCT airline) FILTER (WHERE airline IS NOT NULL)) AS airlines
FROM d GROUP BY extracted_at, iata HAVING count(DISTINCT icao) >= 2"""

AIRPORT_DIMENSION_HISTORY_SQL = f"""
WITH d AS ({_airports_sql('true', _EXTRACTED)}),
dates AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS idx, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_date
  FROM (SELECT DISTINCT CAST(regexp_extract(source_file, '/extracted_at=([0-9-]+)/', 1) AS DATE) AS extracted_at
        FROM airport_list_lines)
),
states AS (
  SELECT iata, extracted_at,
         list_sort(list(DISTINCT [coalesce(icao, '\\x00'), coalesce(airportName, '\\x00'), coalesce(locationServed, '\\x00'),
                                  coalesce(timezone, '\\x00'), coalesce(daylightSavingPeriod, '\\x00')])) AS state
  FROM d GROUP BY iata, extracted_at
),
s AS (
  SELECT states.*, dates.idx, dates.next_date,
         coalesce(lag(idx) OVER w <> idx - 1, true) OR coalesce(lag(state) OVER w <> state, false) AS is_start
  FROM states JOIN dates USING (extracted_at) WINDOW w AS (PARTITION BY iata ORDER BY idx)
),
v AS (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY iata ORDER BY idx) AS version FROM s),
runs AS (
  SELECT iata, version, arg_min(extracted_at, idx) AS valid_from, arg_max_null(next_date, idx) AS valid_to,
         any_value(state) AS state
  FROM v GROUP BY iata, version
)
SELECT DISTINCT r.iata, d.icao, d.airportName, d.locationServed, d.timezone, d.daylightSavingPeriod,
       r.valid_from, r.valid_to, r.valid_to IS NULL AS is_current
FROM runs r JOIN d ON d.iata = r.iata AND d.extracted_at = r.valid_from"""
