"""Scraped airport and airline code lists, saved as CSV lines.

The code lists are stored as lines ``(source_file, line_no, line)`` of the
CSV files the scraper wrote, filed as
``codelists/<list>/extracted_at=D/[letter=L/]tb_N.csv``.  Each line is parsed
with ``from_csv`` and a corrupt-record column, so rows of the wrong width are
dropped the same way whichever columns are read later.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CORRUPT = "_wrong_width"
_WS = r"^\s+|\s+$"


def _fields(n: int) -> list[str]:
    return [f"f{i}" for i in range(1, n + 1)]


def extraction_date(c="source_file"):
    """The ``extracted_at=yyyy-MM-dd`` folder of a saved file, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(
        F.nullif(F.regexp_extract(c, r"/extracted_at=(\d{4}-\d{2}-\d{2})/", 1), F.lit("")),
        "yyyy-MM-dd",
    )


def only_csv_files(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in ``.csv`` (skips ``.csv.bak`` and such)."""
    return lines.where(F.col("source_file").endswith(".csv"))


def only_extraction(lines: DataFrame, extract_date) -> DataFrame:
    """Lines of the files of one extraction date."""
    d = extract_date.isoformat() if isinstance(extract_date, _dt.date) else str(extract_date)
    return lines.where(F.col("source_file").contains(f"/extracted_at={d}/"))


def parse_csv_lines(
    lines: DataFrame,
    width: int = 6,
    trim: bool = False,
    comment: str | None = None,
    keep: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Parse CSV lines into ``width`` positional string fields ``f1..fN``.

    Comma separated, optional double quotes with doubled inner quotes.  Empty
    lines and (when ``comment`` is given) lines starting with it are skipped.
    Lines not giving exactly ``width`` fields are dropped.  An empty field is
    NULL; with ``trim`` every field first loses surrounding white space.
    """
    names = _fields(width)
    schema = ", ".join(f"{n} string" for n in names) + f", {_CORRUPT} string"
    opts = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "escape": '"',
        "sep": ",",
    }
    if trim:
        opts["ignoreLeadingWhiteSpace"] = "true"
        opts["ignoreTrailingWhiteSpace"] = "true"
    line = F.col("line")
    kept = lines.where(line.isNotNull() & (line != ""))
    if comment:
        kept = kept.where(~line.startswith(comment))
    parsed = kept.select(*keep, F.from_csv(line, schema, opts).alias("r")).where(
        F.col(f"r.{_CORRUPT}").isNull()
    )

    def value(n):
        v = F.col(f"r.{n}")
        if trim:
            v = F.regexp_replace(v, _WS, "")
        return F.nullif(v, F.lit("")).alias(n)

    return parsed.select(*keep, *[value(n) for n in names])


def scan_airport_lines(lines: DataFrame) -> DataFrame:
    """All saved airport lines as six untrimmed positional fields.

    Lines starting with ``-`` (section rows such as ``-AB-,-AB-,...``) are
    comments.  Header lines are kept.
    """
    return parse_csv_lines(lines, width=6, trim=False, comment="-")


def scan_airline_lines(lines: DataFrame) -> DataFrame:
    """All saved airline ``.csv`` lines as six trimmed positional fields.

    There is no comment marker; header lines are kept.
    """
    return parse_csv_lines(only_csv_files(lines), width=6, trim=True)
