"""Column functions for scraped airport and airline code lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations and their two-digit numbers.
MONTH_NUMBERS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}

EN_DASH = "–"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_airport_name(c, footnotes_only: bool = False) -> Column:
    """Delete every ``[``, ``1`` and ``]`` character.

    This works per character, so ``Terminal 1 Field[12]`` becomes
    ``Terminal  Field2``; the list pages are cleaned this way.  With
    ``footnotes_only`` only footnote marks such as ``[12]`` are removed.
    """
    if footnotes_only:
        return F.regexp_replace(_col(c), r"\[\d+\]", "")
    return F.translate(_col(c), "[1]", "")


def normalize_dash(c) -> Column:
    """Replace en dashes with ``-``."""
    return F.translate(_col(c), EN_DASH, "-")


def split_period(c) -> tuple[Column, Column]:
    """First and second ``-``-separated parts; a missing part is NULL."""
    parts = F.split(_col(c), "-")
    return F.get(parts, 0), F.get(parts, 1)


def strip_digits(c) -> Column:
    """Delete all digits (footnote marks such as ``Apr1``)."""
    return F.regexp_replace(_col(c), r"\d", "")


def month_number(c) -> Column:
    """``'Mar'`` to ``'03'``; anything but an exact abbreviation is NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])
    return F.try_element_at(mapping, _col(c))
