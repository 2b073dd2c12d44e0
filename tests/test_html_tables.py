"""HTML table extraction against an independent regex-based extractor.

The stored list pages close every row and cell tag, so a regular expression
pass can find tables, rows and cells without an HTML parser.
"""

import html
import os
import re

import pandas as pd

from contrail.plans import codelists

_SCRIPT = re.compile(r"<(script|style)\b.*?</\1>", re.S | re.I)
_TABLE = re.compile(r"<table\b[^>]*>(.*?)</table>", re.S | re.I)
_ROW = re.compile(r"<tr\b([^>]*)>(.*?)</tr>", re.S | re.I)
_CELL = re.compile(r"<(td|th)\b([^>]*)>(.*?)</\1>", re.S | re.I)
_TAG = re.compile(r"<[^>]+>")


def _attr(attrs, name):
    m = re.search(name + r"""\s*=\s*["']?(\d+)""", attrs)
    return int(m.group(1)) if m else 1


def regex_tables(doc):
    out = []
    doc = _SCRIPT.sub("", doc)
    for t_idx, t in enumerate(_TABLE.finditer(doc)):
        pending = {}
        r_idx = 0
        for row in _ROW.finditer(t.group(1)):
            if re.search(r"display\s*:\s*none", row.group(1), re.I):
                continue
            cells, pos, own = [], 0, []
            for c in _CELL.finditer(row.group(2)):
                while pos in pending:
                    left, text = pending[pos]
                    cells.append(text)
                    pending[pos] = (left - 1, text)
                    if left - 1 == 0:
                        del pending[pos]
                    pos += 1
                text = " ".join(html.unescape(_TAG.sub("", c.group(3))).split())
                own.append(c.group(1).lower())
                for _ in range(_attr(c.group(2), "colspan")):
                    if _attr(c.group(2), "rowspan") > 1:
                        pending[pos] = (_attr(c.group(2), "rowspan") - 1, text)
                    cells.append(text)
                    pos += 1
            while pos in pending:
                left, text = pending[pos]
                cells.append(text)
                pending[pos] = (left - 1, text)
                if left - 1 == 0:
                    del pending[pos]
                pos += 1
            out.append((t_idx, r_idx, bool(own) and all(x == "th" for x in own), cells))
            r_idx += 1
    return out


def test_matches_regex_extraction(spark, sf001):
    pages = pd.read_parquet(os.path.join(sf001, "wiki_pages.parquet"))
    want = sorted(
        (pid, t, r, h, tuple(c)) for pid, doc in zip(pages.page_id, pages.html) for t, r, h, c in regex_tables(doc)
    )
    got = sorted(
        (r.page_id, r.table_idx, r.row_idx, r.is_header, tuple(r.cells))
        for r in codelists.extract_html_tables(spark, sf001).collect()
    )
    assert len(want) > 0
    assert got == want
