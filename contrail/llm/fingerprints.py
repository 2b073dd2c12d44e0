"""Fingerprints of texts that tell edits and changes of order apart (order MinHash).

A text is a sequence of short runs of words.  Repeats of a run are numbered,
so each occurrence counts, and each numbered run is hashed to a place on a
ring.  From every one of evenly spread points on the ring the next few runs
are selected, put back into the order of the text and hashed together.  Two
texts share such a part only where they hold the same runs in the same
order, so the share of equal parts falls with the edits between them; texts
with the same words in another order are not taken for alike.

Everything is an expression over one text: there is no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Points on the ring, and so parts of a fingerprint.
PARTS = 64
#: Runs selected from each point.
SELECTED = 2
#: Hexadecimal digits of each part.
DIGITS = 4

#: Words, cut after 12 characters so that scripts without spaces have several too.
_WORD = r"[^\x20\x09-\x0D]{1,12}"
_POINTS = [(j << 64) // PARTS - (1 << 63) for j in range(PARTS)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbered(runs: Column) -> Column:
    """Place on the ring, position and hash of every run; repeats of a run get places of their own."""

    def number(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        begins = F.filter(
            F.sequence(F.lit(0), last), lambda i: (i == 0) | (F.get(ordered, i)["run"] != F.get(ordered, i - 1)["run"])
        )
        return _let(
            begins,
            lambda begin: F.flatten(
                F.transform(
                    begin,
                    lambda start, k: F.transform(
                        F.slice(ordered, start + 1, F.coalesce(F.get(begin, k + 1), last + 1) - start),
                        lambda r, repeat: F.struct(F.xxhash64(r["run"], repeat).alias("place"), r["at"].alias("at"), r["run"].alias("run")),
                    ),
                )
            ),
        )

    return _let(F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))), number)


def _parts(numbered: Column) -> Column:
    """One hash per point: of the runs that follow it on the ring, in the order of the text."""
    points = F.array(*(F.struct(F.lit(p).alias("place"), F.lit(-1).alias("at"), F.lit(0).cast("long").alias("run")) for p in _POINTS))

    def select(ring: Column) -> Column:
        runs = F.filter(ring, lambda r: r["at"] >= 0)
        marks = F.filter(F.transform(ring, lambda r, i: F.when(r["at"] < 0, i)), lambda i: i.isNotNull())

        def part(mark: Column, j: Column, runs: Column) -> Column:
            following = F.transform(
                F.sequence(F.lit(0), F.lit(SELECTED - 1)), lambda k: F.get(runs, (mark - j + k) % F.size(runs))
            )
            in_order = F.sort_array(F.transform(following, lambda r: F.struct(r["at"], r["run"])))
            return F.xxhash64(F.transform(in_order, lambda r: r["run"]))

        return _let(runs, lambda runs: F.transform(marks, lambda mark, j: part(mark, j, runs)))

    return _let(F.sort_array(F.concat(numbered, points)), select)


def order_fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, as ``PARTS`` times ``DIGITS`` hexadecimal digits.

    Runs are two words long, and the last word also counts alone.  Equal
    texts have equal fingerprints, and so have texts that differ only in
    white space.  A null text, or one without words, has the empty fingerprint.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(word))
    runs = _let(words, lambda words: F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))))

    def digits(part: Column) -> Column:
        return F.lpad(F.hex(part.bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0")

    def whole(runs: Column) -> Column:
        return F.array_join(F.transform(_parts(_numbered(runs)), digits), "")

    return _let(runs, lambda runs: F.when(F.size(runs) > 0, whole(runs)).otherwise(""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of parts in which two fingerprints are equal, from 0 to 1.

    Two empty fingerprints are alike, and unlike every other.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def part(fingerprint: Column, i: Column) -> Column:
        return F.substr(fingerprint, i * DIGITS + 1, F.lit(DIGITS))

    equal = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(a, i) == part(b, i))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.size(equal) / F.lit(float(PARTS)))
