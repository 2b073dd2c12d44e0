"""Quality rules with thresholds learned from each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import saved
from contrail.llm.words import SHINGLE_WORDS, chunks, hash_words, windows

_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
#: 1 for the first byte of each character that isn't ASCII white space.
_CHARACTERS = np.ones(256, dtype=np.int64)
_CHARACTERS[128:192] = 0
_CHARACTERS[[9, 10, 11, 12, 13, 32]] = 0

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Share of a text, and the counts of its part and of the whole; repeated words come in runs, so runs are counted.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 1),
    "repeated_word_share": ("n_repeat_words", "n_words", SHINGLE_WORDS),
}
MEASURES = (*SHARES, "word_length")
#: Standard deviations by which a share in a short text can differ from the usual by chance.
DEVIATIONS = 3.0
#: Distance of the word length from its quartiles, in interquartile ranges, beyond which a document is an outlier.
FENCE = 3.0
#: A source with fewer documents has no limits of its own, and a small language uses those of all.
#: Sources with more count as this many in the limits of their language.
LEAST_GROUP = 100


def _repeated_words(words: np.ndarray) -> int:
    """Words inside runs of five that the text has at least twice."""
    runs = windows(words)
    if len(runs) < 2:
        return 0
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = (times > 1)[which]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[: len(runs)] += again
    change[SHINGLE_WORDS : SHINGLE_WORDS + len(runs)] -= again
    return int(np.count_nonzero(np.cumsum(change)))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text; null texts count as empty.

    Returns ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_lines`` and ``n_repeat_words``.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]

    def run(batches):
        for batch, texts in chunks(batches):
            words, first = hash_words(texts)
            counts = []
            for text, a, b in zip(texts, first[:-1].tolist(), first[1:].tolist()):
                buf = np.frombuffer(text, dtype=np.uint8)
                lines = text.count(b"\n") + 1
                counts.append((b - a, int(_CHARACTERS[buf].sum()), int(_SYMBOLS[buf].sum()), _duplicate_lines(text), lines, _repeated_words(words[a:b])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(c, pa.int64()) for c in zip(*counts)],
                ["doc_id", "lang", "source", *names],
            )

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names)
    )


def _share_bounds(part: str, whole: str, run: int) -> tuple[Column, Column]:
    """Least and greatest share that the counts allow (Wilson's interval): wide for short texts."""
    n = F.greatest(F.col(whole), F.lit(1)) / run
    share, z2 = F.col(part) / run / n, DEVIATIONS**2
    middle = share + z2 / (2 * n)
    reach = DEVIATIONS * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))
    return (middle - reach) / (1 + z2 / n), (middle + reach) / (1 + z2 / n)


def _limits() -> Column:
    """Limits that the sketches of a group give."""
    low, high = (F.kll_sketch_get_quantile_double("word_length", F.lit(q)) for q in (0.25, 0.75))
    reach = FENCE * (high - low)
    shares = [F.kll_sketch_get_quantile_double(m, F.lit(0.75)).alias(m) for m in SHARES]
    return F.struct(*shares, (low - reach).alias("shortest"), (high + reach).alias("longest"))


def learned_thresholds(measured: DataFrame) -> DataFrame:
    """Limits of each measure per ``lang`` and ``source``.

    Every source has one quantile sketch per measure.  A language's limits
    come from evenly spaced values of its sources' sketches, ``LEAST_GROUP``
    at most from each, so that large sources weigh equally and one full of
    bad documents can't set them.  A source's own sketches only tighten them.
    Where bad documents fill a quarter of a language by this weight, they
    count as usual there.
    """
    groups = saved(
        measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "sketches"
    )
    ranks = F.array(*(F.lit((i + 0.5) / LEAST_GROUP) for i in range(LEAST_GROUP)))
    weight = F.least("n", F.lit(LEAST_GROUP))
    values = (
        groups.select("lang", weight.alias("weight"), *(F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in MEASURES))
        .select("lang", "weight", F.posexplode(F.arrays_zip(*MEASURES)).alias("i", "v"))
        # Of a small source, as many evenly spaced values as it has documents.
        .where(F.floor(F.col("i") * F.col("weight") / LEAST_GROUP + 0.5) > F.floor((F.col("i") - 1) * F.col("weight") / LEAST_GROUP + 0.5))
        .select("lang", "v.*")
    )
    langs = saved(
        values.groupBy("lang").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)),
        "language-sketches",
    )
    every = langs.groupBy(F.lit("all")).agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)).select(_limits().alias("of_all"))
    common = langs.join(F.broadcast(every)).select(
        F.col("lang").alias("l"), F.when(F.col("n") >= LEAST_GROUP, _limits()).otherwise(F.col("of_all")).alias("common")
    )
    own = groups.select("lang", "source", F.when(F.col("n") >= LEAST_GROUP, _limits()).alias("own"))
    # least() and greatest() pass over the nulls of sources without limits of their own.
    tighter = [F.least(f"own.{m}", f"common.{m}").alias(m) for m in (*SHARES, "longest")]
    return own.join(common, F.col("lang").eqNullSafe(F.col("l"))).select(
        "lang", "source", F.struct(*tighter, F.greatest("own.shortest", "common.shortest").alias("shortest")).alias("limits")
    )


def adaptive_quality(docs: DataFrame) -> DataFrame:
    """Keep documents that are usual for their language and source.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored, null languages and sources are groups of their own, and
    repeated rows each get a result.  A document fails if it has under
    ``LEAST_WORDS`` words or mostly repeats itself, if one of its shares is
    above what three quarters of the documents could have, chance in short
    texts allowed for, or if its word length is far outside the middle half.
    Returns ``doc_id``, the counts of :func:`text_measures`, ``base_failed``
    and ``kept``.
    """
    bounds = {m: _share_bounds(*counts) for m, counts in SHARES.items()}
    measured = (
        saved(text_measures(docs), "text-measures")
        .withColumns({m: high for m, (_, high) in bounds.items()})
        .withColumn("word_length", F.col("word_chars") / F.greatest("n_words", F.lit(1)))
    )
    limits = saved(learned_thresholds(measured), "thresholds").withColumnsRenamed({"lang": "l", "source": "s"})
    usual = F.col("word_length").between(F.col("limits.shortest"), F.col("limits.longest"))
    for m, (low, _) in bounds.items():
        usual = usual & (low <= F.col(f"limits.{m}"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & usual).alias("kept")
    )
