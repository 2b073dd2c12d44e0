"""Text quality from how well good and bad text helps to compress a document."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each class that the dictionaries and the calibration use, and
#: the longest text among them, so that fitting takes the same memory at any scale.
FIT_DOCS = 1500
FIT_CHARS = 20_000
#: Most text in each dictionary.  More doesn't help: with 4 MB, more bad documents pass.
DICTIONARY_BYTES = 1 << 18
LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(LEVEL, dict_data=prepared)


@dataclass
class CompressionQuality:
    """Zstandard dictionaries of good and bad text, and the calibration of their difference."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: 1, the compressed-size difference by its size, and the size reached by the text's own.

        The last one is needed because both dictionaries help little with
        random characters, which are bad all the same.
        """
        with_good, with_bad = _compressor(self.good), _compressor(self.bad)
        rows = []
        for t in texts:
            a, b = len(with_good.compress(t)), len(with_bad.compress(t))
            rows.append((1.0, (b - a) / min(a, b), min(a, b) / (len(t) + 16)))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Calibrated chance that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def calibrated(x: np.ndarray, good: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (good - p) - ridge * w
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> CompressionQuality:
    """Fit on at most ``fit_docs`` good and as many bad documents, chosen by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null ignored).
    Half of the sample is for the dictionaries, which hold the last
    ``DICTIONARY_BYTES`` of it, and the other half calibrates
    the score, weighted to the classes' true shares.  Without labelled
    documents of both classes nothing tells them apart: every text scores the
    share of good labels, or 1 if there are no labels.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(fit_docs) for q in (0, 1)]
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text").between(1, FIT_CHARS))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .orderBy(order, "doc_id")
        .limit(2 * fit_docs)
        .collect()
    )
    texts = {q: [r["text"].encode() for r in rows if r["quality"] == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        share = shares.get(1, 0) / sum(shares.values()) if shares else 1.0
        blank = b" " * 64
        return CompressionQuality(blank, blank, np.array([np.log(share + 1e-9) - np.log(1 - share + 1e-9), 0.0, 0.0]))
    good, bad = (b"\n".join(texts[q][::2])[-DICTIONARY_BYTES:] for q in (1, 0))
    model = CompressionQuality(good, bad)
    held = {q: texts[q][1::2] or texts[q] for q in (0, 1)}
    x = model.features(held[0] + held[1])
    truth = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    model.weights = calibrated(x, truth)
    model.weights[0] += np.log(shares[1] / shares[0]) - np.log(len(held[1]) / len(held[0]))
    return model


def with_quality(docs: DataFrame, model: CompressionQuality, name: str = "score") -> DataFrame:
    """Add the ``score`` (0 to 1, higher is better) of every whole text.

    Null texts score as empty ones.  Other columns and repeated rows stay; a
    column called ``name`` is replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(fitted.value.score([t.encode() if t else b"" for t in texts]))

    return docs.withColumn(name, score("text"))
