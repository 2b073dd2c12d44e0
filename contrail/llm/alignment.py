"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so every token is a byte range.  For a
batch of documents, an as-of join keyed by document finds for each token's
start the other side's token that covers it.  Two ranges overlap exactly if
one of them covers the other's start, so both directions together give every
overlap once tokens with equal starts are counted once.  Places where a
token of either side ends divide a text into groups that correspond.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.bpe import byte_characters
from contrail.llm.storage import saved
from contrail.llm.words import chunks

#: Distinct token pairs, of 17 bytes each, that fit every executor's memory.
SENT_PAIRS = 2_000_000

#: How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beside those that all versions of Unicode classify alike.
_DISPUTED = re.compile(r"[^\x00-˿Α-ΡΣ-ωА-я‐-‧‰-›€ぁ-んァ-ヶ一-龥가-힣]")
#: Texts with longer runs without a space go to the tokenizer's own library.
_LONG_RUN = re.compile(r"\S{10000}|\s{10000}")


class ByteTokens:
    """Ids and token bytes of a byte-level vocabulary file.

    Special tokens inside texts are ordinary text.  A faster library gives
    the same ids where ids follow the order of merges and all characters are
    classified alike everywhere; other texts go to the file's own library.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = spec["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocab.items() if t not in special}
        self.bytes_of = [b""] * (1 + max(max(vocab.values()), *(t["id"] for t in spec["added_tokens"])))
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.lossless = not spec.get("normalizer")
        self.library = Tokenizer.from_str(content.decode())
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        self.fast = merged == sorted(merged) and tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text with a space before it."""
        if self.fast and (text.isascii() or not _DISPUTED.search(text)) and not (len(text) > 9999 and _LONG_RUN.search(text)):
            return self.fast.encode_ordinary(" " + text)
        return self.library.encode(" " + text, add_special_tokens=False).ids


class PieceTokens:
    """Ids and token bytes of a piece model, which puts a space before each text itself."""

    lossless = False

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class _Side:
    """One tokenizer with what is needed to measure and print its tokens."""

    def __init__(self, tokens: ByteTokens | PieceTokens, last: str):
        self.encode, self.bytes_of, self.lossless = tokens.encode, tokens.bytes_of, tokens.lossless
        self.length = np.array([len(b) for b in self.bytes_of])
        numbers = [str(i) for i in range(len(self.bytes_of))]
        self.inside = np.array([n + "," for n in numbers], dtype=object)
        self.last = np.array([n + last for n in numbers], dtype=object)

    def cut(self, text: str, data: bytes) -> list[int] | None:
        """Ids of a text, or None where their bytes aren't ``data``."""
        ids = self.encode(text)
        return ids if self.lossless or b"".join(map(self.bytes_of.__getitem__, ids)) == data else None

    def ranges(self, ids: list[list[int]], name: str) -> pd.DataFrame:
        """Document, start and end of every token; offsets run on through all texts."""
        flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
        end = np.cumsum(self.length[flat])
        return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "start": end - self.length[flat], "end": end, name: flat})


@lru_cache(maxsize=1)
def _sides(byte_file: bytes, piece_file: bytes) -> tuple[_Side, _Side]:
    return _Side(ByteTokens(byte_file), "|"), _Side(PieceTokens(piece_file), ";")


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """``doc``, ``a`` and ``b`` of every pair of tokens whose byte ranges overlap."""
    keys = {"on": "start", "by": "doc"}
    at_a = pd.merge_asof(a[["doc", "start", "a"]], b[["doc", "start", "b"]], **keys)
    at_b = pd.merge_asof(b[["doc", "start", "b"]], a[["doc", "start", "a"]], allow_exact_matches=False, **keys)
    # A start that both sides share is found from the first side only; a later start has a token that began before it.
    inner = ~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
    return pd.concat([at_a[["doc", "a", "b"]], at_b.loc[inner, ["doc", "a", "b"]]], ignore_index=True)


def _groups(a: pd.DataFrame, b: pd.DataFrame, first: _Side, second: _Side, docs: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each document, and its groups as text."""
    ends_a, ends_b = a["end"].to_numpy(), b["end"].to_numpy()
    shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    parts = np.empty(len(a) + len(b), dtype=object)
    written = np.concatenate([[0], last_b + 1])  # tokens of the second side before each group
    parts[np.arange(len(a)) + written[np.searchsorted(shared, ends_a)]] = first.inside[a["a"]]
    parts[last_a + written[:-1]] = first.last[a["a"].to_numpy()[last_a]]
    parts[np.arange(len(b)) + last_a[np.searchsorted(shared, ends_b)] + 1] = second.inside[b["b"]]
    parts[last_b + last_a + 1] = second.last[b["b"].to_numpy()[last_b]]
    sizes = np.bincount(a["doc"], minlength=docs) + np.bincount(b["doc"], minlength=docs)
    limits = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    texts = ["".join(parts[x:y])[:-1] for x, y in zip(limits, limits[1:])]
    return np.bincount(a["doc"].to_numpy()[last_a], minlength=docs), texts


_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a piece model (B) in every text.

    ``byte_file`` and ``piece_file`` are paths of tokenizer files.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` (ids of each group in order, as ``a1,a2|b1;a3|b2,b3``) and
    ``links``, each distinct pair of overlapping tokens ``a``, ``b`` with the
    number ``n`` of its occurrences.  A null or empty text has no tokens, nor
    has one that a tokenizer doesn't give back byte for byte.
    """
    sc = docs.sparkSession.sparkContext
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            files.append(sc.broadcast(base64.b64encode(file.read())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _sides(*(base64.b64decode(f.value) for f in files))
        for batch, texts in chunks(batches):
            ids: tuple[list, list] = ([], [])
            for data in texts:
                text = data.decode()
                own = first.cut(text, b" " + data) if data else None
                other = second.cut(text, b" " + data) if own else None
                ids[0].append(own if other else [])
                ids[1].append(other or [])
            a, b = first.ranges(ids[0], "a"), second.ranges(ids[1], "b")
            n_groups, groups = _groups(a, b, first, second, len(texts))
            pairs = overlaps(a, b)
            width = len(second.bytes_of), len(first.bytes_of) * len(second.bytes_of)
            keys, counts = np.unique(pairs["doc"].to_numpy() * width[1] + pairs["a"].to_numpy(np.int64) * width[0] + pairs["b"].to_numpy(np.int64), return_counts=True)
            links = pa.StructArray.from_arrays(
                [pa.array(keys % width[1] // width[0], pa.int32()), pa.array(keys % width[0], pa.int32()), pa.array(counts, pa.int32())], fields=list(_LINK)
            )
            limits = np.searchsorted(keys, np.arange(len(texts) + 1) * width[1])
            columns = [
                batch.column("doc_id"),
                pa.array([len(i) for i in ids[0]], pa.int64()),
                pa.array([len(i) for i in ids[1]], pa.int64()),
                pa.array(n_groups, pa.int64()),
                pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(limits, pa.int32()), links),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"
    )


def link_support(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` (documents that link the pair) and ``best`` (no pair of ``a`` has more)."""
    pairs = saved(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs")), "token-pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    return saved(pairs.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "token-pairs")


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well each document's tokens correspond, judged by the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (overlapping pairs of token occurrences), ``n_best`` (those whose pair is
    linked in as many documents as any pair of its A token), ``count_sum``
    (documents that link the pair, added up over links) and ``groups_sha256``
    (of the groups' text; empty without tokens).  Repeated rows each get a
    result and count as documents of their own.

    The texts are read once.  Up to ``SENT_PAIRS`` distinct pairs are sent to
    every task; beyond that the links are shuffled to join them.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = saved(
        align_tokens(docs, byte_file, piece_file).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links"
        ),
        "aligned",
    )
    support = link_support(aligned)
    judged = (
        aligned.select("row", F.inline("links"))
        .join(F.broadcast(support) if support.count() <= SENT_PAIRS else support, ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"),
        )
    )
    none = F.lit(0).cast("long")
    return aligned.join(judged, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256"
    )
