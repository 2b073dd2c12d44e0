"""The operators over a lake's stored tables, each a function of a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.adaptive_rules import adaptive_quality
from contrail.llm.alignment import alignment_report
from contrail.llm.bpe import token_digests
from contrail.llm.compression_quality import CompressionQuality, fit_quality, with_quality
from contrail.llm.exact_dedup import exact_duplicates
from contrail.llm.hilbert_shards import hilbert_shards
from contrail.llm.jaccard_join import near_duplicates
from contrail.llm.packing import pack_documents
from contrail.llm.privacy import privacy_report
from contrail.llm.url_filter import judge_pages
from contrail.sources.tables import read_table

SHARDS = 24
#: Documents that score lower are taken for bad ones.
LEAST_QUALITY = 0.3
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """Path of the word-level tokenizer file."""
    return tokenizer_file("word_bpe_49k.json")


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by checksum of their id, whose labels are not learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> CompressionQuality:
    """The quality model fitted on all labels but the held-out ones."""
    return fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~_held_out()))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts along the curve."""
    placed = hilbert_shards(read_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from labels that exclude the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_quality(docs, document_quality(spark, root)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and decoded text."""
    return token_digests(read_table(spark, root, "documents"), tokenizer or word_tokenizer())


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the url rules and its aliases."""
    return judge_pages(read_table(spark, root, "pages"), URL_RULES)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of exact copies."""
    return exact_duplicates(read_table(spark, root, "documents"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the learned thresholds."""
    return adaptive_quality(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer or word_tokenizer()).drop("ids")


def document_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the personal data in every document."""
    return privacy_report(read_table(spark, root, "documents"))


def document_alignment(spark: SparkSession, root: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How every document's byte-level tokens correspond to its pieces."""
    return alignment_report(
        read_table(spark, root, "documents"),
        byte_file or tokenizer_file("byte_bpe_50k.json"),
        piece_file or tokenizer_file("piece_bpe_32k.model"),
    )
