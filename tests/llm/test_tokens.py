import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.bpe import WordBpe, token_digests
from contrail.llm.packing import LENGTH, best_cuts, pack_documents, padding

TEXTS = ["Hello  World's 3.14 É", "<|endoftext|>x don't", "ΟΔΥΣΣΕΥΣ İstanbul ẞ 日本語", "a\x1cb\x00c d", "aaaa" * 50, "", None, "no end " * 900]
TEXTS += ["A sentence here. " * 400, "One. Two! Three? " * 30]


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_random_words_encode_like_the_library(tokenizer, library):
    with open(tokenizer, encoding="utf-8") as file:
        own = WordBpe(file.read())
    rng = random.Random(4)
    letters = "abcdeinorst'ABS12.!? <|>ΣσςİßÉé\t\ń֋"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=25))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids_of(library, text), text


def test_digests_of_ids_and_decoded_text(spark, tokenizer, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in token_digests(docs, tokenizer).collect():
        ids = ids_of(library, TEXTS[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packing_keeps_every_token_once(spark, tokenizer, library):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, start int")
    pieces = pack_documents(docs, tokenizer).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*ids_of(library, TEXTS[doc_id % len(TEXTS)]), 1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    assert [zlib.crc32(i) for i in pieces.ids] == pieces.ids_crc32.tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= LENGTH


def test_cuts_have_the_least_cost():
    rng = random.Random(5)
    for _ in range(40):
        places = sorted({0, *rng.sample(range(1, 9000), 14)})
        if max(b - a for a, b in zip(places, places[1:])) > LENGTH:
            continue
        costs = [0, *(rng.choice([0, 8, 200]) for _ in places[1:])]
        least = [0.0] + [float("inf")] * (len(places) - 1)
        for i in range(1, len(places)):
            least[i] = min(least[j] + padding(places[i] - places[j]) + costs[i] + 4 for j in range(i) if places[i] - places[j] <= LENGTH)
        cuts = best_cuts(places, costs)
        cost = dict(zip(places, costs))
        assert sum(padding(b - a) + cost[b] + 4 for a, b in zip(cuts, cuts[1:])) == least[-1]


def test_empty_tables(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(empty, tokenizer).collect() == [] and pack_documents(empty, tokenizer).collect() == []
