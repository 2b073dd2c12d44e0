import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from contrail.llm.alignment import ByteTokens, align_tokens, alignment_report

# Made-up texts: special tokens as text, the piece model's own mark for a space, several scripts, long runs.
TEXTS = ["Hello  World's 3.14 É", "<|endoftext|> x </s>", "a ▁ b", "日本語 ΟΔΥΣ ẞ 🙂", None, "", " ", "aaab" * 3000, "\x00\r\n\t", "the cat. the dog", "the cat. the dog"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(files):
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    return library


def ranges(ids, size):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + size(i)))
        at += size(i)
    return out


def naive(text, library, pieces):
    """Groups as text and all overlapping pairs, by comparing every token with every other."""
    if not text or "▁" in text:
        return [], [], [], []
    characters = {i: len(t) for t, i in library.get_vocab().items()}  # one character for each byte
    a = ranges(library.encode(" " + text, add_special_tokens=False).ids, characters.__getitem__)
    b = ranges(pieces.encode(text), lambda i: 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()))
    assert a[-1][2] == b[-1][2] == len(text.encode()) + 1
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    shared = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ["|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in (a, b)) for before, end in zip([0, *shared], shared)]
    return a, b, links, groups


def test_equals_comparing_every_token(spark, files, library):
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    texts = [t if t is None or len(t) < 2000 else t[:900] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    expected = {i: naive(t, library, pieces) for i, t in enumerate(texts)}
    support = Counter(pair for *_, links, _ in expected.values() for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in support.items():
        most[a] = max(most[a], n)
    rows = alignment_report(docs, *files).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        a, b, links, groups = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert r["n_best"] == sum(support[p] == most[p[0]] for p in links)
        assert r["count_sum"] == sum(support[p] for p in links)
        assert r["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_long_runs_and_random_texts_encode_like_the_library(files, library):
    with open(files[0], "rb") as file:
        tokens = ByteTokens(file.read())
    assert tokens.fast
    rng = random.Random(3)
    letters = "abcdeinorst'ABS12.!? <|>ΣσςİßÉé\t\nń֋\u2028\u0085\u00a0\x1c—’日ー🙂\u1680"
    texts = ["".join(rng.choices(letters, k=40)) for _ in range(3000)] + [t for t in TEXTS if t]
    for text in texts:
        assert tokens.encode(text) == library.encode(" " + text, add_special_tokens=False).ids, text[:50]


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, *files).collect() == [] and alignment_report(empty, *files).collect() == []
