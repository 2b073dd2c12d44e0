import random

import pytest

from contrail.llm.adaptive_rules import adaptive_quality
from contrail.llm.compression_quality import fit_quality, with_quality

WORDS = [a + b for a in ("the", "ri", "sto", "clou", "fiel") for b in ("ver", "ne", "d", "ting", "ly", "son")]


def prose(rng, n=80):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def test_compression_tells_good_from_bad_text_it_has_not_seen(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng) if i % 4 else "### ".join(rng.choices(WORDS, k=80)), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "x" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in with_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 300]
    assert sum(right) >= 95


def test_without_both_classes_texts_score_the_share_of_good_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, share in [([(1, 1)], 1), ([(1, 0)], 0), ([], 1), ([(1, 1), (5, 0)], 0.5)]:
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r["score"] for r in with_quality(docs, model).collect()] == pytest.approx([share] * 2, abs=1e-6)


def test_counts_and_learned_thresholds(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng), "en", "hot") for i in range(300)]
    rows += [
        (1000, "a b c d e f a b c d e g", None, None),
        (1001, "é%x\n \né%x\nb", "en", "hot"),
        (1002, None, "en", None),
        (1003, "$$$ ".join(prose(rng).split()), "en", "hot"),
    ]
    found = {r["doc_id"]: r for r in adaptive_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    assert found[1000]["n_repeat_words"] == 10 and found[1000]["base_failed"]
    assert tuple(found[1001])[1:6] == (3, 7, 2, 1, 0)
    assert tuple(found[1002])[1:6] == (0, 0, 0, 0, 0) and not found[1002]["kept"]
    assert not found[1003]["base_failed"] and not found[1003]["kept"]
    assert sum(found[i]["kept"] for i in range(300)) == sum(not found[i]["base_failed"] for i in range(300))


def test_a_source_full_of_bad_documents_does_not_make_them_usual(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng), "en", f"site{i % 5}") for i in range(600)]
    # Made-up text full of symbols, as in broken page extracts.
    rows += [(1000 + i, "## ".join(prose(rng).split()), "en", "site0") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in adaptive_quality(docs).collect()}
    assert not any(found[1000 + i]["kept"] or found[1000 + i]["base_failed"] for i in range(180))
    assert sum(found[i]["kept"] for i in range(600)) >= 590


def test_limits_follow_the_documents(spark):
    rng = random.Random(4)
    # Made-up text: every document has a few symbols, and one has many more.
    text = lambda every: " ".join(w + "#" * (i % every == 0) for i, w in enumerate(prose(rng, 400).split()))
    rows = [(i, prose(rng, 400), "en", "plain") for i in range(200)] + [(1000, text(5), "en", "plain")]
    rows += [(2000 + i, text(5), "code", "symbols") for i in range(200)] + [(3000, text(1), "code", "symbols")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in adaptive_quality(docs).collect()}
    assert not kept[1000] and not kept[3000]
    assert all(kept[i] for i in range(200)) and all(kept[2000 + i] for i in range(200))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert adaptive_quality(empty).collect() == []
