import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import jaccard_join
from contrail.llm.jaccard_join import linked, near_duplicates, without_near_duplicates


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), first[group[i]], links[i]) for i in range(len(rows)))


def made_up_documents():
    """Documents of many lengths with edited copies, half of them around one shared passage."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(2000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \t", "one two", "One  two", "a b c d e"]
    for _ in range(70):
        base = rng.choices(words, k=rng.choice([1, 3, 5, 7, 12, 30, 70, 120, 300, 600]))
        if rng.random() < 0.5:
            base[len(base) // 2 : len(base) // 2] = passage
        for _ in range(rng.choice([1, 2, 4, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5, 1 + len(text) // 30])):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1500, 3])
def test_groups_and_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    rows = made_up_documents()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_keeps_one_document_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(4, long, "a"), (2, long + " more", "b"), (9, "short", "c"), (11, None, "d"), (12, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(r["doc_id"] for r in without_near_duplicates(docs).collect()) == [2, 9, 11, 12]


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (None, "c d"), (None, "e f")], "doc_id long, text string")
    left = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == [(1, "a b"), (None, "c d"), (None, "e f")]


def test_texts_are_not_shuffled_again_to_drop_a_few(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.greatest("id", F.lit(100)).cast("string").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # twenty thousand ids take more, a hundred less
    try:
        left = without_near_duplicates(docs)
        assert left.count() == 19_900
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_comparing_a_large_block_holds_few_matrices():
    """Three thousand sets, every two neighbours equal: their matrix of common shingles has 36 MB."""
    sets = [np.arange(10, dtype=np.uint64) + np.uint64(i // 2 * 10) for i in range(3000)]
    tracemalloc.start()
    links = linked(sets)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 150e6
    assert links.sum() == 3000 and all(links[i, i ^ 1] for i in range(3000))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
