import hashlib
import re

from pyspark.sql import functions as F

from contrail.llm.exact_dedup import exact_duplicates, without_exact_duplicates

TEXTS = ["a b", "a  b", "a\n\t b", "a b ", "", None, " ", "\t\n", "a b", "x" * 50_000, "x" * 50_000, "a b"]


def expected(texts):
    bodies = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    return [
        (i, bodies.index(b), bodies.count(b), bodies.index(b) == i, hashlib.sha256(b.encode()).hexdigest())
        for i, b in enumerate(bodies)
    ]


def test_groups_texts_equal_up_to_white_space(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(TEXTS)


def test_compares_texts_that_share_a_hash(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = exact_duplicates(docs, lambda body: F.lit("same"))
    assert sorted(map(tuple, found.collect())) == expected(TEXTS)


def test_keeps_one_document_of_each_text(spark):
    rows = [(5, "a b", "s"), (3, "a  b", "t"), (3, "a  b", "t"), (7, None, "u"), (9, "", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, without_exact_duplicates(docs).collect())) == [(3, "a  b", "t"), (7, None, "u")]


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (None, "c d"), (None, "e f")], "doc_id long, text string")
    left = [tuple(r) for r in without_exact_duplicates(docs).collect()]
    assert sorted(left, key=str) == [(1, "a b"), (None, "c d"), (None, "e f")]


def test_texts_are_not_shuffled_again_to_drop_a_few(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.greatest("id", F.lit(100)).cast("string").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # twenty thousand ids take more, a hundred less
    try:
        left = without_exact_duplicates(docs)
        assert left.count() == 19_900
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
