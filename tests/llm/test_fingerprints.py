import re
import struct
from bisect import bisect_left
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from contrail.llm.fingerprints import DIGITS, PARTS, SELECTED, likeness, order_fingerprint

WORDS = "the boat lies in the old harbour and waits for wind while the crew mends sails and nets".split()
STORY = " ".join(f"{w}{i % 7}" for i, w in enumerate(WORDS * 12))


def hashed(*values):
    """Hash of 64-bit values in a row, each one seeded with the hash before it."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64(struct.pack("<Q", v), seed=seed).intdigest()
    return seed


def naive(text):
    """The same fingerprint with plain lists: number repeats, sort, take the next runs from every point."""
    words = [xxhash.xxh64(w, seed=42).intdigest() for w in re.findall(r"[^\x20\x09-\x0D]{1,12}", text or "")]
    if not words:
        return ""
    runs = [hashed(*words[i : i + 2]) for i in range(len(words))]
    seen, ring = Counter(), []
    for at, run in enumerate(runs):
        place = xxhash.xxh64(struct.pack("<i", seen[run]), seed=hashed(run)).intdigest()
        ring.append(((place + (1 << 63)) % (1 << 64), at, run))
        seen[run] += 1
    ring.sort()
    places, parts = [r[0] for r in ring], []
    for j in range(PARTS):
        start = bisect_left(places, (j << 64) // PARTS)
        chosen = [ring[(start + k) % len(ring)] for k in range(SELECTED)]
        part = hashed(*(run for _, _, run in sorted(chosen, key=lambda r: (r[1], r[2]))))
        parts.append(f"{part % 16**DIGITS:0{DIGITS}X}")
    return "".join(parts)


def test_equals_plain_lists(spark):
    texts = [STORY, "one", "two words", "a a a a a a", "", None, " \n\t", "日本語" * 40, "x" * 5000, "Ünï côde 🙂 " * 9]
    rows = spark.createDataFrame(enumerate(texts), "i int, text string").withColumn("f", order_fingerprint("text")).collect()
    assert {r["i"]: r["f"] for r in rows} == {i: naive(t) for i, t in enumerate(texts)}


def test_likeness_falls_with_edits_and_changes_of_order(spark):
    words = STORY.split()
    texts = {
        "same": STORY.replace(" ", "\n\n"),
        "one edit": " ".join([*words[:50], "new", *words[51:]]),
        "half": " ".join([*words[:100], *(w + "x" for w in words[100:])]),
        "reversed": " ".join(reversed(words)),
        "other": " ".join(w + "y" for w in words),
        "empty": "",
    }
    df = spark.createDataFrame(texts.items(), "name string, text string")
    near = dict(df.select("name", likeness(order_fingerprint("text"), order_fingerprint(F.lit(STORY)))).collect())
    assert near["same"] == 1 and near["other"] < 0.05 and near["empty"] == 0
    assert 1 > near["one edit"] > 0.9 > near["half"] > 0.05 and near["reversed"] < near["half"]


def test_swapped_blocks_are_less_alike_than_sets_of_words_tell(spark):
    """Both texts hold the same words; only their order differs."""
    words = [f"w{i}" for i in range(400)]
    blocks = [words[i : i + 4] for i in range(0, 400, 4)]
    swapped = " ".join(w for b in reversed(blocks) for w in b)
    df = spark.createDataFrame([(" ".join(words), swapped)], "a string, b string")
    assert df.select(likeness(order_fingerprint("a"), order_fingerprint("b"))).first()[0] < 0.3


def test_two_texts_without_words_are_alike(spark):
    df = spark.createDataFrame([("", None)], "a string, b string")
    assert df.select(likeness(order_fingerprint("a"), order_fingerprint("b"))).first()[0] == 1
