import hashlib
import re

from contrail.llm import privacy
from contrail.llm.privacy import personal_data, privacy_report, without_personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All addresses and numbers are made up for the test.
TEXTS = [
    "write to ann.lee@mail.example.com or bob@host",
    "a@b.c%d@e.f, x@y@z.w and über.ann@mail.example.org.",
    "é 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 0000010.1.1.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 4111111111111111",
    "call +1 (017) 555-7713 or +12 34, +1234567890123456 now",
    "😀 +49 (30) 555-0199 😀 4111111111111111",
    "7" * 20_000,
    "w" * 20_000 + "@",
    "",
    None,
]


def luhn(digits):
    d = [int(c) for c in digits][::-1]
    return sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0


def genuine(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def expected(text):
    return [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(KINDS.items())
        for m in re.finditer(pattern, text or "")
        if genuine(kind, m[0])
    ]


def test_identifiers_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in privacy_report(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = sorted(expected(text))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert rows[i]["spans"] == listed, text and text[:60]
        assert rows[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(s[3] == k for s in spans) for k in KINDS]


def test_terms_that_reveal_an_identifier_are_protected(spark):
    fill = ["river", "stone", "cloud", "field", "house", "green", "night", "table"]
    rows = [(i, f"{fill[i]} {fill[-i]} Quillon ann@mail.example.com {fill[i - 3]} again") for i in range(5)]
    rows += [(10, "Quillon left the house"), (11, "green river again and again")]
    rows += [(20 + i, f"other{i} words{i} near{i} x{i}@mail.example.com") for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    clean = {r["doc_id"]: r["text"] for r in without_personal_data(docs.drop("spans")).collect()}
    assert clean[10] == "[...] left the house"
    assert clean[11] == "green river again and again"
    assert "[...] [email]" in clean[1] and "ann@" not in clean[1]
    assert personal_data(docs).count() == len(rows)


def test_copies_of_a_text_are_no_evidence(spark):
    rows = [(i, "only Quillon bob@mail.example.com wrote this") for i in range(30)]
    rows += [(100 + i, f"other{i} x{i}@mail.example.com") for i in range(12)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("exists(spans, s -> s.kind = 'term')").count() == 0


def terms(spark, texts):
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {s["value"] for r in found.collect() for s in r["spans"] or [] if s["kind"] == "term"}


# The names and addresses below are made up for the tests.
def test_more_copies_of_a_text_do_not_unprotect_its_terms(spark):
    texts = [f"a{i} b{i} met Quillon at ann@mail.example.com c{i} d{i}" for i in range(5)]
    others = [f"other{i} met at x{i}@mail.example.com e{i}" for i in range(60)]
    assert terms(spark, texts + others) == {"Quillon"}
    assert terms(spark, texts + others + texts[:1] * 20) == {"Quillon"}


def test_terms_of_a_frequent_identifier_are_protected(spark):
    texts = [f"a{i} b{i} met Quillon at ann@mail.example.com c{i} d{i}" for i in range(20)]
    others = [f"other{i} met at x{i}@mail.example.com e{i}" for i in range(40)]
    assert terms(spark, texts + others) == {"Quillon"}


def test_short_names_at_the_ends_of_a_text_are_protected(spark):
    texts = [f"Lee lee@mail.example.com a{i} b{i}" for i in range(6)] + [f"a{i} c{i} bob@mail.example.com Bo" for i in range(6)]
    others = [f"other{i} x{i}@mail.example.com e{i}" for i in range(60)]
    assert terms(spark, texts + others) == {"Lee", "Bo"}


def test_empty_table(spark):
    assert privacy_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_searched_and_cleaned_whole(spark):
    """Fifty thousand made-up addresses, and texts whose identifiers lie around the places where long texts are cut."""
    many = " ".join(f"to user{i}@mail.example.com" for i in range(50_000))
    around = ["x" * n + " Ann called +1 (017) 555-7713 from 10.0.0.1 " + "word 4111 1111 1111 1111 " * 200 for n in range(2000, 2060, 7)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([many, *around])], "doc_id long, text string, `a.b` long")
    rows = {r["doc_id"]: r for r in personal_data(docs).collect()}
    for i, text in enumerate([many, *around]):
        assert [(s["start"], s["rank"], s["end"], s["kind"]) for s in rows[i]["spans"] if s["kind"] != "term"] == sorted(expected(text))
        assert rows[i]["a.b"] == i
    clean = without_personal_data(docs.where("doc_id = 0")).first()
    assert clean["text"] == " ".join(["to [email]"] * 50_000)


def test_words_between_two_places_of_an_identifier_count_once(spark):
    """The made-up name stands as often outside as beside the address, if the place between two addresses counts once."""
    text = "ann@mail.example.com Quillon ann@mail.example.com"
    near = [f"{text} a{i} b{i}" for i in range(6)]
    others = [f"other{i} x{i}@mail.example.com e{i}" for i in range(60)]
    assert terms(spark, near + others) == {"Quillon"}
    assert terms(spark, near + others + [f"f{i} Quillon g{i}" for i in range(7)]) == set()


def test_terms_are_counted_without_shuffling_texts(spark, monkeypatch):
    texts = [f"a{i} b{i} met Quillon at ann@mail.example.com c{i} d{i}" for i in range(5)]
    texts += [f"other{i} met at x{i}@mail.example.com e{i}" for i in range(60)] + texts[:1] * 20
    plans = []

    def counted(found):
        result = disclosing_terms(found)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    disclosing_terms = privacy.disclosing_terms
    monkeypatch.setattr(privacy, "disclosing_terms", counted)
    assert terms(spark, texts) == {"Quillon"}
    assert "hashpartitioning(text" not in plans[0]
    monkeypatch.setattr(privacy, "SENT_TERMS", 0)
    assert terms(spark, texts) == {"Quillon"}
