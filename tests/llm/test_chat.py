import hashlib
import random

from contrail.llm.chat import ChatTemplate, format_conversations, formatting_report

# The conversations are made up for the test.
SCHEMA = "conv_id long, turn long, role string, text string"


def report(spark, rows):
    return {r["conv_id"]: r for r in formatting_report(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_any_text_reads_back(spark):
    rng = random.Random(3)
    marks = ["\\", "### ", "</turn>", "\n", "#", "<", "/turn>", ": ", "a", "é", "😀", "user", "$1", " "]
    rows = [
        (c, t, rng.choice(["user", "assistant", "system", None, "a: b", "### x", "w\\"]), "".join(rng.choices(marks, k=rng.randrange(9))) or None)
        for c in range(60)
        for t in range(rng.randrange(1, 7))
    ]
    found = report(spark, rows)
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[c]["n_turns"] == len(turns)
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert found[c]["loss_chars"] == len(learned)
        assert found[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_order_of_roles(spark):
    orders = {
        1: ["user", "assistant"],
        2: ["system", "user", "assistant", "user", "assistant"],
        3: ["assistant", "user"],
        4: ["user", "user", "assistant"],
        5: ["user", "assistant", "user"],
        6: ["user", None, "assistant"],
        7: ["tool", "user", "assistant"],
    }
    found = report(spark, [(c, t, role, "x") for c, roles in orders.items() for t, role in enumerate(roles)])
    assert {c for c, r in found.items() if r["valid"]} == {1, 2}


def test_segments_make_up_the_text(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "ok?")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA), ChatTemplate()).first()
    assert row["formatted"] == "### user: ok?</turn>\n### assistant: yes</turn>\n"
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["yes"]


def test_long_repeated_and_missing_rows(spark):
    rows = [(None, None, None, None), (2, 0, "user", "a" * 100_000), (2, 0, "user", "a" * 100_000)]
    found = report(spark, rows)
    assert found[None]["n_turns"] == 1 and found[2]["n_turns"] == 2
    assert report(spark, []) == {}
