"""Personal data in texts: direct identifiers and the terms that give them away.

Direct identifiers (mail and network addresses, card and phone numbers) are
found by pattern and checked.  A name, account or place beside them can
disclose the same entity elsewhere.  How strongly a term does so is estimated
over the corpus: a term is protected if it stands next to one identifier in
several different contexts, most of its occurrences anywhere are such ones,
and chance doesn't explain them.  Copies of a text count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import saved

# A match can only begin where a run of its first characters does, or where the last match ended.
_MAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_NETWORK = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone")
#: Whole words up to this many characters before or after an identifier are its context.
CONTEXT_CHARS = 80
#: Different contexts in which a term must stand next to one identifier.
LEAST_CONTEXTS = 3
#: Share of a term's occurrences that must stand next to that identifier.
LEAST_SHARE = 0.5
#: Share of the uncertainty about the identifier that the term must remove.
LEAST_REMOVED = 0.9
#: Greatest chance that a term unrelated to the identifier stands next to it as often.
MOST_CHANCE = 0.01
#: Up to so many candidate terms are sent to every task, which then counts no other words.
SENT_TERMS = 500_000

_LETTER = r"[\p{L}\p{N}]"
_TERM = rf"{_LETTER}++"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: A piece of a text.  It ends between a space and a letter, which no span or word contains.
_PIECE = r"(?s).{1,2048}+(?:.*?(?<=[\x20\n])(?=[A-Za-z])|.*)"


def _pieces(text: Column) -> Column:
    """The text as pieces with their places, so that the work grows with its length and not with its square."""

    def step(done: Column, piece: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        at = F.coalesce(last["at"] + F.length(last["text"]), F.lit(0))
        return F.concat(done, F.array(F.struct(at.alias("at"), piece.alias("text"))))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), F.array().cast("array<struct<at:int,text:string>>"), step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _genuine(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _matches(piece: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Spans of all matches in a piece, leftmost first; positions are code points of the whole text, ends exclusive."""
    text = piece["text"]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(piece["at"].alias("at"), F.lit(None).cast(_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(F.coalesce(state["spans"], F.array().cast(_SPANS)), F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    return F.coalesce(F.aggregate(pairs, start, step)["spans"], F.array().cast(_SPANS))


def _identifiers(piece: Column) -> Column:
    """All checked identifiers of a piece, ordered by start and then by kind as in ``KINDS``."""
    kinds = (("email", _MAIL, "@"), ("ip", _NETWORK, "."), ("card", _CARD, None), ("phone", _PHONE, "+"))
    spans = []
    for rank, (kind, pattern, sign) in enumerate(kinds):
        found = F.filter(_matches(piece, F.lit(pattern), kind, rank), lambda s: _genuine(kind, s["value"]))
        may = piece["text"].contains(sign) if sign else piece["text"].rlike(r"(?:[0-9][\x20-]?){14}")
        spans.append(F.when(may, found).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*spans))


def _replaced(piece: Column, spans: Column, label) -> Column:
    """A piece with ``label(length, kind)`` in place of its spans; of those that overlap, only what lies behind the last one counts."""
    start = F.struct(piece["at"].alias("at"), F.lit("").alias("done"))

    def kept(at: Column, end: Column) -> Column:
        return F.substring(piece["text"], at - piece["at"] + 1, end - at)

    def step(state: Column, span: Column) -> Column:
        begin, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        instead = label(end - begin, F.when(span["start"] >= state["at"], span["kind"]))
        return F.struct(end.alias("at"), F.concat(state["done"], kept(state["at"], begin), instead).alias("done"))

    return F.aggregate(spans, start, step, lambda x: F.concat(x["done"], kept(x["at"], piece["at"] + F.length(piece["text"]))))


def _blanked() -> Column:
    """The pieces of ``text`` with a space for every character of their identifiers."""
    return F.zip_with(_pieces(F.col("text")), "found", lambda p, spans: _replaced(p, spans, lambda length, _: F.repeat(F.lit(" "), length)))


def _whole_words(window: Column) -> Column:
    """A window without the words that it cuts; its first and last character only show whether it does."""
    return F.regexp_replace(window, f"^{_LETTER}++|{_LETTER}++$", "")


def _surroundings(found: DataFrame) -> DataFrame:
    """Every identifier in distinct texts (``entity``, ``start``, ``end``) with its ``window`` of the text."""
    edge = CONTEXT_CHARS + 1
    pieces = (
        found.where("exists(found, spans -> size(spans) > 0)")
        .select(F.md5("text").alias("text_id"), "found", _blanked().alias("blanked"))
        .select("text_id", "blanked", F.posexplode("found").alias("i", "spans"))
        .where(F.size("spans") > 0)
    )
    before = F.when(F.col("i") == 0, " ").otherwise(F.substring(F.get("blanked", F.col("i") - 1), -edge, edge))
    after = F.coalesce(F.substring(F.get("blanked", F.col("i") + 1), 1, edge), F.lit(" "))
    at = F.aggregate(F.slice("blanked", 1, F.col("i")), F.lit(0), lambda n, piece: n + F.length(piece))
    near = pieces.select(
        "text_id", "spans", (at - F.length(before)).alias("at"), F.concat(before, F.get("blanked", F.col("i")), after).alias("near")
    )
    first = F.greatest(F.col("span.start") - CONTEXT_CHARS, F.lit(0)) - 1
    return near.select("text_id", "at", "near", F.explode("spans").alias("span")).select(
        "text_id",
        F.concat_ws(":", "span.kind", "span.value").alias("entity"),
        "span.start",
        "span.end",
        F.substring(F.col("near"), first - F.col("at") + 1, F.col("span.end") + edge - first).alias("window"),
    ).distinct()


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))


def _distinct_texts(found: DataFrame) -> DataFrame:
    """One row of every text.  Copies are found by checksum, and while they are few, no text is shuffled to leave them out."""
    first = found.groupBy(F.md5("text")).agg(F.min("row_id").alias("row_id"))
    copies = saved(found.select("row_id").join(first, "row_id", "left_anti"), "copied-texts")
    return found.join(copies, "row_id", "left_anti")


def disclosing_terms(found: DataFrame) -> DataFrame:
    """Terms that reveal an identifier, from the whole corpus.

    ``found`` has ``text``, the identifiers ``found`` in each of its pieces
    and a number ``row_id`` of its own for every row.  Occurrences are counted in distinct texts and outside identifiers.  Returns ``term``, the
    number of ``contexts`` next to the identifier it reveals most often and
    the share ``removed`` of the uncertainty about it.  If all contexts belong
    to one identifier, no term can be told from the words around any.
    """
    places = saved(_surroundings(found), "identifier-places")
    contexts = saved(places.select("entity", _whole_words(F.col("window")).alias("context")).distinct(), "contexts")
    total = contexts.count()
    entities = contexts.groupBy("entity").agg((F.count("*") / F.lit(float(max(total, 1)))).alias("usual"))
    several = (
        contexts.select("entity", F.explode(F.array_distinct(_words("context"))).alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    # Words between two places of one identifier lie in both windows and count once.
    last = F.lag("end").over(Window.partitionBy("text_id", "entity").orderBy("start"))
    shared = F.col("last") + CONTEXT_CHARS - F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0))
    twice = F.when(shared > 0, _whole_words(F.substring(F.col("window"), F.lit(1), shared + 2))).otherwise("")
    counted = F.array(F.struct(F.lit(1).alias("n"), _whole_words(F.col("window")).alias("part")), F.struct(F.lit(-1).alias("n"), twice.alias("part")))
    near = saved(
        places.withColumn("last", last).select("entity", F.inline(counted)).select("entity", "n", F.explode(_words("part")).alias("term"))
        .groupBy("entity", "term").agg(F.sum("n").alias("near")),
        "near-terms",
    )
    beside = near.groupBy("term").agg(F.sum("near").alias("beside"))
    k, m, usual = F.col("near"), F.col("beside"), F.col("usual")
    # Chernoff's bound on the chance of so many occurrences next to this identifier among those next to any.
    rest = F.when(m > k, (m - k) * F.ln((m - k) / m / (1 - usual))).otherwise(F.lit(0.0))
    unlikely = (k / m > usual) & (k * F.ln(k / m / usual) + rest >= -math.log(MOST_CHANCE))
    candidates = saved(several.join(near, ["entity", "term"]).join(beside, "term").join(entities, "entity").where(unlikely), "candidate-terms")
    if candidates.isEmpty():
        return candidates.select("term", "contexts", F.lit(0.0).alias("removed"))
    words = _distinct_texts(found).select(F.array_join(_blanked(), "").alias("blanked")).select(F.explode(_words("blanked")).alias("term"))
    if candidates.count() <= SENT_TERMS:
        words = words.join(F.broadcast(candidates.select("term").distinct()), "term", "left_semi")
    everywhere = words.groupBy("term").agg(F.count("*").alias("occurrences"))
    share = F.col("near") / F.col("occurrences")
    return (
        candidates.join(everywhere, "term")
        .withColumn("removed", 1 - F.ln(share) / F.ln("usual"))
        .where((share >= LEAST_SHARE) & (F.col("removed") >= LEAST_REMOVED))
        .groupBy("term")
        .agg(F.max("contexts").alias("contexts"), F.max("removed").alias("removed"))
    )


def _searched(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and other columns) with the spans ``found`` in each piece of the text."""
    docs = docs.withColumn("found", F.transform(_pieces(F.coalesce("text", F.lit(""))), _identifiers))
    docs = saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "identifiers")
    terms = saved(disclosing_terms(docs.select("row_id", "text", "found")), "disclosing-terms")
    if terms.isEmpty():
        return docs
    used = saved(
        docs.select("doc_id", F.explode(F.array_distinct(_words("text"))).alias("term"))
        .join(terms.select("term"), "term")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_terms")),
        "documents-with-terms",
    )
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.col("_terms"), F.lit(f")(?!{_LETTER})"))
    more = F.zip_with(_pieces(F.col("text")), "found", lambda p, spans: F.array_sort(F.concat(spans, _matches(p, pattern, "term", len(KINDS)))))
    return (
        docs.join(used, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        .withColumn("found", F.when(F.col("_terms").isNotNull(), more).otherwise(F.col("found")))
        .drop("_doc", "_terms")
    )


def _with_row(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, where their names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("_row")] if others else []))


def _column(name: str) -> Column:
    return F.col(name) if name in ("doc_id", "text") else F.col("_row")[name].alias(name)


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in each text, to ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, except that one
    named ``spans`` is replaced.  A span has ``start``, ``end`` (code points,
    end exclusive), ``kind`` (one of ``KINDS`` or ``term``), ``rank`` (order
    of the kinds) and ``value``.  Null and empty texts have no spans; repeated
    rows each get theirs.
    """
    return _searched(_with_row(docs)).select(*(_column(c) for c in docs.columns if c != "spans"), F.flatten("found").alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers generalised to their kind and disclosing terms removed.

    Overlapping spans become one replacement; texts without spans, nulls
    included, stay as they are.  Other columns stay too, whatever their names.
    """

    def label(_: Column, kind: Column) -> Column:
        return F.when(kind.isNull(), "").when(kind == "term", "[...]").otherwise(F.concat(F.lit("["), kind, F.lit("]")))

    pieces = F.zip_with(_pieces(F.col("text")), "found", lambda p, spans: _replaced(p, spans, label))
    clean = F.when(F.exists("found", lambda spans: F.size(spans) > 0), F.array_join(pieces, "")).otherwise(F.col("text"))
    return _searched(_with_row(docs)).select(*(clean.alias(c) if c == "text" else _column(c) for c in docs.columns))


def privacy_report(docs: DataFrame) -> DataFrame:
    """Counts, positions and a digest of the personal data in each document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of the identifiers as ``kind:start:end``, joined by
    commas) and ``spans`` (all personal data, joined likewise).
    """
    found = personal_data(docs.select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
