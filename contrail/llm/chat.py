"""Conversations as training text with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which order of roles is valid and what is learned.

    A turn is ``opening``, the role, ``after_role``, the text and ``closing``.
    ``follows`` is a finite-state machine: the roles that may follow each
    role, with ``""`` as the start; a conversation may end in ``last``.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def _escaped(text: Column, controls: tuple[str, ...]) -> Column:
    """Put a backslash before each backslash and inside each control string."""
    inside = [f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls]
    return F.regexp_replace(text, "|".join([r"(?=\\)", *inside]), r"\\")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over the roles; null is the failed state."""
    steps = [F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after]
    end = F.aggregate(
        roles, F.lit(""), lambda state, role: F.when(F.concat(state, F.lit(">"), role).isin(*steps), role)
    )
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each conversation and flag the segments that count for the loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, then role and text, nulls
    first; null roles and texts are empty, repeated rows stay, and rows
    without a conv_id form one conversation.  Returns one row per
    conversation: ``conv_id``, ``valid`` (the order of roles is allowed),
    ``segments`` (``text``, ``loss``) and ``formatted``, their concatenation.
    """
    shape = template.opening, template.closing.strip()
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def segments(turn: Column) -> Column:
        role = _escaped(turn["role"], (*shape, template.after_role))
        parts = (
            (F.concat(F.lit(template.opening), role, F.lit(template.after_role)), F.lit(False)),
            (_escaped(turn["text"], shape), turn["role"].isin(*template.learned)),
            (F.lit(template.closing), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return ordered.select(
        "conv_id",
        _valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.split(formatted, re.escape(template.closing), -1)
    header = f"(?s)^{re.escape(template.opening)}(.*?){re.escape(template.after_role)}(.*)$"
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            _unescaped(F.regexp_extract(t, header, 1)).alias("role"), _unescaped(F.regexp_extract(t, header, 2)).alias("text")
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def formatting_report(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of every conversation, read back from its formatted text and loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline of each turn), ``loss_chars``, ``loss_sha256``,
    ``formatted_chars`` and ``valid``.
    """
    read = format_conversations(turns, template).select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("learned"),
    )
    body = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(body, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
