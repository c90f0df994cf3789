"""Conversations as training text, with a loss flag for every segment.

A template declares, per role, the strings that open and close a turn,
whether the model learns from the turn, and after which roles the turn may
come. A finite-state machine walks over the roles and reports the first turn
out of order. Each turn becomes three segments (open, text, close); their
concatenation is the formatted conversation.

Texts may hold the template's own control strings. Behind the first
character of such a string, one backslash is put in (also where backslashes
stand there already), so no text can open or close a turn, and
``unescape`` gives back the exact text.

Only DataFrame functions run here. A conversation is one output row, so its
turns meet in one task; conversations are spread by their key.

Defined cases: null text is an empty text; a null or undeclared role is
formatted by the template's rule for other roles and is out of order; turns
sort by number, null last, ties by role and text; repeated rows are repeated
turns; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role is written: strings around the text, loss, allowed predecessors.

    The predecessor ``""`` is the start of the conversation."""

    opens: str
    closes: str
    learn: bool = False
    after: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    roles: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("[SYS]", "[/SYS]", after=("",)),
            "user": Turn("[INST]", "[/INST]", after=("", "system", "assistant")),
            "assistant": Turn("<s>", "</s>", learn=True, after=("user",)),
        }
    )
    #: Around the name of any other role, and behind its text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    @property
    def controls(self) -> list[str]:
        return [x for t in self.roles.values() for x in (t.opens, t.closes)] + list(self.other)

    def __post_init__(self):
        first = {c[0] for c in self.controls}
        if len(set(self.controls)) < len(self.controls) or any(first & set(c[1:]) or "\\" in c for c in self.controls):
            raise ValueError("control strings must differ, and their first characters must not occur later in any")

    def pattern(self, before: str) -> str:
        """Finds the place behind a control string's first character."""
        rest = {}
        for c in self.controls:
            rest.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(f"(?<={re.escape(a)}){before}(?=\\\\*(?:{'|'.join(b)}))" for a, b in rest.items())


def escape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, template.pattern(""), r"\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, template.pattern(r"\\"), "")


def _segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def segment(value: Column, learn: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(learn).alias("loss"))

    body = escape(F.coalesce(text, F.lit("")), template)
    before, behind, close = template.other
    out = F.array(
        segment(F.concat(F.lit(before), escape(F.coalesce(role, F.lit("")), template), F.lit(behind)), False),
        segment(body, False),
        segment(F.lit(close), False),
    )
    for name, turn in template.roles.items():
        out = F.when(
            role == name,
            F.array(segment(F.lit(turn.opens), False), segment(body, turn.learn), segment(F.lit(turn.closes), False)),
        ).otherwise(out)
    return out


def first_turn_out_of_order(roles: Column, template: ChatTemplate) -> Column:
    """Position (from 0) of the first turn that its predecessor doesn't allow; null if all are."""
    allowed = F.array(*[F.lit(f"{p}>{name}") for name, turn in template.roles.items() for p in turn.after])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(
        roles,
        start,
        lambda s, role: F.struct(
            F.coalesce(role, F.lit("?")).alias("state"),
            (s["at"] + 1).alias("at"),
            F.coalesce(
                s["bad"],
                F.when(~F.array_contains(allowed, F.concat(s["state"], F.lit(">"), F.coalesce(role, F.lit("?")))), s["at"]),
            ).alias("bad"),
        ),
    )["bad"]


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss), ``first_bad_turn``.

    ``turns`` has conv_id, turn, role and text."""
    ready = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("last"),
            F.col("turn").alias("turn"),
            F.col("role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            _segments(F.col("role"), F.col("text"), template).alias("segments"),
        ).alias("t"),
    )
    together = ready.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return together.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"),
        first_turn_out_of_order(F.transform("turns", lambda t: t["role"]), template).alias("first_bad_turn"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, read back from its text alone."""
    closes = [t.closes for t in template.roles.values()] + [template.other[2]]
    pieces = F.array_compact(F.split(formatted, "|".join(re.escape(c) for c in closes)))

    def turn(piece: Column) -> Column:
        before, behind, _ = template.other
        name = F.substring_index(F.substring(piece, len(before) + 1, 1 << 30), behind, 1)
        out = F.struct(
            unescape(name, template).alias("role"),
            unescape(piece.substr(F.length(name) + len(before + behind) + 1, F.length(piece)), template).alias("text"),
        )
        for role, t in template.roles.items():
            out = F.when(
                piece.startswith(t.opens),
                F.struct(
                    F.lit(role).alias("role"),
                    unescape(F.substring(piece, len(t.opens) + 1, 1 << 30), template).alias("text"),
                ),
            ).otherwise(out)
        return out

    # Every turn is closed, so what stands behind the last one is empty.
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that the loss covers, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and state, read back from the output, what they hold."""
    done = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = done.select(
        "conv_id",
        "first_bad_turn",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments"), template).alias("learned"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_bad_turn",
    )
