"""Chat logs folded into final messages and rendered as training text, in Spark expressions alone.

A log holds events: text that streamed in, edits and regenerations. Folding it gives each message as it finally stood.
Rendering marks the turns with control strings. Where a text holds one of these itself, a backslash after its first
character keeps the two apart; texts that already look so get one backslash more, so every text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around the role and text of a turn, others that a model gives a meaning, and the role to learn from."""

    opening: str = "<|start_header_id|>"
    between: str = "<|end_header_id|>"
    closing: str = "<|eot_id|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned: str = "assistant"

    def __post_init__(self) -> None:
        if any(a[0] in b[1:] for a in self.controls for b in self.controls):
            raise ValueError("control strings must not hold each other's first characters")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.between, self.closing, *self.others)

    def _controls_after(self, backslash: str) -> str:
        """Pattern of the first character of a control string, with backslashes or none before the rest of it."""
        return "|".join(f"({re.escape(c[0])}){backslash}(?=\\\\*{re.escape(c[1:])})" for c in self.controls)

    def _first(self) -> str:
        return "".join(f"${i + 1}" for i in range(len(self.controls)))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls_after(""), self._first() + r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls_after(r"\\"), self._first())


def fold_events(events: DataFrame) -> DataFrame:
    """conv_id, began, message, role and text of each message as it stood after its last event.

    events: conv_id, message, role, seq (of any type with an order), kind and text. "delta" adds text to its message;
    "edit" and "regenerate" replace what was there, and later deltas go on from their text. Null kinds are deltas, null
    texts empty; the role is that of the first event with one, else empty. An event logged twice counts once.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    anew = F.array_max(F.transform("log", lambda e, i: F.when(e.kind != "delta", i)))
    lasting = F.slice("log", F.coalesce(anew, F.lit(0)) + 1, F.size("log"))
    role = F.get(F.filter("log", lambda e: e.role.isNotNull()), F.lit(0)).role
    return logs.select("conv_id", F.col("log")[0].seq.alias("began"), "message", F.coalesce(role, F.lit("")).alias("role"), F.array_join(F.transform(lasting, lambda e: e.text), "").alias("text"))


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """conv_id, formatted and pieces of each conversation, its messages in the order in which they began.

    formatted is the text to train on, pieces the same cut up: text, and learn, the loss mask, true for what is learned
    from. A conversation is one value, so one task holds it.
    """
    t = template
    turns = F.array_sort(F.collect_list(F.struct("began", "message", "role", "text")))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    pieces = F.transform(
        turns,
        lambda m: F.array(
            piece(F.concat(F.lit(t.opening), t.escape(m.role), F.lit(t.between)), F.lit(False)),
            piece(t.escape(m.text), m.role == t.learned),
            piece(F.lit(t.closing), F.lit(False)),
        ),
    )
    rendered = messages.groupBy("conv_id").agg(F.flatten(pieces).alias("pieces"))
    return rendered.select("conv_id", F.array_join(F.transform("pieces", lambda p: p.text), "").alias("formatted"), "pieces")


def read_turns(formatted: str | Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) of a formatted conversation."""
    t = template
    parts = F.split(formatted, re.escape(t.opening))
    head = lambda part: F.substring_index(part, t.between, 1)
    body = lambda part: F.substr(part, F.length(head(part)) + len(t.between) + 1, F.length(part) - F.length(head(part)) - len(t.between) - len(t.closing))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda p: F.struct(t.unescape(head(p)).alias("role"), t.unescape(body(p)).alias("text")))


def learned_text(pieces: str | Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before rendering."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.learn), lambda p: template.unescape(p.text)), "")
