"""Chat formatting: role turns into training text with a loss flag on every segment.

A template states the control strings, the roles that carry loss and the role
that may follow each role.  Everything is built from SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings must begin with ``guard``, which no escaped text can hold."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>\n"
    guard: str = "<|"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: state -> roles that may come next; a role is also the state after its turn
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column, template: ChatTemplate) -> Column:
    """Split every guard in ``text`` by a backslash, after doubling the backslashes that are there."""
    g = template.guard
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(g), F.lit(g[0] + "\\" + g[1:]))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _first_bad_turn(turns: Column, template: ChatTemplate) -> Column:
    """Run the role automaton over the turns: the index of the first turn it refuses, or null."""
    moves = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(acc: Column, turn: Column) -> Column:
        allowed = F.array_contains(moves, F.concat(acc["state"], F.lit(">"), turn["role"]))
        return F.struct(turn["role"].alias("state"), (acc["at"] + 1).alias("at"),
                        F.coalesce(acc["bad"], F.when(~allowed, acc["at"])).alias("bad"))

    return F.aggregate(turns, start, step, lambda acc: acc["bad"])


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its ``segments`` (``text``, ``loss``) and ``first_bad_turn``.

    Rows are ordered by ``turn``, then role and text; repeated rows are turns of
    their own.  A null role or text counts as empty, a null ``turn`` comes
    first, and rows with a null ``conv_id`` form one conversation.  A
    conversation whose roles break the order is formatted all the same, with
    the index of its first wrong turn.  An empty table gives no rows; other
    columns are ignored.  One conversation is one training text, so it has to
    fit a row.
    """
    template = template or ChatTemplate()
    rows = conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        header = F.concat(F.lit(template.start), escape(turn["role"], template), F.lit(template.separator))
        return F.array(segment(header, F.lit(False)),
                       segment(escape(turn["text"], template), turn["role"].isin(*template.loss_roles)),
                       segment(F.lit(template.end), F.lit(False)))

    out = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                       _first_bad_turn(F.col("turns"), template).alias("first_bad_turn"))
    return out.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments",
                      "first_bad_turn")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made of."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.end), -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.separator, 1)
        text = F.substr(part, F.char_length(role) + len(template.separator) + 1)
        return F.struct(unescape(F.substr(role, F.lit(len(template.start) + 1))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digest_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations and summarize what can be read back from the output alone."""
    rows = format_conversations(conversations, template).select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn")
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars", "first_bad_turn")
