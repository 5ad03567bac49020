"""Chat formatting: conversations to training text with loss flags, with DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that control strings are made of, and how they are written inside texts. The
#: backslash comes first, so that every backslash in an escaped text starts one of these.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned, and which role may follow which.

    ``opening`` has the role in place of ``{role}``. ``opening`` and ``closing`` are
    control strings: both start with ``<``, and the opening ends in ``>`` and a line break.
    """

    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """State after reading all roles: the last role, or ``invalid`` from the first turn out of order."""
    moves = [F.lit(x) for state, roles_ in template.follows.items() for role in roles_ for x in (f"{state} {role}", role)]
    table = F.create_map(*moves)
    return F.aggregate(
        roles, F.lit("start"), lambda state, role: F.coalesce(F.try_element_at(table, F.concat_ws(" ", state, role)), F.lit("invalid"))
    )


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` is the formatted text in pieces, each with its ``loss`` flag: true for
    texts of learned roles, false for markers and other texts. ``text`` is all of them
    joined. ``state`` is the last role of a conversation in valid order, else
    ``invalid``; such conversations are formatted too. Turns go by number, and turns of
    the same number by role and text; repeated rows are repeated turns. A null role or
    text is written as an empty one, and a null turn number comes first.
    """
    empty = F.lit("")
    rows = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    before, after = template.opening.split("{role}")

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(before), escape(turn["role"]), F.lit(after))
        parts = ((opening, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(template.closing), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return (
        turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(rows)).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                _final_state(F.transform("turns", lambda t: t["role"]), template).alias("state"))
        .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "state")
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) structs that a formatted text was made from."""
    before, after = template.opening.split("{role}")
    written = F.split(text, re.escape(template.closing))
    turns = F.slice(written, 1, F.size(written) - 1)  # nothing follows the last closing marker

    def parse(turn: Column) -> Column:
        parts = F.split(turn, re.escape(after))  # texts hold no ">", so there is one
        role = F.substring(parts[0], len(before) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, parse)


def chat_digest(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Size and digests of every formatted conversation, all read back from the formatted text.

    ``turns_sha256`` covers roles and texts, ``loss_sha256`` what is learned.
    """
    chats = format_chats(turns, template)
    read = chats.select(
        "conv_id", "state", F.char_length("text").cast("long").alias("formatted_chars"),
        parse_turns(F.col("text"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "state",
    )
