"""Chat transcripts as training text.

A template declares how each role's turns are marked, which of them carry
loss, and which role may follow which.  Formatting gives a conversation's text
as segments with a loss flag each, so a trainer learns the assistant's words
and not the marks around them.  Marks that occur inside a turn are escaped, so
a turn can't end itself or start another, and the text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.llm.frames import let


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` ends a role's name and starts its text, ``close`` ends the turn.

    ``follows`` lists, for the start (an empty string) and every role, the
    roles that may come next; ``ends`` the roles a conversation may end with.
    """

    start: str = "<|start|>"
    open: str = "<|text|>"
    close: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("user", "assistant")

    @property
    def marks(self) -> str:
        """Pattern of the marks and the escape character."""
        return "|".join(re.escape(m) for m in (self.start, self.open, self.close))


def escape(text: Column, template: ChatTemplate) -> Column:
    r"""Double each backslash and put one into each mark, after its first character."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?s)(?={template.marks})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over the roles; true if it accepts them.

    The state is the last role; a step the template doesn't list leads to the
    state null, which nothing leaves.
    """
    steps = [
        F.lit(f"{role}>{after}") for role, next_roles in template.follows.items() for after in next_roles
    ]

    def step(state: Column, role: Column) -> Column:
        return F.when(F.concat(state, F.lit(">"), role).isin(steps), role)

    last = F.aggregate(roles, F.lit("").cast("string"), step)
    return F.coalesce(last.isin(*template.ends), F.lit(False))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, segments, in_order.

    Reads conv_id, turn, role and text.  ``segments`` is an array of (text,
    loss); joined, the texts are the formatted conversation.  Turns are put in
    order of turn, nulls first, equal ones by role and text; repeated rows are
    repeated turns.  A null text counts as empty, a null role as a role without
    a name.  Conversations whose roles break the template's order are
    formatted too and have ``in_order`` false.
    """
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                "turn",
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )
    )

    def segments(turn: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        name = escape(turn["role"], template)
        return F.array(
            segment(F.concat(F.lit(template.start), name, F.lit(template.open)), F.lit(False)),
            segment(escape(turn["text"], template), turn["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)),
        )

    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", segments)).alias("segments"),
            turn_order(F.transform("turns", lambda t: t["role"]), template).alias("in_order"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The conversation as the trainer reads it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read a formatted conversation back as an array of (role, text)."""
    start, opened, close = map(re.escape, (template.start, template.open, template.close))
    found = F.regexp_extract_all(text, F.lit(f"(?s){start}.*?{close}"), F.lit(0))

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, f"(?s)^{start}(.*?){opened}", 1)
        said = F.regexp_extract(piece, f"(?s){opened}(.*){close}$", 1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(found, turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and sum up what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of the learned text),
    formatted_chars and in_order.
    """
    read = format_chats(turns, template).select(
        "conv_id",
        "in_order",
        formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"),
    )
    lines = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))

    def digests(said: Column) -> Column:
        return F.struct(
            F.size(said).cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform(said, lines), ""), 256).alias("turns_sha256"),
        )

    return read.select(
        "conv_id",
        let(read_turns(F.col("formatted"), template), digests).alias("turns"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    ).select(
        "conv_id", "turns.*", "loss_chars", "loss_sha256", "formatted_chars", "in_order"
    )
