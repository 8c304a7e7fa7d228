"""Conversations to training text by a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn gives
three text segments (head, body, end), each with a flag that says whether the
training loss counts it. Control strings inside texts are escaped reversibly.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``head`` and ``end`` frame a turn and start with ``<|``; the role stands
    after ``head`` up to a line break. ``moves`` lists, for each state (the last
    role, or ``start``), the roles that may follow; ``final`` the roles that may
    close a conversation; ``trained`` the roles whose text the loss counts."""

    head: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """One more bar after each ``<`` that bars follow: only control strings keep a single one."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): conv_id,
    segments (array of text and loss) and valid, whether the machine accepts the
    order of roles. Conversations that it rejects are formatted all the same.

    Turns are ordered by turn, then role and text, null first; repeated rows stay.
    Null roles and texts count as empty. Rows without a conv_id form one conversation."""
    step = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("turns"))

    def segments(t: Column) -> Column:
        def one(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.head), escape(t["role"]), F.lit("\n"))
        return F.array(one(head, F.lit(False)), one(escape(t["text"]), t["role"].isin(*template.trained)), one(F.lit(template.end), F.lit(False)))

    allowed = [f"{state}>{role}" for state, roles in template.moves.items() for role in roles]
    last = F.aggregate("turns", F.lit("start"), lambda state, t: F.when(
        F.concat(state, F.lit(">"), t["role"]).isin(*allowed), t["role"]).otherwise(F.lit("rejected")))
    return rows.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), last.isin(*template.final).alias("valid"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) read back from a formatted text."""
    parts = F.filter(F.split(text, f"\\Q{template.head}\\E"), lambda x, i: i > 0)
    return F.transform(parts, lambda x: F.struct(
        unescape(F.substring_index(x, "\n", 1)).alias("role"),
        unescape(F.substr(x, F.locate("\n", x) + 1, F.length(x) - F.locate("\n", x) - len(template.end))).alias("text")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format the conversations and sum up what the formatted texts hold, read
    back from them: number and SHA-256 of the turns (role, line break, text, line
    break), length and SHA-256 of the text under the loss flags, and whether the
    order of roles is valid."""
    formatted = format_conversations(turns, template).withColumn("formatted", formatted_text())
    read = formatted.withColumn("read", read_turns(F.col("formatted"), template))
    under_loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("loss_text", under_loss).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
