"""Conversations as training text with a loss mask, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which.

    ``follows`` maps a state (the last role, or ``""`` before the first turn) to the roles that may
    come next; ``final`` holds the states in which a conversation may end. ``start`` and ``end`` begin
    with ``<|``; texts never contain that after escaping.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Break every ``<|`` by one backslash more than it has."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescape(header), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, valid, formatted, segments``.

    ``segments`` (text, loss) joined in order are ``formatted``; only texts of learned roles are under
    the loss. ``valid`` tells whether the roles take an allowed path through the template's states; invalid
    conversations are formatted all the same. Turns stand in ``turn`` order, ties in the order of role
    and text, repeated rows each as a turn. NULL roles and texts count as empty, a NULL ``turn`` comes first,
    and rows without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])
    broken = F.lit("\n")
    state = F.aggregate(
        F.transform("turns", lambda t: t["role"]),
        F.lit(""),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role).otherwise(broken),
    )

    def segments(t: Column) -> Column:
        parts = [
            (F.concat(F.lit(template.start), _header(t["role"]), F.lit("\n")), F.lit(False)),
            (escape(t["text"]), t["role"].isin(*template.learned)),
            (F.lit(template.end + "\n"), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    out = grouped.select("conv_id", state.isin(*template.final).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return out.select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"\Q" + template.end + "\n" + r"\E")

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(template.start) + 1), F.length(part))
        at = F.instr(body, "\n")
        return F.struct(
            _role(F.substring(body, F.lit(1), at - 1)).alias("role"), unescape(F.substring(body, at + 1, F.length(body))).alias("text")
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of every formatted conversation, read back from the formatted text and its mask.

    ``turns_sha256`` covers role and text of each turn on lines of their own; ``loss_sha256`` and
    ``loss_chars`` cover what is learned, without escapes.
    """
    formatted = format_conversations(conversations)
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "valid", "formatted", turns.alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
