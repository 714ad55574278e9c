"""Chat formatting: conversations become one training text each, with a loss mask.

The turns of a conversation are collected and sorted, adjacent turns of one role
are merged into one message, and the messages are concatenated:

    <|im_start|>user
    first turn<|im_sep|>second turn of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Every control string begins with `<|` and a letter. In roles and texts `<|` is
written as `<||`, so no text can forge a control string, and reading `<||` back
as `<|` restores each text exactly.

Everything is a Spark expression over arrays whose cost is linear in the number
of turns, so a conversation with very many turns costs no more per turn.

Defined results: a null role or text is empty; turns with a null number come
first; equal turn numbers are ordered by role, then text; repeated rows stay
repeated; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ROLE_NEWLINE = "<|nl|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and its turns: array of (turn, role, text), escaped and in order."""
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_NEWLINE))
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    return conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def format_chats(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text and its pieces.

    pieces is an array of (text, loss) whose texts concatenate to `formatted`;
    loss is true for exactly the contents that a model is trained to produce.
    Adjacent turns of one role merge: only the first gets a header, only the last
    an end mark, and a separator stands between them.
    """
    neighbours = F.expr(
        "transform(turns, (t, i) -> struct(t.role AS role, t.text AS text,"
        " i = 0 OR turns[i - 1].role != t.role AS opens,"
        " i = size(turns) - 1 OR turns[i + 1].role != t.role AS closes))"
    )

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_pieces(t: Column) -> Column:
        header = F.when(t.opens, F.concat(F.lit(START), t.role, F.lit("\n"))).otherwise(SEPARATOR)
        end = F.when(t.closes, f"{END}\n").otherwise("")
        return F.array(
            piece(header, F.lit(False)), piece(t.text, t.role == escape(F.lit(loss_role))), piece(end, F.lit(False))
        )

    merged = sorted_turns(conversations).select("conv_id", neighbours.alias("turns"))
    pieces = merged.select("conv_id", F.flatten(F.transform("turns", turn_pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The original turns, array of (role, text), read back from a formatted text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        plain = unescape(F.replace(role, F.lit(ROLE_NEWLINE), F.lit("\n")))
        texts = F.split(F.substr(body, F.length(role) + 2), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(plain.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.loss), lambda p: unescape(p.text)), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and summarise what can be read back from it.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars and loss_sha256 (the text under the loss mask), and
    formatted_chars.
    """
    read = format_chats(conversations).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("pieces")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
