r"""Chat formatting of conversations with Spark expressions.

A conversation's turns are collected as structs, sorted, merged where the same
role speaks twice in a row, and joined into one string::

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

``<|im_sep|>`` stands between turns merged into one block.  Inside texts and
roles a backslash is put after every ``<`` that a ``|`` or a backslash follows,
so control strings come from the template alone and ``parse_chat`` restores
every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEPARATOR, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|im_nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_chat(conversations: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments``.

    ``segments`` cut ``formatted`` into consecutive pieces, each with
    ``trained``: true for the texts of ``trained_role``, the loss mask.

    Turns come in the order of ``turn``; ties, and rows whose turn is null
    (these come first), go by role and text.  A repeated row is a turn of its
    own.  A null role or text counts as empty; a null ``conv_id`` is a
    conversation like any other.  Further columns are left out.

    A conversation becomes one string, so its turns meet in one row by nature.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK))
    turn = F.struct("turn", role.alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    collected = (conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def same_role(t: Column, other: Column) -> Column:
        return F.coalesce(F.get("turns", other)["role"] == t["role"], F.lit(False))

    def segments(t: Column, i: Column) -> Column:
        """A turn's text between the marks that open and close its block;
        neighbours of one role share a block."""
        before = F.when(same_role(t, i - 1), F.lit(SEPARATOR)).otherwise(
            F.concat(F.lit(START), t["role"], F.lit("\n")))
        after = F.when(same_role(t, i + 1), F.lit("")).otherwise(F.lit(END))

        def piece(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(piece(before, F.lit(False)),
                       piece(t["text"], t["role"] == trained_role),
                       piece(after, F.lit(False)))

    return (collected.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def parse_chat(formatted: Column) -> Column:
    """The turns, as an array of (role, text), that ``formatted`` was made of."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substring(head, F.lit(len(START) + 1), F.length(head)),
                                  F.lit(LINE_BREAK), F.lit("\n")))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from it:
    the turns from ``formatted``, the trained text from the loss mask."""
    written = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                       lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("turns", parse_chat(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(written, 256).alias("turns_sha256"),
                    trained.alias("_trained"), "formatted")
            .select("conv_id", "n_turns", "turns_sha256",
                    F.length("_trained").cast("bigint").alias("loss_chars"),
                    F.sha2("_trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
