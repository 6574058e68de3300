"""Conversations as training text, by Spark expressions only.

Each conversation becomes one text. Adjacent turns of one role share a block::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Control strings start with ``<|``. In roles and texts that sequence is written
``<~|`` (and ``<~|`` as ``<~~|``, and so on), so a text can never close its own turn,
and reading back restores it exactly.

Turns are ordered by ``turn``, ties by role and text, nulls first; repeated rows are
all kept. A null role or text counts as empty. A null ``conv_id`` is a conversation
of its own. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.common import let

START, SEPARATOR, END, LINE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|br|>"
#: Turns of this role are what a model learns to write.
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _piece(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _block(turns: Column) -> Column:
    """The pieces of one block: a header, its texts with separators between, an end."""
    role = turns[0]["role"]
    plain = F.lit(False)
    header = _piece(F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n")), plain)
    texts = F.transform(
        turns,
        lambda t, i: F.concat(
            F.when(i > 0, F.array(_piece(F.lit(SEPARATOR), plain))).otherwise(F.slice(F.array(_piece(F.lit(""), plain)), 1, 0)),
            F.array(_piece(escape(t["text"]), role == TRAINED_ROLE)),
        ),
    )
    return F.concat(F.array(header), F.flatten(texts), F.array(_piece(F.lit(END + "\n"), plain)))


def _blocks(turns: Column) -> Column:
    """Runs of adjacent turns with the same role, each an array of turns."""
    first = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]),
    )
    return let(
        first,
        lambda starts: F.transform(
            starts, lambda s, k: F.slice(turns, s + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - s)
        ),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``), one result per conversation.

    ``pieces`` is an array of (``text``, ``trained``) that make up the training text in
    order; ``trained`` is the loss mask. ``formatted`` is the whole text.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    gathered = turns.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
    pieces = let(F.sort_array("turns"), lambda t: F.flatten(F.transform(_blocks(t), _block)))
    return gathered.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", "pieces", F.array_join("pieces.text", "").alias("formatted")
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (``role``, ``text``) in order."""

    def turns(block: Column) -> Column:
        body = F.substring_index(block, END, 1)
        role = F.replace(F.substring_index(body, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))
        texts = F.split(F.regexp_replace(body, r"\A[^\n]*\n", ""), r"<\|im_sep\|>")
        return let(
            unescape(role),
            lambda r: F.transform(texts, lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))),
        )

    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Size and digests of formatted conversations, read back from their text and loss mask."""
    read = formatted.select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescape(p["text"])), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
