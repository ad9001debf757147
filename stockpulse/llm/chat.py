"""Training examples from conversations: one for every reply.

Each assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on.  A conversation that ends with
another role has one more example without a trained part, so that no turn is
lost.

In the template, ``<|im_start|>role`` and a line break open a turn and
``<|im_end|>`` and a line break close it.  Texts that hold such strings get a
backslash into every ``<|``, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: The role whose texts are trained on.
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per example from a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (the number of turns it holds), ``text``,
    ``loss_start`` and ``loss_chars`` (the trained characters of ``text``, from
    0) and ``whole`` (whether it holds the whole conversation).  Turns are
    ordered by ``turn``, null first, then by role and text; repeated rows are
    turns each.  A null role or text is empty.  Rows without ``conv_id`` form
    one conversation.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = turns.withColumn(
        "parts", F.transform("turns", lambda t: F.concat(_header(t["role"]), escaped(t["text"]), F.lit(CLOSE)))
    )
    example = F.col("place") + 1
    reply = F.col("turn.role") == TRAINED_ROLE
    return (
        formatted.select("conv_id", "parts", F.posexplode("turns").alias("place", "turn"))
        .where(reply | (example == F.size("parts")))
        .select(
            "conv_id",
            example.alias("example"),
            F.array_join(F.slice("parts", F.lit(1), example), "").alias("text"),
            F.when(reply, F.length(escaped(F.col("turn.text")))).otherwise(0).cast("long").alias("loss_chars"),
            (example == F.size("parts")).alias("whole"),
        )
        .withColumn("loss_start", F.length("text") - len(CLOSE) - F.col("loss_chars"))
        .select("conv_id", "example", "text", "loss_start", "loss_chars", "whole")
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            F.url_decode(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), "\n", 1)).alias("role"),
            unescaped(_after_first_line(part)).alias("text"),
        ),
    )


def _after_first_line(part: Column) -> Column:
    return F.substring(part, F.locate("\n", part) + 1, F.length(part))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the trained texts in order.
    """
    turns = F.when(F.col("whole"), read_turns(F.col("text")))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = unescaped(F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int")))
    read = examples.select(
        "conv_id",
        "example",
        F.length("text").cast("long").alias("chars"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        trained.alias("trained"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            replies.alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("replies").cast("long").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
