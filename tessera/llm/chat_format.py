"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are context,
and only its text is trained on. A conversation that does not end with an assistant turn
gets one more example for its last turns, with nothing to train on, so that the output holds
every turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and
texts are escaped by a backslash after ``<``, which ``unescaped`` takes out again. Only DataFrame
operations are used. One conversation is one group: it is a training sample, which a model
reads as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and ``<\\|`` one backslash more, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def expand_targets(conversations: DataFrame) -> DataFrame:
    """Training examples ``(conv_id, example, text, loss_start, loss_chars)``.

    ``text`` is the formatted prefix up to and with the target turn; the loss mask covers the
    ``loss_chars`` code points from ``loss_start`` (0-based), the escaped assistant text. Both are 0 for an
    example without a target. Turns follow ``turn``; turns with the same number follow role and text, and nulls come
    first. Null roles and texts count as empty. Other columns are not read.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = grouped.withColumn(
        "pieces",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("trained"),
                F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
                escaped(t["text"]).alias("body"),
            ),
        ),
    )
    targets = pieces.select(
        "conv_id",
        "pieces",
        F.explode(
            F.filter(
                F.sequence(F.lit(1), F.size("pieces")),
                lambda i: F.element_at("pieces", i)["trained"] | (i == F.size("pieces")),
            )
        ).alias("example"),
    )
    whole = F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END)))
    context = F.array_join(F.slice(whole, F.lit(1), F.col("example") - 1), "")
    target = F.element_at("pieces", F.col("example"))
    return targets.select("conv_id", "example", context.alias("context"), target.alias("target")).select(
        "conv_id",
        "example",
        F.concat("context", "target.head", "target.body", F.lit(END)).alias("text"),
        F.when(F.col("target.trained"), F.length("context") + F.length("target.head")).otherwise(0).alias("loss_start"),
        F.when(F.col("target.trained"), F.length("target.body")).otherwise(0).alias("loss_chars"),
    )


def parse_turns(text: Column) -> Column:
    """Turns ``(role, text)`` of a formatted example."""
    cut = F.filter(F.split(text, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        cut,
        lambda t: F.struct(
            unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
            unescaped(F.regexp_replace(F.substring_index(t, TEXT, -1), r"<\|end\|>\z", "")).alias("text"),
        ),
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text."""
    trained = unescaped(F.expr("substring(text, loss_start + 1, loss_chars)"))
    parts = examples.select("conv_id", "example", "text", trained.alias("trained"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(
        F.max(F.struct("example", "text")).alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    read = whole.select(
        "conv_id",
        parse_turns(F.col("longest.text")).alias("turns"),
        F.array_join("trained.trained", "").alias("loss"),
        "formatted_chars",
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, per conversation, what the examples hold."""
    return summarize_examples(expand_targets(conversations))
