"""Chat transcripts for training, rebuilt from an event log.

A log row is one event of one message: ``delta`` appends text, ``edit`` and
``regenerate`` put their text in place of all before it.  Folding gives the
final messages; each is then rendered as a marked turn.  The output stays
one row per turn with its place in the transcript, so a very long
conversation is never one value.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# A turn reads <|role|>, a line break, the text, <|end|> and a line break.
# Inside texts and roles a backslash is doubled and "<|" is written "<\|".
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPEN), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def messages(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages.

    ``events`` has conv_id, message_id, seq, event, role and text.  Returns
    conv_id, message_id, ``place`` (seq of the message's first event), role
    (of the last event that names one) and text.  Events may arrive in any
    order and more than once; a NULL text is empty, a NULL role stays NULL.
    """
    event = F.struct("seq", (F.col("event") != "delta").alias("anew"), F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(event)).alias("log"))
    last_reset = F.array_max(F.transform(F.filter("log", lambda e: e["anew"]), lambda e: e["seq"]))
    valid = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return folded.withColumn("reset", last_reset).select(
        "conv_id",
        "message_id",
        F.col("log")[0]["seq"].alias("place"),
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
    )


def formatted(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Render messages as turns of a transcript.

    Returns conv_id, place, ``turn`` (the rendered text), ``start`` (its
    offset in the transcript) and the loss mask ``loss_start`` and
    ``loss_chars``: the part of ``turn`` to learn from, in code points.  It
    is the text of turns whose role is ``learn_from``, and empty for others.
    """
    head = F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit(""))), F.lit(CLOSE))
    body = escaped(F.coalesce("text", F.lit("")))
    before = Window.partitionBy("conv_id").orderBy("place", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    learned = F.coalesce(F.col("role") == learn_from, F.lit(False))
    return (
        turns.select("conv_id", "message_id", "place", head.alias("head"), body.alias("body"), learned.alias("learned"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .select(
            "conv_id",
            "message_id",
            "place",
            "turn",
            F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)).alias("start"),
            F.length("head").alias("loss_start"),
            F.when(F.col("learned"), F.length("body")).otherwise(0).alias("loss_chars"),
        )
    )


def read_back(transcript: DataFrame) -> DataFrame:
    """Role, text and learned text of each rendered turn, as they were before formatting."""
    close = F.locate(CLOSE, F.col("turn"))
    role = F.col("turn").substr(F.lit(3), close - 3)
    text = F.col("turn").substr(close + 3, F.length("turn") - close - 2 - len(END))
    learned = F.col("turn").substr(F.col("loss_start") + 1, F.col("loss_chars"))
    return transcript.select(
        "*", unescaped(role).alias("role"), unescaped(text).alias("text"), unescaped(learned).alias("learned")
    )


def conversation_digests(transcript: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of the learned text, read back from the rendered turns."""
    said = F.struct("place", "message_id", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said"), "learned")
    whole = read_back(transcript).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(said)).alias("turns"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.sum(F.length("turn")).alias("formatted_chars"),
    )
    digest = lambda part: F.sha2(F.array_join(F.col("turns")[part], ""), 256)
    return whole.select(
        "conv_id",
        "n_turns",
        digest("said").alias("turns_sha256"),
        "loss_chars",
        digest("learned").alias("loss_sha256"),
        "formatted_chars",
    )
