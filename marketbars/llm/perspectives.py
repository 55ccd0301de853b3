"""Chat training texts from every speaker's point of view.

For each participant of a dialogue the whole dialogue is rendered once, with
that speaker's messages as the assistant's and all others as those of users who
carry their names.  The mask lists the spans to learn from: what the assistant
says in that rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SYSTEM = "system"
NOBODY = "unknown"


def _harmless(text: Column) -> Column:
    """The text with its own ``<|`` and ``|>`` taken apart, so that it cannot pass for a mark."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate(messages: DataFrame, part_turns: int = 512) -> DataFrame:
    """One row per conversation, part and speaker: ``text`` and its ``mask``.

    A conversation is cut by turn number into parts of ``part_turns`` turns, so
    no row grows without bound.  Every speaker gets all parts, also those in
    which they are silent, and a later part opens with the system message that
    stands by then.  System messages stay what they are and get no perspective of
    their own.  Exactly repeated rows count once; several messages of one turn
    follow in the order of speaker and text.  A NULL role is named ``unknown``, a
    NULL text is empty, a NULL turn comes first.  ``<|`` and ``|>`` within names
    and texts get a space.  Mask spans count characters, with the end exclusive,
    and include the end mark that the assistant must learn.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part")
    said = messages.select(
        "conv_id", part, "turn", _harmless(F.coalesce("role", F.lit(NOBODY))).alias("role"),
        _harmless(F.coalesce("text", F.lit(""))).alias("said")).distinct()
    message = F.struct("turn", "role", "said")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    standing = (said.groupBy("conv_id", "part").agg(F.max(F.when(F.col("role") == SYSTEM, message)).alias("last"))
                .select(F.col("conv_id").alias("conv"), F.col("part").alias("at"), F.max("last").over(earlier).alias("standing"))
                .where("standing IS NOT NULL"))
    speakers = said.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("spoken_in"), F.col("role").alias("speaker")).distinct()
    views = (parts.join(standing, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("at")), "left")
             .join(speakers, F.col("conv_id").eqNullSafe(F.col("spoken_in")))
             .select("conv_id", "part", "speaker", F.size("messages").alias("n_messages"),
                     F.when(F.col("standing").isNull(), F.col("messages"))
                     .otherwise(F.concat(F.array("standing"), "messages")).alias("messages")))
    own = lambda m: m["role"] == F.col("speaker")
    head = lambda m: (F.when(own(m), F.lit("<|assistant|>\n"))
                      .when(m["role"] == SYSTEM, F.lit("<|system|>\n"))
                      .otherwise(F.concat(F.lit("<|user name="), m["role"], F.lit("|>\n"))))
    views = views.withColumn("pieces", F.transform("messages", lambda m: F.struct(
        own(m).alias("own"), head(m).alias("head"), F.concat(m["said"], F.lit("<|end|>\n")).alias("body"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state, piece):
        begin = state["at"] + F.char_length(piece["head"])
        end = begin + F.char_length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(piece["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return views.select(
        "conv_id", "part", "speaker", "n_messages",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, add)["mask"].alias("mask"))
