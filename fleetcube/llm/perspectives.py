"""Chat formatting: render a conversation from the view of each of its speakers.

A dialogue between several speakers yields one training example per speaker:
that speaker's turns become the assistant's, which the model learns, and all
others become users known by name.  System messages stay what they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.words import read_table


def rotate_perspectives(conversations: DataFrame, system: str = "system", part_turns: int = 512) -> DataFrame:
    """One rendered dialogue per conversation and speaker.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and
    ``text``; other columns are ignored.  Returns ``conv_id``, ``speaker``,
    ``part``, ``text`` and ``learned``: the spans (``start``, ``end``, in
    characters from 0) of ``text`` that the speaker says, end marker included.

    Turns are ordered by number (null first), role and text; rows repeated in
    full count once.  A null role speaks as ``unknown``; a null text is an
    empty message.  The system role has no perspective of its own.  A dialogue
    goes into parts by turn number, ``part_turns`` numbers to a part, so that a
    conversation of any length is rendered in pieces of bounded size; a part
    in which the speaker says nothing is kept, with no spans.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part")).distinct()
    speakers = turns.where(F.col("role") != system).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    views = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["_conv"])).drop("_conv")

    def header(message):
        return (F.when(message["role"] == F.col("speaker"), F.lit("<|im_start|>assistant\n"))
                .when(message["role"] == system, F.lit("<|im_start|>system\n"))
                .otherwise(F.concat(F.lit("<|im_start|>user name="), message["role"], F.lit("\n"))))

    pieces = F.transform("messages", lambda m: F.struct(
        header(m).alias("header"), F.concat(m["text"], F.lit("<|im_end|>\n")).alias("body"), (m["role"] == F.col("speaker")).alias("own")))
    spans = F.expr("""
        aggregate(pieces, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
            (s, p) -> named_struct(
                'at', s.at + length(p.header) + length(p.body),
                'spans', if(p.own, array_append(s.spans, named_struct(
                    'start', s.at + length(p.header), 'end', s.at + length(p.header) + length(p.body))), s.spans)),
            s -> s.spans)""")
    return (views.withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "").alias("text"),
                    spans.alias("learned")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per speaker."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
