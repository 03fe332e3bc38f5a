"""Conversations rendered once for every speaker's point of view.

In each rendering one speaker is the assistant and all others are users with
their names. A mask marks the text to learn from: what the assistant says and
the end of its turn.

A conversation may be longer than any task should hold. So it is rendered in
parts of neighbouring turns, each with its place in the whole; parts in order
make up the rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_A_PART = 64
START, END = "<|start|>", "<|end|>"
#: Speakers that set the scene and get no rendering of their own.
SETTING = ("system",)


def _said(turn: Column, speaker: Column) -> Column:
    """One turn as (head, body): whoever speaks, then what is said and the end mark."""
    head = F.when(turn.role == speaker, "assistant").when(turn.role.isin(*SETTING), turn.role) \
        .otherwise(F.concat(F.lit("user name="), turn.role))
    return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"), F.concat(turn.text, F.lit(END + "\n")).alias("body"),
                    (turn.role == speaker).alias("learn"))


def perspectives(turns: DataFrame, turns_a_part: int = TURNS_A_PART) -> DataFrame:
    """Render each conversation for every speaker in it but the system.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns for each
    conversation, speaker and part: ``start``, the part's first character in the
    whole rendering, ``text``, and ``mask``, pairs of character positions within
    the part between which the text is the assistant's. Rows repeated in all four
    columns count once. A null role is the speaker ``unknown``, a null text is
    empty, turns without a number come last and a null conversation is one of its
    own. Turns with equal numbers follow one another by role, then text.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = rows.where(~F.col("role").isin(*SETTING)).select("conv_id", F.col("role").alias("speaker")).distinct()
    part = F.struct(F.col("turn").isNull().alias("last"), F.floor(F.col("turn") / turns_a_part).alias("number"))
    parts = rows.groupBy("conv_id", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    same = parts.conv_id.eqNullSafe(speakers.conv_id)
    said = parts.join(speakers, same).select(
        parts.conv_id, "speaker", "part", F.transform("turns", lambda turn: _said(turn, F.col("speaker"))).alias("said"))
    whole = said.withColumn("text", F.array_join(F.transform("said", lambda t: F.concat(t.head, t.body)), ""))
    before = Window.partitionBy("conv_id", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return whole.select(
        "conv_id", "speaker", (F.row_number().over(Window.partitionBy("conv_id", "speaker").orderBy("part")) - 1).alias("part"),
        F.coalesce(F.sum(F.char_length("text")).over(before), F.lit(0)).alias("start"), "text", _mask(F.col("said")).alias("mask"))


def _mask(said: Column) -> Column:
    """Start and end of every body to learn from."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state.at + F.char_length(turn.head)
        end = start + F.char_length(turn.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.learn, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(said, empty, add, lambda state: state.spans)


def conversation_perspectives(spark, folder: str) -> DataFrame:
    """All conversations, rendered for each of their speakers."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
