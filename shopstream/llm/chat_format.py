"""Renders multi-party dialogues once from each participant's perspective.

A model learns to speak for anyone in a conversation if each takes a turn as the
assistant: that speaker's messages are trained on, everyone else's are context, spoken by
users with names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Consecutive turn numbers in one rendered part; bounds a row however long a dialogue is.
PART_TURNS = 256


def rotate_perspectives(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation, participant and part of PART_TURNS turns.

    Columns: the conversation's id, ``perspective`` (the participant who is the assistant),
    ``part``, ``n_messages``, ``text`` (the part rendered) and ``train_spans``, the (start,
    end) characters of ``text`` that the assistant says, end mark included: the loss mask.

    Every speaker but "system" is a participant; system messages stay system messages.
    Other speakers become ``user`` with their name. A null speaker is called "unknown", a
    null text is empty and null turns come last, in a part of their own. Exact repeats of
    a message count once; messages of equal turn go by speaker and text. Messages
    without a conversation id form one conversation. A conversation of system messages
    alone has no perspective, so no row. Other columns are left out.
    """
    said = messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("content"),
    ).distinct()
    participants = said.filter("speaker <> 'system'").select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == "system", "system").otherwise(F.concat(F.lit("user name="), "speaker"))
    seen = said.join(participants, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", "perspective", F.floor(F.col("turn") / PART_TURNS).alias("part"),
        F.struct(
            F.col("turn").isNull().alias("late"), "turn", "speaker", "content", own.alias("train"),
            F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("head"),
            F.concat("content", F.lit("<|im_end|>")).alias("body"),
        ).alias("message"),
    )
    parts = seen.groupBy("conversation", "perspective", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state, message):
        begin = state["at"] + F.length(message["head"])
        end = begin + F.length(message["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(message["train"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        F.col("conversation").alias(conversation), "perspective", "part",
        F.size("messages").alias("n_messages"),
        F.concat(F.array_join(F.transform("messages", lambda message: F.concat(message["head"], message["body"])), "\n"), F.lit("\n")).alias("text"),
        F.aggregate("messages", start, add)["spans"].alias("train_spans"),
    )
