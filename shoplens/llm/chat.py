"""Chat training examples from every participant's point of view.

Each participant of a dialogue takes the assistant's seat once: their messages are the
ones to learn, everybody else speaks as a named user.  Only DataFrame functions are used.

A dialogue is rendered whole.  Only one of thousands of messages comes in parts, as a row has
to fit into memory.  Each part then begins with what set the scene and with the messages of the
part before it; these give context and are learned where they first appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _trained_spans(pieces: Column) -> Column:
    """Where the assistant's words, with their end mark, lie in the joined pieces."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece["head"]) + F.length(piece["body"])
        span = F.array(F.struct((seen["at"] + F.length(piece["head"])).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["train"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(pieces, start, add, lambda seen: seen["spans"])


def rotate_perspectives(conversations: DataFrame, context_roles: tuple[str, ...] = ("system",), part_turns: int = 4096) -> DataFrame:
    """``conv_id, speaker, part, messages, text, trained``: one row per dialogue part and participant.

    ``conversations`` has ``conv_id, turn, role, text``; ``role`` names who speaks.  Names in
    ``context_roles`` set the scene and are never a speaker.  ``messages`` lists turn, role, name,
    content and whether to train on it; ``text`` is the dialogue in chat markup; ``trained`` holds
    the character ranges of ``text`` to learn.

    A dialogue of at most ``part_turns`` messages is one part.  A longer one has that many new
    messages in each part, after all earlier ones of ``context_roles`` and the previous part's.

    Messages are in order of turn, then name and text; repeated rows are repeated messages.  A NULL
    role speaks as ``unknown`` and a NULL text is empty.  Messages without a turn have no place in
    the dialogue: each is a part of its own with a NULL ``part``.  A dialogue of context alone has
    no participant and gives no row.
    """
    said = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("name"), F.coalesce("text", F.lit("")).alias("content")
    )
    loose = F.when(F.col("turn").isNull(), F.xxhash64("name", "content"))
    dialogue = Window.partitionBy("conv_id")
    place = F.row_number().over(dialogue.orderBy(F.col("turn").asc_nulls_last(), "name", "content")) - 1
    placed = said.withColumn("place", place).withColumn("home", F.when(F.col("turn").isNotNull(), F.floor(F.col("place") / part_turns)))
    placed = placed.withColumn("last", F.max("home").over(dialogue))
    until = F.when(F.col("name").isin(*context_roles), F.col("last")).otherwise(F.least(F.col("home") + 1, "last"))
    shown = placed.select("*", loose.alias("loose"), F.explode_outer(F.sequence("home", until)).alias("part"))
    parts = shown.groupBy("conv_id", "part", "loose").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "name", "content", (F.col("home") < F.col("part")).alias("context")))).alias("said")
    )
    speakers = said.where(~F.col("name").isin(*context_roles)).select(F.col("conv_id").alias("of"), F.col("name").alias("speaker")).distinct()
    seats = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    own = lambda m: m["name"] == F.col("speaker")
    role = lambda m: F.when(own(m), "assistant").when(m["name"].isin(*context_roles), "system").otherwise("user")
    messages = F.transform("said", lambda m: F.struct(m["turn"].alias("turn"), role(m).alias("role"), m["name"].alias("name"), m["content"].alias("content"), (own(m) & ~F.coalesce(m["context"], F.lit(False))).alias("train")))
    named = lambda m: F.when(m["role"] == "user", F.concat(F.lit(" name="), m["name"])).otherwise("")
    pieces = F.transform("messages", lambda m: F.struct(
        F.concat(F.lit(OPEN), m["role"], named(m), F.lit("\n")).alias("head"), F.concat(m["content"], F.lit(CLOSE)).alias("body"), m["train"].alias("train")
    ))
    rendered = seats.withColumn("messages", messages).withColumn("pieces", pieces)
    return rendered.select(
        "conv_id", "speaker", "part", "messages",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"), _trained_spans(F.col("pieces")).alias("trained"),
    )
