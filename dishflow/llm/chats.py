"""Chat training texts from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _safe(text: Column) -> Column:
    """Keep a marker inside a message from being read as one."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", turns_per_part: int = 256, system: str = "system") -> DataFrame:
    """Render each conversation once for every participant, who speaks as the assistant.

    The others are users, named by who they are; system messages stay and are nobody's
    point of view. Returns one row per conversation, participant and part:
    ``<conversation_col>, speaker, part, n_turns, n_own_turns, text, spans``. Every message
    reads ``<|im_start|>role name=who``, a line break, its words and ``<|im_end|>``.
    ``spans`` holds the start and end (in code points) of the participant's own words
    with their closing mark: the only places where a loss applies.

    A part holds ``turns_per_part`` turn numbers, so a conversation of any length is spread
    over rows and tasks; no turn is dropped. Turns are ordered by number, equal numbers by speaker
    and text; null numbers come first. A missing speaker is called ``unknown``, a null
    text is empty, repeated rows stay repeated, and a null conversation is one of its own.
    A conversation with system messages alone gives no rows.
    """
    rows = turns.select(
        F.col(conversation_col).alias("chat"), F.col(turn_col).alias("turn"),
        F.coalesce(speaker_col, F.lit("unknown")).alias("who"), F.coalesce(text_col, F.lit("")).alias("said"),
        F.coalesce(F.floor(F.col(turn_col) / turns_per_part), F.lit(0)).cast("long").alias("part"))
    speakers = rows.where(F.col("who") != system).select(F.col("chat").alias("of"), F.col("who").alias("speaker")).distinct()
    parts = rows.groupBy("chat", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "who", "said"))).alias("turns"))

    def message(t: Column) -> Column:
        own = t["who"] == F.col("speaker")
        role = F.when(t["who"] == system, F.lit(system)).when(own, F.lit("assistant")).otherwise(
            F.concat(F.lit("user name="), _safe(t["who"])))
        return F.struct(own.alias("own"), F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
                        F.concat(_safe(t["said"]), F.lit(CLOSE)).alias("body"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.char_length(m["head"])
        end = start + F.char_length(m["body"])
        span = F.array(F.struct(start.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct((end + 1).cast("long").alias("at"), F.when(m["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    shown = parts.join(speakers, F.col("chat").eqNullSafe(F.col("of"))).withColumn("messages", F.transform("turns", message))
    return shown.select(
        F.col("chat").alias(conversation_col), "speaker", "part", F.size("turns").cast("long").alias("n_turns"),
        F.size(F.filter("messages", lambda m: m["own"])).cast("long").alias("n_own_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda done: done["spans"]).alias("spans"))
