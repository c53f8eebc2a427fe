"""Render dialogues from the view of each participant.

For every participant, the same dialogue becomes a training example in which
that speaker is the assistant, whose turns count for the loss, and all others
are named users. System turns are context in each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = "system"


def _escaped(text: str) -> Column:
    """Text without ``<|`` and ``|>``: each gets one backslash more between its characters, which can be undone."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each turn and participant: the turn as that participant's example has it.

    Returns conv_id, perspective (who is the assistant), turn, role, name (of a
    user, else NULL), rendered and the mask of characters that count for the
    loss, from mask_start up to mask_end of ``rendered`` (equal where none do).
    An example is its rows in order of turn. No dialogue is gathered into one
    row, so their length has no limit.

    Marks such as ``<|end|>`` inside texts and names are written ``<\\|end|\\>``, so
    that no text can pose as another turn.

    A NULL speaker is a participant without a name, a NULL text is an empty turn
    and rows with a NULL conversation make up one conversation. A dialogue of
    system turns only has no participant and no rows. Repeated rows are kept.
    """
    said = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.col(speaker_col).alias("speaker"), F.coalesce(_escaped(text_col), F.lit("")).alias("text"))
    system = F.col("speaker").eqNullSafe(F.lit(CONTEXT))
    people = said.where(~system).select(F.col("conv_id").alias("c"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    role = F.when(system, CONTEXT).when(own, "assistant").otherwise("user")
    name = F.when(F.col("role") == "user", F.col("speaker"))
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), _escaped("name")), F.lit("")), F.lit("|>\n"))
    return (said.join(people, said["conv_id"].eqNullSafe(people["c"]))
            .withColumn("role", role).withColumn("name", name).withColumn("head", head)
            .select("conv_id", "perspective", "turn", "role", "name",
                    F.concat("head", "text", F.lit("<|end|>\n")).alias("rendered"),
                    F.length("head").alias("mask_start"),
                    (F.length("head") + F.when(F.col("role") == "assistant", F.length("text") + F.length(F.lit("<|end|>")))
                     .otherwise(0)).alias("mask_end")))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations from the view of each participant."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
