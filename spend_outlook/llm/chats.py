"""Render logged conversations as training text, dropping snapshots that are prefixes of longer conversations.

A service that logs the full conversation on every request stores each one many times, one turn longer each time.
A rolling hash over the turns detects these snapshots: a conversation is dropped if its hash matches a proper prefix
of another. The hash is a sum of 96-bit hashes of position, role and text, so it can be computed as a running total.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.llm.turns import (
    PART_TURNS,
    number_turns,
    turn_digest,
    with_prefix_hashes,
)
from spend_outlook.storage import scratch_folder, temporary_folder

_TURN_SORT_KEYS = ["turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``before_role``, role, ``before_text``, text and ``after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training text of every conversation that is not a prefix of a longer one."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def format_chats(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render one row for each conversation (conv_id, turn, role, text) that is not a prefix of a longer one.

    Returns conv_id, n_turns, copies (the number of identical conversations; the lowest id is kept), text, and
    trained_spans (the start and end character offsets of the trained role's turns). Conversations are compared in
    chunks of ``part_turns`` turns, which doesn't affect the result. Only those rendered are collected into one row.

    Only the relative order of turn numbers matters. Duplicate rows count once. Null turn numbers sort first, and ties
    are broken by role and then by text digest. A null role becomes "unknown" and null text becomes an empty string.
    Texts and conversations are never truncated. Rows with a null conv_id are dropped, other columns are ignored, and
    an empty input returns no rows.
    """
    spark = conversations_df.sparkSession
    maximal_path = scratch_folder(conversations_df.sparkSession, "maximal")
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    turns_df = conversations_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        turn_digest(role, text).alias("digest"),
        text.alias("text"),
    )

    # Detect snapshots from the digests alone. Deduplicate identical conversations, keeping the lowest id, then drop
    # any that is a proper prefix of another.
    with temporary_folder(spark, "chats") as temp_dir:
        numbered_df = number_turns(
            turns_df.drop("text").distinct(),
            _TURN_SORT_KEYS,
            ["digest"],
            f"{temp_dir}/turns",
        )
        with_prefix_hashes(numbered_df, part_turns).drop("digest").write.parquet(
            f"{temp_dir}/hashes"
        )
        hashes_df = spark.read.parquet(f"{temp_dir}/hashes")
        (
            hashes_df.groupBy("conv_id")
            .agg(F.max_by("through", "position").alias("hash"))
            .groupBy("hash")
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
            .join(
                hashes_df.select(F.col("before").alias("hash")).distinct(),
                "hash",
                "left_anti",
            )
            .write.parquet(maximal_path)
        )
    return _render(turns_df.join(spark.read.parquet(maximal_path), "conv_id"), template)


def _render(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate each conversation's turns. Offsets use a running total, so the cost is linear in the turn count."""
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.before_text))
    body = F.concat("text", F.lit(template.after_text))
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_KEYS)
    end_offset = F.sum(F.length(header) + F.length(body)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    return (
        turns_df.withColumn(
            "is_repeat", F.row_number().over(turn_window) > F.rank().over(turn_window)
        )
        .filter(~F.col("is_repeat"))
        .withColumn("end", end_offset.cast("int"))
        .groupBy("conv_id", "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("end", F.concat(header, body).alias("text")))
            ).alias("turns"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
        .withColumns(
            {"n_turns": F.size("turns"), "text": F.array_join("turns.text", "")}
        )
        .select("conv_id", "n_turns", "copies", "text", "trained_spans")
    )
