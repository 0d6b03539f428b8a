"""Shared helpers for conversation operators: turn numbering and rolling prefix hashes.

Neither requires a whole conversation to fit in one task, regardless of its length or how its turns are numbered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outlook.ranking import with_preceding_sum

# Conversations are processed in chunks of this many turns. The value does not affect results.
PART_TURNS = 512


def number_turns(
    turns: DataFrame,
    order_cols: Sequence[Column | str],
    keep_cols: Sequence[Column | str],
    path: str,
) -> DataFrame:
    """Return each turn's conv_id, ``keep_cols``, and 1-based ``position`` within its conversation.

    Turns are range-partitioned, sorted, and written to ``path`` with a sequential ID within each partition. Positions
    within a partition are then offset by the conversation's turn count in earlier partitions.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    sorted_turns = turns.orderBy("conv_id", *order_cols).select(
        "conv_id", *keep_cols, row_id, F.spark_partition_id().alias("range")
    )
    sorted_turns.write.parquet(path)
    sorted_turns = turns.sparkSession.read.schema(sorted_turns.schema).parquet(path)

    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("range")
    )
    offsets = (
        sorted_turns.groupBy("conv_id", "range")
        .agg(F.count("*").alias("turns"), F.max("serial").alias("last_serial"))
        .select(
            "conv_id",
            "range",
            (cumulative_turns - F.col("last_serial")).alias("offset"),
        )
    )
    position = F.col("serial") + F.col("offset")
    return (
        sorted_turns.join(offsets, ["conv_id", "range"])
        .withColumn("position", position)
        .drop("serial", "range", "offset")
    )


def turn_digest(role: Column, text: Column) -> Column:
    """Return a binary MD5 digest of a turn's role and text."""
    return F.unhex(F.md5(F.concat(F.md5(role), text)))


def with_prefix_hashes(
    numbered_turns: DataFrame, turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Add each turn's ``part`` and its conversation's prefix hash, exclusive (``before``) and inclusive (``through``).

    The prefix hash is a running sum of 96-bit hashes of ``position`` and ``digest``. An empty prefix hashes to 0.
    """
    hash_cols = ["position", "digest"]
    turn_hash = F.xxhash64(*hash_cols).cast("decimal(19,0)") * F.lit(2**32).cast(
        "decimal(10,0)"
    ) + F.hash(*hash_cols)
    hashed_turns = numbered_turns.withColumns(
        {"term": turn_hash, "part": F.floor(F.col("position") / turns_per_part)}
    )
    prefix_sums = with_preceding_sum(
        hashed_turns, "term", "conv_id", ["part", "position"], "before"
    )
    return prefix_sums.withColumn("through", F.col("before") + F.col("term")).drop(
        "term"
    )
