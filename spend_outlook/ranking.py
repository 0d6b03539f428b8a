"""Distributed row numbering and running totals that avoid moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outlook.storage import shared_folder

# monotonically_increasing_id() stores a zero-based row index in this many lower bits, and the partition ID above them.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Sort the rows and add consecutive row numbers starting at 1. Return the DataFrame and its row count.

    An unpartitioned window would run in a single task. Instead, each range partition numbers its own rows and adds
    the row count of the preceding partitions. The checkpoint fixes the range boundaries, which come from sampling.
    ``order_by`` should be a unique key, since tied rows can't be spread across partitions.
    """
    shared_folder(df.sparkSession)
    sorted_df = (
        df.orderBy(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    *offsets, total_rows = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)), initial=0
    )
    row_index = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return (
        sorted_df.withColumn(output_col, F.lit(offsets)[partition_id] + row_index + 1),
        total_rows,
    )


def with_preceding_sum(
    df: DataFrame,
    value_col: str,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` within each ``group_col`` group, excluding the current row.

    A plain window would sort a whole group in a single task. Here the window is also partitioned by all but the last
    ``order_by`` column, and the totals of those partitions are accumulated recursively and added as offsets. Only the
    last ``order_by`` column may be null.
    """
    *prefix_cols, sort_col = order_by
    partition_cols = [group_col, *prefix_cols]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value_col).over(window), F.lit(0))
    if not prefix_cols:
        return df.withColumn(output_col, local_sum)
    totals_df = df.groupBy(*partition_cols).agg(F.sum(value_col).alias(value_col))
    offsets_df = with_preceding_sum(
        totals_df, value_col, group_col, prefix_cols, output_col
    ).drop(value_col)
    return df.join(offsets_df, partition_cols).withColumn(
        output_col, F.col(output_col) + local_sum
    )
