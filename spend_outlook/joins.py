"""Join helpers for SQL ``NOT IN`` semantics and for bucketing tables that are joined repeatedly."""

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each bucket is one task per join: large enough to justify the task overhead, but small enough to sort in memory.
ROWS_PER_BUCKET = 50_000


def where_not_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return rows whose ``column`` is ``NOT IN`` the single column of ``values_df``, with SQL null semantics.

    A null is an unknown value, so a null in ``values_df`` rejects every row, and a row with a null key is kept only if
    ``values_df`` is empty. A plain anti join would keep the rows in both cases.

    Spark's null-aware anti join always broadcasts its values, regardless of size. It therefore gets a single value that
    determines the null handling: null if any value is null. The rest use a plain anti join, which Spark plans by size.
    """
    excluded_df = values_df.toDF("excluded_value")
    null_check_df = excluded_df.orderBy(F.asc_nulls_first("excluded_value")).limit(1)
    return df.filter(~F.col(column).isin(null_check_df)).join(
        excluded_df, F.col(column) == F.col("excluded_value"), "left_anti"
    )


def bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of buckets for a join over ``row_count`` rows, capped at the number of shuffle partitions."""
    return max(
        1,
        min(
            math.ceil(row_count / ROWS_PER_BUCKET),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def write_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    path: str,
    read_session: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to a new path, bucketed and sorted by ``keys``, so joins on those keys don't shuffle it.

    Spark gets bucketing metadata only from the catalog. The returned DataFrame retains that metadata, so the catalog
    entry is dropped immediately and cannot leak if the job later fails. The files remain, and are read through
    ``read_session``, which defaults to the session of ``df``.
    """
    spark = df.sparkSession
    table_name = f"spark_catalog.default.spend_outlook_{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return (read_session or spark).table(table_name)
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
