from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from spend_outlook.llm.common import (
    explode_salts,
    compute_salt,
    collect_salts,
    rebatch_by_group,
)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_key = F.when(F.col("id") < 6000, 0).otherwise(F.col("id"))
    salted_df = session.range(9000).withColumns(
        {"key": skewed_key, "salt": compute_salt("id")}
    )
    sizes_df = (
        salted_df.groupBy("key")
        .agg(F.count("*").alias("size"), collect_salts())
        .select("key", "size", explode_salts())
    )
    rows = (
        salted_df.join(sizes_df, ["key", "salt"])
        .select("size", F.spark_partition_id())
        .collect()
    )
    assert Counter(size for size, _ in rows) == {6000: 6000, 1: 3000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2000


def test_rebatch_keeps_each_group_in_one_batch():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), ["key"])
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert len(rebatched) > 1
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
