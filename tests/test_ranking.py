import numpy as np
import pytest
from pyspark.sql import functions as F

from spend_outlook.analysis import accuracy
from spend_outlook.jobs.reports import forecast_report
from spend_outlook.ranking import number_rows, with_preceding_sum
from tests.samples import PUBLISHED, to_multiset, make_df, write_company


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_rows_is_sequential_across_partitions_and_splits_skewed_values(
    spark, uncoalesced
):
    skewed_value = F.when(F.col("id") % 2 == 0, 500).otherwise(
        F.col("id") * 7919 % 1000
    )
    values_df = spark.range(8000, numPartitions=16).withColumn("value", skewed_value)
    numbered_df, count = number_rows(values_df, ["value", "id"], "row_no")
    rows = numbered_df.withColumn("range", F.spark_partition_id()).collect()
    assert count == 8000
    assert [row.row_no for row in rows] == list(range(1, 8001))
    assert [row.value for row in rows] == sorted(
        row.value for row in values_df.collect()
    )
    assert len({row.range for row in rows if row.value == 500}) >= 3


def test_report_distributes_duplicates_from_one_file_across_partitions(
    spark, uncoalesced, tmp_path
):
    duplicates = [("AWS", 10, "202401", 1.0, False)] * 4000
    report_df = forecast_report(
        spark, write_company(tmp_path, published_forecast=[*PUBLISHED, *duplicates])
    )
    assert [row.row_no for row in report_df.collect()] == list(range(1, 4002))
    assert (
        max(
            row["count"]
            for row in report_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, count = number_rows(spark.range(0), ["id"], "row_no")
    assert (numbered_df.collect(), count) == ([], 0)


def test_preceding_sum_accumulates_across_blocks_within_group(spark):
    id_col = F.col("id")
    df = spark.range(60).withColumns(
        {"key": id_col % 2, "coarse": F.floor(id_col / 20), "fine": F.floor(id_col / 5)}
    )
    totals_df = with_preceding_sum(df, "id", "key", ["coarse", "fine", "id"], "before")
    assert to_multiset(totals_df.select("id", "before")) == to_multiset(
        (i, sum(range(i % 2, i, 2))) for i in range(60)
    )


def test_exact_median_raises_when_median_is_outside_quantile_bounds(spark, monkeypatch):
    monkeypatch.setattr(accuracy, "_BRACKET", [0.1, 0.2])
    df = spark.range(30_000).select(
        F.lit("all").alias("kind"), F.col("id").cast("double")
    )
    with pytest.raises(Exception, match="missed a median"):
        accuracy.exact_median(df, ["kind"], "id", "median").collect()


def test_exact_median_matches_numpy_across_group_sizes_and_distributions(
    spark, uncoalesced
):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "odd": rng.lognormal(3, 2, 30_001),
        "even": rng.lognormal(3, 2, 30_000),
        "mostly equal": [*[7.0] * 20_000, *rng.normal(7, 1, 500)],
        "split in the middle": [*[1.0] * 10_000, *[1000.0] * 10_000],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("two", None)]
    values_df = make_df(spark, rows, "kind STRING, value DOUBLE").repartition(7)
    medians_df = accuracy.exact_median(values_df, ["kind"], "value", "median")
    assert dict(medians_df.collect()) == {
        name: np.median(values) for name, values in groups.items()
    }
