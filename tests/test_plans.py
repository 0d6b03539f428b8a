"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spend_outlook.analysis import (
    accuracy,
    charges,
    learning,
    models,
    planning,
    published,
    reconciliation,
    rollup,
    series,
)
from spend_outlook.analysis.hierarchy import hierarchy_closure, hierarchy_cycles
from spend_outlook.jobs import stages, streaming
from spend_outlook.jobs.loading import merge_staged_charges
from spend_outlook.schemas import PUBLISHED_SCHEMA
from tests.samples import make_df, get_physical_plan


def capture_explain(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        stages.output_rows,
        rollup.monthly_spend,
        rollup.spend_reconciliation,
        rollup.top_members,
        series.clean_history,
        series.series_profile,
        models.forecast_guarded,
        learning.forecast_seasonal,
        models.spend_anomalies,
        planning.forecast_as_of,
        planning.forecast_revision,
        reconciliation.forecast_bottom_up,
        accuracy.forecast_vs_billed,
        accuracy.backtest_rolling_origin,
        published.annual_outlook,
        published.top_growth_units,
        charges.charge_quality,
    ],
)
def test_plans_are_distributed_and_jvm_only(
    spark, small_tables, large_tables, capsys, query
):
    plan = capture_explain(query(spark, small_tables), capsys)
    for operator in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "SinglePartition",
        "Python",
        "Arrow",
    ):
        assert operator not in plan
    assert not re.search(
        "Filter .*lambdafunction", plan
    ), "a filter would fit the models a second time"


def find_cost_scans(df, capsys):
    df.collect()
    return re.findall(
        r"FileScan parquet \[(csp.*)",
        capture_explain(df, capsys).partition("== Initial Plan ==")[0],
    )


def test_forecast_scans_charges_once_with_column_pruning(
    spark, small_tables, large_tables, capsys
):
    (scan,) = find_cost_scans(stages.output_rows(spark, small_tables), capsys)
    assert re.match(r"csp#\d+,business_unit_id#\d+L,month#\d+,cost#\d+\]", scan)
    assert "Not(EqualTo(month,202606))" in scan


@pytest.mark.parametrize(
    "query",
    [rollup.unit_catalog, planning.misdated_horizons, charges.approx_heavy_units],
)
def test_count_queries_scan_charges_once_and_prune_cost_column(
    spark, small_tables, large_tables, capsys, query
):
    (scan,) = find_cost_scans(query(spark, small_tables), capsys)
    assert "cost#" not in scan


def test_rollup_uses_skew_join_for_large_root(
    spark, small_tables, large_tables, capsys
):
    large_root_df = spark.range(50_000, numPartitions=6).select(F.lit(4), "id")
    hierarchy_df = stages.hierarchy_rows(spark, small_tables).union(large_root_df)
    unit_totals_df = rollup.own_totals(stages.cost_lines(spark, small_tables))
    rollup_df = rollup.roll_up(
        unit_totals_df, stages.unit_register(spark, small_tables), hierarchy_df
    )
    rollup_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[root_bu_id", capture_explain(rollup_df, capsys)
    )


def find_sort_merge_joins(plan):
    """Yield each sort-merge join's keys and whether both inputs are shuffles, which lets Spark split skewed keys."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    for index, (depth, node) in enumerate(nodes):
        if node.startswith("SortMergeJoin"):
            sort_indices = [
                i for i in range(index + 1, len(nodes)) if nodes[i][0] == depth + 3
            ][:2]
            join_keys = " ".join(re.findall(r"(\w+)#", node.partition("]")[0]))
            yield join_keys, all(
                nodes[sort_index + 1][1].startswith("Exchange")
                for sort_index in sort_indices
            )


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (hierarchy_closure, {"via", "root_bu_id"}),
        (hierarchy_cycles, {"upper", "lower", "upward asked", "leader"}),
        (streaming.stream_charge_dedup, {"charge_id"}),
        (streaming.stream_task_status, {"client_id task_name environment run_date"}),
    ],
)
def test_intermediate_joins_are_eligible_for_skew_optimization(
    spark, small_tables, large_tables, monkeypatch, query, hot_keys
):
    joins = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        joins.update(
            find_sort_merge_joins(
                writer._df._jdf.queryExecution().executedPlan().toString()
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query(spark, small_tables)
    assert {join for join in joins if join[0] in hot_keys} == {
        (keys, True) for keys in hot_keys
    }


@pytest.mark.parametrize("query", [published.provider_mix, published.annual_outlook])
@pytest.mark.parametrize("units", [3000, 6000])
def test_published_aggregations_shuffle_once_and_scale_partitions_with_row_count(
    spark, monkeypatch, query, units
):
    monkeypatch.setattr(published, "_ROWS_PER_TASK", 10)
    df = make_df(
        spark,
        [("AWS", unit, "202401", 1.0, False) for unit in range(units)],
        PUBLISHED_SCHEMA,
    )
    post_shuffle, pre_shuffle = get_physical_plan(
        query(spark, {"published_forecast": df})
    ).split("Exchange")
    assert re.match(
        rf" hashpartitioning\(fo_business_unit_id#\d+L, {units // 10}\)", pre_shuffle
    )
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle


@pytest.mark.parametrize("query", [rollup.top_members, published.top_growth_units])
def test_top_n_queries_apply_limit_before_shuffle(spark, small_tables, capsys, query):
    assert re.search(
        "WindowGroupLimit .* Partial",
        capture_explain(query(spark, small_tables), capsys),
    )


@pytest.mark.parametrize("query", [stages.horizon_months, stages.horizon_labels])
def test_horizon_queries_do_not_fit_models(spark, small_tables, capsys, query):
    assert "lambdafunction" not in capture_explain(query(spark, small_tables), capsys)


def test_preview_selects_series_before_fitting(spark, small_tables):
    input_files = stages.first_output_rows(spark, small_tables).inputFiles()
    series_df = spark.read.parquet(*input_files)
    assert series_df.count() == 5 and "forecast" not in series_df.columns


def test_preflight_scans_charges_once_and_prunes_cost_column(
    spark, company, written_plans
):
    plans = get_physical_plan(planning.run_preflight(spark, company)) + "".join(
        written_plans.values()
    )
    (scan,) = re.findall(r"FileScan parquet \[(\S*,business_unit_id\S*)", plans)
    assert "cost#" not in scan


def test_merge_shuffles_existing_ids_only_once_for_join(
    spark, company, large_tables, written_plans
):
    merge_staged_charges(spark, company)
    assert (
        written_plans["corrected"].count("Exchange") == 2
        and "Aggregate" not in written_plans["corrected"]
    )
