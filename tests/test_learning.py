"""Tests for fitted models and approximate aggregates, validated by brute force or on holdout data."""

from collections import defaultdict
from itertools import product
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spend_outlook.analysis import learning, models
from spend_outlook.analysis.charges import approx_active_units, approx_charge_quartiles
from spend_outlook.analysis.learning import cluster_shapes, with_seasonal_forecast
from spend_outlook.analysis.rollup import own_totals, usable_charges
from spend_outlook.analysis.series import own_series, pack_series
from spend_outlook.jobs.stages import cost_lines
from spend_outlook.settings import OPEN_MONTH
from tests import textbook
from tests.samples import make_df, make_monthly_totals, write_company


@pytest.fixture(params=["awkward_tables", "small_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fitted_parameters_are_no_worse_than_defaults_or_grid_search(spark, folder):
    series = own_series(cost_lines(spark, folder), OPEN_MONTH, 12).collect()
    spend_by_key = {(row.csp, row.bu_id): row.spend for row in series}
    fits = learning.fit_damped_parameters(spark, folder).collect()
    assert sorted((fit.csp, fit.bu_id) for fit in fits) == sorted(spend_by_key)
    grid = list(
        product([0.1, 0.3, 0.5, 0.7, 0.9], [0.1, 0.3, 0.5, 0.7, 0.9], [0.8, 0.9, 0.98])
    )
    for fit in fits:
        spend, best_params = spend_by_key[fit.csp, fit.bu_id], (
            fit.alpha,
            fit.beta,
            fit.phi,
        )
        assert 0 <= fit.alpha <= 1 and 0 <= fit.beta <= 1 and 0.8 <= fit.phi <= 0.98
        assert fit.squared_error == pytest.approx(
            textbook.squared_error(spend, *best_params), rel=1e-9, abs=1e-6
        )
        assert fit.default_error == pytest.approx(
            textbook.squared_error(spend), rel=1e-9, abs=1e-6
        )
        assert [fit.next_forecast] == pytest.approx(
            textbook.damped_forecast(spend, 1, *best_params), abs=1e-6
        )
        assert fit.squared_error <= fit.default_error
        assert (
            fit.squared_error
            <= min(textbook.squared_error(spend, *params) for params in grid)
            * (1 + 1e-9)
            + 1e-6
        )


def test_pooled_model_outperforms_recent_mean_on_holdout(spark, medium_tables):
    predictions = learning.pooled_spend_model(spark, medium_tables).toPandas()
    assert (
        len(predictions) > 2000
        and (predictions.predicted >= 0).all()
        and np.isfinite(predictions.predicted).all()
    )
    assert (predictions.predicted - predictions.spend).abs().sum() < 0.9 * (
        predictions.recent_mean - predictions.spend
    ).abs().sum()


def test_pooled_model_scores_all_samples_without_data_leakage(
    spark, awkward_tables, tmp_path
):
    charges_df = cost_lines(spark, awkward_tables)
    expected = {}
    for row in own_series(charges_df, OPEN_MONTH).collect():
        for offset in range(6, row.filled_months):
            month = np.datetime64(row.first_month, "M") + offset
            if np.datetime64("2025-12") <= month <= np.datetime64("2026-05"):
                recent_mean = np.mean(row.spend[offset - 3 : offset])
                expected[row.csp, row.bu_id, month.item()] = (
                    row.spend[offset],
                    recent_mean,
                )
    predictions = {
        row[:3]: row
        for row in learning.pooled_spend_model(spark, awkward_tables).collect()
    }
    assert predictions.keys() == expected.keys()
    assert all(
        prediction[3:5] == pytest.approx(expected[key])
        for key, prediction in predictions.items()
    )

    perturbed_cost = F.col("cost") * F.when(F.col("month") >= "202603", 3).otherwise(1)
    charges_df.withColumn("cost", perturbed_cost.cast("decimal(18,6)")).write.parquet(
        f"{tmp_path}/chargeback.parquet"
    )
    perturbed_df = learning.pooled_spend_model(spark, str(tmp_path)).where(
        F.col("month") <= "2026-03-01"
    )
    assert all(
        row.predicted == pytest.approx(predictions[row[:3]].predicted)
        for row in perturbed_df.collect()
    )


def test_pooled_model_converges_to_true_weights_despite_outliers(spark):
    features = [
        "recent_mean",
        "earlier_mean",
        "last_spend",
        "recent_median",
        "half_year_median",
    ]
    rng = np.random.default_rng(0)
    feature_matrix = rng.uniform(50, 150, (3000, 5))
    true_weights = [0.0, 0.3, 0.9, -0.4, 0.2]
    spend = feature_matrix @ true_weights + 500 * (rng.random(3000) < 0.3)
    train_df = spark.createDataFrame(
        pa.table([*feature_matrix.T, spend], [*features, "spend"])
    )
    assert list(learning.train_pooled_model(train_df).values()) == pytest.approx(
        true_weights, abs=0.01
    )


def test_pooled_model_falls_back_to_recent_mean_without_training_data(spark, tmp_path):
    months = ["202508", "202509", "202510", "202511", "202512", "202601", "202602"]
    tables = write_company(
        tmp_path, [("aws", 10, month, 2**step) for step, month in enumerate(months)]
    )
    (prediction,) = learning.pooled_spend_model(spark, tables).collect()
    assert prediction.predicted == prediction.recent_mean == (8 + 16 + 32) / 3


def test_clustering_reduces_variance_and_reports_centroid_distances(spark, folder):
    spend_vectors = defaultdict(lambda: np.zeros(12))
    last_year_df = own_totals(cost_lines(spark, folder)).where(
        F.col("month").between("2025-06-01", "2026-05-01")
    )
    for row in last_year_df.where(
        (F.col("cost") > 0) & F.col("bu_id").isNotNull()
    ).collect():
        spend_vectors[row.csp, row.bu_id][row.month.month - 1] = row.cost
    rows = learning.spend_shape_clusters(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(spend_vectors)
    points = np.array([spend_vectors[row[:2]] / row.year_spend for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in labels])
    distances = ((points - centroids) ** 2).sum(axis=1)
    assert points.sum(axis=1) == pytest.approx(1)
    assert set(labels) <= set(range(8))
    assert [row.squared_distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert sum(distances) < 0.8 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize("peaks", [[], [3], [3, 3, 7, 7, 7]])
def test_fewer_shapes_than_clusters(spark, peaks):
    rows = [(peak, [float(month == peak) for month in range(12)]) for peak in peaks]
    clustered = cluster_shapes(
        make_df(spark, rows, "peak INT, shape ARRAY<DOUBLE>"), 8
    ).collect()
    assert [row.squared_distance for row in clustered] == [0] * len(peaks)
    assert len({(row.peak, row.cluster_id) for row in clustered}) == len(set(peaks))


def test_detects_seasonality_and_outperforms_damped_on_holdout_year(spark):
    rng = np.random.default_rng(0)
    months = np.arange(48)
    sine_waves = [
        1 + 0.4 * np.sin(2 * np.pi * (months + shift) / 12) for shift in range(12)
    ]
    quarter_end_spikes = np.where(months % 3 == 2, 1.8, 1.0)
    actuals = [
        (500 + 4 * months) * factors * rng.normal(1, 0.03, 48)
        for factors in [*sine_waves, quarter_end_spikes]
    ]
    series_df = pack_series(
        make_monthly_totals(
            spark, {unit: values[:36] for unit, values in enumerate(actuals)}, start=4
        )
    )
    for row in with_seasonal_forecast(series_df).collect():
        holdout = actuals[row.bu_id][36:]
        assert row.model == "seasonal"
        assert (
            np.abs(row.forecast - holdout).mean()
            < 0.5 * np.abs(textbook.damped_forecast(row.spend) - holdout).mean()
        )


def test_selected_seasonal_models_usually_outperform_damped_on_holdout(
    spark, medium_tables
):
    train_df = own_series(cost_lines(spark, medium_tables), OPEN_MONTH, 30).withColumns(
        {
            "unseen": F.slice("spend", -6, 6),
            "spend": F.slice("spend", 1, F.size("spend") - 6),
        }
    )
    wins = []
    for row in with_seasonal_forecast(train_df).collect():
        if row.model == "seasonal":
            holdout = np.array(row.unseen)
            damped = np.clip(textbook.damped_forecast(row.spend, 6), 0, None)
            wins.append(
                np.abs(row.forecast[:6] - holdout).sum()
                < np.abs(damped - holdout).sum()
            )
    assert len(wins) >= 20 and np.mean(wins) > 0.75


def test_falls_back_to_damped_for_non_seasonal_or_short_series(spark):
    sine_wave = [100 + 50 * np.sin(2 * np.pi * month / 12) for month in range(23)]
    series_df = pack_series(
        make_monthly_totals(
            spark, {1: [80] * 30, 2: range(10, 400, 10), 3: [0] * 30, 4: sine_wave}
        )
    )
    for row in with_seasonal_forecast(series_df).collect():
        assert (row.model, row.factors) == ("damped", [1] * 12)
        assert row.forecast == pytest.approx(
            np.clip(textbook.damped_forecast(row.spend), 0, None)
        )


def test_forecast_covers_all_long_series_and_selects_seasonal_only_if_error_is_lower(
    spark, folder
):
    rows = learning.forecast_seasonal(spark, folder).collect()
    damped = {
        row[:4]: row.forecast for row in models.forecast_damped(spark, folder).collect()
    }
    assert sorted(row[:4] for row in rows) == sorted(damped)
    for row in rows:
        assert 0 <= row.forecast < float("inf")
        if row.model == "seasonal":
            assert row.seasonal_error < row.damped_error
        else:
            assert row.forecast == pytest.approx(max(damped[row[:4]], 0))


def test_approx_quantiles_are_within_rank_error(
    spark, medium_tables, awkward_tables, tmp_path
):
    charges_df = cost_lines(spark, medium_tables).withColumn("month", F.lit("202501"))
    charges_df = charges_df.union(cost_lines(spark, awkward_tables))
    charges_df.repartition(6).write.parquet(f"{tmp_path}/chargeback.parquet")
    valid_df = usable_charges(charges_df.where(F.col("month") != OPEN_MONTH))
    costs = defaultdict(list)
    for row in valid_df.dropna(subset="cost").select("csp", "month", "cost").collect():
        costs[row.csp, row.month].append(float(row.cost))
    rows = approx_charge_quartiles(spark, str(tmp_path)).collect()
    assert {row[:2]: row.charges for row in rows} == {
        key: len(values) for key, values in costs.items()
    }
    for row in rows:
        sorted_costs = sorted(costs[row[:2]])
        n = row.charges
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[3:], strict=True):
            min_rank = max(floor((quantile - 0.002) * n) - 1, 0)
            max_rank = min(ceil((quantile + 0.002) * n), n - 1)
            assert sorted_costs[min_rank] <= estimate <= sorted_costs[max_rank]


def test_approx_active_units_are_within_three_percent(
    spark, medium_tables, awkward_tables, tmp_path
):
    charges_df = cost_lines(spark, medium_tables).withColumn(
        "business_unit_id", F.expr("charge_id % 50000")
    )
    charges_df = charges_df.union(cost_lines(spark, awkward_tables))
    charges_df.repartition(6).write.parquet(f"{tmp_path}/chargeback.parquet")
    valid_df = usable_charges(charges_df.where(F.col("month") != OPEN_MONTH))
    units = defaultdict(list)
    for csp, month, unit in valid_df.select(
        "csp", "month", "business_unit_id"
    ).collect():
        for period in (
            (f"{month:%Y%m}", f"{month:%Y}", "all") if unit is not None else ()
        ):
            units[csp, period].append(unit)
    rows = approx_active_units(spark, str(tmp_path)).collect()
    assert {row[:2]: row.charges for row in rows} == {
        key: len(ids) for key, ids in units.items()
    }
    assert all(
        row.active_units == pytest.approx(len(set(units[row[:2]])), rel=0.03)
        for row in rows
    )
