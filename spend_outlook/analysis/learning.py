"""Models fitted from the spend series: parameter tuning, seasonality, pooled regression and shape clustering."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, replace
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.analysis.models import (
    damped_forecast,
    explode_forecast,
    fit_line,
    initial_state,
)
from spend_outlook.analysis.rollup import own_totals
from spend_outlook.analysis.series import SERIES_KEYS, own_series
from spend_outlook.columns import array_mean, array_sum, first_day, let, month_text
from spend_outlook.settings import (
    OPEN_MONTH,
    DEFAULT_SETTINGS,
    ForecastSettings,
    Source,
)
from spend_outlook.sources import read_costs
from spend_outlook.storage import scratch_folder

# Pickle this module by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing parameter tuning
#
# A search runs the recurrence a hundred times or more per series. Spark builds and partitions the series as usual;
# within each Arrow batch, NumPy vectorises the recurrence over all series and candidates, one month at a time.

# Grids of (alpha, beta, phi): one for the per-provider grid search, and one to initialise the per-series search.
_SHARED_GRID = list(product((0.2, 0.4, 0.6, 0.8), (0.1, 0.3, 0.5), (0.8, 0.9, 0.98)))
_COARSE_GRID = list(
    product((0.1, 0.3, 0.5, 0.7, 0.9), (0.1, 0.3, 0.5, 0.7, 0.9), (0.8, 0.9, 0.98))
)

# Bounds and initial step sizes of the per-series search. The steps are halved after each refinement.
_LOWEST = (0.0, 0.0, 0.8)
_HIGHEST = (1.0, 1.0, 0.98)
_INITIAL_STEP_SIZES = (0.1, 0.1, 0.05)
_REFINEMENTS = 4

# Small enough for the working arrays to fit in the CPU cache.
_SERIES_PER_BATCH = 512


def tune_shared_parameters(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Rank a grid of smoothing parameters per provider by total absolute one-step error over its long series."""
    charges = read_costs(spark, tables)
    grid = np.array(_SHARED_GRID)

    def score_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            losses, _ = _one_step_losses(batch["spend"], batch["start"], grid, np.abs)
            errors = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(grid), losses.ravel()
            )
            yield pa.record_batch({"csp": batch["csp"], "errors": errors})

    param_columns = [
        F.lit(values.tolist())[F.col("candidate")].cast("decimal(3,2)").alias(name)
        for name, values in zip(("alpha", "beta", "phi"), grid.T, strict=True)
    ]
    rank_window = Window.partitionBy("csp").orderBy(
        F.round("abs_error", 2), "alpha", "beta", "phi"
    )
    return (
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history)
        .select("csp", "spend", initial_state(F.col("spend")).alias("start"))
        .mapInArrow(score_grid, "csp STRING, errors ARRAY<DOUBLE>")
        .select("csp", F.posexplode("errors").alias("candidate", "abs_error"))
        .groupBy("csp", "candidate")
        .agg(F.count("*").alias("series_count"), F.sum("abs_error").alias("abs_error"))
        .select("csp", *param_columns, "series_count", "abs_error")
        .withColumn("error_rank", F.row_number().over(rank_window))
    )


def fit_damped_parameters(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    min_history: int = 12,
) -> DataFrame:
    """Fit ``alpha``, ``beta`` and ``phi`` per series by minimising the one-step-ahead ``squared_error``.

    Starts from the best of a coarse grid and the default parameters, then runs a local search with decreasing steps.
    Also returns the ``default_error`` for comparison, and the ``next_forecast`` under the fitted parameters.
    """
    charges = read_costs(spark, tables)
    result_names = [
        "alpha",
        "beta",
        "phi",
        "squared_error",
        "default_error",
        "next_forecast",
    ]
    coarse_grid = np.array([astuple(DEFAULT_SETTINGS.smoothing), *_COARSE_GRID])
    # The zero step comes first, so ties keep the current parameters.
    steps = np.array(list(product((0, -1, 1), repeat=3))) * _INITIAL_STEP_SIZES

    def search_parameters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            losses, _ = _one_step_losses(
                batch["spend"], batch["start"], coarse_grid, np.square
            )
            default_error = losses[:, 0]
            best_params = coarse_grid[losses.argmin(axis=1)]
            for refinement in range(_REFINEMENTS):
                candidates = np.clip(
                    best_params[:, None] + steps / 2**refinement, _LOWEST, _HIGHEST
                )
                losses, forecasts = _one_step_losses(
                    batch["spend"], batch["start"], candidates, np.square
                )
                best_idx = np.arange(len(batch)), losses.argmin(axis=1)
                best_params = candidates[best_idx]
            columns = [
                batch["csp"],
                batch["bu_id"],
                *best_params.T,
                losses[best_idx],
                default_error,
                forecasts[best_idx],
            ]
            yield pa.record_batch(columns, [*SERIES_KEYS, *result_names])

    return (
        own_series(charges, open_month, min_history)
        .select(*SERIES_KEYS, "spend", initial_state(F.col("spend")).alias("start"))
        .mapInArrow(
            search_parameters,
            "csp STRING, bu_id BIGINT, "
            + ", ".join(f"{name} DOUBLE" for name in result_names),
        )
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _SERIES_PER_BATCH)
            for offset in range(0, len(batch), _SERIES_PER_BATCH)
        )


def _one_step_losses(
    spend: pa.ListArray,
    init_states: pa.StructArray,
    candidates: np.ndarray,
    loss_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return total losses and next forecasts by series and candidate. Candidates may be shared or per series."""
    offsets = spend.offsets.to_numpy()
    values = spend.values.to_numpy()
    lengths = np.diff(offsets)
    # Sort by descending length, so the series still active in any month form a contiguous prefix.
    order = np.argsort(-lengths, kind="stable")
    shape = (len(spend), candidates.shape[-2])
    alpha, beta, phi = (
        np.broadcast_to(candidates[..., i], shape)[order] for i in range(3)
    )
    level, trend = (
        np.broadcast_to(init_states.field(i).to_numpy()[:, None], shape)[order]
        for i in range(2)
    )
    losses = np.zeros(shape)
    for month in range(lengths.max(initial=0)):
        active = slice(np.count_nonzero(lengths > month))
        trend[active] *= phi[active]
        level[active] += trend[active]
        error = values[offsets[order[active]] + month, None] - level[active]
        losses[active] += loss_fn(error)
        error *= alpha[active]
        level[active] += error
        trend[active] += beta[active] * error
    inverse_order = np.argsort(order)
    return losses[inverse_order], (level + phi * trend)[inverse_order]


# Yearly seasonality

_SEASON_LENGTH = 12

# Backtest origins, in months before the end of the series. Each backtest forecasts six months.
_TRIAL_ORIGINS, _TRIAL_MONTHS = [6, 8, 10], 6

# Use the seasonal model only if its backtest error is below this fraction of the damped model's, and the year-over-year
# correlation reaches this minimum. A marginal improvement is mostly noise.
_CLEAR_WIN, _MIN_RESEMBLANCE = 0.8, 0.3


def forecast_seasonal(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Forecast twelve months per long series, with yearly seasonality where it clearly outperforms the damped trend.

    Both error columns come from backtests on the latest months; they are null with under two years of history.
    """
    charges = read_costs(spark, tables)
    fitted = with_seasonal_forecast(
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history)
    )
    factor = F.col("factors")[
        (F.col("filled_months") + F.col("step")) % _SEASON_LENGTH
    ].alias("seasonal_factor")
    return explode_forecast(fitted).select(
        *SERIES_KEYS,
        "horizon",
        "month",
        "model",
        factor,
        "forecast",
        "seasonal_error",
        "damped_error",
    )


def with_seasonal_forecast(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each series' selected ``model`` (``seasonal`` or ``damped``), seasonal ``factors`` and ``forecast``.

    For a series with two years of observed months, both models are backtested from several rolling origins
    (``seasonal_error`` and ``damped_error`` are their mean absolute errors). Where the seasonal model is clearly
    better, its factors are re-estimated on the full series. Otherwise all factors are 1.
    """
    spend = F.col("spend")
    neutral_factors = F.array_repeat(F.lit(1.0), _SEASON_LENGTH)
    has_two_years = F.col("observed_months") >= 2 * _SEASON_LENGTH

    def backtest_mae(factors_fn: Callable[[Column], Column]) -> Column:
        def compute_abs_errors(history: Column) -> Column:
            forecast = _seasonal_forecast(
                history, factors_fn(history), replace(settings, horizon=_TRIAL_MONTHS)
            )
            return F.transform(
                forecast,
                lambda value, step: F.abs(value - spend[F.size(history) + step]),
            )

        histories = F.transform(
            F.lit(_TRIAL_ORIGINS),
            lambda holdout: F.slice(spend, 1, F.size(spend) - holdout),
        )
        return F.when(
            has_two_years,
            array_mean(F.flatten(F.transform(histories, compute_abs_errors))),
        )

    beats_baseline = F.col("seasonal_error") + 0.01 < F.col("damped_error") * _CLEAR_WIN
    is_seasonal = beats_baseline & (F.col("seasons.resemblance") >= _MIN_RESEMBLANCE)
    return (
        series.withColumn(
            "seasons", F.when(has_two_years, _estimate_seasonality(spend))
        )
        .withColumn(
            "seasonal_error",
            backtest_mae(lambda history: _estimate_seasonality(history)["factors"]),
        )
        .withColumn("damped_error", backtest_mae(lambda history: neutral_factors))
        .withColumn("model", F.when(is_seasonal, "seasonal").otherwise("damped"))
        .withColumn(
            "factors",
            F.when(is_seasonal, F.col("seasons.factors")).otherwise(neutral_factors),
        )
        .withColumn("forecast", _seasonal_forecast(spend, F.col("factors"), settings))
        .drop("seasons")
    )


def _estimate_seasonality(values: Column) -> Column:
    """Estimate twelve seasonal ``factors`` and the year-over-year correlation (``resemblance``) of a series.

    Requires more than a year of values; the factors start at the month of the first one. A month's seasonal effect is
    the log of its ratio to the linear trend, clipped to [-1, 1] so that a spike is not mistaken for seasonality. Months
    without spend are treated as gaps rather than seasonal lows, and have an effect of 0. ``resemblance`` is the lag-12
    autocorrelation of the effects. The mean effects are shrunk by the reliability it implies (the Spearman-Brown
    formula), and the factors are normalised to a geometric mean of 1.
    """

    def detrend(line: Column) -> Column:
        def compute_effect(value: Column, x: Column) -> Column:
            trend = line.intercept + line.slope * x
            clipped = F.least(F.greatest(F.log(value / trend), F.lit(-1.0)), F.lit(1.0))
            return F.when((value > 0) & (trend > 0), clipped).otherwise(0.0)

        return F.transform(values, compute_effect)

    def estimate_factors(effects: Column) -> Column:
        size = F.size(effects)
        lagged = F.slice(effects, 1, size - _SEASON_LENGTH)
        current = F.slice(effects, _SEASON_LENGTH + 1, size)
        sum_products = array_sum(F.zip_with(lagged, current, lambda x, y: 2 * x * y))
        sum_squares = array_sum(F.zip_with(lagged, current, lambda x, y: x * x + y * y))
        monthly_means = F.transform(
            F.sequence(F.lit(0), F.lit(_SEASON_LENGTH - 1)),
            lambda month: array_mean(
                F.filter(effects, lambda _, i: i % _SEASON_LENGTH == month)
            ),
        )

        def apply_shrinkage(stats: Column) -> Column:
            years = size / _SEASON_LENGTH
            reliability = (
                years * stats.resemblance / (1 + (years - 1) * stats.resemblance)
            )
            factors = F.transform(
                stats.means,
                lambda mean: F.exp(reliability * (mean - array_mean(stats.means))),
            )
            return F.struct(
                factors.alias("factors"), stats.resemblance.alias("resemblance")
            )

        autocorrelation = F.greatest(
            F.try_divide(sum_products, sum_squares), F.lit(0.0)
        )
        return let(
            F.struct(
                monthly_means.alias("means"), autocorrelation.alias("resemblance")
            ),
            apply_shrinkage,
        )

    return let(let(fit_line(values), detrend), estimate_factors)


def _seasonal_forecast(
    values: Column, factors: Column, settings: ForecastSettings
) -> Column:
    """Deseasonalise the values, forecast with the damped trend, floor at 0 and reapply the seasonal factors."""

    def forecast(bound_factors: Column) -> Column:
        deseasonalised = F.transform(
            values, lambda value, i: value / bound_factors[i % _SEASON_LENGTH]
        )
        return F.transform(
            damped_forecast(deseasonalised, settings),
            lambda value, step: F.greatest(value, F.lit(0.0))
            * bound_factors[(F.size(values) + step) % _SEASON_LENGTH],
        )

    return let(factors, forecast)


# Pooled regression across all units: next month's spend as a weighted sum of lag features of the previous six months

_LOOKBACK = 6
_FEATURES = [
    "recent_mean",
    "earlier_mean",
    "last_spend",
    "recent_median",
    "half_year_median",
]

# Residuals are floored at this fraction of a series' scale, which keeps the sample weights finite.
_SMALL_ERROR = 0.02


def pooled_spend_model(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    test_months: int = 6,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the last closed months one step ahead, using a pooled model trained on all earlier months.

    The weights are written to ``model_path``, which must not exist yet, or to scratch storage, and reloaded to predict.
    """
    charges = read_costs(spark, tables)
    scratch_dir = scratch_folder(spark, "pooled-model")
    test_start = first_day(open_month, -test_months)
    model_path = model_path or f"{scratch_dir}/weights"

    build_lag_features(own_series(charges, open_month)).write.parquet(
        f"{scratch_dir}/cases"
    )
    samples = spark.read.parquet(f"{scratch_dir}/cases")
    weights = train_pooled_model(samples.filter(F.col("month") < test_start))
    spark.createDataFrame(pa.Table.from_pylist([weights])).write.parquet(model_path)

    predicted = F.greatest(
        _weighted_feature_sum(spark.read.parquet(model_path).first().asDict()),
        F.lit(0.0),
    )
    test_samples = samples.filter(
        F.col("month").between(test_start, first_day(open_month, -1))
    )
    return test_samples.select(
        *SERIES_KEYS, "month", "spend", "recent_mean", predicted.alias("predicted")
    )


def build_lag_features(series: DataFrame) -> DataFrame:
    """Return the target ``spend`` and its lag features for each series and ``month`` with six preceding values."""
    month_index = F.col("x")
    lags = F.col("before")
    sorted_lags = F.sort_array("before")
    return (
        series.filter(F.col("filled_months") > _LOOKBACK)
        .withColumn(
            "x", F.explode(F.sequence(F.lit(_LOOKBACK), F.col("filled_months") - 1))
        )
        .withColumn(
            "before", F.slice("spend", month_index - (_LOOKBACK - 1), _LOOKBACK)
        )
        .select(
            *SERIES_KEYS,
            F.add_months("first_month", month_index).alias("month"),
            F.col("spend")[month_index].alias("spend"),
            ((lags[3] + lags[4] + lags[5]) / 3).alias("recent_mean"),
            ((lags[0] + lags[1] + lags[2]) / 3).alias("earlier_mean"),
            lags[5].alias("last_spend"),
            F.sort_array(F.slice(lags, 4, 3))[1].alias("recent_median"),
            ((sorted_lags[2] + sorted_lags[3]) / 2).alias("half_year_median"),
        )
    )


def _weighted_feature_sum(weights: Mapping[str, float]) -> Column:
    return sum(F.col(name) * weights[name] for name in _FEATURES)


def train_pooled_model(samples: DataFrame, tolerance: float = 1e-3) -> dict[str, float]:
    """Fit and return the weight of each feature. With no samples, the model falls back to the recent mean.

    The weights minimise absolute rather than squared errors, because spikes and gaps are common. They are fitted by
    iteratively reweighted least squares, until none changes by more than ``tolerance``. Each iteration is a single
    aggregation over all samples, which yields the normal equations, one per feature.
    """
    names = [*_FEATURES, "spend"]
    moment_aggs = [
        F.sum(F.col("emphasis") * F.col(a) * F.col(b))
        for a, b in combinations_with_replacement(names, 2)
    ]
    row_idx, col_idx = np.triu_indices(len(names))
    # A unit's influence grows only with the square root of its scale, so one very large unit cannot dominate the fit.
    scale = (F.col("recent_mean") + F.col("earlier_mean")) / 2 + 1

    weights = {name: float(name == "recent_mean") for name in _FEATURES}
    while True:
        residual = F.greatest(
            F.abs(F.col("spend") - _weighted_feature_sum(weights)), scale * _SMALL_ERROR
        )
        sums = (
            samples.withColumn("emphasis", 1 / (F.sqrt(scale) * residual))
            .agg(*moment_aggs)
            .first()
        )
        moments = np.zeros((len(names), len(names)))
        moments[row_idx, col_idx] = moments[col_idx, row_idx] = [
            value or 0.0 for value in sums
        ]

        # Solve for the update rather than the weights, so directions the samples do not constrain stay unchanged.
        current = np.array(list(weights.values()))
        gram = moments[:-1, :-1]
        target = moments[:-1, -1]
        delta = np.linalg.lstsq(gram, target - gram @ current, rcond=1e-9)[0]
        weights = dict(zip(_FEATURES, (current + delta).tolist(), strict=True))
        if np.abs(delta).max() <= tolerance:
            return weights


# Clustering by annual spend shape

# A centroid has converged when an iteration moves it by less than this fraction of annual spend.
_CONVERGENCE_TOLERANCE = 1e-4


def spend_shape_clusters(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH, clusters: int = 8
) -> DataFrame:
    """Cluster units by the shape of their last twelve closed months, reducing them to a few patterns to review.

    A shape is each month's share of the ``year_spend``, so it does not depend on the size of the unit.
    """
    charges = read_costs(spark, tables)
    in_last_year = F.col("month").between(
        month_text(open_month, -12), month_text(open_month, -1)
    )
    months = [first_day(open_month, offset) for offset in range(-12, 0)]
    amounts = [
        F.max(F.when(F.col("month") == month, F.col("cost").cast("double")))
        for month in months
    ]
    shapes = (
        own_totals(charges.filter(in_last_year & F.col("business_unit_id").isNotNull()))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.array(*(F.greatest(amount, F.lit(0.0)) for amount in amounts)).alias(
                "amounts"
            )
        )
        .withColumn("year_spend", array_sum(F.col("amounts")))
        .filter(F.col("year_spend") > 0)
        .withColumn(
            "shape", F.transform("amounts", lambda amount: amount / F.col("year_spend"))
        )
        .drop("amounts")
    )
    return cluster_shapes(shapes, clusters).drop("shape")


def cluster_shapes(shapes: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add each shape's k-means ``cluster_id`` and its ``squared_distance`` from the cluster centroid.

    K-means runs until convergence, with no practical iteration limit.
    """
    # Round so that shapes differing only by floating-point error become the same point.
    path = scratch_folder(shapes.sparkSession, "shapes")
    shapes.withColumn(
        "point", F.transform("shape", lambda share: F.rint(share * 1e9) / 1e9)
    ).write.parquet(path)
    points = shapes.sparkSession.read.parquet(path)

    # KMeans fails if it finds fewer than k initial centroids. Each initialisation step finds at least one more.
    k = points.select("point").distinct().limit(clusters).count()
    if k < 2:
        return points.drop("point").withColumns(
            {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    kmeans = KMeans(
        k=k,
        initSteps=k - 1,
        maxIter=2**31 - 1,
        tol=_CONVERGENCE_TOLERANCE,
        seed=seed,
        predictionCol="cluster_id",
    )
    clustered = kmeans.fit(vectors).transform(vectors)

    # The model's centroids lag one iteration behind its final assignment, so recompute them.
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("shape")[i]) for i in range(12))).alias("mean")
    )
    squared_distance = array_sum(
        F.zip_with("shape", "mean", lambda share, mean: (share - mean) * (share - mean))
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        *shapes.columns, "cluster_id", squared_distance.alias("squared_distance")
    )
