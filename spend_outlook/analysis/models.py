"""Forecasting models, model selection, and per-model forecasts of each unit's direct spend.

Each model is a column expression over the array of a packed series, so fitting needs no shuffle and stays in the JVM.

The damped-trend model keeps a state, a struct of ``level`` and ``trend``. Each month it predicts
``level + phi * trend`` and corrects both by a fraction of the error. That is the error-correction form of the
usual recurrence (Hyndman, Koehler, Ord and Snyder, *Forecasting with Exponential Smoothing*, 2008).
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spend_outlook.analysis.series import (
    SERIES_KEYS,
    clip_long_series,
    is_winding_down,
    own_series,
    pack_series,
    recent_mean,
)
from spend_outlook.columns import (
    FIRST_YEAR,
    LAST_YEAR,
    array_mean,
    array_sum,
    finite_or_null,
    format_month,
    let,
    round_cents,
)
from spend_outlook.settings import (
    OPEN_MONTH,
    REFIT_IDLE_SETTINGS,
    DEFAULT_SETTINGS,
    ForecastSettings,
    Smoothing,
    Source,
)
from spend_outlook.sources import read_costs

# A series with at least this many values is initialised from a linear fit over this leading window.
INIT_WINDOW = 10

# The z-score for a two-sided 95% interval of the normal distribution.
_Z_95 = 1.96

_HORIZON_KEYS = [*SERIES_KEYS, "horizon", "month"]


# Model expressions


def fit_line(values: Column) -> Column:
    """Fit a least-squares line at x = 0, 1, ... as a struct of ``intercept`` and ``slope`` (0 for a single value)."""

    def fit(points: Column) -> Column:
        count = F.size(points).cast("double")
        x_mean = (count - 1) / 2
        # Subtracting the first value makes the slope of a constant series exactly 0.
        sum_products = array_sum(
            F.transform(points, lambda y, x: (x - x_mean) * (y - points[0]))
        )
        y_mean = array_sum(points) / count
        return let(
            F.when(count > 1, sum_products * 12 / (count**3 - count)).otherwise(0.0),
            lambda slope: F.struct(
                (y_mean - slope * x_mean).alias("intercept"), slope.alias("slope")
            ),
        )

    return let(values, fit)


def extrapolate_line(line: Column, length: Column, horizon: int) -> Column:
    """Extrapolate a fitted line ``horizon`` steps beyond the first ``length`` values, floored at 0."""
    future_x = F.sequence(length, length + (horizon - 1))
    return let(
        line,
        lambda fit: F.transform(
            future_x, lambda x: F.greatest(fit.intercept + fit.slope * x, F.lit(0.0))
        ),
    )


def initial_state(values: Column) -> Column:
    """Return the level and trend before the first month.

    A short series is initialised from its first value and first difference. With ten or more values, it is
    initialised from a linear fit of the first ten, evaluated one month before the series starts.
    """
    from_line = let(
        fit_line(F.slice(values, 1, INIT_WINDOW)),
        lambda line: F.struct(
            (line.intercept - line.slope).alias("level"), line.slope.alias("trend")
        ),
    )
    first_diff = F.coalesce(F.get(values, 1) - values[0], F.lit(0.0))
    from_first_diff = F.struct(values[0].alias("level"), first_diff.alias("trend"))
    return F.when(F.size(values) < INIT_WINDOW, from_first_diff).otherwise(from_line)


def next_state(state: Column, value: Column, smoothing: Smoothing) -> Column:
    """Return the state updated with one monthly observation."""
    damped_trend = state.trend * smoothing.phi
    expected = state.level + damped_trend
    error = value - expected
    level = expected + error * smoothing.alpha
    trend = damped_trend + error * (smoothing.alpha * smoothing.beta)
    return F.struct(level.alias("level"), trend.alias("trend"))


def state_history(values: Column, smoothing: Smoothing) -> Column:
    """Return all n + 1 states of a series of n values, where element t is the state after t values."""

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(
            states,
            F.transform(
                F.slice(states, -1, 1),
                lambda state: next_state(state, value, smoothing),
            ),
        )

    return let(
        values,
        lambda series: F.aggregate(
            series, F.array(initial_state(series)), append_state
        ),
    )


def damped_forecast(values: Column, settings: ForecastSettings) -> Column:
    """Forecast with the damped-trend model. Values may be negative."""
    weights = F.lit(settings.smoothing.trend_weights(settings.horizon))
    return let(
        values,
        lambda series: F.aggregate(
            series,
            initial_state(series),
            lambda state, value: next_state(state, value, settings.smoothing),
            lambda final: F.transform(
                weights, lambda weight: final.level + weight * final.trend
            ),
        ),
    )


def damped_log_forecast(values: Column, settings: ForecastSettings) -> Column:
    """Forecast with the damped trend on ``ln(1 + y)``, which linearises percentage growth. Values stay above -1."""
    log_forecast = damped_forecast(
        F.transform(values, lambda value: F.log1p(value)), settings
    )
    return F.transform(log_forecast, lambda value: F.expm1(value))


# Fitting packed series. Building the expressions takes thousands of JVM calls, so they are cached per set of
# settings instead of being rebuilt for every customer, batch or query.


def with_damped_forecast(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the damped ``forecast``, the ``recent_mean``, and ``is_collapsed`` to flag forecasts far below that mean."""
    forecast, recent_avg, is_collapsed = _damped_exprs(settings)
    return series.withColumns(
        {"forecast": forecast, "recent_mean": recent_avg}
    ).withColumn("is_collapsed", is_collapsed)


@lru_cache
def _damped_exprs(settings: ForecastSettings) -> tuple[Column, Column, Column]:
    spend = F.col("spend")
    forecast = F.col("forecast")
    recent_avg = F.col("recent_mean")
    is_mean_low = array_mean(forecast) < recent_avg * settings.collapse_mean_share
    is_below_threshold = is_mean_low | (
        F.array_min(forecast) < recent_avg * settings.collapse_min_share
    )
    is_collapsed = (
        is_below_threshold
        if settings.refit_when_idle
        else (recent_avg > 0) & is_below_threshold
    )
    return damped_forecast(spend, settings), recent_mean(spend, settings), is_collapsed


def with_guarded_forecast(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply :func:`with_damped_forecast`, then refit collapsed forecasts on the log scale and floor them.

    The ``floor_value`` is a small fraction of current spend, or 0 if the series is winding down.
    """
    floor, forecast = _guarded_exprs(settings)
    return (
        with_damped_forecast(series, settings)
        .withColumn("floor_value", floor)
        .withColumn("forecast", forecast)
    )


@lru_cache
def _guarded_exprs(settings: ForecastSettings) -> tuple[Column, Column]:
    spend = F.col("spend")
    recent_avg = F.col("recent_mean")
    is_collapsed = F.col("is_collapsed")
    min_spend = F.greatest(
        F.element_at(spend, -1) * settings.floor_last_share,
        recent_avg * settings.floor_recent_share,
    )
    floor = F.when(is_winding_down(spend, recent_avg, settings), 0.0).otherwise(
        min_spend
    )
    refit = F.transform(
        damped_log_forecast(spend, settings),
        lambda value: F.greatest(value, "floor_value"),
    )
    return F.when(is_collapsed, floor), F.when(is_collapsed, refit).otherwise(
        F.col("forecast")
    )


def with_routed_forecast(
    cleaned: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select a ``model`` for each series based on its history, and add its ``forecast``.

    Model selection is a per-row expression. Filtering once per model and unioning the results would
    recompute the input for each model.
    """
    model, forecast = _routed_exprs(settings)
    routed = (
        with_guarded_forecast(cleaned, settings)
        .withColumn("model", model)
        .withColumn("forecast", forecast)
    )
    return routed.drop("recent_mean", "is_collapsed", "floor_value")


@lru_cache
def _routed_exprs(settings: ForecastSettings) -> tuple[Column, Column]:
    spend = F.col("spend")
    observed = F.col("observed_months")
    model = (
        F.when(
            observed < settings.min_history,
            F.when(observed == 1, "flat").otherwise("linear"),
        )
        # Check the unclipped values: clipping can reduce a sparse series to zeros, but it should still be smoothed.
        .when(F.coalesce(F.array_max("billed"), F.lit(0.0)) <= 0, "zero")
        .when(F.col("is_collapsed"), "damped_log")
        .otherwise("damped")
    )
    forecast = (
        F.when(
            observed < settings.min_history,
            extrapolate_line(fit_line(spend), F.size(spend), settings.horizon),
        )
        .when(F.col("model") == "zero", F.array_repeat(F.lit(0.0), settings.horizon))
        .otherwise(F.col("forecast"))
    )
    return model, forecast


def fit_series(
    monthly: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline: pack monthly totals into series, clip outliers, and add ``model`` and ``forecast``."""
    return with_routed_forecast(
        clip_long_series(pack_series(monthly, keys), settings), settings
    )


def explode_forecast(series: DataFrame) -> DataFrame:
    """Explode ``forecast`` to one row per series and ``month``, ``horizon`` months after that series' last month."""
    return (
        series.withColumnRenamed("forecast", "forecasts")
        .select("*", F.posexplode_outer("forecasts").alias("step", "forecast"))
        .withColumns(
            {
                "horizon": F.col("step") + 1,
                "month": F.add_months("last_month", F.col("step") + 1),
            }
        )
    )


def explode_history_and_forecast(
    fitted: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode each series' history and forecast into rows of keys, ``month``, ``spend`` and ``is_forecast``."""
    exploded = fitted.withColumn("outlook", F.concat("spend", "forecast")).select(
        *keys,
        "first_month",
        "filled_months",
        F.posexplode_outer("outlook").alias("month_index", "spend"),
    )
    return exploded.select(
        *keys,
        F.add_months("first_month", "month_index").alias("month"),
        "spend",
        (F.col("month_index") >= F.col("filled_months")).alias("is_forecast"),
    )


def published_rows(fitted: DataFrame) -> DataFrame:
    """Convert fitted unit series to the published table's schema. Amounts are not rounded before this step."""
    return explode_history_and_forecast(fitted).select(
        "csp",
        F.col("bu_id").alias("fo_business_unit_id"),
        format_month(F.col("month")).alias("year_month"),
        round_cents(F.col("spend")).alias("spend"),
        F.col("is_forecast").alias("forecast_flag"),
    )


def forecast_amounts(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum dated amounts per key and calendar month, then clean and forecast each series.

    Rows with a null key or date, or a year outside 1900 to 2199, are dropped. A missing or infinite amount
    is excluded from the sum, but its month counts as observed.

    Returns:
        The keys, ``month``, ``spend`` and ``is_forecast``: each series' cleaned history, then its forecast.
    """
    # Alias the caller's key columns to avoid name collisions with the columns of a packed series.
    aliases = [f"key_{position}" for position in range(len(keys))]
    renamed = df.select(*keys, F.col(date).cast("date"), value).toDF(
        *aliases, "day", "amount"
    )
    for alias in aliases:
        renamed = renamed.filter(F.col(alias).isNotNull())
    is_decimal = isinstance(renamed.schema["amount"].dataType, DecimalType)
    monthly = (
        renamed.filter(F.year("day").between(FIRST_YEAR, LAST_YEAR))
        .groupBy(*aliases, F.trunc("day", "month").alias("month"))
        .agg(
            F.sum(
                "amount"
                if is_decimal
                else finite_or_null(F.col("amount").cast("double"))
            ).alias("cost")
        )
    )
    return explode_history_and_forecast(
        fit_series(monthly, aliases, settings), aliases
    ).toDF(*keys, "month", "spend", "is_forecast")


def forecast_keyed_series(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    keys: Sequence[str] = ("l_suppkey",),
    date: str = "l_shipdate",
    value: str = "l_extendedprice",
    horizon: int = 6,
    min_history: int = 12,
) -> DataFrame:
    """Run the full pipeline on any table of keyed, dated amounts; by default, monthly shipped value per supplier."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return forecast_amounts(
        df,
        keys,
        date,
        value,
        ForecastSettings(horizon=horizon, min_history=min_history),
    )


# Individual models, applied to each unit's direct charges without outlier clipping


def forecast_linear(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Forecast twelve months per series by extrapolating its least-squares line, floored at 0."""
    charges = read_costs(spark, tables)
    series = (
        own_series(charges, open_month)
        .withColumn("line", fit_line(F.col("spend")))
        .withColumn(
            "forecast",
            extrapolate_line(
                F.col("line"), F.col("filled_months"), DEFAULT_SETTINGS.horizon
            ),
        )
    )
    return explode_forecast(series).select(*_HORIZON_KEYS, "line.*", "forecast")


def forecast_damped(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Forecast twelve months per long series with the additive damped trend. Values may be negative."""
    charges = read_costs(spark, tables)
    fitted = with_damped_forecast(
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history)
    )
    return explode_forecast(fitted).select(*_HORIZON_KEYS, "forecast")


def forecast_damped_log(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Forecast each long series with the damped trend on the log scale, for spend that changes multiplicatively."""
    charges = read_costs(spark, tables)
    series = own_series(charges, open_month, DEFAULT_SETTINGS.min_history)
    fitted = series.withColumn(
        "forecast", damped_log_forecast(F.col("spend"), DEFAULT_SETTINGS)
    )
    return explode_forecast(fitted).select(*_HORIZON_KEYS, "forecast")


def detect_collapse(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Flag the long series whose damped forecast falls far below their recent spend."""
    charges = read_costs(spark, tables)
    return with_damped_forecast(
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history)
    ).select(
        *SERIES_KEYS,
        "recent_mean",
        array_mean(F.col("forecast")).alias("forecast_mean"),
        F.array_min("forecast").alias("forecast_min"),
        "is_collapsed",
    )


def forecast_guarded(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the damped forecast, refitted on the log scale and floored wherever it collapses."""
    charges = read_costs(spark, tables)
    guarded = with_guarded_forecast(
        own_series(charges, open_month, settings.min_history), settings
    )
    return explode_forecast(guarded).select(
        *_HORIZON_KEYS,
        "forecast",
        F.col("is_collapsed").alias("refitted"),
        "floor_value",
    )


def forecast_guarded_idle(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the scheduled job's guarded forecast, which also refits series with trailing zeros."""
    return forecast_guarded(spark, tables, open_month, REFIT_IDLE_SETTINGS)


def _with_one_step_errors(series: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Add the damped model's one-step-ahead predictions (``expected``) and their RMSE (``sigma``)."""
    states = F.slice(state_history(F.col("spend"), smoothing), 1, F.size("spend"))
    squared_errors = F.zip_with(
        "spend",
        "expected",
        lambda spend, expected: (spend - expected) * (spend - expected),
    )
    return series.withColumn(
        "expected",
        F.transform(states, lambda state: state.level + state.trend * smoothing.phi),
    ).withColumn("sigma", F.sqrt(array_mean(squared_errors)))


def forecast_intervals(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compute a 95% prediction interval for each damped forecast from the series' historical one-step errors."""
    charges = read_costs(spark, tables)
    smoothing = DEFAULT_SETTINGS.smoothing
    series = _with_one_step_errors(
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history), smoothing
    )
    fitted = series.withColumn(
        "forecast", damped_forecast(F.col("spend"), DEFAULT_SETTINGS)
    )

    # Each month's error propagates to later forecasts, so their variance grows with the horizon.
    error_weights = [
        smoothing.alpha * (1 + smoothing.beta * w)
        for w in smoothing.trend_weights(DEFAULT_SETTINGS.horizon - 1)
    ]
    multipliers = [
        _Z_95 * math.sqrt(variance)
        for variance in accumulate((w**2 for w in error_weights), initial=1.0)
    ]
    forecast = F.col("forecast")
    margin = F.col("sigma") * F.element_at(F.lit(multipliers), F.col("horizon"))
    return explode_forecast(fitted).select(
        *_HORIZON_KEYS,
        "forecast",
        "sigma",
        (forecast - margin).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    )


def spend_anomalies(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH, sigmas: float = 3
) -> DataFrame:
    """Return the months whose absolute one-step error exceeds ``sigmas`` times the series' RMSE, plus one cent."""
    charges = read_costs(spark, tables)
    series = _with_one_step_errors(
        own_series(charges, open_month, DEFAULT_SETTINGS.min_history),
        DEFAULT_SETTINGS.smoothing,
    )
    months = F.arrays_zip(
        F.sequence(F.lit(0), F.col("filled_months") - 1), "spend", "expected"
    )
    anomalies = F.filter(
        months,
        lambda month: F.abs(month.spend - month.expected)
        > F.col("sigma") * sigmas + 0.01,
    )
    exploded_anomalies = F.inline(anomalies).alias("month_index", "spend", "expected")
    return series.select(
        *SERIES_KEYS, "first_month", "sigma", exploded_anomalies
    ).select(
        *SERIES_KEYS,
        F.add_months("first_month", "month_index").alias("month"),
        "spend",
        "expected",
        "sigma",
        F.when(F.col("spend") > F.col("expected"), "above")
        .otherwise("below")
        .alias("direction"),
    )
