"""Forecast accuracy: published forecasts versus billed spend, and out-of-sample model backtests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.analysis.models import (
    INIT_WINDOW,
    damped_forecast,
    extrapolate_line,
    fit_line,
    state_history,
    with_guarded_forecast,
)
from spend_outlook.analysis.published import budgets
from spend_outlook.analysis.rollup import (
    catalog_units,
    own_totals,
    roll_up,
    usable_charges,
)
from spend_outlook.analysis.series import SERIES_KEYS, own_series, pack_series
from spend_outlook.columns import array_mean, month_text, months_apart
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Source
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder

_HOLDOUT_MONTHS = 6

# The sketch's relative rank error is about 1 / accuracy; the bracket allows ten times that on each side of the median.
_SKETCH_ACCURACY = 10_000
_BRACKET = [0.499, 0.501]


def forecast_vs_billed(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compare published forecasts with billed spend for closed months."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    series = pack_series(roll_up(own_totals(charges, open_month), units, hierarchy))
    billed = F.coalesce(
        F.get("billed", months_apart(F.col("first_month"), F.col("month"))), F.lit(0.0)
    )
    return (
        budgets(published.filter(F.col("year_month") < month_text(open_month)))
        .join(series, SERIES_KEYS)
        .withColumn(
            "first_forecast_month",
            F.min("month").over(Window.partitionBy(*SERIES_KEYS)),
        )
        .select(
            *SERIES_KEYS,
            "month",
            (months_apart(F.col("first_forecast_month"), F.col("month")) + 1).alias(
                "horizon"
            ),
            F.col("budget").alias("forecast"),
            billed.alias("billed"),
            (billed - F.col("budget")).alias("overspend"),
        )
    )


def accuracy_by_horizon(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compute error metrics for published forecasts by provider, level and horizon."""
    units = read_table(spark, tables, "business_units")
    keys = ["csp", "level", "horizon"]
    path = scratch_folder(spark, "cases")
    (
        forecast_vs_billed(spark, tables, open_month)
        .join(catalog_units(units), "bu_id")
        .select(*keys, "billed", "overspend", F.abs("overspend").alias("abs_error"))
        .write.parquet(path)
    )
    errors = spark.read.parquet(path)
    metrics = errors.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("overspend").alias("bias"),
        F.try_divide(F.sum("abs_error"), F.sum(F.abs("billed"))).alias(
            "weighted_error"
        ),
    )
    return metrics.join(
        exact_median(errors, keys, "abs_error", "median_abs_error"), keys
    ).select(
        *keys, "cases", "mean_abs_error", "median_abs_error", "bias", "weighted_error"
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median per group. Values must be finite and keys non-null. ``rows`` is scanned twice.

    The built-in median buffers all of a group's values in one task. To avoid that, a mergeable quantile sketch first
    finds lower and upper bounds on each median. Only the number of values outside the bounds matters, so they are
    collapsed into two counts before the shuffle, and only the distinct values within the bounds are sorted.
    """
    value = F.col(column)
    infinity = float("inf")
    path = scratch_folder(rows.sparkSession, "brackets")
    rows.groupBy(*keys).agg(
        F.percentile_approx(value, _BRACKET, _SKETCH_ACCURACY).alias("bracket"),
        F.count(value).alias("size"),
    ).write.parquet(path)

    # Keep all values in small groups, where the bracket is narrower than the gap between the two middle values.
    size, bracket = F.col("size"), F.col("bracket")
    candidate = (
        F.when(size <= _SKETCH_ACCURACY, value)
        .when(value < bracket[0], -infinity)
        .when(value > bracket[1], infinity)
        .otherwise(value)
    )
    midpoint = F.avg("candidate")
    median = F.when(F.abs(midpoint) < infinity, midpoint).otherwise(
        F.raise_error("The sketch missed a median")
    )
    return (
        rows.filter(value.isNotNull())
        .join(rows.sparkSession.read.parquet(path), list(keys))
        .groupBy(*keys, size, candidate.alias("candidate"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*keys).orderBy("candidate")),
        )
        .filter(
            (2 * F.col("reached") >= size)
            & (2 * (F.col("reached") - F.col("count")) <= size)
        )
        .groupBy(*keys)
        .agg(median.alias(name))
    )


def open_month_estimate(
    spark: SparkSession, tables: Source, cut_off: datetime = datetime(2026, 6, 19)
) -> DataFrame:
    """Estimate each unit's final cost for the month of ``cut_off`` (UTC) and compare it with the published forecast.

    Month-to-date spend is divided by the provider's ``known_share``: the fraction of the previous twelve months' cost
    that had been loaded by the same point in each billing month.
    """
    charges = read_table(spark, tables, "chargeback")
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    open_month = f"{cut_off:%Y%m}"
    cutoff_offset = cut_off - datetime(cut_off.year, cut_off.month, 1)
    loaded_charges = charges.filter(
        F.col("loaded_at") < F.lit(cut_off.isoformat()).cast("timestamp_ntz")
    )

    # Materialize the shares so Spark knows their size and can broadcast them instead of shuffling by provider.
    shares_path = scratch_folder(spark, "known-shares")
    elapsed = F.make_dt_interval(
        days=F.lit(cutoff_offset.days), secs=F.lit(cutoff_offset.seconds)
    )
    early_cost = F.sum(
        F.when(
            F.col("loaded_at") < F.col("month").cast("timestamp_ntz") + elapsed,
            F.col("cost"),
        )
    )
    share = F.when(
        (early_cost > 0) & (F.sum("cost") > 0),
        early_cost.cast("double") / F.sum("cost").cast("double"),
    )
    trailing_year = loaded_charges.filter(
        F.col("month").between(month_text(open_month, -12), month_text(open_month, -1))
    )
    usable_charges(trailing_year).groupBy("csp").agg(
        share.alias("known_share")
    ).write.parquet(shares_path)

    billed = F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    estimate = billed / F.col("known_share")
    return (
        roll_up(
            own_totals(loaded_charges.filter(F.col("month") == open_month)),
            units,
            hierarchy,
        )
        .join(spark.read.parquet(shares_path), "csp", "left")
        .join(
            budgets(published.filter(F.col("year_month") == open_month)),
            [*SERIES_KEYS, "month"],
            "left",
        )
        .select(
            *SERIES_KEYS,
            billed.alias("billed"),
            "known_share",
            estimate.alias("estimate"),
            "budget",
            (estimate - F.col("budget")).alias("overspend"),
        )
    )


def backtest_models(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Backtest the linear, damped and guarded models against a last-value baseline on each unit's last six months."""
    charges = read_costs(spark, tables)
    spend = F.col("spend")
    holdout_split = (
        own_series(charges, open_month)
        .filter(F.col("filled_months") >= 2 * _HOLDOUT_MONTHS)
        .select(
            *SERIES_KEYS,
            F.slice(spend, 1, F.size(spend) - _HOLDOUT_MONTHS).alias("spend"),
            F.slice(spend, -_HOLDOUT_MONTHS, _HOLDOUT_MONTHS).alias("actual"),
        )
    )

    def evaluate(model: str, forecast: Column) -> Column:
        errors = F.zip_with(
            F.slice(forecast, 1, _HOLDOUT_MONTHS),
            "actual",
            lambda pred, actual: pred - actual,
        )
        return F.struct(F.lit(model).alias("model"), errors.alias("errors"))

    model_errors = F.array(
        evaluate(
            "last_value", F.array_repeat(F.element_at(spend, -1), _HOLDOUT_MONTHS)
        ),
        evaluate(
            "linear", extrapolate_line(fit_line(spend), F.size(spend), _HOLDOUT_MONTHS)
        ),
        evaluate(
            "damped",
            F.when(
                F.col("is_collapsed"), damped_forecast(spend, DEFAULT_SETTINGS)
            ).otherwise(F.col("forecast")),
        ),
        evaluate("guarded", F.col("forecast")),
    )
    scored = with_guarded_forecast(holdout_split).select(
        *SERIES_KEYS, F.inline(model_errors)
    )
    return scored.select(
        *SERIES_KEYS,
        "model",
        array_mean(F.transform("errors", lambda error: F.abs(error))).alias(
            "mean_abs_error"
        ),
        F.sqrt(array_mean(F.transform("errors", lambda error: error * error))).alias(
            "root_mean_square_error"
        ),
        array_mean(F.col("errors")).alias("bias"),
    )


def backtest_rolling_origin(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Run a rolling-origin backtest of the damped model and report its error by provider and horizon.

    The model is not refitted per origin. The state after t observations depends on later ones only through the
    initialization rule, so two passes produce all states: one for origins before that rule changes, one for the rest.
    """
    charges = read_costs(spark, tables)
    spend = F.col("spend")
    origin = F.col("origin")
    smoothing = DEFAULT_SETTINGS.smoothing
    early_months = INIT_WINDOW - 1
    state = F.when(origin <= early_months, F.col("early_states")[origin]).otherwise(
        F.col("states")[origin]
    )
    cases = (
        own_series(charges, open_month)
        .filter(F.col("filled_months") > DEFAULT_SETTINGS.min_history)
        .withColumn(
            "early_states", state_history(F.slice(spend, 1, early_months), smoothing)
        )
        .withColumn("states", state_history(spend, smoothing))
        .withColumn(
            "origin",
            F.explode(
                F.sequence(F.lit(DEFAULT_SETTINGS.min_history), F.size(spend) - 1)
            ),
        )
        .select(
            "csp",
            state.alias("state"),
            spend[origin - 1].alias("last_value"),
            F.posexplode(F.slice(spend, origin + 1, DEFAULT_SETTINGS.horizon)).alias(
                "step", "actual"
            ),
        )
    )
    trend_weight = F.lit(smoothing.trend_weights(DEFAULT_SETTINGS.horizon))[
        F.col("step")
    ]
    error = F.col("state.level") + trend_weight * F.col("state.trend") - F.col("actual")
    return cases.groupBy("csp", (F.col("step") + 1).alias("horizon")).agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("last_value_error"),
    )
