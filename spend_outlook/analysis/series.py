"""Build the billed and preprocessed history of each monthly time series.

The models process a series in time order, so its months are collected into arrays with a single shuffle; cleaning,
fitting and forecasting need no further shuffles. Collecting is safe at any scale because it runs after the monthly
aggregation: a series holds one value per calendar month, regardless of the number of underlying cost records.

A *packed* series is a single row with its key columns and the following columns:

``first_month``, ``last_month``
    the first and last observed month of the series
``month_numbers``, ``observed_months``
    the months that have an input row, regardless of amount, and their count
``filled_months``
    the number of calendar months from the first to the last, inclusive
``billed``
    the amount for each of those calendar months, null for missing months
``spend``
    the model input: ``billed``, with null and negative amounts replaced by 0
"""

from collections.abc import Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.rollup import own_totals, roll_up
from spend_outlook.columns import (
    array_mean,
    let,
    to_month_number,
    months_apart,
    from_month_number,
)
from spend_outlook.settings import (
    OPEN_MONTH,
    DEFAULT_SETTINGS,
    ForecastSettings,
    Source,
)
from spend_outlook.sources import read_costs, read_table

SERIES_KEYS = ["csp", "bu_id"]


def series_spans(monthly_df: DataFrame) -> DataFrame:
    """Return the date range and month counts of each series, for callers that do not need amounts."""
    spans_df = monthly_df.groupBy(*SERIES_KEYS).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").cast("int").alias("observed_months"),
    )
    return spans_df.withColumn(
        "filled_months", months_apart(F.col("first_month"), F.col("last_month")) + 1
    )


def pack_series(monthly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Collect rows of keys, ``month`` and ``cost`` into gap-filled series. Rows must be unique by key and month."""
    # Rows are already aggregated by month, so map-side aggregation would not reduce this shuffle. Collecting sorts
    # by the grouping keys, which is fastest with the highest-cardinality key first.
    grouped_df = (
        monthly_df.select(
            *keys,
            to_month_number(F.col("month")).alias("number"),
            F.col("cost").cast("double"),
        )
        .repartition(*keys)
        .groupBy(*reversed(keys))
        .agg(F.sort_array(F.collect_list(F.struct("number", "cost"))).alias("points"))
    )
    columns, spend = _packing_exprs()
    return grouped_df.select(*keys, *columns).withColumn("spend", spend)


@cache
def _packing_exprs() -> tuple[tuple[Column, ...], Column]:
    """Build the columns derived from the sorted ``points`` array, and the spend expression that depends on them."""
    points = F.col("points")
    first = points[0]["number"]
    last = F.element_at(points, -1)["number"]

    def pad_preceding_gap(point: Column, index: Column) -> Column:
        gap_size = (
            point["number"] - points[F.greatest(index - 1, F.lit(0))]["number"] - 1
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), gap_size), F.array(point["cost"])
        )

    padded = F.flatten(F.transform(points, pad_preceding_gap))
    columns = (
        from_month_number(first).alias("first_month"),
        from_month_number(last).alias("last_month"),
        points["number"].alias("month_numbers"),
        F.size(points).alias("observed_months"),
        (last - first + 1).alias("filled_months"),
        F.when(last - first < F.size(points), points["cost"])
        .otherwise(padded)
        .alias("billed"),
    )
    return columns, F.transform("billed", lambda amount: F.greatest(amount, F.lit(0.0)))


def own_series(
    charges_df: DataFrame, open_month: str, min_months: int = 1
) -> DataFrame:
    """Return each unit's direct costs as unclipped packed series with at least ``min_months`` observed months."""
    series_df = pack_series(
        own_totals(charges_df.filter(F.col("business_unit_id").isNotNull()), open_month)
    )
    return (
        series_df.filter(F.col("observed_months") >= min_months)
        if min_months > 1
        else series_df
    )


def explode_history(series_df: DataFrame) -> DataFrame:
    """Explode each series into one row per ``month``, with its zero-based ``month_index`` and ``spend``.

    The full spend array is retained as ``history``.
    """
    # The arrays are never empty. A non-outer explode would add a filter for that, duplicating the array expression.
    return (
        series_df.withColumnRenamed("spend", "history")
        .select("*", F.posexplode_outer("history").alias("month_index", "spend"))
        .withColumn("month", F.add_months("first_month", "month_index"))
    )


def quartiles(values: Column) -> Column:
    """Return a struct of the exact quartiles ``q1`` and ``q3``, using linear interpolation."""

    def interpolate_quartile(sorted_values: Column, quartile: int) -> Column:
        position = (F.size(sorted_values) - 1) * quartile
        lower = sorted_values[(position / 4).cast("int")]
        upper = sorted_values[((position + 3) / 4).cast("int")]
        return (lower + position % 4 / 4 * (upper - lower)).alias(f"q{quartile}")

    return let(
        F.sort_array(values),
        lambda arr: F.struct(
            interpolate_quartile(arr, 1), interpolate_quartile(arr, 3)
        ),
    )


def clip_to_fences(
    values: Column, quartile_struct: Column, iqr_multiplier: float
) -> Column:
    """Clip values to Tukey's fences: ``iqr_multiplier`` interquartile ranges below ``q1`` and above ``q3``."""

    def clip(stats: Column) -> Column:
        q1, q3 = stats["q1"], stats["q3"]
        margin = (q3 - q1) * iqr_multiplier
        return F.transform(
            values, lambda value: F.least(F.greatest(value, q1 - margin), q3 + margin)
        )

    return let(quartile_struct, clip)


def clip_long_series(
    series_df: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clip outliers in the ``spend`` of long series. Short series have too few values for outlier detection."""
    return series_df.withColumn("spend", _clipping_expr(settings))


@lru_cache
def _clipping_expr(settings: ForecastSettings) -> Column:
    spend = F.col("spend")
    is_long = F.col("observed_months") >= settings.min_history
    return F.when(
        is_long, clip_to_fences(spend, quartiles(spend), settings.fence_width)
    ).otherwise(spend)


def recent_mean(values: Column, settings: ForecastSettings) -> Column:
    """Return the mean of the last ``settings.recent_months`` values, or of all values if there are fewer."""
    start = F.greatest(F.size(values) - (settings.recent_months - 1), F.lit(1))
    return array_mean(F.slice(values, start, settings.recent_months))


def is_winding_down(
    values: Column, trailing_mean: Column, settings: ForecastSettings
) -> Column:
    """Check whether the last value is below both the first value and ``wind_down_share`` of the trailing mean."""
    return F.element_at(values, -1) < F.least(
        values[0], trailing_mean * settings.wind_down_share
    )


def clean_history(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each unit's rolled-up billed amounts and its gap-filled, non-negative, outlier-clipped spend."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")

    cleaned_df = clip_long_series(
        pack_series(roll_up(own_totals(charges_df, open_month), units_df, hierarchy_df))
    )
    return explode_history(cleaned_df).select(
        *SERIES_KEYS,
        "month",
        F.get("billed", "month_index").alias("billed"),
        "spend",
        (F.col("observed_months") >= DEFAULT_SETTINGS.min_history).alias(
            "is_long_history"
        ),
    )


def series_profile(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the date range, month counts, long-history flag and peak of each unit's direct spend."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")

    peak = F.array_max("spend")
    profiles_df = own_series(charges_df, open_month).select(
        *SERIES_KEYS,
        "first_month",
        "last_month",
        "filled_months",
        "observed_months",
        (F.col("observed_months") >= DEFAULT_SETTINGS.min_history).alias(
            "is_long_history"
        ),
        peak.alias("peak_spend"),
        F.add_months(
            "first_month", F.array_position("spend", peak).cast("int") - 1
        ).alias("peak_month"),
    )
    joined_df = profiles_df.join(
        units_df, F.col("bu_id") == F.col("fo_business_unit_id"), "left"
    )
    return joined_df.select(
        *SERIES_KEYS, "business_unit_name", *profiles_df.drop(*SERIES_KEYS).columns
    )


def fill_month_gaps(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each unit's direct costs as a gap-filled, non-negative, indexed monthly series."""
    charges_df = read_costs(spark, tables)
    billed = F.get("billed", "month_index")
    month_numbers = F.col("month_numbers")
    is_gap = billed.isNull() & ~F.array_contains(
        month_numbers, month_numbers[0] + F.col("month_index")
    )
    return explode_history(own_series(charges_df, open_month)).select(
        *SERIES_KEYS,
        "month",
        "month_index",
        is_gap.alias("is_gap"),
        billed.alias("billed"),
        "spend",
    )


def clip_outliers(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each long direct-spend series before and after outlier clipping, with the quartiles used."""
    charges_df = read_costs(spark, tables)
    series_df = (
        own_series(charges_df, open_month, DEFAULT_SETTINGS.min_history)
        .withColumn("box", quartiles(F.col("spend")))
        .withColumn(
            "clipped",
            clip_to_fences(F.col("spend"), F.col("box"), DEFAULT_SETTINGS.fence_width),
        )
    )
    clipped_spend = F.get("clipped", "month_index").alias("clipped_spend")
    return explode_history(series_df).select(
        *SERIES_KEYS, "month", "spend", "box.*", clipped_spend
    )


def rolling_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each unit's direct spend with its monthly change, three-month rolling mean and 12-month lag."""
    charges_df = read_costs(spark, tables)
    index = F.col("month_index")
    window_size = DEFAULT_SETTINGS.recent_months
    rolling_sum = sum(
        F.coalesce(F.get("history", index - lag), F.lit(0.0))
        for lag in reversed(range(window_size))
    )
    return explode_history(own_series(charges_df, open_month)).select(
        *SERIES_KEYS,
        "month",
        "spend",
        (F.col("spend") - F.get("history", index - 1)).alias("month_change"),
        (rolling_sum / F.least(index + 1, F.lit(window_size))).alias("recent_mean"),
        F.get("history", index - 12).alias("year_ago_spend"),
    )


def recent_trend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each unit's latest direct spend, trailing mean, mean monthly change and wind-down flag."""
    charges_df = read_costs(spark, tables)
    spend = F.col("spend")
    last_spend = F.element_at("spend", -1)
    series_df = own_series(charges_df, open_month).withColumn(
        "recent_mean", recent_mean(spend, DEFAULT_SETTINGS)
    )
    return series_df.select(
        *SERIES_KEYS,
        "last_month",
        last_spend.alias("last_spend"),
        "recent_mean",
        # The sum of month-over-month differences telescopes to the last value minus the first.
        F.try_divide(last_spend - spend[0], F.size(spend) - 1).alias("mean_change"),
        is_winding_down(spend, F.col("recent_mean"), DEFAULT_SETTINGS).alias(
            "is_winding_down"
        ),
    )
