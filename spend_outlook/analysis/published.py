"""Queries on the published forecast table: date coverage, data quality checks and spend trends."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.columns import (
    array_sum,
    finite_or_null,
    first_day,
    is_valid_month,
    month_start,
    months_apart,
    round_cents,
)
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Source
from spend_outlook.sources import read_table

_SERIES_KEYS = ["csp", "fo_business_unit_id"]
_MAIN_PROVIDERS = ["AWS", "AZURE", "GCP"]

# Published rows compress to a few bytes each, so partitioning by byte size would put many millions of groups in a task.
_ROWS_PER_TASK = 250_000


def normalize_published(published_df: DataFrame) -> DataFrame:
    """Keep rows with a valid month, uppercase ``csp``, set non-finite ``spend`` to null and add a ``month`` date."""
    return published_df.filter(is_valid_month(F.col("year_month"))).withColumns(
        {
            "csp": F.upper("csp"),
            "spend": finite_or_null(F.col("spend")),
            "month": month_start(F.col("year_month")),
        }
    )


def budgets(published_df: DataFrame) -> DataFrame:
    """Return the maximum published forecast (``budget``) per provider, unit (``bu_id``) and month."""
    return (
        normalize_published(published_df)
        .filter(F.col("forecast_flag") & F.col("spend").isNotNull())
        .groupBy("csp", F.col("fo_business_unit_id").alias("bu_id"), "month")
        .agg(F.max("spend").alias("budget"))
    )


def _deduplicate_published(published_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping loads to one ``spend`` per series and month, preferring actuals, then the highest value.

    Nearly every row has a unique key, so map-side aggregation would use memory without shrinking the shuffle. Rows are
    repartitioned by unit first instead, with the partition count based on the row count. Later aggregations within a
    unit need no additional shuffle.
    """
    actual_spend = F.max(F.when(~F.col("forecast_flag"), F.col("spend")))
    num_partitions = max(
        math.ceil(published_df.count() / _ROWS_PER_TASK),
        published_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        normalize_published(published_df)
        .filter(F.col("spend").isNotNull())
        .repartition(num_partitions, "fo_business_unit_id")
        .groupBy(*_SERIES_KEYS, "month")
        .agg(
            F.coalesce(actual_spend, F.max("spend")).alias("spend"),
            actual_spend.isNull().alias("is_forecast"),
        )
    )


def forecast_bounds(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each published series' last actual month, forecast date range and number of remaining forecast months."""
    published_df = read_table(spark, tables, "published_forecast")
    month = F.col("month")
    is_forecast = F.col("forecast_flag")
    remaining_months = F.collect_set(
        F.when(is_forecast & (month >= first_day(open_month)), month)
    )
    return (
        normalize_published(published_df)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.max(F.when(~is_forecast, month)).alias("last_actual_month"),
            F.min(F.when(is_forecast, month)).alias("first_forecast_month"),
            F.max(F.when(is_forecast, month)).alias("last_forecast_month"),
            F.size(remaining_months).alias("months_left"),
        )
    )


def published_audit(spark: SparkSession, tables: Source) -> DataFrame:
    """Check each published series for signs of a failed or duplicate load, and for null or negative spend."""
    return _aggregate_series_stats(
        read_table(spark, tables, "published_forecast")
    ).select(*_SERIES_KEYS, *_audit_columns())


def review_series(published_df: DataFrame, open_month: str = OPEN_MONTH) -> DataFrame:
    """Compute each series' audit results, forecast bounds and ``year_spend`` for the open month's year in one scan."""
    month = F.col("month")
    spend = F.col("spend")
    is_actual = ~F.col("forecast_flag")
    open_month_start = first_day(open_month)
    month_filters = [
        month == open_month_start.replace(month=month_num) for month_num in range(1, 13)
    ]
    monthly_spend = [
        F.coalesce(
            F.max(F.when(in_month & is_actual, spend)), F.max(F.when(in_month, spend))
        )
        for in_month in month_filters
    ]
    return _aggregate_series_stats(
        published_df, F.array_compact(F.array(*monthly_spend)).alias("this_year")
    ).select(
        *_SERIES_KEYS,
        *_audit_columns(),
        F.array_max("actuals").alias("last_actual_month"),
        F.array_min("forecasts").alias("first_forecast_month"),
        F.array_max("forecasts").alias("last_forecast_month"),
        F.size(
            F.filter(
                "forecasts", lambda forecast_month: forecast_month >= open_month_start
            )
        ).alias("months_left"),
        F.when(F.size("this_year") > 0, array_sum(F.col("this_year"))).alias(
            "year_spend"
        ),
    )


def _aggregate_series_stats(published_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the per-series statistics used by :func:`_audit_columns`, plus any extra aggregates."""
    # The sets contain distinct months, so their size is bounded by the date range regardless of duplicate rows.
    return (
        normalize_published(published_df)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.collect_set(F.when(~F.col("forecast_flag"), F.col("month"))).alias(
                "actuals"
            ),
            F.collect_set(F.when(F.col("forecast_flag"), F.col("month"))).alias(
                "forecasts"
            ),
            (months_apart(F.min("month"), F.max("month")) + 1).alias("span"),
            F.count_if(F.col("spend").isNull()).alias("null_rows"),
            F.count_if(F.col("spend") < 0).alias("negative_rows"),
            *extra_aggs,
        )
    )


def _audit_columns() -> list[Column | str]:
    """Return the audit's output columns."""
    month_count = F.size(F.array_union("actuals", "forecasts"))
    extra_rows = F.col("row_count") - month_count
    missing_months = F.col("span") - month_count
    is_valid = (
        (extra_rows + missing_months + F.col("null_rows") + F.col("negative_rows") == 0)
        & (F.size("forecasts") == DEFAULT_SETTINGS.horizon)
        & (F.size("actuals") > 0)
        & (F.array_max("actuals") < F.array_min("forecasts"))
    )
    return [
        "row_count",
        extra_rows.alias("extra_rows"),
        missing_months.alias("missing_months"),
        F.size("actuals").alias("actual_months"),
        F.size("forecasts").alias("forecast_months"),
        "null_rows",
        "negative_rows",
        is_valid.alias("is_sound"),
    ]


def annual_outlook(spark: SparkSession, tables: Source) -> DataFrame:
    """Return each unit's expected spend per calendar year: actuals to date plus forecasts for the remaining months."""
    published_df = read_table(spark, tables, "published_forecast")
    spend = F.col("spend")
    is_forecast = F.col("is_forecast")
    previous_year_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy("calendar_year").rangeBetween(-1, -1)
    )
    return (
        _deduplicate_published(published_df)
        .groupBy(*_SERIES_KEYS, F.year("month").alias("calendar_year"))
        .agg(
            F.count_if(~is_forecast).cast("int").alias("actual_months"),
            F.count_if(is_forecast).cast("int").alias("forecast_months"),
            F.sum(F.when(~is_forecast, spend).otherwise(0.0)).alias("actual_spend"),
            F.sum(F.when(is_forecast, spend).otherwise(0.0)).alias("forecast_spend"),
        )
        .withColumn("total_spend", F.col("actual_spend") + F.col("forecast_spend"))
        .withColumn("previous_total", F.max("total_spend").over(previous_year_window))
    )


def provider_mix(spark: SparkSession, tables: Source) -> DataFrame:
    """Pivot published spend by provider, with one row per unit and month."""
    published_df = read_table(spark, tables, "published_forecast")
    csp, spend = F.col("csp"), F.col("spend")
    return (
        _deduplicate_published(published_df)
        .groupBy("fo_business_unit_id", "month")
        .agg(
            *(
                F.max(F.when(csp == provider, spend)).alias(f"{provider.lower()}_spend")
                for provider in _MAIN_PROVIDERS
            ),
            F.sum(F.when(~csp.isin(_MAIN_PROVIDERS), spend)).alias("other_spend"),
            F.sum(spend).alias("total_spend"),
            F.count("*").cast("int").alias("providers"),
            F.count_if("is_forecast").cast("int").alias("forecast_providers"),
        )
    )


def top_growth_units(spark: SparkSession, tables: Source, count: int = 10) -> DataFrame:
    """Return each provider's top units by forecast increase in monthly spend, excluding company-wide units."""
    published_df = read_table(spark, tables, "published_forecast")
    units_df = read_table(spark, tables, "business_units")

    month = F.col("month")
    is_forecast = F.col("is_forecast")
    # Spark applies the rank limit in every task before the shuffle, so a large provider does not cause skew.
    rank_window = Window.partitionBy("csp").orderBy(
        F.desc("increase"), "fo_business_unit_id"
    )
    top_units_df = (
        _deduplicate_published(published_df)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.max_by("spend", F.when(~is_forecast, month)).alias("last_actual"),
            F.max_by("spend", F.when(is_forecast, month)).alias("last_forecast"),
        )
        .dropna(subset=["last_actual", "last_forecast"])
        .withColumn(
            "increase", round_cents(F.col("last_forecast") - F.col("last_actual"))
        )
        .join(units_df.filter(F.col("is_all_bu")), "fo_business_unit_id", "left_anti")
        .withColumn("growth_rank", F.row_number().over(rank_window))
        .filter(F.col("growth_rank") <= count)
    )
    return top_units_df.join(units_df, "fo_business_unit_id", "left").select(
        "csp",
        "growth_rank",
        "fo_business_unit_id",
        "business_unit_name",
        "last_actual",
        "last_forecast",
        "increase",
    )
