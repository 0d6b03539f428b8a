"""Preflight checks, dry-run diagnostics and point-in-time replays for forecast runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.models import (
    fit_series,
    explode_forecast,
    published_rows,
    with_guarded_forecast,
)
from spend_outlook.analysis.rollup import (
    catalog_units,
    own_totals,
    roll_up,
    totals_by_stored_month,
    usable_charges,
)
from spend_outlook.analysis.series import (
    SERIES_KEYS,
    clip_long_series,
    pack_series,
    series_spans,
)
from spend_outlook.columns import (
    array_sum,
    finite_or_null,
    first_day,
    format_month,
    is_valid_month,
    month_text,
    months_apart,
    round_cents,
)
from spend_outlook.providers import is_provider
from spend_outlook.settings import (
    OPEN_MONTH,
    REFIT_IDLE_SETTINGS,
    DEFAULT_SETTINGS,
    ForecastSettings,
    Source,
)
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder


def run_preflight(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Check, per provider, whether the forecast job and the report would pass validation."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    # Materialise the totals so the charges are scanned once. Only counts are needed, so the cost column is not read.
    path = scratch_folder(spark, "preflight")
    totals = totals_by_stored_month(charges.withColumn("cost", F.lit(0)))
    totals.write.parquet(path)
    totals = spark.read.schema(totals.schema).parquet(path)

    provider = F.upper("csp").alias("csp")
    is_valid = is_valid_month(F.col("month"))
    is_closed = F.col("month") != month_text(open_month)
    charge_counts = totals.groupBy("csp").agg(
        F.sum(F.when(is_valid & is_closed, F.col("charges"))).alias("usable_charges"),
        F.sum(F.when(~is_valid, F.col("charges"))).alias("malformed_charges"),
    )
    monthly = roll_up(usable_charges(totals.filter(is_closed)), units, hierarchy)
    forecast_check = (
        F.when(F.col("malformed_charges") > 0, "malformed_month")
        .when(F.col("monthly_rows") == 0, "no_spend")
        .otherwise("ok")
    )
    return (
        charge_counts.join(
            monthly.groupBy("csp").agg(F.count("*").alias("monthly_rows")),
            "csp",
            "left",
        )
        .join(
            published.groupBy(provider).agg(F.count("*").alias("published_rows")),
            "csp",
            "full",
        )
        .filter(F.col("csp").isNotNull())
        .fillna(0)
        .withColumn("catalog_units", catalog_units(units).select(F.count("*")).scalar())
        .withColumns(
            {
                "forecast_check": forecast_check,
                "can_report": F.col("published_rows") > 0,
            }
        )
    )


def run_count_aggregates(settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    """Return aggregates over series or series spans that count a run's input and output rows and units."""
    return [
        F.sum("observed_months").alias("monthly_rows"),
        F.count("*").alias("units_with_costs"),
        F.count_if(F.col("observed_months") >= settings.min_history).alias(
            "long_units"
        ),
        F.sum(F.col("filled_months") + settings.horizon).alias("output_rows"),
    ]


def run_summary(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Count the rows and units at each stage of a run, per provider."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    spans = series_spans(roll_up(own_totals(charges, open_month), units, hierarchy))
    return (
        spans.groupBy("csp")
        .agg(*run_count_aggregates())
        .join(published.groupBy("csp").count(), "csp", "left")
        .withColumn("catalog_units", catalog_units(units).select(F.count("*")).scalar())
        .select(
            "csp",
            "monthly_rows",
            "units_with_costs",
            "long_units",
            "catalog_units",
            (F.col("catalog_units") - F.col("units_with_costs")).alias("skipped_units"),
            "output_rows",
            F.coalesce("count", F.lit(0)).alias("replaced_rows"),
        )
    )


def model_routing(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the model the job selects for each series, with the total and minimum of its forecast."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    return fit_series(
        roll_up(own_totals(charges, open_month), units, hierarchy)
    ).select(
        *SERIES_KEYS,
        "observed_months",
        "filled_months",
        "model",
        array_sum(F.col("forecast")).alias("forecast_total"),
        F.array_min("forecast").alias("lowest_forecast"),
    )


def misdated_horizons(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Find series whose forecast does not start in the open month, because they are dormant or have prepayments."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    months_behind = months_apart(F.col("last_month"), F.lit(first_day(open_month, -1)))
    return (
        series_spans(roll_up(own_totals(charges, open_month), units, hierarchy))
        .filter(months_behind != 0)
        .select(
            *SERIES_KEYS,
            F.when(months_behind > 0, "dormant")
            .otherwise("future_dated")
            .alias("reason"),
            "last_month",
            F.add_months("last_month", 1).alias("first_forecast_month"),
            F.add_months("last_month", DEFAULT_SETTINGS.horizon).alias(
                "last_forecast_month"
            ),
            F.least(
                F.greatest(months_behind, F.lit(0)), F.lit(DEFAULT_SETTINGS.horizon)
            ).alias("past_months"),
        )
    )


def forecast_revision(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Diff the output of a new run against the published table, per unit and month."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    join_keys = ["fo_business_unit_id", "year_month"]
    old_rows = (
        published.filter(F.col("csp") == provider.upper())
        .groupBy(*join_keys)
        .agg(
            F.max(finite_or_null(F.col("spend"))).alias("old_spend"),
            F.bool_or("forecast_flag").alias("was_forecast"),
        )
    )
    direct_totals = own_totals(charges.filter(is_provider(provider)), open_month)
    new_rows = published_rows(
        fit_series(roll_up(direct_totals, units, hierarchy))
    ).withColumnRenamed("spend", "new_spend")
    revision = (
        F.when(F.col("was_forecast").isNull(), "added")
        .when(F.col("forecast_flag").isNull(), "removed")
        .when(F.col("was_forecast") & ~F.col("forecast_flag"), "realised")
        .when(F.abs(F.col("new_spend") - F.col("old_spend")) < 0.005, "same")
        .otherwise("changed")
    )
    return old_rows.join(new_rows, join_keys, "full").select(
        *join_keys, "old_spend", "new_spend", revision.alias("revision")
    )


def idle_refit_difference(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the forecasts that differ between the main and scheduled jobs, such as negative ones for idle units."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    # The jobs differ only on long series with trailing zeros. Filtering before clipping is safe: clipping reduces a
    # value to zero only when it zeroes the whole series, and both jobs agree on such series.
    series = pack_series(roll_up(own_totals(charges, open_month), units, hierarchy))
    is_idle = (F.col("observed_months") >= DEFAULT_SETTINGS.min_history) & (
        F.element_at("spend", -1) == 0
    )
    cleaned = clip_long_series(series.filter(is_idle))
    idle_refit = with_guarded_forecast(cleaned, REFIT_IDLE_SETTINGS).select(
        *cleaned.columns, F.col("forecast").alias("idle_forecast")
    )
    return (
        explode_forecast(with_guarded_forecast(idle_refit, DEFAULT_SETTINGS))
        .select(
            "csp",
            F.col("bu_id").alias("fo_business_unit_id"),
            format_month(F.col("month")).alias("year_month"),
            round_cents(F.col("forecast")).alias("standard_spend"),
            round_cents(F.get("idle_forecast", "step")).alias("idle_spend"),
        )
        .filter(~F.col("standard_spend").eqNullSafe(F.col("idle_spend")))
    )


def forecast_as_of(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    run_months: Sequence[str] = ("202510", "202601", "202604"),
    run_day: int = 5,
) -> DataFrame:
    """Replay point-in-time forecasts as of ``run_day`` of earlier months, using only the costs loaded by then.

    All replays share one scan. Each charge is aggregated under the first run it was visible to, and only those
    aggregates are replicated for the later runs.
    """
    charges = read_table(spark, tables, "chargeback")
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    runs = sorted({first_day(month) for month in run_months})
    loaded_before = {
        run: F.col("loaded_at") < F.lit(run.replace(day=run_day)).cast("timestamp_ntz")
        for run in runs
    }
    first_run = F.coalesce(*(F.when(loaded_before[run], F.lit(run)) for run in runs))
    as_of_totals = (
        usable_charges(charges.filter(is_provider(provider) & loaded_before[runs[-1]]))
        .groupBy(
            first_run.alias("first_run"),
            F.col("business_unit_id").alias("bu_id"),
            "month",
        )
        .agg(F.count("*").alias("charges"), F.sum("cost").alias("cost"))
        .withColumn("run", F.explode(F.lit(runs)))
        .filter((F.col("run") >= F.col("first_run")) & (F.col("month") != F.col("run")))
        .drop("first_run")
    )
    return explode_forecast(
        fit_series(roll_up(as_of_totals, units, hierarchy, by="run"), ["run", "bu_id"])
    ).select(
        format_month(F.col("run")).alias("run_month"),
        F.col("bu_id").alias("fo_business_unit_id"),
        format_month(F.col("month")).alias("year_month"),
        round_cents(F.col("forecast")).alias("spend"),
    )
