"""Expose the intermediate stages of the forecast job and its report for tracing data lineage.

Each query returns the output of one stage. The queries reuse the job's own transformations and are listed in
execution order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis import models, rollup, series
from spend_outlook.analysis.published import normalize_published
from spend_outlook.analysis.rollup import (
    catalog_units,
    build_rollup_links,
    credits,
    is_receiving,
    own_totals,
    roll_up,
)
from spend_outlook.analysis.series import SERIES_KEYS, own_series
from spend_outlook.columns import (
    format_month,
    is_valid_month,
    month_start,
    month_text,
    round_cents,
)
from spend_outlook.errors import NoRowsError
from spend_outlook.jobs.forecast import PREVIEW_ROWS
from spend_outlook.jobs.loading import parse_delivery
from spend_outlook.jobs.reports import MONTH_LABEL, dollar_label, unit_title
from spend_outlook.joins import where_not_in
from spend_outlook.providers import is_provider
from spend_outlook.ranking import number_rows
from spend_outlook.schemas import STAGED_CHARGES_SCHEMA
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Source
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder

# Ingestion


def cost_lines(spark: SparkSession, tables: Source) -> DataFrame:
    """Read the cost lines with their declared schema. Costs keep their stored precision."""
    return read_table(spark, tables, "chargeback")


def unit_register(spark: SparkSession, tables: Source) -> DataFrame:
    """Read the business units with their declared schema."""
    return read_table(spark, tables, "business_units")


def hierarchy_rows(spark: SparkSession, tables: Source) -> DataFrame:
    """Read the raw hierarchy pairs."""
    return read_table(spark, tables, "bu_hierarchy")


def published_table(spark: SparkSession, tables: Source) -> DataFrame:
    """Read the published rows, converting NaN and infinite spend to null."""
    return read_table(spark, tables, "published_forecast")


def typed_lines(spark: SparkSession, tables: Source) -> DataFrame:
    """Cast raw staged charges to the cost table's types. Unparseable costs become null."""
    staged_df = read_table(spark, tables, "staged_charges")
    return parse_delivery(staged_df).select(*STAGED_CHARGES_SCHEMA.names)


def provider_lines(
    spark: SparkSession, tables: Source, provider: str = "aws"
) -> DataFrame:
    """Filter the cost lines to one provider, matching on its normalized name."""
    return cost_lines(spark, tables).filter(is_provider(provider))


def lines_outside_open_month(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Filter out cost lines in the open month. Lines with a null month are also dropped."""
    return cost_lines(spark, tables).filter(F.col("month") != month_text(open_month))


def billing_dates(spark: SparkSession, tables: Source) -> DataFrame:
    """Return each cost line's raw month and its parsed date, which is null for an invalid month."""
    parsed_month = F.when(is_valid_month(F.col("month")), month_start(F.col("month")))
    return cost_lines(spark, tables).select(
        "charge_id", "month", parsed_month.alias("month_start")
    )


# Rollup


def unit_roles(spark: SparkSession, tables: Source) -> DataFrame:
    """Return the units that receive spend, with their role: hierarchy rollup or company-wide total."""
    role = F.when(F.col("is_all_bu"), "total").when(is_receiving(), "receiving")
    units_df = unit_register(spark, tables).filter(role.isNotNull())
    return units_df.select(
        F.col("fo_business_unit_id").alias("bu_id"), role.alias("role")
    )


def hierarchy_pairs(spark: SparkSession, tables: Source) -> DataFrame:
    """Drop hierarchy pairs containing nulls and deduplicate the rest to avoid double-counting costs."""
    return hierarchy_rows(spark, tables).dropna().distinct()


def pairs_below_totals(spark: SparkSession, tables: Source) -> DataFrame:
    """Return the distinct pairs, excluding those rooted at company-wide units, whose spend bypasses the hierarchy.

    As with SQL ``NOT IN``, a company-wide unit with a null ID makes the result empty. The job rejects such input.
    """
    company_units_df = (
        unit_register(spark, tables)
        .filter(F.col("is_all_bu"))
        .select("fo_business_unit_id")
    )
    return where_not_in(hierarchy_pairs(spark, tables), "root_bu_id", company_units_df)


def member_credits(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each member's monthly total, with one row per receiving unit that it rolls up to."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    return credits(
        direct_spend_df,
        build_rollup_links(
            unit_register(spark, tables).filter(is_receiving()),
            hierarchy_rows(spark, tables),
        ),
    )


def named_member_credits(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Join each member's attributed spend to the name of the receiving unit."""
    units_df = unit_register(spark, tables)
    unit_names_df = units_df.select(
        F.col("fo_business_unit_id").alias("root_bu_id"), "business_unit_name"
    )
    return member_credits(spark, tables, open_month).join(
        unit_names_df, "root_bu_id", "left"
    )


def company_credits(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each provider's monthly total, with one row per company-wide unit."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    company_units_df = unit_register(spark, tables).filter(F.col("is_all_bu"))
    return credits(
        direct_spend_df,
        build_rollup_links(company_units_df, hierarchy_rows(spark, tables)),
    ).drop("bu_id")


def receiving_unit_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Aggregate monthly spend for the units that receive it through the hierarchy."""
    return (
        member_credits(spark, tables, open_month)
        .groupBy("csp", F.col("root_bu_id").alias("bu_id"), "month")
        .agg(F.sum("cost").cast("double").alias("monthly_spent"))
    )


def company_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return monthly spend for the company-wide units, including unallocated and unmapped costs."""
    return company_credits(spark, tables, open_month).select(
        "csp",
        F.col("root_bu_id").alias("bu_id"),
        "month",
        F.col("cost").cast("double").alias("monthly_spent"),
    )


def checked_monthly_spend(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Return one provider's monthly spend. Raise ``NoRowsError`` if there is no spend or no unit to receive it."""
    units_df = unit_register(spark, tables)
    path = scratch_folder(spark, "monthly-spend")
    if catalog_units(units_df).isEmpty():
        raise NoRowsError("Found no unit to forecast for")
    direct_spend_df = own_totals(provider_lines(spark, tables, provider), open_month)
    roll_up(direct_spend_df, units_df, hierarchy_rows(spark, tables)).write.parquet(
        path
    )
    monthly_df = spark.read.parquet(path)
    if monthly_df.isEmpty():
        raise NoRowsError("Found no monthly spend to forecast")
    return monthly_df


def ordered_monthly_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return all monthly spend, sorted and numbered by provider, unit and month."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    monthly_df = roll_up(
        direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
    )
    numbered_df, _ = number_rows(monthly_df, [*SERIES_KEYS, "month"], "row_no")
    return numbered_df


# History classification


def observed_month_counts(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Count the months with at least one charge for each provider and catalog unit."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    monthly_df = roll_up(
        direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
    )
    return series.series_spans(monthly_df).select(*SERIES_KEYS, "observed_months")


def history_classes(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Flag whether each series has enough observed months for exponential smoothing."""
    is_long_history = F.col("observed_months") >= DEFAULT_SETTINGS.min_history
    return observed_month_counts(spark, tables, open_month).withColumn(
        "is_long_history", is_long_history
    )


def catalog_history(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Return each catalog unit's history class. Units without costs are classified as short-history."""
    return rollup.unit_catalog(spark, tables, provider, open_month).drop(
        "month_count", "is_skipped"
    )


def billed_units(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Return the catalog units that have spend and therefore get a forecast."""
    direct_spend_df = own_totals(provider_lines(spark, tables, provider), open_month)
    units_df = unit_register(spark, tables)
    billed_ids_df = (
        roll_up(direct_spend_df, units_df, hierarchy_rows(spark, tables))
        .select("bu_id")
        .distinct()
    )
    return catalog_units(units_df).join(billed_ids_df, "bu_id", "left_semi")


# Cleaning and model fitting on each unit's direct spend


def month_positions(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each month's index in its gap-filled series, used as x in the linear regression."""
    return series.fill_month_gaps(spark, tables, open_month).select(
        *SERIES_KEYS, "month", "month_index"
    )


def zero_filled_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Fill missing amounts in each series with 0. Credits remain negative."""
    filled_df = series.fill_month_gaps(spark, tables, open_month)
    return filled_df.select(
        *SERIES_KEYS, "month", F.coalesce("billed", F.lit(0.0)).alias("spend")
    )


def non_negative_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Clip negative spend in each series to 0 and flag the affected months."""
    filled_df = series.fill_month_gaps(spark, tables, open_month)
    return filled_df.select(
        *SERIES_KEYS,
        "month",
        "spend",
        (F.col("billed") < 0).eqNullSafe(True).alias("was_negative")
    )


def series_quartiles(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compute the exact quartiles of each series, which determine its outlier bounds."""
    series_df = own_series(read_costs(spark, tables), open_month)
    return series_df.withColumn("box", series.quartiles(F.col("spend"))).select(
        *SERIES_KEYS, "box.*"
    )


def latest_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each series' last month and the spend in that month."""
    return series.recent_trend(spark, tables, open_month).select(
        *SERIES_KEYS, "last_month", "last_spend"
    )


def recent_means(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each series' trailing three-month mean, the baseline for checking its forecast."""
    return series.recent_trend(spark, tables, open_month).select(
        *SERIES_KEYS, "recent_mean"
    )


def mean_changes(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each series' mean month-over-month change."""
    return series.recent_trend(spark, tables, open_month).select(
        *SERIES_KEYS, "mean_change"
    )


def first_fit_summary(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the mean and minimum of the initial damped forecast for each long-history series."""
    return models.detect_collapse(spark, tables, open_month).select(
        *SERIES_KEYS, "forecast_mean", "forecast_min"
    )


def log_scaled_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each series' log-transformed spend, as used for refitting, and its inverse transform."""
    return series.fill_month_gaps(spark, tables, open_month).select(
        *SERIES_KEYS,
        "month",
        F.log1p("spend").alias("log_spend"),
        F.expm1(F.log1p("spend")).alias("restored_spend")
    )


def floored_refits(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the refitted forecasts before and after the floor is applied."""
    forecast_df = models.with_guarded_forecast(
        own_series(read_costs(spark, tables), open_month, DEFAULT_SETTINGS.min_history)
    )
    refit = F.when(
        F.col("is_collapsed"),
        models.damped_log_forecast(F.col("spend"), DEFAULT_SETTINGS),
    )
    floored = F.get("forecast", "step").alias("forecast")
    steps_df = forecast_df.select("*", F.posexplode(refit).alias("step", "refit"))
    return steps_df.select(
        *SERIES_KEYS,
        (F.col("step") + 1).alias("horizon"),
        "refit",
        "floor_value",
        floored
    )


# Output assembly


def horizon_months(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Generate the twelve forecast months following each series' last month, without fitting a model."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    spans_df = series.series_spans(
        roll_up(
            direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
        )
    )
    steps_df = spans_df.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(DEFAULT_SETTINGS.horizon)))
    )
    return steps_df.select(
        *SERIES_KEYS, "horizon", F.add_months("last_month", "horizon").alias("month")
    )


def horizon_labels(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the forecast months with ``year_month`` formatted as in the published table."""
    return horizon_months(spark, tables, open_month).withColumn(
        "year_month", format_month(F.col("month"))
    )


def outlook_by_model(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the history and forecast rows of all series, each labelled with its model."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    fitted_df = models.fit_series(
        roll_up(
            direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
        )
    )
    return models.explode_history_and_forecast(fitted_df, [*SERIES_KEYS, "model"])


def outlook(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return each series' cleaned history and its forecast, before rounding."""
    return outlook_by_model(spark, tables, open_month).drop("model")


def zero_outlooks(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the all-zero outlooks of long-history series that have never had positive spend."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    series_df = series.pack_series(
        roll_up(
            direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
        )
    )
    never_billed = F.coalesce(F.array_max("billed"), F.lit(0.0)) <= 0
    zero_series_df = series_df.filter(
        (F.col("observed_months") >= DEFAULT_SETTINGS.min_history) & never_billed
    )
    return models.explode_history_and_forecast(
        models.with_routed_forecast(zero_series_df)
    )


def rounded_outlook(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the outlook with ``rounded_spend``, the amount rounded to whole cents for publishing."""
    return outlook(spark, tables, open_month).withColumn(
        "rounded_spend", round_cents(F.col("spend"))
    )


def output_rows(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the rows that a run over all providers would publish."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    monthly_df = roll_up(
        direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
    )
    return models.published_rows(models.fit_series(monthly_df))


def first_output_rows(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return the five preview rows that a run logs, fitting only the first five series, which contain them."""
    direct_spend_df = own_totals(read_costs(spark, tables), open_month)
    series_df = series.pack_series(
        roll_up(
            direct_spend_df, unit_register(spark, tables), hierarchy_rows(spark, tables)
        )
    )
    # Materialize the limited series; in a single plan, the optimizer would move model fitting ahead of the limit.
    path = scratch_folder(spark, "first-series")
    series_df.orderBy(*SERIES_KEYS).limit(PREVIEW_ROWS).write.parquet(path)
    fitted_df = models.with_routed_forecast(
        series.clip_long_series(spark.read.parquet(path))
    )
    return (
        models.published_rows(fitted_df)
        .orderBy("csp", "fo_business_unit_id", "year_month")
        .limit(PREVIEW_ROWS)
    )


# Reporting


def named_published_rows(spark: SparkSession, tables: Source) -> DataFrame:
    """Left join the published rows to unit names. The name is null for units no longer in ``business_units``."""
    unit_names_df = unit_register(spark, tables).select(
        "fo_business_unit_id", "business_unit_name"
    )
    return published_table(spark, tables).join(
        unit_names_df, "fo_business_unit_id", "left"
    )


def actual_and_forecast_lines(spark: SparkSession, tables: Source) -> DataFrame:
    """Split published spend into actual and forecast chart series. The flag identifies the series if spend is null."""
    return normalize_published(published_table(spark, tables)).select(
        "csp",
        "fo_business_unit_id",
        "month",
        "forecast_flag",
        F.when(~F.col("forecast_flag"), F.col("spend")).alias("actual_spend"),
        F.when(F.col("forecast_flag"), F.col("spend")).alias("forecast_spend"),
    )


def chart_labels(spark: SparkSession, tables: Source) -> DataFrame:
    """Return the formatted chart title, month label and spend label for each published row."""
    return normalize_published(named_published_rows(spark, tables)).select(
        "csp",
        "fo_business_unit_id",
        unit_title().alias("title"),
        F.date_format("month", MONTH_LABEL).alias("month_label"),
        dollar_label(F.col("spend")).alias("spend_label"),
    )
