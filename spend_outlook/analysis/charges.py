"""Data quality, arrival lag and distribution metrics for individual charges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.analysis.rollup import usable_charges
from spend_outlook.columns import (
    exact_sum,
    format_month,
    is_valid_month,
    month_text,
    months_apart,
)
from spend_outlook.schemas import CHARGE_KEY_COLUMNS
from spend_outlook.settings import OPEN_MONTH, Source
from spend_outlook.sources import read_costs, read_table

# A quantile's relative rank error within its group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With 2^14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
_SKETCH_BITS = 14


def charge_quality(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Count the charges per provider that the forecast drops, cannot attribute, or handles in a non-obvious way."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")

    unit_id = F.col("business_unit_id")
    month = F.col("month")
    cost = F.col("cost")
    checks = {
        "null_month": month.isNull(),
        "malformed_month": ~is_valid_month(month),
        "open_month": month == month_text(open_month),
        "future_month": (month > open_month) & is_valid_month(month),
        "null_cost": cost.isNull(),
        "credits": cost < 0,
    }
    # Pre-aggregate by unit so the business_units join runs on unit counts rather than individual charges.
    unit_counts = charges.groupBy(
        F.coalesce(F.upper("csp"), F.lit("(none)")).alias("csp"), unit_id
    ).agg(
        F.count("*").alias("charges"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    is_unlisted = unit_id.isNotNull() & F.col("fo_business_unit_id").isNull()
    return (
        unit_counts.join(units, unit_id == F.col("fo_business_unit_id"), "left")
        .groupBy("csp")
        .agg(
            F.sum("charges").alias("charges"),
            F.sum(F.when(unit_id.isNull(), F.col("charges")).otherwise(0)).alias(
                "null_unit"
            ),
            F.sum(F.when(is_unlisted, F.col("charges")).otherwise(0)).alias(
                "unlisted_unit"
            ),
            *(F.sum(name).alias(name) for name in checks),
        )
    )


def repeated_charge_impact(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Measure how much duplicate charges inflate each provider's monthly total."""
    charges = read_table(spark, tables, "chargeback")
    delivery_counts = (
        charges.filter(F.col("month") != month_text(open_month))
        .groupBy(*CHARGE_KEY_COLUMNS)
        .count()
    )
    return (
        usable_charges(delivery_counts)
        .groupBy("csp", "month")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("charges"),
            exact_sum(F.col("cost") * F.col("count")).alias("billed_cost"),
            exact_sum(F.col("cost") * (F.col("count") - 1)).alias("extra_cost"),
        )
    )


def late_charge_lag(spark: SparkSession, tables: Source) -> DataFrame:
    """Compute each billing month's cumulative cost by arrival lag, to show when the month's data is complete."""
    charges = read_table(spark, tables, "chargeback")
    month_window = Window.partitionBy("csp", "month")
    final_cost = F.sum("cost").over(month_window)
    return (
        usable_charges(charges)
        .groupBy(
            "csp",
            "month",
            months_apart(F.col("month"), F.col("loaded_at")).alias("lag_months"),
        )
        .agg(F.count("*").alias("charges"), exact_sum(F.col("cost")).alias("cost"))
        .withColumn(
            "known_cost", F.sum("cost").over(month_window.orderBy("lag_months"))
        )
        .withColumn(
            "known_share",
            F.try_divide(F.col("known_cost").cast("double"), final_cost.cast("double")),
        )
    )


def approx_charge_quartiles(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of charge cost per provider and month, to spot billing anomalies."""
    charges = read_costs(spark, tables)
    percentiles = {"q1": 0.25, "median_cost": 0.5, "q3": 0.75, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.col("cost").cast("double"), list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        usable_charges(
            charges.filter(
                (F.col("month") != month_text(open_month)) & F.col("cost").isNotNull()
            )
        )
        .groupBy("csp", "month")
        .agg(F.count("*").alias("charges"), quantiles.alias("quantiles"))
        .select(
            "csp",
            "month",
            "charges",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def approx_active_units(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Estimate the number of distinct units each provider bills per month, per year and overall.

    Each charge is added only to its month's HyperLogLog sketch; longer periods are unions of the monthly sketches.
    """
    charges = read_costs(spark, tables)
    unit_charges = charges.filter(
        (F.col("month") != month_text(open_month))
        & F.col("business_unit_id").isNotNull()
    )
    periods = F.array(
        format_month(F.col("month")), F.year("month").cast("string"), F.lit("all")
    )
    return (
        usable_charges(unit_charges)
        .groupBy("csp", "month")
        .agg(
            F.count("*").alias("charges"),
            F.hll_sketch_agg("business_unit_id", _SKETCH_BITS).alias("units"),
        )
        .withColumn("period_label", F.explode(periods))
        .groupBy("csp", "period_label")
        .agg(
            F.sum("charges").alias("charges"),
            F.hll_sketch_estimate(F.hll_union_agg("units")).alias("active_units"),
        )
    )


def approx_heavy_units(
    spark: SparkSession, tables: Source, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: units that account for at least ``1 / one_in`` of a provider's charge count.

    No sketch is needed: per-unit counts are partially aggregated before the shuffle, so the exact result is as cheap.
    """
    charges = read_costs(spark, tables)
    unit_counts = (
        charges.select(
            F.upper("csp").alias("csp"), F.col("business_unit_id").alias("bu_id")
        )
        .filter(F.col("csp").isNotNull() & F.col("bu_id").isNotNull())
        .groupBy("csp", "bu_id")
        .agg(F.count("*").alias("charges"))
    )
    provider_counts = unit_counts.groupBy("csp").agg(
        F.sum("charges").alias("provider_charges")
    )
    # At most ``one_in`` units per provider can meet the threshold, and Spark applies the rank limit before the shuffle.
    rank_window = Window.partitionBy("csp").orderBy(F.desc("charges"), "bu_id")
    return (
        unit_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= one_in)
        .join(provider_counts, "csp")
        .filter(F.col("charges") * one_in >= F.col("provider_charges"))
        .drop("place")
    )
