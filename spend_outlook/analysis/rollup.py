"""Hierarchical spend rollups: totals per unit, contributions per member, and costs that no unit receives.

Line items are pre-aggregated per unit and month, so the fan-out join never processes individual line items.
The company total is treated as an additional member whose parents are the company-wide units. One equi-join
and one map-side aggregation then handle both kinds of unit.
"""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.columns import exact_sum, is_valid_month, month_start, month_text
from spend_outlook.joins import bucket_count, write_bucketed
from spend_outlook.providers import is_provider
from spend_outlook.ranking import with_preceding_sum
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Source
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder

log = logging.getLogger(__name__)

# Number of hash buckets for the payers of one bill. Each bucket is sorted independently.
_PAYER_SLOTS = 256

# Estimated number of provider-month totals per link in a batch of line items.
_TOTALS_PER_MEMBER = 20


def usable_charges(charges_df: DataFrame) -> DataFrame:
    """Keep line items with a provider and a valid month, uppercase ``csp`` and convert ``month`` to a date."""
    return charges_df.filter(
        F.col("csp").isNotNull() & is_valid_month(F.col("month"))
    ).withColumns({"csp": F.upper("csp"), "month": month_start(F.col("month"))})


def own_totals(charges_df: DataFrame, open_month: str | None = None) -> DataFrame:
    """Count and sum valid line items per provider, charged unit (``bu_id``) and month, excluding ``open_month``.

    Line items without a unit are kept under a null key. This is the only step that scans every line item. Map-side
    aggregation means that even a heavily skewed unit shuffles just one row per month from each task.
    """
    if open_month is not None:
        charges_df = charges_df.filter(F.col("month") != month_text(open_month))
    return (
        usable_charges(charges_df)
        .groupBy("csp", F.col("business_unit_id").alias("bu_id"), "month")
        .agg(F.count("*").alias("charges"), F.sum("cost").alias("cost"))
    )


def totals_by_stored_month(charges_df: DataFrame) -> DataFrame:
    """Aggregate like :func:`own_totals`, but by raw month value, valid or not. Apply ``usable_charges`` afterwards.

    This lets callers detect malformed months in the aggregates without rescanning the line items.
    """
    return (
        charges_df.filter(F.col("csp").isNotNull())
        .groupBy(
            F.upper("csp").alias("csp"),
            F.col("business_unit_id").alias("bu_id"),
            "month",
        )
        .agg(F.count("*").alias("charges"), F.sum("cost").alias("cost"))
    )


def is_receiving() -> Column:
    """Return a predicate for units that receive spend through the hierarchy: allocated and not company-wide."""
    return ~F.col("is_unallocated_bu") & ~F.col("is_all_bu").eqNullSafe(True)


def catalog_units(units_df: DataFrame) -> DataFrame:
    """Return the units in scope for a run (company-wide and receiving units) with their name and ``level``."""
    return units_df.filter(F.col("is_all_bu") | ~F.col("is_unallocated_bu")).select(
        F.col("fo_business_unit_id").alias("bu_id"),
        "business_unit_name",
        F.when(F.col("is_all_bu"), "TOTAL").otherwise("BU Level").alias("level"),
    )


def receiving_pairs(hierarchy_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Return distinct (root, member) pairs whose root is a receiving unit. Members need not exist in ``units_df``."""
    roots_df = units_df.filter(is_receiving()).select(
        F.col("fo_business_unit_id").alias("root_bu_id")
    )
    # Deduplicating after the join would rely on its partitioning, which would stop Spark from splitting a skewed root.
    pairs_df = (
        hierarchy_df.select("root_bu_id", "bu_id")
        .filter(F.col("bu_id").isNotNull())
        .distinct()
    )
    return pairs_df.join(roots_df, "root_bu_id", "left_semi")


def build_rollup_links(units_df: DataFrame, hierarchy_df: DataFrame) -> DataFrame:
    """Map each contributor (``giver``), a member or the whole company, to the units it rolls up to (``root_bu_id``).

    Pairs are not followed transitively, and a unit includes its own cost only if it is paired with itself.
    """
    member_links_df = receiving_pairs(hierarchy_df, units_df).select(
        "root_bu_id", _contributor_key(F.col("bu_id"))
    )
    return member_links_df.union(
        units_df.filter(F.col("is_all_bu")).select(
            "fo_business_unit_id", _contributor_key(None)
        )
    )


def write_bucketed_links(
    units_df: DataFrame, hierarchy_df: DataFrame, path: str
) -> DataFrame:
    """Materialize the rollup links as a bucketed table at a new path, for reuse across repeated rollups."""
    num_buckets = bucket_count(
        units_df.sparkSession, hierarchy_df.count() * _TOTALS_PER_MEMBER
    )
    return write_bucketed(
        build_rollup_links(units_df, hierarchy_df), ["giver"], num_buckets, path
    )


def _contributor_key(member: Column | None) -> Column:
    """Build the join key for a member or the company. The struct is never null, so a join adds no null filter on it."""
    member_id = F.lit(None) if member is None else member
    return F.struct(
        member_id.cast("long").alias("bu_id"), F.lit(member is None).alias("is_company")
    ).alias("giver")


def credits(
    own_totals_df: DataFrame, links_df: DataFrame, by: str = "csp"
) -> DataFrame:
    """Fan out each monthly total to every unit it rolls up to (``root_bu_id``).

    ``bu_id`` is the contributing member, or null for the company total.
    """
    # The member and company branches share one scan and shuffle of the line items only if both use ``own_totals_df``
    # identically. This filter stops the optimizer from merging it into the company aggregation.
    own_totals_df = own_totals_df.filter(F.col("charges") > 0)
    company_df = own_totals_df.groupBy(by, "month").agg(
        F.sum("charges").alias("charges"),
        F.sum("cost").alias("cost"),
        _contributor_key(None),
    )
    contributors_df = own_totals_df.select(
        "*", _contributor_key(F.col("bu_id"))
    ).unionByName(company_df, allowMissingColumns=True)
    return contributors_df.join(links_df, "giver").select(
        by, "root_bu_id", "bu_id", "month", "charges", "cost"
    )


def roll_up_totals(
    own_totals_df: DataFrame, links_df: DataFrame, by: str = "csp"
) -> DataFrame:
    """Roll up each unit's own monthly totals through the given links, keeping the same columns."""
    return (
        credits(own_totals_df, links_df, by)
        .groupBy(by, F.col("root_bu_id").alias("bu_id"), "month")
        .agg(F.sum("charges").alias("charges"), F.sum("cost").alias("cost"))
    )


def roll_up(
    own_totals_df: DataFrame,
    units_df: DataFrame,
    hierarchy_df: DataFrame,
    by: str = "csp",
) -> DataFrame:
    """Roll up each unit's own monthly totals to the catalog units, keeping the same columns."""
    return roll_up_totals(own_totals_df, build_rollup_links(units_df, hierarchy_df), by)


def monthly_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Return rolled-up monthly spend per provider and unit. Company-wide units include every cost exactly once."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")
    return (
        roll_up(own_totals(charges_df, open_month), units_df, hierarchy_df)
        .join(units_df, F.col("bu_id") == F.col("fo_business_unit_id"), "left")
        .select(
            "csp",
            "bu_id",
            "business_unit_name",
            "month",
            F.col("cost").cast("double").alias("monthly_spent"),
        )
    )


def unit_catalog(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """List the units in scope for a run with their level, history length and whether they are skipped."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")

    own_totals_df = own_totals(charges_df.filter(is_provider(provider)), open_month)
    month_counts_df = (
        roll_up(own_totals_df, units_df, hierarchy_df)
        .groupBy("bu_id")
        .agg(F.count("*").alias("month_count"))
    )
    return (
        catalog_units(units_df)
        .join(month_counts_df, "bu_id", "left")
        .fillna(0, ["month_count"])
        .withColumn(
            "is_long_history", F.col("month_count") >= DEFAULT_SETTINGS.min_history
        )
        .withColumn("is_skipped", F.col("month_count") == 0)
    )


def spend_reconciliation(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Split provider-month totals into allocated, unallocated and unmapped cost, and report cost no unit receives."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")

    allocation_flags_df = units_df.select(
        F.col("fo_business_unit_id").alias("bu_id"),
        F.col("is_unallocated_bu").eqNullSafe(False).alias("is_allocated"),
    )
    members_df = (
        receiving_pairs(hierarchy_df, units_df)
        .select("bu_id", F.lit(True).alias("is_received"))
        .distinct()
    )
    cost = F.col("cost")
    is_allocated = F.col("is_allocated")
    return (
        own_totals(charges_df, open_month)
        .join(allocation_flags_df, "bu_id", "left")
        .join(members_df, "bu_id", "left")
        .groupBy("csp", "month")
        .agg(
            exact_sum(cost).alias("total_cost"),
            exact_sum(F.when(is_allocated, cost)).alias("allocated_cost"),
            exact_sum(F.when(~is_allocated, cost)).alias("unallocated_cost"),
            exact_sum(F.when(is_allocated.isNull(), cost)).alias("unmapped_cost"),
            exact_sum(F.when(F.col("is_received").isNull(), cost)).alias(
                "total_only_cost"
            ),
        )
    )


def top_members(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH, count: int = 3
) -> DataFrame:
    """Return each unit's top members by cost over the last twelve closed months, along with the unit's total."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")

    in_trailing_year = F.col("month").between(
        month_text(open_month, -12), month_text(open_month, -1)
    )
    member_costs_df = (
        usable_charges(charges_df.filter(in_trailing_year))
        .groupBy("csp", F.col("business_unit_id").alias("bu_id"))
        .agg(exact_sum(F.col("cost")).alias("member_cost"))
        .join(receiving_pairs(hierarchy_df, units_df), "bu_id")
    )
    # A window sum would shuffle all members of a large root into one task. An aggregation avoids this skew, as does a
    # rank with a limit, which Spark applies in every task before the shuffle.
    root_keys = ["csp", "root_bu_id"]
    root_totals_df = member_costs_df.groupBy(*root_keys).agg(
        F.sum("member_cost").alias("root_cost")
    )
    rank_window = Window.partitionBy(*root_keys).orderBy(F.desc("member_cost"), "bu_id")
    return (
        member_costs_df.withColumn("member_rank", F.row_number().over(rank_window))
        .filter(F.col("member_rank") <= count)
        .join(root_totals_df, root_keys)
        .select(*root_keys, "member_rank", "bu_id", "member_cost", "root_cost")
    )


def allocate_shared_cost(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Allocate each bill's cost pool (unallocated and unmapped cost) to receiving units pro rata by their own cost.

    Only units with a positive own cost get a share. A pool with no such unit is logged and left unallocated. Each share
    is the difference between two rounded running totals, so the shares sum exactly to the pool.
    """
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    work_dir = scratch_folder(spark, "allocation")

    own_cost = F.coalesce(F.col("cost").cast("decimal(38,6)"), F.lit(0))
    is_payer = is_receiving().eqNullSafe(True)
    own_totals(charges_df, open_month).join(
        units_df, F.col("bu_id") == F.col("fo_business_unit_id"), "left"
    ).select(
        F.struct("csp", "month").alias("bill"),
        F.pmod(F.xxhash64("bu_id"), F.lit(_PAYER_SLOTS)).alias("slot"),
        "bu_id",
        own_cost.alias("own_cost"),
        is_payer.alias("is_payer"),
        F.when(is_payer & (own_cost > 0), own_cost).otherwise(0).alias("weight"),
    ).write.parquet(
        f"{work_dir}/own"
    )
    own_costs_df = spark.read.parquet(f"{work_dir}/own")

    own_costs_df.groupBy("bill").agg(
        exact_sum(F.when(~F.col("is_payer"), F.col("own_cost"))).alias("pool"),
        F.sum("weight").alias("all_weight"),
        F.collect_set("slot").alias("slots"),
    ).write.parquet(f"{work_dir}/pools")
    pools_df = spark.read.parquet(f"{work_dir}/pools")
    unallocated_pools_df = pools_df.filter(
        (F.col("all_weight") == 0) & (F.col("pool") != 0)
    ).select("bill.*", "pool")
    for row in unallocated_pools_df.toLocalIterator():
        log.warning(
            "No unit can share %s of %r in %s", row.pool, row.csp, f"{row.month:%Y%m}"
        )

    pool = F.col("pool")
    preceding_weight = F.col("weight_before")
    total_weight = F.col("all_weight")
    share = _prorate(pool, preceding_weight + F.col("weight"), total_weight) - _prorate(
        pool, preceding_weight, total_weight
    )
    return (
        with_preceding_sum(
            own_costs_df.filter(F.col("is_payer")),
            "weight",
            "bill",
            ["slot", "bu_id"],
            "weight_before",
        )
        .join(pools_df.withColumn("slot", F.explode("slots")), ["bill", "slot"])
        .withColumn("shared_cost", F.when(F.col("weight") > 0, share).otherwise(0))
        .withColumn("total_cost", F.col("own_cost") + F.col("shared_cost"))
        .select(
            "bill.csp", "bu_id", "bill.month", "own_cost", "shared_cost", "total_cost"
        )
    )


def _prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight`` truncated to six decimal places. Requires ``weight <= total_weight``.

    Multiplying two large amounts would overflow the decimal type, so this uses long division on integer millionths,
    with the amount split into two base-10^12 digits.
    """
    amount, weight, total_weight = (
        (value * 10**6).cast("decimal(38,0)")
        for value in (amount, weight, total_weight)
    )
    base = F.lit(Decimal(10**12))
    high = F.call_function("div", amount, base) * weight
    low = high % total_weight * base + amount % base * weight
    millionths = F.call_function("div", high, total_weight) * base + F.call_function(
        "div", low, total_weight
    )
    return (millionths * F.lit(Decimal("0.000001"))).cast("decimal(38,6)")
