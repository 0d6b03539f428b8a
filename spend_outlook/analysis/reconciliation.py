"""Hierarchical forecast reconciliation: measure and correct inconsistencies between independently fitted series.

Every unit has a forecast of its own costs, and every catalog unit has a forecast of its rolled-up costs. Reconciliation
adjusts the own-cost forecasts so that they, and their sums per receiving unit, stay as close as possible to the base
forecasts while remaining non-negative. The objective is weighted least squares: each squared adjustment is divided by
the scale of its series, so discrepancies are distributed in proportion to scale (Wickramasuriya, Turlach and Hyndman,
"Optimal non-negative forecast reconciliation", 2020).

The hierarchy need not be a tree, so the solver uses projected gradient descent with momentum. No matrix is built: each
iteration is one rollup and one join back to the members, for all providers and months at once. The number of
iterations depends on how many ancestors a unit has, not on the size of the hierarchy.

The solver starts with the optimized gradient method (OGM): each member uses the momentum and over-relaxation that would
be optimal if all members had its depth (Kim and Fessler, "Adaptive Restart of the Optimized Gradient Method for Convex
Optimization", 2018), so a few deep branches don't slow the rest. This is not guaranteed to converge. A provider that
lags behind the convergence rate of Nesterov's method falls back to that method, which is guaranteed to converge.
"""

import logging
import math
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.analysis.models import (
    fit_series,
    explode_forecast,
    with_routed_forecast,
)
from spend_outlook.analysis.rollup import (
    catalog_units,
    is_receiving,
    own_totals,
    receiving_pairs,
    roll_up,
)
from spend_outlook.analysis.series import SERIES_KEYS, clip_long_series, pack_series
from spend_outlook.columns import (
    array_mean,
    array_sum,
    finite_or_null,
    first_day,
    month_text,
    months_apart,
)
from spend_outlook.errors import SpendOutlookError
from spend_outlook.joins import bucket_count, write_bucketed
from spend_outlook.schemas import collect_providers
from spend_outlook.settings import (
    OPEN_MONTH,
    REFIT_IDLE_SETTINGS,
    Source,
    clone_session,
)
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder, temporary_folder

log = logging.getLogger(__name__)

# Minimum scale of one cent, so that even an all-zero forecast has a nonzero scale.
_MIN_SCALE = 0.01

# Salt the links of roots with more members than this, to spread them across several tasks.
_MEMBERS_PER_SALT = 100_000

# Approximate workload of a series in plain rows: it has several links, each carrying a 12-month forecast.
_ROWS_PER_SERIES = 10

# Updates smaller than this fraction of a series are treated as rounding error.
_EPSILON = 1e-12

# Use sort-merge joins on sorted buckets without another shuffle or sort.
_BUCKETED_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
    "spark.sql.requireAllClusterKeysForCoPartition": False,
}

_MEMBER_KEYS = ["family", "member"]


def forecast_bottom_up(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compare each receiving unit's direct forecast with the sum of its members' own-cost forecasts, by month."""
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")

    path = scratch_folder(spark, "own-totals")
    own_totals(
        charges_df.filter(F.col("business_unit_id").isNotNull()), open_month
    ).write.parquet(path)
    own_totals_df = spark.read.parquet(path)

    direct_df = explode_forecast(
        fit_series(
            roll_up(own_totals_df, units_df.filter(is_receiving()), hierarchy_df)
        )
    )
    # Join members to their roots while each forecast is still one row, and explode only for the aggregation.
    member_forecasts_df = fit_series(own_totals_df).select(
        *SERIES_KEYS, "last_month", "forecast"
    )
    bottom_up_df = (
        explode_forecast(
            member_forecasts_df.join(receiving_pairs(hierarchy_df, units_df), "bu_id")
        )
        .groupBy("csp", F.col("root_bu_id").alias("bu_id"), "month")
        .agg(
            F.sum("forecast").alias("bottom_up_forecast"), F.count("*").alias("members")
        )
    )
    return (
        direct_df.join(bottom_up_df, [*SERIES_KEYS, "month"], "left")
        .select(
            *SERIES_KEYS,
            "month",
            F.col("forecast").alias("direct_forecast"),
            "bottom_up_forecast",
            "members",
        )
        .fillna(0, ["bottom_up_forecast", "members"])
    )


def forecast_reconciled(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    tolerance: float = 3e-3,
) -> DataFrame:
    """Return twelve months of forecasts from the open month, minimally adjusted to add up across the hierarchy.

    Rows at level ``Own`` forecast costs charged directly to a unit; a null unit represents charges without one.
    After reconciliation, a ``BU Level`` row is the sum of its members' ``Own`` rows, and a ``TOTAL`` row is the sum of
    all ``Own`` rows. The sums are exact and all values are non-negative regardless of ``tolerance``, which is the
    stopping threshold relative to the initial residual and only controls how close the result is to the optimum.

    Reconciliation requires all forecasts to cover the same months. Prepayments are therefore excluded, and dormant
    series are zero-padded through the last closed month and refitted like any other idle series.
    """
    charges_df = read_costs(spark, tables)
    units_df = read_table(spark, tables, "business_units")
    hierarchy_df = read_table(spark, tables, "bu_hierarchy")
    last_closed_month = F.lit(first_day(open_month, -1))
    output_path = scratch_folder(spark, "reconciled")

    with temporary_folder(spark, "reconcile") as work_dir:
        own_totals(
            charges_df.filter(F.col("month") < month_text(open_month))
        ).write.parquet(f"{work_dir}/own")
        own_totals_df = spark.read.parquet(f"{work_dir}/own")
        rolled_up_df = roll_up(own_totals_df, units_df, hierarchy_df).join(
            catalog_units(units_df).select("bu_id", "level"), "bu_id"
        )
        series_df = pack_series(
            own_totals_df.withColumn("level", F.lit("Own")).unionByName(rolled_up_df),
            ["level", *SERIES_KEYS],
        )

        zero_padding = F.array_repeat(
            F.lit(0.0), months_apart(F.col("last_month"), last_closed_month)
        )
        aligned_df = clip_long_series(series_df).withColumn(
            "spend", F.concat("spend", zero_padding)
        )
        base_df = with_routed_forecast(aligned_df, REFIT_IDLE_SETTINGS).select(
            *SERIES_KEYS, "level", "forecast"
        )
        reconcile(
            base_df,
            receiving_pairs(hierarchy_df, units_df),
            REFIT_IDLE_SETTINGS.horizon,
            tolerance,
            work_dir,
        ).write.parquet(output_path)

    return explode_forecast(
        spark.read.parquet(output_path).withColumn("last_month", last_closed_month)
    ).select(
        *SERIES_KEYS,
        "level",
        "month",
        F.col("forecast").alias("base_forecast"),
        F.get("reconciled", "step").alias("reconciled_forecast"),
    )


def reconcile(
    base_df: DataFrame,
    pairs_df: DataFrame,
    horizon: int,
    tolerance: float,
    work_dir: str,
) -> DataFrame:
    """Add the ``reconciled`` array to rows of ``csp``, ``bu_id``, ``level`` and a ``forecast`` of ``horizon`` months.

    The returned DataFrame reads from intermediate tables in ``work_dir``.
    """
    spark = base_df.sparkSession
    level = F.col("level")
    observation = Observation()
    indexed_df = base_df.withColumn("number", F.monotonically_increasing_id())
    is_non_finite = finite_or_null(array_sum(F.col("forecast"))).isNull()
    observed_df = indexed_df.observe(
        observation,
        F.count("*").alias("series"),
        F.count_if(is_non_finite).alias("broken"),
    )
    observed_df.write.parquet(f"{work_dir}/series")
    if observation.get["broken"]:
        raise SpendOutlookError(
            "The forecasts can't be reconciled, because some of them are not finite"
        )
    series_df = spark.read.schema(indexed_df.schema).parquet(f"{work_dir}/series")

    # From here on, series are identified by surrogate key. An own-cost series is a ``member`` of each ``root`` it rolls
    # up to. All company-wide units have the same series, so the one with the lowest key represents them.
    scale = (F.abs(array_mean(F.col("forecast"))) + _MIN_SCALE).alias("size")
    members_df = series_df.filter(level == "Own").select(
        *SERIES_KEYS, "level", "forecast", F.col("number").alias("member"), scale
    )
    unit_roots_df = (
        series_df.filter(level == "BU Level")
        .select(*SERIES_KEYS, "number")
        .toDF("csp", "root_bu_id", "root")
    )
    totals_df = series_df.filter(level == "TOTAL")
    company_roots_df = totals_df.groupBy("csp").agg(F.min("number").alias("root"))
    link_columns = ["csp", "member", "root", "size"]
    unit_links_df = (
        members_df.join(pairs_df, "bu_id")
        .join(unit_roots_df, ["csp", "root_bu_id"])
        .select(*link_columns)
    )
    links_df = unit_links_df.union(
        members_df.join(company_roots_df, "csp").select(*link_columns)
    )

    num_buckets = bucket_count(spark, observation.get["series"] * _ROWS_PER_SERIES)
    solver = _ReconciliationSolver(
        series_df, members_df, links_df, horizon, num_buckets, work_dir
    )
    reconciled_members_df = solver.least_change(tolerance)
    reconciled_roots_df = solver.roots_of(reconciled_members_df)
    company_sums_df = reconciled_roots_df.filter(level == "TOTAL").select(
        "csp", "reconciled"
    )
    output_columns = [*SERIES_KEYS, "level", "forecast", "reconciled"]
    return (
        reconciled_members_df.select(*output_columns)
        .union(reconciled_roots_df.filter(level == "BU Level").select(*output_columns))
        .union(totals_df.join(company_sums_df, "csp").select(*output_columns))
    )


class _ReconciliationSolver:
    """Iterative solver for the non-negative weighted least-squares reconciliation problem.

    Every table joined in an iteration is bucketed by its join key, with the links stored once per direction, so only
    aggregates are shuffled. Size-based query planning is unnecessary, so the solver's session disables it.

    Few links need a shuffle at all. A root with a single member, such as a leaf that receives its own costs, is handled
    within that member's row. Members that share all their other roots form a ``family``, which exchanges one aggregate
    with those roots in each direction. Static member attributes are stored once, separately from the iteration state.
    """

    def __init__(
        self,
        series: DataFrame,
        members_df: DataFrame,
        links_df: DataFrame,
        horizon: int,
        num_buckets: int,
        work_dir: str,
    ) -> None:
        self._buckets = num_buckets
        self._work = work_dir
        self._formulas = _step_exprs()
        self._summed = {
            name: F.array(
                *(F.sum(F.col(name)[month_index]) for month_index in range(horizon))
            ).alias(name)
            for name in ("ahead", "excess", "reconciled", "sole_forecast")
        }
        self._session = clone_session(
            series.sparkSession,
            {**_BUCKETED_JOIN_CONF, "spark.sql.shuffle.partitions": num_buckets},
        )
        links_df = self._stored(links_df, ["member"], "links")

        root_stats_df = links_df.groupBy("root").agg(
            F.sum("size").alias("root_size"),
            F.ceil(F.count("*") / _MEMBERS_PER_SALT).alias("salts"),
            F.when(F.count("*") == 1, F.min("member")).alias("sole_member"),
        )
        self._roots = self._stored(
            root_stats_df.join(series.withColumnRenamed("number", "root"), "root"),
            ["root"],
            "roots",
        )
        self._members = self._stored(
            self._in_families(members_df, links_df), ["family"], "members"
        )

        family_links_df = self._members.filter(
            F.col("member") == F.col("family")
        ).select("family", F.inline("shared_roots"))
        self._upward = self._stored(family_links_df, ["family"], "upward")
        salted_links_df = self._upward.select(
            "family", "root", F.pmod(F.xxhash64("family"), F.col("salts")).alias("salt")
        )
        salted_roots_df = self._roots.select(
            "csp",
            "root",
            "forecast",
            "root_size",
            _explode_range(F.col("salts"), "salt"),
        )
        self._downward = self._stored(
            salted_links_df.join(salted_roots_df, ["root", "salt"]),
            ["root", "salt"],
            "downward",
        )

    def _in_families(self, members_df: DataFrame, links_df: DataFrame) -> DataFrame:
        """Add each member's ``sole_roots``, ``shared_roots`` and ``family`` (the lowest member ID in its group)."""
        sole_links_df = (
            self._roots.select("sole_member", "root", "forecast")
            .toDF("member", "root", "sole_forecast")
            .dropna()
        )
        sole_roots_df = sole_links_df.groupBy("member").agg(
            F.collect_list("root").alias("sole_roots"), self._summed["sole_forecast"]
        )

        # Each family uses the salt count of its smallest root, which bounds family size even in a flat hierarchy.
        large_roots_df = self._roots.filter(F.col("salts") > 1).select("root", "salts")
        sorted_roots = F.sort_array(F.collect_list(F.struct("root", "salts")))
        family_window = Window.partitionBy(
            "shared_roots", F.pmod(F.xxhash64("member"), F.col("salts"))
        )
        families_df = (
            links_df.join(sole_links_df, ["member", "root"], "left_anti")
            .join(F.broadcast(large_roots_df), "root", "left")
            .fillna(1, ["salts"])
            .groupBy("member")
            .agg(sorted_roots.alias("shared_roots"), F.min("salts").alias("salts"))
            .select(
                "member",
                "shared_roots",
                F.min("member").over(family_window).alias("family"),
            )
        )

        # ``pulls`` counts a member's terms in the objective: one for its own adjustment and one for each of its roots.
        num_sole_roots, num_shared_roots = (
            F.coalesce(F.array_size(name), F.lit(0))
            for name in ("sole_roots", "shared_roots")
        )
        term_counts = {
            "sole_pulls": num_sole_roots,
            "pulls": 1 + num_sole_roots + num_shared_roots,
        }
        joined_df = families_df.join(members_df, "member", "right").join(
            sole_roots_df, "member", "left"
        )
        return joined_df.withColumns(
            {"family": F.coalesce("family", "member"), **term_counts}
        )

    def _sums(self, members_df: DataFrame, name: str) -> DataFrame:
        """Sum the members' array column ``name`` element-wise for each shared root."""
        family_sums_df = members_df.groupBy("family").agg(self._summed[name])
        return (
            family_sums_df.join(self._upward, "family")
            .groupBy("root", "salts")
            .agg(self._summed[name])
        )

    def roots_of(self, members_df: DataFrame) -> DataFrame:
        """Return every root of the given members with the sum of its members' ``reconciled`` forecasts."""
        sole_roots_df = members_df.select(
            F.explode("sole_roots").alias("root"), "reconciled"
        )
        return (
            self._sums(members_df, "reconciled")
            .drop("salts")
            .union(sole_roots_df)
            .join(self._roots, "root")
        )

    def least_change(self, tolerance: float) -> DataFrame:
        """Solve for the members' ``reconciled`` forecasts. Converged providers are excluded from later iterations."""
        initial_columns = {
            "reconciled": F.col("forecast"),
            "ahead": F.col("forecast"),
            "residual": F.lit(0.0),
        }
        state_df = self._members.withColumns(initial_columns).select(
            "csp", *_MEMBER_KEYS, *initial_columns
        )
        by_provider = self._members.groupBy("csp")
        provider_stats = collect_providers(
            by_provider.agg(F.sum("size").alias("size"), F.max("pulls").alias("pulls"))
        )
        # The maximum number of objective terms per member bounds the condition number of the provider's problem.
        condition_numbers = {
            provider.csp: provider.pulls for provider in provider_stats
        }
        momentum_by_csp: dict[str, float | None] = dict.fromkeys(condition_numbers)
        thresholds = {
            provider.csp: _EPSILON**2 * provider.size for provider in provider_stats
        }

        converged_df = state_df.limit(0)
        for iteration in count(1):
            if not momentum_by_csp:
                return converged_df.select(*_MEMBER_KEYS, "reconciled").join(
                    self._members, _MEMBER_KEYS
                )
            state_df, residuals = self._step(
                state_df, momentum_by_csp, f"step-{iteration}"
            )
            log.debug(
                "Reconciling: squared residuals %s after %d steps", residuals, iteration
            )
            if not all(map(math.isfinite, residuals.values())):
                raise SpendOutlookError(
                    "The forecasts can't be reconciled, because their changes are not finite"
                )
            if iteration == 1:
                initial_residuals = residuals
                thresholds = {
                    csp: max(threshold, tolerance**2 * initial_residuals[csp])
                    for csp, threshold in thresholds.items()
                }
            for csp, residual in residuals.items():
                if residual > initial_residuals[csp] * (
                    1 - 1 / math.sqrt(condition_numbers[csp])
                ) ** (iteration - 1):
                    momentum_by_csp[csp] = 1 - 2 / (
                        math.sqrt(condition_numbers[csp]) + 1
                    )
            momentum_by_csp = {
                csp: momentum
                for csp, momentum in momentum_by_csp.items()
                if residuals[csp] > thresholds[csp]
            }
            if len(momentum_by_csp) < len(residuals):
                is_active = F.col("csp").isin(list(momentum_by_csp))
                converged_df = converged_df.union(state_df.filter(~is_active))
                state_df = state_df.filter(is_active)

    def _step(
        self, state_df: DataFrame, momentum_by_csp: dict[str, float | None], name: str
    ) -> tuple[DataFrame, dict]:
        """Run one iteration and return the new state and each provider's squared residual, observed during the write.

        ``momentum_by_csp`` maps each unconverged provider to its Nesterov momentum, or to None while it still uses OGM.
        """
        exprs = self._formulas
        family_excess_df = (
            self._sums(state_df, "ahead")
            .select("root", "ahead", _explode_range(F.col("salts"), "salt"))
            .join(
                self._downward.filter(F.col("csp").isin(list(momentum_by_csp))),
                ["root", "salt"],
            )
            .select("family", exprs["excess"])
            .groupBy("family")
            .agg(self._summed["excess"])
        )
        updated_df = (
            state_df.withColumn(
                "momentum",
                F.create_map(*map(F.lit, chain(*momentum_by_csp.items())))[
                    F.col("csp")
                ],
            )
            .join(self._members.drop("csp"), _MEMBER_KEYS)
            .join(family_excess_df, "family", "left")
            .select("*", exprs["stepped"])
            .select(*(exprs.get(column, column) for column in state_df.columns))
        )
        observation = Observation()
        residual_sums = (
            F.sum(F.when(F.col("csp") == csp, F.col("residual"))).alias(str(i))
            for i, csp in enumerate(momentum_by_csp)
        )
        state_df = self._stored(
            updated_df.observe(observation, *residual_sums), ["family"], name
        )
        metrics = observation.get
        return state_df, {csp: metrics[str(i)] for i, csp in enumerate(momentum_by_csp)}

    def _stored(self, rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return write_bucketed(
            rows, keys, self._buckets, f"{self._work}/{name}", self._session
        )


def _step_exprs() -> dict[str, Column]:
    """Return the column expressions for one iteration, keyed by column name.

    The gradient is evaluated at ``ahead``, the previous iterate extrapolated with momentum. Each root contributes the
    relative ``excess`` of its members' sum over its base forecast. Members use OGM when their provider's ``momentum``
    is null.
    """

    def apply_gradient_step(lookahead: Column, month_index: Column) -> Column:
        sole_root_term = F.col("sole_pulls") * lookahead - F.coalesce(
            F.col("sole_forecast")[month_index], F.lit(0.0)
        )
        shared_root_term = F.col("size") * F.coalesce(
            F.col("excess")[month_index], F.lit(0.0)
        )
        gradient = (
            lookahead
            - F.col("forecast")[month_index]
            + sole_root_term
            + shared_root_term
        )
        return F.greatest(lookahead - gradient / F.col("pulls"), F.lit(0.0))

    ogm_momentum, ogm_over_relaxation = _bold_step(F.col("pulls"))
    momentum = F.coalesce("momentum", ogm_momentum)
    over_relaxation = F.when(F.col("momentum").isNull(), ogm_over_relaxation).otherwise(
        0.0
    )

    # Pass the arrays in, because inside a lambda Spark would resolve ``reconciled`` to this iteration's new column.
    def extrapolate(values: Column) -> Column:
        return (
            values.stepped
            + (values.stepped - values.reconciled) * momentum
            + (values.stepped - values.ahead) * over_relaxation
        )

    squared_step_norm = array_sum(
        F.zip_with("stepped", "ahead", lambda new, old: (new - old) * (new - old))
    )
    exprs = {
        "excess": F.zip_with(
            "ahead",
            "forecast",
            lambda lookahead, forecast: (lookahead - forecast) / F.col("root_size"),
        ),
        "stepped": F.transform("ahead", apply_gradient_step),
        "reconciled": F.col("stepped"),
        "ahead": F.transform(
            F.arrays_zip("stepped", "reconciled", "ahead"), extrapolate
        ),
        "residual": squared_step_norm * F.col("pulls") / F.col("size"),
    }
    return {name: expr.alias(name) for name, expr in exprs.items()}


def _bold_step(pulls: Column) -> tuple[Column, Column]:
    """Return the optimal OGM momentum and over-relaxation for least squares with condition number ``pulls``."""
    inverse_condition = 1 / pulls
    over_relaxation = (
        2 + inverse_condition - F.sqrt(inverse_condition * (inverse_condition + 8))
    ) / 2
    return over_relaxation / (2 + inverse_condition - over_relaxation), over_relaxation


def _explode_range(stop: Column, name: str) -> Column:
    """Generate one row for each integer from 0 to ``stop`` (exclusive)."""
    return F.explode(F.sequence(F.lit(0), stop - 1)).alias(name)
