"""Forecast jobs: roll up costs, forecast each business unit, then validate and publish the result.

Customer and provider names are case-insensitive. Nothing is published if there is no spend, there are no units, or a
month is malformed and ``set_aside_malformed`` is disabled.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.analysis.models import fit_series, published_rows
from spend_outlook.analysis.planning import run_count_aggregates
from spend_outlook.analysis.rollup import (
    catalog_units,
    own_totals,
    roll_up,
    totals_by_stored_month,
    usable_charges,
)
from spend_outlook.analysis.series import SERIES_KEYS
from spend_outlook.columns import finite_or_null, is_valid_month, month_text
from spend_outlook.errors import (
    MalformedMonthError,
    NoRowsError,
    SettingsError,
    UnitIdError,
)
from spend_outlook.jobs.tables import (
    Published,
    PublishedFolder,
    PublishedSqlTable,
    ReplaceCounts,
    embedded_database,
    open_published,
    provider_partition,
)
from spend_outlook.jobs.tasks import TaskLog
from spend_outlook.providers import is_provider
from spend_outlook.schemas import CUSTOMER_OUTCOMES_SCHEMA, collect_providers
from spend_outlook.settings import (
    OPEN_MONTH,
    Customer,
    Customers,
    Database,
    RunOptions,
    Source,
    Task,
    normalize_provider,
)
from spend_outlook.sources import read_costs, read_provider_costs, read_table
from spend_outlook.storage import VersionedFolder, scratch_folder, temporary_folder

log = logging.getLogger(__name__)

SCHEDULED_PROVIDER = "AWS"
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ForecastCounts:
    """Input and output counts for one provider's forecast."""

    monthly_rows: int
    units_with_costs: int
    long_units: int
    output_rows: int


@dataclass(frozen=True)
class Forecast:
    """Forecast rows ready to publish, with per-provider counts and the number of units in the catalog."""

    rows: DataFrame
    counts: dict[str, ForecastCounts]
    catalog_size: int

    @property
    def providers(self) -> list[str]:
        return list(self.counts)

    def require_spend(self) -> None:
        """Raise ``NoRowsError`` if there is nothing to publish."""
        if not self.catalog_size:
            raise NoRowsError("Found no unit to forecast for")
        if not self.providers:
            raise NoRowsError("Found no monthly spend to forecast")


@dataclass(frozen=True)
class RunResult:
    """Summary of a run: the providers published, the numbers of rows removed and added, and per-provider counts."""

    providers: list[str]
    swap: ReplaceCounts
    counts: dict[str, ForecastCounts]


def checked_own_totals(
    charges: DataFrame, skip_malformed: bool, work_dir: str
) -> DataFrame:
    """Return each unit's direct monthly totals, raising on malformed months unless ``skip_malformed`` is set.

    Validation uses metrics observed while the totals are written to ``work_dir``, so it needs no extra scan.
    """
    if skip_malformed:
        return own_totals(charges)
    totals = totals_by_stored_month(charges)
    observation = Observation()
    month = F.col("month")
    totals.observe(
        observation,
        F.sum(F.when(~is_valid_month(month), F.col("charges"))).alias("lines"),
        F.max(F.when(~is_valid_month(month), month)).alias("example"),
    ).write.parquet(f"{work_dir}/own-totals")
    malformed_count = observation.get["lines"]
    example = observation.get["example"]
    if malformed_count:
        raise MalformedMonthError(
            f"{malformed_count} cost lines have a malformed month, such as {example!r}"
        )
    return usable_charges(
        charges.sparkSession.read.schema(totals.schema).parquet(
            f"{work_dir}/own-totals"
        )
    )


def compute_forecast(
    charges: DataFrame,
    source: Source,
    options: RunOptions,
    work_dir: str,
    single_provider: str | None = None,
) -> Forecast:
    """Validate the inputs, roll ``charges`` up the unit hierarchy in ``source``, and fit each series.

    The fits (one small row per series) are materialized in ``work_dir``, so counting, logging and publishing share one
    scan of the charges, even if an executor is lost. If all charges belong to ``single_provider``, the counts are
    observed during that write. Observations can't be grouped, so multi-provider counts are aggregated from the fits.
    """
    spark = charges.sparkSession
    units = read_table(spark, source, "business_units")
    hierarchy = read_table(spark, source, "bu_hierarchy")
    # Duplicate unit IDs would double-count costs.
    catalog_size, distinct_id_count = (
        catalog_units(units).agg(F.count("*"), F.count_distinct("bu_id")).first()
    )
    if catalog_size != distinct_id_count:
        raise UnitIdError(
            f"The register lists {catalog_size} units under only {distinct_id_count} ids"
        )

    closed_charges = charges.filter(F.col("month") != month_text(options.open_month))
    monthly = roll_up(
        checked_own_totals(closed_charges, options.set_aside_malformed, work_dir),
        units,
        hierarchy,
    )
    fitted = fit_series(monthly, settings=options.settings).drop(
        "month_numbers", "billed"
    )
    observation = Observation()
    fitted.observe(observation, *run_count_aggregates(options.settings)).write.parquet(
        f"{work_dir}/fits"
    )
    fitted = spark.read.schema(fitted.schema).parquet(f"{work_dir}/fits")

    if not observation.get["units_with_costs"]:
        counts = {}
    elif single_provider:
        counts = {single_provider: ForecastCounts(**observation.get)}
    else:
        per_provider = fitted.groupBy("csp").agg(
            *run_count_aggregates(options.settings)
        )
        counts = {
            provider: ForecastCounts(*metrics)
            for provider, *metrics in collect_providers(per_provider)
        }

    log.info("Open month %s; %d units in the catalog", options.open_month, catalog_size)
    for provider, count in counts.items():
        log.info(
            "%r: %d monthly rows of %d units, %d of them long, give %d output rows",
            provider,
            *astuple(count),
        )
    if log.isEnabledFor(logging.INFO):
        preview_series = spark.createDataFrame(
            fitted.orderBy(*SERIES_KEYS).limit(PREVIEW_ROWS).toArrow()
        )
        preview_rows = sorted(published_rows(preview_series).collect())[:PREVIEW_ROWS]
        log.info("First output rows: %s", [tuple(row) for row in preview_rows])
    return Forecast(published_rows(fitted), counts, catalog_size)


def _forecast_and_replace(
    charges: DataFrame,
    customer: Customer,
    options: RunOptions,
    single_provider: str | None = None,
) -> RunResult:
    published = open_published(charges.sparkSession, customer.published)
    with temporary_folder(charges.sparkSession, "forecast") as work_dir:
        forecast = compute_forecast(
            charges, customer.source, options, work_dir, single_provider
        )
        forecast.require_spend()
        row_counts = published.replace(forecast.providers, forecast.rows)
    log.info(
        "Published %s: removed %d rows and added %d",
        forecast.providers,
        row_counts.removed,
        row_counts.added,
    )
    return RunResult(forecast.providers, row_counts, forecast.counts)


def run_forecast(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    provider: str,
    options: RunOptions | None = None,
) -> RunResult:
    """Forecast one provider for one customer, and replace that provider's published rows."""
    options = options or RunOptions()
    charges = read_provider_costs(
        spark, customers[customer].source, provider, options.open_month
    )
    return _forecast_and_replace(
        charges, customers[customer], options, normalize_provider(provider)
    )


def run_all_providers(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    options: RunOptions | None = None,
) -> RunResult:
    """Forecast every provider that has spend in one pass, and replace their published rows."""
    charges = read_costs(spark, customers[customer].source)
    return _forecast_and_replace(charges, customers[customer], options or RunOptions())


def run_new_providers(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    options: RunOptions | None = None,
) -> list[str]:
    """Append forecasts for providers not yet published (matched case-insensitively), and return their names."""
    source = customers[customer].source
    published = open_published(spark, customers[customer].published)
    existing = [
        row.csp
        for row in collect_providers(
            published.read().select(F.upper("csp").alias("csp")).distinct()
        )
    ]
    charges = read_costs(spark, source).filter(~F.upper("csp").isin(existing))
    with temporary_folder(spark, "forecast") as work_dir:
        forecast = compute_forecast(charges, source, options or RunOptions(), work_dir)
        if forecast.providers:
            published.append(forecast.rows)
    log.info("Appended the new providers %s", forecast.providers)
    return forecast.providers


def run_resumable(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    run_id: str,
    staging_path: str,
    options: RunOptions | None = None,
) -> list[str]:
    """Forecast all of a customer's providers and publish them one by one. Pass the same ``run_id`` to resume a run."""
    if not run_id:
        raise SettingsError("A resumable run needs an id")
    published = open_published(spark, customers[customer].published)
    if not isinstance(published, PublishedFolder):
        raise SettingsError("A resumable run publishes to a folder")
    staged = PublishedFolder(spark, f"{staging_path}/{customer.lower()}/{run_id}")
    return publish_remaining(
        spark,
        customers[customer].source,
        published,
        staged,
        run_id,
        options or RunOptions(),
    )


def publish_remaining(
    spark: SparkSession,
    source: Source,
    published: PublishedFolder,
    staged: PublishedFolder,
    run_id: str,
    options: RunOptions,
) -> list[str]:
    """Publish a run's remaining providers, and return those published by this attempt.

    The forecast is computed once and written to ``staged``, so a restart neither refits nor picks up late-arriving
    costs. Each provider is then committed with a run-specific label. The label and the rows are committed
    atomically, so a published provider is always recorded as complete.
    """
    if run_id not in staged.versions.labels():
        with temporary_folder(spark, "forecast") as work_dir:
            forecast = compute_forecast(
                read_costs(spark, source), source, options, work_dir
            )
            forecast.require_spend()
            staged.overwrite(forecast.rows, run_id)

    committed_labels = published.versions.labels()
    newly_published = []
    for (provider,) in collect_providers(staged.read().select("csp").distinct()):
        label = f"{run_id}_{provider_partition(provider).removeprefix('provider=')}"
        if label not in committed_labels:
            row_counts = published.replace([provider], staged.read([provider]), label)
            log.info("Run %s: published %r: %s", run_id, provider, row_counts)
            newly_published.append(provider)
    return newly_published


def run_scheduled(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    options: RunOptions | None = None,
) -> RunResult:
    """Run the scheduled AWS forecast. Idle units are also refitted, so negative amounts are never published.

    Today's run is recorded in the customer's task log: as a success once the rows are published, or as a
    failure with the error message, in which case the exception is re-raised.
    """
    name = customers[customer].name
    task = customers[customer].task
    if task is None:
        raise SettingsError(f"Customer {customer!r} has no scheduled task")
    options = options or RunOptions()
    options = replace(options, settings=replace(options.settings, refit_when_idle=True))
    task_log = TaskLog(spark, task.log)
    today = datetime.now(UTC).date()
    try:
        result = run_forecast(spark, customers, customer, SCHEDULED_PROVIDER, options)
    except Exception as error:
        task_log.record(task, name, today, "failed", str(error))
        raise
    task_log.record(task, name, today, "success")
    return result


def run_all_customers(
    spark: SparkSession,
    customers: Customers,
    provider: str,
    outcomes_path: str,
    options: RunOptions | None = None,
    max_workers: int = 4,
) -> dict[str, RunResult | Exception]:
    """Forecast one provider for every customer, each using its own tables. One failure does not stop the other runs.

    Up to ``max_workers`` customers run concurrently, so that small jobs don't leave the cluster underutilized.

    Returns:
        Each customer's result or exception. Each outcome is also appended to the table at ``outcomes_path``.
    """
    options, provider = options or RunOptions(), normalize_provider(provider)
    outcomes = VersionedFolder(spark, outcomes_path)

    def run_customer(customer: str) -> RunResult | Exception:
        try:
            outcome, status, message = (
                run_forecast(spark, customers, customer, provider, options),
                "success",
                None,
            )
        except Exception as error:
            log.error("The forecast for %s failed: %s", customer, error)
            outcome, status, message = error, "failed", str(error)
        row = [
            customer,
            provider,
            options.open_month,
            status,
            message,
            datetime.now(UTC).replace(tzinfo=None),
        ]
        version = outcomes.new_version()
        arrow_table = pa.table(
            [[value] for value in row], CUSTOMER_OUTCOMES_SCHEMA.names
        )
        spark.createDataFrame(arrow_table, CUSTOMER_OUTCOMES_SCHEMA).write.parquet(
            version
        )
        outcomes.commit(version, "append")
        return outcome

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_customer), name)
            for name in customers
        }
    return {name: future.result() for name, future in futures.items()}


def read_monthly_spend(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    provider: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Return one provider's rolled-up monthly spend per unit, with unit names. Raise ``NoRowsError`` if it is empty."""
    source = customers[customer].source
    options = options or RunOptions()
    charges = read_provider_costs(spark, source, provider, options.open_month)
    units = read_table(spark, source, "business_units")
    hierarchy = read_table(spark, source, "bu_hierarchy")

    output_path = scratch_folder(spark, "monthly-spend")
    with temporary_folder(spark, "roll-up") as work_dir:
        (
            roll_up(
                checked_own_totals(charges, options.set_aside_malformed, work_dir),
                units,
                hierarchy,
            )
            .join(units, F.col("bu_id") == F.col("fo_business_unit_id"), "left")
            .select(
                "csp",
                "bu_id",
                "business_unit_name",
                "month",
                F.col("cost").cast("double").alias("monthly_spent"),
            )
            .write.parquet(output_path)
        )
    monthly = spark.read.parquet(output_path)
    if monthly.isEmpty():
        raise NoRowsError(f"Found no monthly spend for {provider!r}")
    return monthly


def read_spend_history(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Return monthly spend and charge counts per provider and unit.

    Column types may differ between the files of a long history. Months are normalized across all of them.
    """
    source = customers[customer].source
    options = options or RunOptions()
    closed_charges = read_costs(spark, source).filter(
        F.col("month") != month_text(options.open_month)
    )
    units = read_table(spark, source, "business_units")
    hierarchy = read_table(spark, source, "bu_hierarchy")
    totals = checked_own_totals(
        closed_charges,
        options.set_aside_malformed,
        scratch_folder(spark, "spend-history"),
    )
    monthly_spent = F.col("cost").cast("double").alias("monthly_spent")
    return roll_up(totals, units, hierarchy).select(
        *SERIES_KEYS, "month", "charges", monthly_spent
    )


def repair(published: Published) -> int:
    """Deduplicate a published table, normalize its provider names, and return the number of rows removed.

    Rows with an invalid month are dropped. If a series has rows with an uppercase provider name, its rows in any other
    casing are dropped too. Remaining duplicates for a month are resolved by preferring finite, non-null spend, then
    actuals over forecasts, then the highest spend. Provider names are uppercased, and missing months are not filled.
    """
    stored = published.read()
    series_keys = ["csp", "fo_business_unit_id"]
    spend = finite_or_null(F.col("spend"))
    priority = F.struct(
        (F.col("csp") == F.upper("csp")).alias("is_upper_case"),
        spend.isNotNull().alias("has_spend"),
        (~F.col("forecast_flag")).alias("is_actual"),
        spend.alias("spend"),
    )
    # After aggregation, each series has at most one row per month, regardless of how many times it was loaded.
    repaired = (
        stored.filter(is_valid_month(F.col("year_month")))
        .withColumns({"merits": priority, "csp": F.upper("csp")})
        .groupBy(*series_keys, "year_month")
        .agg(F.max("merits").alias("best"))
        .withColumn(
            "has_upper_case",
            F.max("best.is_upper_case").over(Window.partitionBy(*series_keys)),
        )
        .filter(F.col("best.is_upper_case") == F.col("has_upper_case"))
        .select(
            *series_keys,
            "year_month",
            "best.spend",
            (~F.col("best.is_actual")).alias("forecast_flag"),
        )
    )
    original_count = stored.count()
    published.overwrite(repaired)
    removed_count = original_count - published.read().count()
    log.info(
        "Repaired the published table: removed %d of %d rows",
        removed_count,
        original_count,
    )
    return removed_count


# Dry runs: the production jobs, writing to a copy of the published table. Like all queries, they skip charges with a
# malformed month.


def spend_forecast(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Run the main job for one provider and return its rows: each unit's cleaned history and 12-month forecast."""
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published.path)])
    result = run_forecast(
        spark,
        customers,
        "trial",
        provider,
        RunOptions(open_month, set_aside_malformed=True),
    )
    return published.read(result.providers)


def spend_forecast_idle(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Run the scheduled job, which also refits idle units, against a copy of the task log and return its rows."""
    task = Task(scratch_folder(spark, "task-log"), client_id=0, environment="trial")
    TaskLog(spark, task.log).create(read_table(spark, tables, "task_log"))
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published.path, task)])
    result = run_scheduled(
        spark, customers, "trial", RunOptions(open_month, set_aside_malformed=True)
    )
    return published.read(result.providers)


def spend_forecast_all_providers(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Forecast every provider with spend in a single run and return their published rows."""
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published.path)])
    result = run_all_providers(
        spark, customers, "trial", RunOptions(open_month, set_aside_malformed=True)
    )
    return published.read(result.providers)


def replace_provider(
    spark: SparkSession,
    tables: Source,
    provider: str = "azure",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Replace one provider's rows with a new forecast and return the full published table."""
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published.path)])
    run_forecast(
        spark,
        customers,
        "trial",
        provider,
        RunOptions(open_month, set_aside_malformed=True),
    )
    return published.read()


def append_new_providers(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Append forecasts for providers not yet published and return the full published table."""
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published.path)])
    run_new_providers(
        spark, customers, "trial", RunOptions(open_month, set_aside_malformed=True)
    )
    return published.read()


def append_forecast(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Append a provider's new forecast, keeping its existing rows, and return the full published table."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))

    totals = own_totals(charges.filter(is_provider(provider)), open_month)
    published.append(published_rows(fit_series(roll_up(totals, units, hierarchy))))
    return published.read()


def repair_published(spark: SparkSession, tables: Source) -> DataFrame:
    """Remove duplicate and stale rows and return the published table, with one row per provider, unit and month."""
    published = PublishedFolder(spark, scratch_folder(spark, "published"))
    published.overwrite(read_table(spark, tables, "published_forecast"))
    repair(published)
    return published.read()


def warehouse_publish(
    spark: SparkSession,
    tables: Source,
    provider: str = "gcp",
    open_month: str = OPEN_MONTH,
    database: Database | None = None,
) -> DataFrame:
    """Replace one provider's rows in a SQL copy of the published table and return the full table.

    The copy is a new table in ``database``. If none is given, an embedded database is used for the call's duration.
    """
    if database is None:
        output_path = scratch_folder(spark, "published")
        with embedded_database(spark) as embedded_db:
            warehouse_publish(
                spark, tables, provider, open_month, embedded_db
            ).write.parquet(output_path)
        return spark.read.parquet(output_path)
    published = PublishedSqlTable(spark, database)
    published.create(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, database)])
    run_forecast(
        spark,
        customers,
        "trial",
        provider,
        RunOptions(open_month, set_aside_malformed=True),
    )
    return published.read()
