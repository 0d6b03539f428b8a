"""Structured Streaming jobs that incrementally update stored tables from charges and status messages.

A bill can be corrected months later, so lateness is unbounded and a watermark could never evict state. State is kept
in the stored tables instead, and each micro-batch appends only its changes. After a restart, Spark replays an
unfinished batch with the same batch ID and rows. The ID is committed atomically with the batch's output, so writes are
idempotent.

Each job keeps its tables and its checkpoint under ``path``, and returns its writer for the caller to trigger and start.
"""

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spend_outlook.analysis.models import fit_series, published_rows
from spend_outlook.analysis.published import budgets
from spend_outlook.analysis.rollup import (
    own_totals,
    roll_up_totals,
    write_bucketed_links,
)
from spend_outlook.analysis.series import SERIES_KEYS
from spend_outlook.columns import (
    exact_sum,
    first_day,
    is_valid_month,
    month_start,
    months_apart,
)
from spend_outlook.jobs.forecast import checked_own_totals
from spend_outlook.jobs.loading import (
    COMPACTION_THRESHOLD,
    UNIT_MONTH_KEYS,
    MonthlyTotals,
    billing_period,
    get_partition_paths,
    unit_shard,
    write_partitioned,
)
from spend_outlook.jobs.tables import Published, PublishedFolder
from spend_outlook.jobs.tasks import RUN_KEYS
from spend_outlook.providers import is_provider
from spend_outlook.schemas import (
    CHARGE_KEY_COLUMNS,
    CHARGES_SCHEMA,
    TASK_REPORTS_SCHEMA,
)
from spend_outlook.settings import (
    OPEN_MONTH,
    RunOptions,
    Source,
    normalize_provider,
    clone_session,
)
from spend_outlook.sources import read_table
from spend_outlook.storage import VersionedFolder, scratch_folder, temporary_folder

# A charge counts as a restatement if it is loaded at least this many calendar months after its billing month.
RESTATEMENT_LAG = 2

# Target number of charges for one task to aggregate and sort in memory.
_LINES_PER_TASK = 500_000

_FITS_SCHEMA = "csp STRING, bu_id BIGINT, first_month DATE, filled_months INT, spend ARRAY<DOUBLE>, forecast ARRAY<DOUBLE>"
_BUDGETS_SCHEMA = "csp STRING, bu_id BIGINT, month DATE, budget DOUBLE"
_BUDGET_STATUS_SCHEMA = f"{_BUDGETS_SCHEMA}, cost DECIMAL(38,6)"
_RUN_STATUS_SCHEMA = (
    "client_id BIGINT, task_name STRING, environment STRING, run_date DATE, status STRING, error_message STRING,"
    " attempts BIGINT, failures BIGINT, elapsed_seconds BIGINT"
)


class UpsertTable:
    """A merge-on-read table. Each batch appends its changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
        fold_at: int = COMPACTION_THRESHOLD,
    ) -> None:
        self._spark = spark
        self._schema = f"{schema}, batch INT"
        self._key = list(key)
        self._fold_at = fold_at
        self._part = part
        self.versions = VersionedFolder(spark, path)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        return f"batch-{batch_id}" in self.versions.labels()

    def put(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, compacting the table first if it has at least ``fold_at`` layers."""
        if self.versions.layers() >= self._fold_at:
            compacted_version = self.versions.new_version()
            write_partitioned(
                self.read().withColumn("batch", F.lit(batch_id - 1)),
                self._part,
                compacted_version,
            )
            self.versions.commit(compacted_version, "overwrite")
        version = self.versions.new_version()
        write_partitioned(
            updates.withColumn("batch", F.lit(batch_id)), self._part, version
        )
        self.versions.commit(version, "append", f"batch-{batch_id}")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If ``only`` is given, filter to its keys and prune other partitions."""
        df = self._spark.read.schema(self._schema).parquet(
            *get_partition_paths(self.versions, self._part, only)
        )
        if only is not None:
            df = df.join(only, self._key, "left_semi")
        values = F.struct(*df.drop(*self._key, "batch").columns)
        return (
            df.groupBy(*self._key)
            .agg(F.max_by(values, "batch").alias("latest"))
            .select(*self._key, "latest.*")
        )


def _rebuild_bucketed_links(
    units: DataFrame, hierarchy: DataFrame, path: str
) -> DataFrame:
    """Materialize bucketed hierarchy links so batches don't recompute or shuffle them. Rebuilt on every restart."""
    return write_bucketed_links(units, hierarchy, f"{path}/links/{uuid4().hex}")


def maintain_monthly_spend(
    charges: DataFrame, units: DataFrame, hierarchy: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain the roll-up of all charges, including the open month, as the ``MonthlyTotals`` in ``path/totals``.

    As in the batch job, each micro-batch is aggregated per unit before the hierarchy join. A streaming aggregation
    after the join would fan out every individual charge to all of its ancestors.
    """
    totals = MonthlyTotals(charges.sparkSession, f"{path}/totals")
    links = _rebuild_bucketed_links(units, hierarchy, path)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(roll_up_totals(own_totals(batch_df), links), batch_id)

    return charges.writeStream.foreachBatch(update_totals).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def refresh_forecast(
    charges: DataFrame,
    units: DataFrame,
    hierarchy: DataFrame,
    path: str,
    published: Published,
    provider: str,
    options: RunOptions,
) -> DataStreamWriter:
    """Republish a provider's forecast after every batch that updates its monthly spend.

    Only the series that a batch changes are refitted, from the stored totals; the others reuse their stored fits. The
    totals include the open month, so the job can be restarted with a later open month, which triggers one full refit.
    """
    spark, provider = charges.sparkSession, normalize_provider(provider)
    links = _rebuild_bucketed_links(units, hierarchy, path)
    totals = MonthlyTotals(spark, f"{path}/totals", unit_shard())
    fits = UpsertTable(
        spark, f"{path}/fits-{options.open_month}", _FITS_SCHEMA, SERIES_KEYS
    )
    is_closed = F.col("month") != first_day(options.open_month)

    def refit_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "batch") as tmp_dir:
            direct_totals = checked_own_totals(
                batch_df, options.set_aside_malformed, tmp_dir
            )
            deltas = totals.add(roll_up_totals(direct_totals, links), batch_id)
        if not fits.has(batch_id):
            changed_keys = (
                (deltas if fits.versions.labels() else totals.read())
                .filter(is_closed)
                .select(*SERIES_KEYS)
            )
            if changed_keys.isEmpty():
                return
            fitted = fit_series(
                totals.read(only=changed_keys).filter(is_closed),
                settings=options.settings,
            )
            fits.put(
                fitted.select(
                    *SERIES_KEYS, "first_month", "filled_months", "spend", "forecast"
                ),
                batch_id,
            )
        published.replace([provider], published_rows(fits.read()))

    provider_charges = charges.filter(is_provider(provider))
    return provider_charges.writeStream.foreachBatch(refit_and_publish).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def watch_overspend(
    charges: DataFrame,
    units: DataFrame,
    hierarchy: DataFrame,
    published: DataFrame,
    path: str,
) -> DataStreamWriter:
    """Track billed cost for every unit and month with a published forecast; ``read_alerts`` returns those over budget.

    The forecast is snapshotted when the job first starts. To monitor a newer one, start the job in a new folder.
    Budgets and budget status are partitioned by month, and a batch reads only the months that it has charges for.
    """
    spark = charges.sparkSession
    month = F.col("month")
    budget_table = VersionedFolder(spark, f"{path}/budgets")
    if not budget_table.folders():
        version = budget_table.new_version()
        write_partitioned(budgets(published), month, version)
        budget_table.commit(version, "overwrite")
    links = _rebuild_bucketed_links(units, hierarchy, path)
    budget_status = UpsertTable(
        spark, f"{path}/standings", _BUDGET_STATUS_SCHEMA, UNIT_MONTH_KEYS, month
    )

    def update_budget_status(batch_df: DataFrame, batch_id: int) -> None:
        if budget_status.has(batch_id):
            return
        with temporary_folder(spark, "batch") as tmp_dir:
            own_totals(batch_df).write.parquet(f"{tmp_dir}/own")
            direct_totals = spark.read.parquet(f"{tmp_dir}/own")
            limits = spark.read.schema(_BUDGETS_SCHEMA).parquet(
                *get_partition_paths(budget_table, month, direct_totals)
            )
            roll_up_totals(direct_totals, links).join(limits, UNIT_MONTH_KEYS).drop(
                "charges"
            ).write.parquet(f"{tmp_dir}/added")
            deltas = spark.read.parquet(f"{tmp_dir}/added")
            combined = deltas.unionByName(budget_status.read(only=deltas))
            budget_status.put(
                combined.groupBy(*UNIT_MONTH_KEYS, "budget").agg(
                    F.sum("cost").alias("cost")
                ),
                batch_id,
            )

    return charges.writeStream.foreachBatch(update_budget_status).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the units and months that ``watch_overspend`` found over budget. Credits can clear an alert."""
    return (
        UpsertTable(spark, f"{path}/standings", _BUDGET_STATUS_SCHEMA, UNIT_MONTH_KEYS)
        .read()
        .select(
            *UNIT_MONTH_KEYS, "budget", F.col("cost").cast("double").alias("billed")
        )
        .filter(F.col("billed") > F.col("budget"))
    )


def store_charges_once(charges: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate charges into ``path/charges``, regardless of how often or how late they are redelivered.

    Duplicates share a month and a charge ID. Reads are therefore pruned to the batch's months and, within the sorted
    files, to its ID range. Only stored rows with a matching ID are compared.

    Full rows are shuffled once, into range partitions of bounded size. The same partitioning is used both to
    deduplicate incoming and stored charges and to write sorted files.
    """
    spark = charges.sparkSession
    table = VersionedFolder(charges.sparkSession, f"{path}/charges")

    def append_new_charges(batch_df: DataFrame, batch_id: int) -> None:
        if f"batch-{batch_id}" in table.labels():
            return
        incoming = batch_df.select(*CHARGES_SCHEMA.names)
        row_count, periods, min_id, max_id = incoming.agg(
            F.count("*"),
            F.collect_set(billing_period()),
            F.min("charge_id"),
            F.max("charge_id"),
        ).first()
        stored = (
            spark.read.schema(CHARGES_SCHEMA)
            .parquet(*table.folders([f"period={period}" for period in periods]))
            .filter(F.col("charge_id").between(min_id, max_id))
        )
        with temporary_folder(spark, "batch") as tmp_dir:
            # A small batch's IDs can be broadcast. In a large batch, the already stored IDs are usually few enough.
            ids = (
                incoming.select("charge_id").distinct()
                if row_count <= _LINES_PER_TASK
                else _common_ids(incoming, stored)
            )
            # Materialize the IDs: Spark can't split a skewed join key when the other side is an aggregate on that key.
            ids.write.parquet(f"{tmp_dir}/ids")
            stored.join(
                spark.read.parquet(f"{tmp_dir}/ids"), "charge_id", "left_semi"
            ).write.parquet(f"{tmp_dir}/earlier")
            matched = spark.read.schema(CHARGES_SCHEMA).parquet(f"{tmp_dir}/earlier")

            num_partitions = max(
                math.ceil((row_count + matched.count()) / _LINES_PER_TASK),
                spark.sparkContext.defaultParallelism,
            )
            version = table.new_version()
            (
                _union_with_stored(incoming, matched)
                .withColumn("period", billing_period())
                .repartitionByRange(num_partitions, "period", *CHARGE_KEY_COLUMNS)
                .groupBy("period", *CHARGE_KEY_COLUMNS)
                .agg(
                    F.min("loaded_at").alias("loaded_at"),
                    F.bool_or("is_stored").alias("is_stored"),
                )
                .filter(~F.col("is_stored"))
                .drop("is_stored")
                .sortWithinPartitions("period", "charge_id")
                .write.partitionBy("period")
                .parquet(version)
            )
        table.commit(version, "append", f"batch-{batch_id}")

    return charges.writeStream.foreachBatch(append_new_charges).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def _union_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Union incoming and stored charges, flagging each row's source in ``is_stored``."""
    return incoming.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )


def _common_ids(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct charge IDs in both inputs. Only IDs are shuffled, and partial aggregation limits skew."""
    in_both = (F.bool_or("is_stored") & ~F.bool_and("is_stored")).alias("in_both")
    return (
        _union_with_stored(incoming, stored)
        .groupBy("charge_id")
        .agg(in_both)
        .filter("in_both")
        .select("charge_id")
    )


def watch_loads(charges: DataFrame, path: str) -> DataStreamWriter:
    """Maintain daily load metrics per provider in ``path/days``: volume, cost and restatements of older months.

    The state is one row per provider and day regardless of volume, so it fits in Spark's state store. Each shuffle
    partition gets its own store, so read the stream through a session with few shuffle partitions.
    """
    daily_metrics = VersionedFolder(charges.sparkSession, f"{path}/days")
    month, cost = F.col("month"), F.col("cost")
    is_restatement = is_valid_month(month) & (
        months_apart(month_start(month), F.col("loaded_at")) >= RESTATEMENT_LAG
    )

    def overwrite_daily_metrics(batch_df: DataFrame, batch_id: int) -> None:
        version = daily_metrics.new_version()
        batch_df.write.parquet(version)
        daily_metrics.commit(version, "overwrite", f"batch-{batch_id}")

    return (
        charges.filter(F.col("csp").isNotNull())
        .groupBy(
            F.upper("csp").alias("csp"),
            F.col("loaded_at").cast("date").alias("load_date"),
        )
        .agg(
            F.count("*").alias("charges"),
            exact_sum(cost).alias("cost"),
            F.count_if(is_restatement).alias("restating_charges"),
            exact_sum(F.when(is_restatement, cost)).alias("restating_cost"),
        )
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_daily_metrics)
        .option("checkpointLocation", f"{path}/checkpoint")
    )


def follow_task_status(reports: DataFrame, path: str) -> DataStreamWriter:
    """Track each run's current status, handling late, duplicate and out-of-order messages; see ``read_run_status``.

    Messages are deduplicated and partitioned by week, and a batch recomputes only the runs that it has messages for.
    """
    spark = reports.sparkSession
    messages = VersionedFolder(reports.sparkSession, f"{path}/reports")
    runs = UpsertTable(spark, f"{path}/runs", _RUN_STATUS_SCHEMA, RUN_KEYS)
    week = F.trunc("run_date", "week").cast("string")

    def update_runs(batch_df: DataFrame, batch_id: int) -> None:
        if runs.has(batch_id):
            return
        with temporary_folder(spark, "batch") as tmp_dir:
            # Redelivered messages are exact duplicates.
            batch_df.distinct().write.parquet(f"{tmp_dir}/offered")
            incoming = spark.read.schema(TASK_REPORTS_SCHEMA).parquet(
                f"{tmp_dir}/offered"
            )
            # Materialize the run keys so that Spark can split a skewed run in the join.
            incoming.select(*RUN_KEYS).distinct().write.parquet(f"{tmp_dir}/touched")
            affected_runs = spark.read.parquet(f"{tmp_dir}/touched")
            partitions = [
                f"week={week_start}"
                for (week_start,) in affected_runs.select(week).distinct().collect()
            ]
            stored = spark.read.schema(TASK_REPORTS_SCHEMA).parquet(
                *messages.folders(partitions)
            )
            prior_messages = stored.join(affected_runs, RUN_KEYS, "left_semi")
            new_messages = incoming.join(
                prior_messages, ["report_id", *RUN_KEYS], "left_anti"
            )

            if f"batch-{batch_id}" not in messages.labels():
                version = messages.new_version()
                new_messages.withColumn("week", week).hint(
                    "rebalance", "week"
                ).write.partitionBy("week").parquet(version)
                messages.commit(version, "append", f"batch-{batch_id}")

            latest = F.max(
                F.struct("reported_at", "report_id", "status", "error_message")
            )
            elapsed = (F.max("reported_at") - F.min("reported_at")).cast("long")
            run_status = (
                prior_messages.unionByName(new_messages)
                .groupBy(*RUN_KEYS)
                .agg(
                    latest["status"].alias("status"),
                    latest["error_message"].alias("error_message"),
                    F.count_if(F.col("status") == "started").alias("attempts"),
                    F.count_if(F.col("status") == "failed").alias("failures"),
                    elapsed.alias("elapsed_seconds"),
                )
            )
            runs.put(run_status, batch_id)

    return reports.writeStream.foreachBatch(update_runs).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def read_run_status(spark: SparkSession, path: str) -> DataFrame:
    """Return the status, attempts, failures and duration of every run tracked by ``follow_task_status``."""
    return UpsertTable(spark, f"{path}/runs", _RUN_STATUS_SCHEMA, RUN_KEYS).read()


# Trial runs that replay a whole table through a job. Each uses a new scratch folder unless given a ``workspace``.
# Pass the workspace of an interrupted replay to resume it.


def replay(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Replay a static table as a stream of several micro-batches, for a backfill or a trial run.

    The rows are first split into files under ``path/feed``. The files are committed atomically and never rewritten,
    so a replay that is interrupted at any point resumes with the same batches.
    """
    spark = df.sparkSession
    feed = VersionedFolder(df.sparkSession, f"{path}/feed")
    if not feed.folders():
        version = feed.new_version()
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (4 * num_batches))
        ).parquet(version)
        feed.commit(version, "overwrite", "cut")
    (folder,) = feed.folders()
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(folder)
    )


def stream_monthly_spend(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    workspace: str | None = None,
) -> DataFrame:
    """Replay charges and return the hierarchy roll-up, including the open month's running total."""
    path = workspace or scratch_folder(spark, "stream")
    charges = replay(read_table(spark, tables, "chargeback"), path)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    maintain_monthly_spend(charges, units, hierarchy, path).trigger(
        availableNow=True
    ).start().awaitTermination()
    totals = MonthlyTotals(spark, f"{path}/totals").read()
    is_open = F.col("month") == first_day(open_month)
    return totals.select(
        *UNIT_MONTH_KEYS,
        "charges",
        F.col("cost").alias("monthly_spent"),
        is_open.alias("is_open"),
    )


def stream_forecast_refresh(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
    workspace: str | None = None,
) -> DataFrame:
    """Replay charges, refreshing a provider's forecast in a copy of the published table, and return its rows."""
    path = workspace or scratch_folder(spark, "stream")
    charges = replay(read_table(spark, tables, "chargeback"), path)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = PublishedFolder(spark, f"{path}/published")
    if not published.versions.folders():
        published.overwrite(read_table(spark, tables, "published_forecast"))

    options = RunOptions(open_month, set_aside_malformed=True)
    writer = refresh_forecast(
        charges, units, hierarchy, path, published, provider, options
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return published.read([provider.upper()])


def stream_overspend_alerts(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    workspace: str | None = None,
) -> DataFrame:
    """Replay charges and return the units and months whose billed cost exceeds their published forecast."""
    path = workspace or scratch_folder(spark, "stream")
    charges = replay(read_table(spark, tables, "chargeback"), path)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    published = read_table(spark, tables, "published_forecast")

    watch_overspend(charges, units, hierarchy, published, path).trigger(
        availableNow=True
    ).start().awaitTermination()
    return read_alerts(spark, path).withColumn(
        "is_open", F.col("month") == first_day(open_month)
    )


def stream_charge_dedup(
    spark: SparkSession, tables: Source, workspace: str | None = None
) -> DataFrame:
    """Replay charges and return them with duplicate deliveries removed."""
    path = workspace or scratch_folder(spark, "stream")
    charges = replay(read_table(spark, tables, "chargeback"), path)
    store_charges_once(charges, path).trigger(
        availableNow=True
    ).start().awaitTermination()
    return spark.read.schema(CHARGES_SCHEMA).parquet(
        *VersionedFolder(spark, f"{path}/charges").folders()
    )


def stream_load_windows(
    spark: SparkSession,
    tables: Source,
    workspace: str | None = None,
    num_state_stores: int = 4,
) -> DataFrame:
    """Replay charges and return daily load metrics: volume, cost and restatements of older months."""
    # Clone the session so this small state doesn't get a state store for each of a large cluster's shuffle partitions.
    session = clone_session(spark, {"spark.sql.shuffle.partitions": num_state_stores})

    path = workspace or scratch_folder(spark, "stream")
    charges = replay(read_table(session, tables, "chargeback"), path)
    watch_loads(charges, path).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(*VersionedFolder(spark, f"{path}/days").folders())


def stream_task_status(
    spark: SparkSession, tables: Source, workspace: str | None = None
) -> DataFrame:
    """Replay status messages, which may be out of order, and return each run's status, attempts and duration."""
    path = workspace or scratch_folder(spark, "stream")
    reports = replay(read_table(spark, tables, "task_reports"), path)
    follow_task_status(reports, path).trigger(
        availableNow=True
    ).start().awaitTermination()
    return read_run_status(spark, path)
