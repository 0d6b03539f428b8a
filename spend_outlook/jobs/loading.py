"""Load charges into stored tables, and incrementally update monthly totals and model states."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from spend_outlook.analysis.models import INIT_WINDOW, next_state, initial_state
from spend_outlook.analysis.rollup import own_totals
from spend_outlook.analysis.series import SERIES_KEYS, pack_series
from spend_outlook.columns import (
    first_day,
    is_valid_month,
    to_month_number,
    month_start,
    month_text,
    months_apart,
    parse_cost,
)
from spend_outlook.jobs.tables import provider_key, provider_partition
from spend_outlook.schemas import CHARGES_SCHEMA, STAGED_CHARGES_SCHEMA
from spend_outlook.settings import (
    OPEN_MONTH,
    DEFAULT_SETTINGS,
    Smoothing,
    Source,
    normalize_provider,
)
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import VersionedFolder, scratch_folder, temporary_folder

log = logging.getLogger(__name__)

UNIT_MONTH_KEYS = [*SERIES_KEYS, "month"]

# An append-only table is compacted into a single version once it has this many versions.
COMPACTION_THRESHOLD = 100

# Number of hash partitions for tables sharded by unit. The layout of existing tables depends on this value.
UNIT_SHARDS = 32


class LandedCharges:
    """Valid charges partitioned by provider, so a run reads only its own partition, plus a partition for rejects."""

    _SCHEMA = StructType(
        [
            *CHARGES_SCHEMA,
            StructField("month_start", DateType()),
            StructField("reason", StringType()),
        ]
    )
    _REJECTS = "set-aside"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.versions = VersionedFolder(spark, path)

    def land(self, charges: DataFrame) -> None:
        """Overwrite the table in one scan, routing each row to its provider's partition or the rejects partition."""
        csp, month = F.col("csp"), F.col("month")
        reject_reason = (
            F.when(csp.isNull(), "no_provider")
            .when(month.isNull(), "no_month")
            .when(~is_valid_month(month), "malformed_month")
        )
        is_valid = F.col("reason").isNull()
        version = self.versions.new_version()
        (
            charges.to(CHARGES_SCHEMA)
            .withColumn("reason", reject_reason)
            .withColumn("csp", F.when(is_valid, F.upper(csp)).otherwise(csp))
            .withColumn("month_start", F.when(is_valid, month_start(month)))
            .withColumn(
                "provider", F.when(is_valid, provider_key(csp)).otherwise(self._REJECTS)
            )
            .write.partitionBy("provider")
            .parquet(version)
        )
        self.versions.commit(version, "overwrite")

    def usable(self, provider: str | None = None) -> DataFrame:
        """Return the valid charges for one provider, or for all by default, with ``month`` as a date."""
        paths = self.versions.folders(
            None
            if provider is None
            else [provider_partition(normalize_provider(provider))]
        )
        valid_charges = (
            self._spark.read.schema(self._SCHEMA)
            .parquet(*paths)
            .filter(F.col("reason").isNull())
        )
        return valid_charges.withColumn("month", F.col("month_start")).select(
            *CHARGES_SCHEMA.names
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows, unchanged, with their rejection ``reason``."""
        paths = self.versions.folders([f"provider={self._REJECTS}"])
        return self._spark.read.schema(self._SCHEMA).parquet(*paths).drop("month_start")


def parse_delivery(staged: DataFrame) -> DataFrame:
    """Cast a raw delivery to the cost table's types, and set each row's ``status`` to ``loaded`` or a rejection reason.

    An unparseable cost becomes null and sets ``cost_lost``. Rejected rows keep their original values in ``raw``.
    """
    has_valid_month = is_valid_month(F.col("month")).eqNullSafe(True)
    status = (
        F.when(F.col("charge_id").isNull(), "no_charge_id")
        .when(F.col("csp").isNull(), "no_provider")
        .when(~has_valid_month, "bad_month")
        .otherwise("loaded")
    )
    return staged.withColumns(
        {"amount": parse_cost(F.col("cost")), "status": status}
    ).select(
        "line_id",
        "charge_id",
        F.upper("csp").alias("csp"),
        "business_unit_id",
        F.when(has_valid_month, F.col("month").cast("string")).alias("month"),
        F.col("amount").alias("cost"),
        (F.col("cost").isNotNull() & F.col("amount").isNull()).alias("cost_lost"),
        "status",
        F.when(
            F.col("status") != "loaded", F.struct(*STAGED_CHARGES_SCHEMA.names)
        ).alias("raw"),
    )


class LoadedDelivery:
    """A raw delivery partitioned into parsed rows and rejected rows, which keep their original values."""

    _SCHEMA = (
        "line_id BIGINT, charge_id BIGINT, csp STRING, business_unit_id BIGINT, month STRING, cost DECIMAL(18,6),"
        f" cost_lost BOOLEAN, status STRING, raw {STAGED_CHARGES_SCHEMA.simpleString()}"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.versions = VersionedFolder(spark, path)

    def load(self, staged: DataFrame) -> None:
        """Overwrite the table in one scan, partitioning rows into loaded and rejected."""
        outcome = F.when(F.col("status") == "loaded", "loaded").otherwise("rejected")
        version = self.versions.new_version()
        parse_delivery(staged).withColumn("outcome", outcome).write.partitionBy(
            "outcome"
        ).parquet(version)
        self.versions.commit(version, "overwrite")

    def read(self) -> DataFrame:
        """Return all rows, parsed where possible, with their ``status``."""
        return (
            self._spark.read.schema(self._SCHEMA)
            .parquet(*self.versions.folders())
            .drop("raw")
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows with their original values and ``status``."""
        paths = self.versions.folders(["outcome=rejected"])
        return (
            self._spark.read.schema(self._SCHEMA)
            .parquet(*paths)
            .select("raw.*", "status")
        )


@dataclass(frozen=True)
class MergeCounts:
    """Counts of charges updated, charges inserted and delivery rows rejected by a merge."""

    updated: int
    inserted: int
    rejected: int


def billing_period() -> Column:
    """Return the partition key for stored charges: the month, or ``invalid`` for any invalid month."""
    return F.when(is_valid_month(F.col("month")), F.col("month")).otherwise("invalid")


class CostTable:
    """Charges partitioned by billing month. ``from_delivery`` flags rows upserted by a merge."""

    _SCHEMA = StructType([*CHARGES_SCHEMA, StructField("from_delivery", BooleanType())])

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.versions = VersionedFolder(spark, path)

    def create(self, charges: DataFrame) -> None:
        """Initialize the table from existing charges."""
        version = self.versions.new_version()
        df = charges.to(CHARGES_SCHEMA).withColumns(
            {"from_delivery": F.lit(False), "period": billing_period()}
        )
        df.write.partitionBy("period").parquet(version)
        self.versions.commit(version, "overwrite")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """The lines of some partitions, such as ``period=202401``, or of all."""
        return self._spark.read.schema(self._SCHEMA).parquet(
            *self.versions.folders(partitions)
        )

    def merge(self, staged: DataFrame, loaded_at: datetime) -> MergeCounts:
        """Upsert the latest valid row for each ``charge_id``, replacing all existing rows with that ID.

        Only the affected month partitions are rewritten, and they are committed atomically. ``loaded_at`` is in UTC.
        """
        spark = self._spark
        parsed = parse_delivery(staged)
        is_loaded = F.col("status") == "loaded"
        with temporary_folder(spark, "merge") as work_dir:
            (
                parsed.filter(is_loaded)
                .groupBy("charge_id")
                .agg(
                    F.max_by(
                        F.struct("csp", "business_unit_id", "month", "cost"), "line_id"
                    ).alias("newest")
                )
                .select("charge_id", "newest.*")
                .withColumn(
                    "loaded_at",
                    F.lit(f"{loaded_at:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz"),
                )
                .withColumn("from_delivery", F.lit(True))
                .write.parquet(f"{work_dir}/winners")
            )
            upserts = spark.read.parquet(f"{work_dir}/winners")
            stored_ids = self.read().select("charge_id", "month")
            stored_ids.join(upserts, "charge_id", "left_semi").write.parquet(
                f"{work_dir}/corrected"
            )
            matched = spark.read.parquet(f"{work_dir}/corrected")

            updated_count = matched.select("charge_id").distinct().count()
            counts = MergeCounts(
                updated_count,
                upserts.count() - updated_count,
                parsed.filter(~is_loaded).count(),
            )
            periods = (
                matched.select("month")
                .union(upserts.select("month"))
                .select(billing_period())
                .distinct()
            )
            affected_partitions = [
                f"period={period}" for (period,) in periods.collect()
            ]

            merged = (
                self.read(affected_partitions)
                .join(upserts, "charge_id", "left_anti")
                .unionByName(upserts)
            )
            version = self.versions.new_version()
            merged.withColumn("period", billing_period()).write.partitionBy(
                "period"
            ).parquet(version)
        self.versions.commit(version, "replace", partitions=affected_partitions)
        log.info("Merged a delivery: %s", counts)
        return counts


def unit_shard() -> Column:
    """Return the hash partition key of ``bu_id``, for tables in which batches look up whole series."""
    return F.pmod(F.xxhash64(F.col("bu_id").cast("long")), F.lit(UNIT_SHARDS))


def write_partitioned(df: DataFrame, part: Column | None, path: str) -> None:
    """Write ``df`` as Parquet, optionally partitioned by ``part``, a low-cardinality expression of its key columns."""
    if part is None:
        df.write.parquet(path)
    else:
        df.withColumn("part", part).hint("rebalance", "part").write.partitionBy(
            "part"
        ).parquet(path)


def get_partition_paths(
    versions: VersionedFolder, part: Column | None, keys: DataFrame | None
) -> list[str]:
    """Return the paths that :func:`write_partitioned` uses for ``keys``, or all paths if no keys are given."""
    if part is None or keys is None:
        return versions.folders()
    partitions = {
        f"part={value}"
        for (value,) in keys.select(part.cast("string")).distinct().collect()
    }
    # An unpartitioned version may contain any key.
    return versions.folders({"", *partitions})


class MonthlyTotals:
    """Charge counts and total cost per provider, unit and month, accumulated across batches.

    Each batch appends only its own totals, so write cost scales with batch size, and reads aggregate across batches.
    Batches are periodically compacted. If the table is partitioned by ``part``, lookups read only matching partitions.
    """

    _SCHEMA = "csp STRING, bu_id BIGINT, month DATE, charges BIGINT, cost DECIMAL(38,6), first_batch INT, last_batch INT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        fold_at: int = COMPACTION_THRESHOLD,
    ) -> None:
        self._spark = spark
        self._part = part
        self._fold_at = fold_at
        self.versions = VersionedFolder(spark, path)

    def add(self, totals: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch's totals, and return them as stored.

        Idempotent: the batch ID is committed atomically with the totals, so a replayed batch is never counted twice.
        """
        label = f"batch-{batch_id}"
        version = self.versions.labels().get(label)
        if version is None:
            if self.versions.layers() >= self._fold_at:
                compacted_version = self.versions.new_version()
                write_partitioned(self.read(), self._part, compacted_version)
                self.versions.commit(compacted_version, "overwrite")
            version = self.versions.new_version()
            batch_cols = F.lit(batch_id).alias("first_batch"), F.lit(batch_id).alias(
                "last_batch"
            )
            batch_totals = totals.select(
                *UNIT_MONTH_KEYS,
                "charges",
                F.col("cost").cast("decimal(38,6)"),
                *batch_cols,
            )
            write_partitioned(batch_totals, self._part, version)
            self.versions.commit(version, "append", label)
        return self._spark.read.schema(self._SCHEMA).parquet(version).drop("part")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all totals, or those matching a row in ``only``, which contains a subset of the key columns."""
        batch_totals = self._spark.read.schema(self._SCHEMA).parquet(
            *get_partition_paths(self.versions, self._part, only)
        )
        if only is not None:
            batch_totals = batch_totals.join(only, only.columns, "left_semi")
        return batch_totals.groupBy(*UNIT_MONTH_KEYS).agg(
            F.sum("charges").alias("charges"),
            F.sum("cost").alias("cost"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )


class ModelStates:
    """The damped model's level and trend for each series, updated incrementally each month instead of being refitted.

    A state can't be updated with a month it has already passed, so the stored state stops at the last closed month.
    Later, prepaid months are stored separately and applied at read time.
    """

    # ``head`` buffers a series' values while it is short enough for new values to change its initial state.
    _STATES = (
        "csp STRING, bu_id BIGINT, last_month DATE, observed_months INT, filled_months INT,"
        " state STRUCT<level: DOUBLE, trend: DOUBLE>, head ARRAY<DOUBLE>"
    )
    _MONTHS = "csp STRING, bu_id BIGINT, month DATE, cost DOUBLE"

    def __init__(self, spark: SparkSession, path: str, smoothing: Smoothing) -> None:
        self._spark = spark
        self._smoothing = smoothing
        self.versions = VersionedFolder(spark, path)

    def advance(self, monthly: DataFrame, closed_through: str) -> None:
        """Update the states with complete totals for new months, treating those through ``closed_through`` as final.

        A new total overwrites the stored total for the same prepaid month. Late totals for months already closed are
        logged and ignored; use ``RestatedStates`` if bills can be restated.
        """
        states, prepaid = self._stored()
        with temporary_folder(self._spark, "states") as work_dir:
            monthly.select(
                *UNIT_MONTH_KEYS, F.col("cost").cast("double")
            ).write.parquet(f"{work_dir}/offered")
            incoming = self._spark.read.schema(self._MONTHS).parquet(
                f"{work_dir}/offered"
            )
            if (
                late_count := incoming.join(states, SERIES_KEYS)
                .filter(F.col("month") <= F.col("last_month"))
                .count()
            ):
                log.warning(
                    "Ignoring %d totals of months that the stored states have already closed",
                    late_count,
                )

            merged_totals = incoming.unionByName(
                prepaid.join(incoming, UNIT_MONTH_KEYS, "left_anti")
            )
            is_closed = F.col("month") <= first_day(closed_through)
            version = self.versions.new_version()
            self._advanced(states, merged_totals.filter(is_closed)).write.parquet(
                f"{version}/kind=states"
            )
            merged_totals.filter(~is_closed).write.parquet(f"{version}/kind=prepaid")
        self.versions.commit(version, "overwrite")

    def read(self) -> DataFrame:
        """Return each series' ``state`` as of its last month, equivalent to fitting its full history."""
        return self._advanced(*self._stored())

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        partition_paths = self.versions.partitions()
        states = self._spark.read.schema(self._STATES).parquet(
            *partition_paths.get("kind=states", [])
        )
        return states, self._spark.read.schema(self._MONTHS).parquet(
            *partition_paths.get("kind=prepaid", [])
        )

    def _advanced(self, states: DataFrame, monthly: DataFrame) -> DataFrame:
        """Return the states after applying ``monthly``, initializing new series and zero-filling gaps."""
        zero = F.lit(0)
        empty_array = F.array()
        old_end = F.col("old.last_month")
        gap = F.coalesce(months_apart(old_end, F.col("new.first_month")) - 1, zero)
        new_spend = F.slice(
            "new.spend", F.greatest(-gap, zero) + 1, F.col("new.filled_months")
        )
        new_months = F.filter(
            "new.month_numbers",
            lambda month: month > F.coalesce(to_month_number(old_end), F.lit(-1)),
        )
        observed_months = F.coalesce("old.observed_months", zero) + F.coalesce(
            F.array_size(new_months), zero
        )
        joined = states.alias("old").join(
            pack_series(monthly).alias("new"), SERIES_KEYS, "full"
        )
        extended = joined.select(
            *SERIES_KEYS,
            F.greatest(old_end, "new.last_month").alias("last_month"),
            observed_months.alias("observed_months"),
            F.coalesce("old.filled_months", zero).alias("seen_months"),
            "old.state",
            F.coalesce("old.head", empty_array).alias("head"),
            F.coalesce(
                F.concat(F.array_repeat(F.lit(0.0), gap), new_spend), empty_array
            ).alias("unseen"),
        )
        # Reinitialize series that still have values buffered in ``head``; resume the rest from their stored state.
        values = F.concat("head", "unseen")
        filled_months = F.col("seen_months") + F.size("unseen")
        start = F.when(
            F.col("seen_months") < INIT_WINDOW, initial_state(values)
        ).otherwise(F.col("state"))
        return extended.select(
            *SERIES_KEYS,
            "last_month",
            "observed_months",
            filled_months.alias("filled_months"),
            F.aggregate(
                values,
                start,
                lambda state, value: next_state(state, value, self._smoothing),
            ).alias("state"),
            F.when(filled_months < INIT_WINDOW, values).alias("head"),
        )


# Dry runs

# Start months of the incremental loads that follow a dry run's initial load.
LOAD_MONTHS = ("202604", "202605", "202606")


def land_charges(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Land all charges partitioned by provider, and return one provider's valid rows, excluding the open month."""
    charges = read_table(spark, tables, "chargeback")
    landed = LandedCharges(spark, scratch_folder(spark, "landed"))
    landed.land(charges)
    return (
        landed.usable(provider)
        .filter(F.col("month") != first_day(open_month))
        .drop("loaded_at")
    )


def load_staged_charges(spark: SparkSession, tables: Source) -> DataFrame:
    """Load a raw delivery and return every parsed row with its status: ``loaded`` or a rejection reason."""
    delivery = LoadedDelivery(spark, scratch_folder(spark, "delivery"))
    delivery.load(read_table(spark, tables, "staged_charges"))
    return delivery.read()


def merge_staged_charges(spark: SparkSession, tables: Source) -> DataFrame:
    """Upsert a delivery of new and corrected charges into a copy of the cost table and return the result."""
    cost_table = CostTable(spark, scratch_folder(spark, "costs"))
    cost_table.create(read_table(spark, tables, "chargeback"))
    cost_table.merge(read_table(spark, tables, "staged_charges"), datetime.now(UTC))
    return cost_table.read().drop("loaded_at")


def split_by_load_month(
    charges: DataFrame, load_months: Sequence[str]
) -> list[DataFrame]:
    """Split charges into batches by ``loaded_at``: one before all ``load_months``, then one starting at each."""
    boundaries = [
        F.lit(first_day(month)).cast("timestamp_ntz") for month in sorted(load_months)
    ]
    loaded_before = [
        F.lit(False),
        *(F.col("loaded_at") < boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        charges.filter(~before_start & before_end)
        for before_start, before_end in pairwise(loaded_before)
    ]


def merge_late_charges(
    spark: SparkSession, tables: Source, load_months: Sequence[str] = LOAD_MONTHS
) -> DataFrame:
    """Build monthly totals per unit incrementally, one batch at a time, and return the stored result."""
    charges = read_table(spark, tables, "chargeback").filter(
        F.col("business_unit_id").isNotNull()
    )
    totals = MonthlyTotals(spark, scratch_folder(spark, "totals"))
    for batch_id, batch_charges in enumerate(split_by_load_month(charges, load_months)):
        totals.add(own_totals(batch_charges), batch_id)
    return totals.read()


def damped_state_update(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    stored_through: str = "202512",
) -> DataFrame:
    """Store states as of ``stored_through``, apply the later months, and return each long series' level and trend."""
    charges = read_costs(spark, tables)
    charges = charges.filter(F.col("business_unit_id").isNotNull())
    in_initial_load = F.col("month") <= month_text(stored_through)

    states = ModelStates(
        spark, scratch_folder(spark, "states"), DEFAULT_SETTINGS.smoothing
    )
    states.advance(
        own_totals(charges.filter(in_initial_load), open_month), stored_through
    )
    states.advance(
        own_totals(charges.filter(~in_initial_load), open_month),
        month_text(open_month, -1),
    )
    long_series = states.read().filter(
        F.col("observed_months") >= DEFAULT_SETTINGS.min_history
    )
    return long_series.select(
        *SERIES_KEYS,
        "last_month",
        "filled_months",
        F.col("state.level").alias("final_level"),
        F.col("state.trend").alias("final_trend"),
    )
