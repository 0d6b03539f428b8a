"""The log of scheduled task runs, shared by all customers.

A run is identified by its client, task, environment and run date.
"""

from bisect import bisect_left
from datetime import UTC, date, datetime
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.schemas import TASK_LOG_SCHEMA
from spend_outlook.settings import Source, Task
from spend_outlook.sources import read_table
from spend_outlook.storage import (
    VersionedFolder,
    exists,
    make_folder,
    scratch_folder,
    temporary_folder,
)

TASK_KEYS = ["client_id", "task_name", "environment"]
RUN_KEYS = [*TASK_KEYS, "run_date"]

# Version label prefix. A version labeled with this prefix and N includes the statuses of all inboxes before N.
_COMPACTED_PREFIX = "folded-"


class TaskLog:
    """A file-based task log: ``runs`` partitioned by week, plus numbered inboxes of ``statuses`` recorded by jobs.

    Concurrent calls to ``record`` are safe because each only appends a row to the newest inbox, and ``read`` resolves
    the latest status. ``apply`` is the single writer that rewrites weekly partitions. It opens a new inbox and
    compacts the earlier ones into ``runs``, after which they are never read again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._statuses = f"{path}/statuses"
        self.runs = VersionedFolder(spark, f"{path}/runs")

    def create(self, log_df: DataFrame) -> None:
        """Initialize the log from existing rows."""
        version = self.runs.new_version()
        log_df.withColumn("week", F.trunc("run_date", "week")).write.partitionBy(
            "week"
        ).parquet(version)
        self.runs.commit(version, "overwrite")

    def record(
        self,
        task: Task,
        client_name: str,
        run_date: date,
        status: str,
        error: str | None = None,
    ) -> None:
        """Record a run's status with the current timestamp. No directory listing is needed, regardless of log size."""
        now = datetime.now(UTC).replace(tzinfo=None)
        row = [
            task.client_id,
            client_name,
            task.name,
            task.environment,
            run_date,
            status,
            error,
            now,
        ]
        status_df = self._spark.createDataFrame(
            pa.table([[value] for value in row], TASK_LOG_SCHEMA.names), TASK_LOG_SCHEMA
        )
        # A concurrent compaction may have missed the row, so write it to the new inbox too. Duplicates are harmless.
        last_written_inbox = None
        while (inbox := self._newest_inbox()) != last_written_inbox:
            status_df.write.parquet(f"{self._statuses}/{inbox}/{uuid4().hex}")
            last_written_inbox = inbox

    def read(self) -> DataFrame:
        """Return the log with all recorded statuses merged in."""
        # List pending statuses first, so a concurrent compaction can at worst apply some twice, which is idempotent.
        pending_df = self._unfolded(before=self._newest_inbox() + 1)
        log_df = self._spark.read.schema(TASK_LOG_SCHEMA).parquet(*self.runs.folders())
        return (
            _with_news(log_df, _latest_reports(pending_df))
            if pending_df.inputFiles()
            else log_df
        )

    def apply(self, reports_df: DataFrame) -> None:
        """Upsert status reports, ignoring stale ones. Only the weekly partitions that have reports are rewritten."""
        spark = self._spark
        week = F.trunc("run_date", "week")
        next_inbox = self._newest_inbox() + 1
        make_folder(spark, f"{self._statuses}/{next_inbox}")
        with temporary_folder(spark, "task-log") as temp_dir:
            # Materialize first: Spark can split a skewed join key against a stored table, but not against an
            # aggregate on that key.
            _latest_reports(
                reports_df.unionByName(self._unfolded(before=next_inbox))
            ).write.parquet(f"{temp_dir}/latest")
            latest_df = spark.read.schema(TASK_LOG_SCHEMA).parquet(f"{temp_dir}/latest")
            partitions = [
                f"week={week_start}"
                for (week_start,) in latest_df.select(week.cast("string"))
                .distinct()
                .collect()
            ]

            log_df = spark.read.schema(TASK_LOG_SCHEMA).parquet(
                *self.runs.folders(partitions)
            )
            version = self.runs.new_version()
            _with_news(log_df, latest_df).withColumn("week", week).write.partitionBy(
                "week"
            ).parquet(version)
        self.runs.commit(version, "replace", f"{_COMPACTED_PREFIX}{next_inbox}")

    def _newest_inbox(self) -> int:
        """Find the highest inbox number by exponential search. Inboxes are numbered from 0 without gaps."""

        def is_unused(inbox: int) -> bool:
            return not exists(self._spark, f"{self._statuses}/{inbox}")

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _unfolded(self, before: int) -> DataFrame:
        """Return the uncompacted statuses from inboxes numbered below ``before``, in the report schema."""
        first_pending = max(
            (
                int(label.removeprefix(_COMPACTED_PREFIX))
                for label in self.runs.labels()
            ),
            default=0,
        )
        inbox_paths = (
            f"{self._statuses}/{inbox}" for inbox in range(first_pending, before)
        )
        reader = self._spark.read.schema(TASK_LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        pending_df = reader.parquet(
            *(path for path in inbox_paths if exists(self._spark, path))
        )
        return pending_df.withColumnRenamed("updated_at", "reported_at").withColumn(
            "report_id", F.lit(0)
        )


def _latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each run in the log schema. Aggregating scales to runs with many reports."""
    report = F.struct(
        F.col("reported_at").alias("updated_at"),
        "report_id",
        "client_name",
        "status",
        "error_message",
    )
    latest_df = reports_df.groupBy(*RUN_KEYS).agg(F.max(report).alias("latest"))
    return latest_df.select(*RUN_KEYS, "latest.*").select(*TASK_LOG_SCHEMA.names)


def _with_news(log_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the latest report for each run into the log.

    An existing row is updated only by a newer report, so reports may arrive late, duplicated or out of order.
    Runs that are not yet in the log are inserted.
    """
    update_cols = ["status", "error_message", "updated_at"]
    is_newer = F.col("report.updated_at") > F.col("updated_at")
    # Use a left join and an anti join, because Spark cannot split a skewed key in a full outer join.
    updated_df = (
        log_df.join(
            latest_df.select(*RUN_KEYS, F.struct(*update_cols).alias("report")),
            RUN_KEYS,
            "left",
        )
        .withColumns(
            {
                name: F.when(is_newer, F.col("report")[name]).otherwise(F.col(name))
                for name in update_cols
            }
        )
        .select(*TASK_LOG_SCHEMA.names)
    )
    return updated_df.unionByName(
        latest_df.join(log_df.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_anti")
    )


def task_status_upsert(spark: SparkSession, tables: Source) -> DataFrame:
    """Return a copy of the task log with the pending status reports upserted."""
    task_log = TaskLog(spark, scratch_folder(spark, "task-log"))
    task_log.create(read_table(spark, tables, "task_log"))
    task_log.apply(read_table(spark, tables, "task_reports"))
    return task_log.read()


def task_rerun_list(spark: SparkSession, tables: Source) -> DataFrame:
    """Return tasks whose latest run failed or never finished, with counts of open runs since their last success."""
    log_df = read_table(spark, tables, "task_log")
    status = F.col("status")
    last_success = F.col("last_success_date")
    runs_df = log_df.groupBy(*RUN_KEYS).agg(
        F.bool_or(status == "success").alias("succeeded"),
        F.bool_or(status == "failed").alias("failed"),
    )
    success_date = F.when(F.col("succeeded"), F.col("run_date"))
    return (
        runs_df.withColumn(
            "last_success_date",
            F.max(success_date).over(Window.partitionBy(*TASK_KEYS)),
        )
        .filter(last_success.isNull() | (F.col("run_date") > last_success))
        .groupBy(*TASK_KEYS)
        .agg(
            F.max("run_date").alias("last_run_date"),
            F.max(last_success).alias("last_success_date"),
            F.count("*").alias("open_runs"),
            F.count_if("failed").alias("failed_runs"),
        )
    )
