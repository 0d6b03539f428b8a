"""Storage backends for a customer's published table: a folder, the session's catalog, or a SQL database.

In all three, a provider's rows are replaced atomically, and a failed write leaves the table unchanged.
Providers are matched exactly: replacing ``AWS`` does not affect ``aws`` or ``AWS ``.
"""

import hashlib
import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spend_outlook.errors import NoRowsError, PublishError, SettingsError
from spend_outlook.providers import is_provider
from spend_outlook.schemas import PUBLISHED_SCHEMA, collect_providers, conform_to_schema
from spend_outlook.settings import Catalog, Database
from spend_outlook.sources import (
    JDBC_BATCH_SIZE,
    fetch,
    exact_match_sql,
    read_folder,
    read_table,
)
from spend_outlook.storage import (
    VersionedFolder,
    make_folder,
    scratch_folder,
    temporary_folder,
)


@dataclass(frozen=True)
class ReplaceCounts:
    """Counts of the rows removed and added by a replace operation."""

    removed: int
    added: int


class _RowCounter:
    """Counts rows with an ``Observation`` during the write, to avoid recomputing or rereading them.

    Write ``rows`` once, then call ``checked_count`` before committing.
    """

    def __init__(self, rows: DataFrame, providers: Collection[str]) -> None:
        self._providers = set(providers)
        self._observation = Observation()
        is_expected_provider = F.col("csp").isin(list(providers)).eqNullSafe(True)
        self.rows = rows.observe(
            self._observation,
            F.count("*").alias("rows"),
            F.collect_set(F.when(is_expected_provider, F.col("csp"))).alias("covered"),
            F.count_if(~is_expected_provider).alias("strays"),
        )

    def checked_count(self) -> int:
        """Validate that the written rows cover exactly the expected providers, and return the row count.

        An empty result is rejected because it is far more likely to mean bad input than a provider with no spend.
        """
        metrics = self._observation.get
        if (
            missing_providers := self._providers - set(metrics["covered"])
        ) or not metrics["rows"]:
            raise NoRowsError(
                f"Refusing to publish no rows for {sorted(missing_providers)}"
            )
        if metrics["strays"]:
            raise PublishError(
                f"The new rows also hold other providers, in {metrics['strays']} rows"
            )
        return metrics["rows"]


# A name like 'AWS' is used as the partition value as is. Any other spelling, such as 'aws', 'AWS ' or '', gets its own
# partition, named with a readable prefix and a hash so that it is valid and distinct on every file system.
_PLAIN_NAME_PATTERN = "[A-Z0-9]{1,32}"


def provider_key(csp: Column) -> Column:
    """Derive the ``provider`` partition column from ``csp``."""
    hashed = F.concat(
        F.regexp_extract(F.upper(csp), _PLAIN_NAME_PATTERN, 0), F.lit("-"), F.md5(csp)
    )
    return F.when(csp.rlike(rf"\A{_PLAIN_NAME_PATTERN}\z"), csp).otherwise(hashed)


def provider_partition(provider: str) -> str:
    """Return the partition directory name for this exact provider, consistent with :func:`provider_key`."""
    if re.fullmatch(_PLAIN_NAME_PATTERN, provider):
        return f"provider={provider}"
    prefix = re.search(_PLAIN_NAME_PATTERN, provider.upper())
    return f"provider={prefix[0] if prefix else ''}-{hashlib.md5(provider.encode(), usedforsecurity=False).hexdigest()}"


class PublishedFolder:
    """The published table stored as versioned Parquet, partitioned by provider.

    A plain Parquet table written by another program can also be read. Writes to one are rejected before anything is
    modified; register it in the catalog and publish to it by name instead.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the folder contains a table. Reads return no rows until the first run creates it."""
        return self.versions.has_commits() or self.versions.is_plain()

    def read(self, providers: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to exact matches of ``providers``."""
        if providers is None:
            return self._read(None)
        return self._read({provider_partition(name) for name in providers}).filter(
            F.col("csp").isin(list(providers))
        )

    def read_any_case(self, provider: str) -> DataFrame:
        """Read a provider's rows, matching its name case-insensitively."""
        prefix = provider_partition(provider).partition("-")[0]
        candidates = [
            partition
            for partition in self.versions.partitions()
            if partition.partition("-")[0] == prefix
        ]
        return self._read(candidates).filter(is_provider(provider))

    def overwrite(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``rows``, creating it if necessary."""
        self.versions.commit(self._write(rows), "overwrite", label)

    def append(self, rows: DataFrame) -> None:
        """Append rows, leaving existing rows unchanged."""
        self.versions.commit(self._write(rows), "append")

    def replace(
        self, providers: Collection[str], rows: DataFrame, label: str = ""
    ) -> ReplaceCounts:
        """Replace the existing rows for ``providers`` with ``rows``, which must cover exactly those providers."""
        counter = _RowCounter(rows, providers)
        version = self._write(counter.rows)
        added = counter.checked_count()
        removed = self.read(providers).count()
        self.versions.commit(version, "replace", label)
        return ReplaceCounts(removed, added)

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        if self.versions.is_plain():
            return read_folder(self._spark, self.path, "published_forecast")
        return self._spark.read.schema(PUBLISHED_SCHEMA).parquet(
            *self.versions.folders(partitions)
        )

    def _write(self, rows: DataFrame) -> str:
        version = self.versions.new_version()
        keyed = rows.to(PUBLISHED_SCHEMA).withColumn(
            "provider", provider_key(F.col("csp"))
        )
        keyed.write.partitionBy("provider").parquet(version)
        return version


class PublishedCatalogTable:
    """The published table stored as a plain Parquet or ORC catalog table, which any program can read by name.

    Overwriting such a table deletes its files before the new ones are written, so new rows are written to a sibling
    folder first and the table location is updated afterwards. If the table is partitioned by ``csp``, only the affected
    partitions are written and swapped, one at a time; otherwise the unchanged rows are copied too. Old folders are left
    for a retention policy to clean up. Concurrent writers are not supported. A session that has already read the table
    must run ``REFRESH TABLE`` to see the new rows.
    """

    def __init__(self, spark: SparkSession, catalog: Catalog) -> None:
        self._spark = spark
        self._name = catalog.table_name("published_forecast")
        if not spark.catalog.tableExists(self._name):
            raise SettingsError(f"The catalog has no table {self._name}")

    def read(self, providers: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to exact matches of ``providers``."""
        self._spark.catalog.refreshTable(self._name)
        rows = conform_to_schema(self._spark.table(self._name), "published_forecast")
        return (
            rows
            if providers is None
            else rows.filter(F.col("csp").isin(list(providers)))
        )

    def read_any_case(self, provider: str) -> DataFrame:
        """Read a provider's rows, matching its name case-insensitively."""
        return self.read().filter(is_provider(provider))

    def append(self, rows: DataFrame) -> None:
        """Append rows, leaving existing rows unchanged."""
        self._as_stored(rows).write.insertInto(self._name)

    def replace(self, providers: Collection[str], rows: DataFrame) -> ReplaceCounts:
        """Replace the existing rows for ``providers`` with ``rows``, which must cover exactly those providers."""
        removed = self.read(providers).count()
        counter = _RowCounter(rows, providers)
        self._move(list(providers), counter.rows, counter.checked_count)
        return ReplaceCounts(removed, counter.checked_count())

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        all_providers = self.read().select("csp").union(rows.select("csp")).distinct()
        self._move([row.csp for row in collect_providers(all_providers)], rows)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table's schema, filling missing columns with nulls."""
        stored = self._spark.table(self._name)
        aligned = stored.limit(0).unionByName(rows, allowMissingColumns=True)
        return aligned.select(
            *(aligned[field.name].cast(field.dataType) for field in stored.schema)
        )

    def _move(
        self,
        providers: list[str],
        rows: DataFrame,
        validate: Callable[[], object] = lambda: None,
    ) -> None:
        """Write ``rows`` to a new folder, then update the table or partition locations unless ``validate`` raises."""
        spark = self._spark
        table_args = {"name": self._name}
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", table_args
            ).first()[0]
        )
        file_format = metadata.get("provider", "").lower()
        partition_cols = [
            column.lower() for column in metadata.get("partition_columns", [])
        ]
        if (
            file_format not in ("parquet", "orc")
            or partition_cols not in ([], ["csp"])
            or "bucket_columns" in metadata
        ):
            raise SettingsError(
                f"{self._name} must be a Parquet or ORC table, partitioned by csp or not at all"
            )
        base_path = re.sub(
            "_versions/[0-9a-f]{32}$", "", metadata["location"].rstrip("/")
        )
        version = f"{base_path}_versions/{uuid4().hex}"
        rows = self._as_stored(rows)

        if not partition_cols:
            unchanged_rows = spark.table(self._name).filter(
                ~F.col("csp").isin(providers).eqNullSafe(True)
            )
            rows.write.format(file_format).save(version)
            validate()
            unchanged_rows.write.format(file_format).save(version, mode="append")
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {**table_args, "folder": version},
            )
        else:
            keyed = rows.withColumn("csp", provider_key(F.col("csp")))
            keyed.write.format(file_format).partitionBy("csp").save(version)
            validate()
            folders = {
                csp: f"{version}/csp={provider_partition(csp).partition('=')[2]}"
                for csp in providers
            }
            partition_args = [
                {**table_args, "csp": csp, "folder": folder}
                for csp, folder in folders.items()
            ]
            for folder in folders.values():
                make_folder(spark, folder)
            alter_sql = "ALTER TABLE IDENTIFIER(:name)"
            for args in partition_args:
                spark.sql(
                    f"{alter_sql} ADD IF NOT EXISTS PARTITION (csp = :csp) LOCATION :folder",
                    args,
                )
                spark.sql(
                    f"{alter_sql} PARTITION (csp = :csp) SET LOCATION :folder", args
                )
        spark.catalog.refreshTable(self._name)


class Transaction:
    """A JDBC transaction that commits when its ``with`` block exits, or rolls back if the block raises."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in database.login().items():
            properties.setProperty(name, value)
        self._connection = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )

    def __enter__(self) -> "Transaction":
        self._connection.setAutoCommit(False)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_type is None:
                self._connection.commit()
            else:
                self._connection.rollback()
        finally:
            self._connection.close()

    def execute(self, sql: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        return statement.executeLargeUpdate()

    def count(self, table: str) -> int:
        result = self._connection.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM {table}"
        )
        result.next()
        row_count = result.getLong(1)
        result.close()
        return row_count


class PublishedSqlTable:
    """The published table stored in a SQL database.

    Executors load new rows into a staging table in parallel. A single database transaction then
    deletes the old rows and inserts the staged ones.
    """

    _COLUMNS = ", ".join(PUBLISHED_SCHEMA.names)
    _COLUMN_TYPES = (
        "csp VARCHAR(2000) NOT NULL, fo_business_unit_id BIGINT NOT NULL, year_month VARCHAR(2000) NOT NULL,"
        " spend DOUBLE PRECISION, forecast_flag BOOLEAN NOT NULL"
    )

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self._spark = spark
        self._database = database
        self._name = database.table_name("published_forecast")
        self._loading = {
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": str(database.connections),
        }
        self._loading.update(database.login())

    def create(self, rows: DataFrame) -> None:
        """Create the table and load the initial rows. It has no readers yet, so the load skips staging."""
        with Transaction(self._spark, self._database) as transaction:
            transaction.execute(f"CREATE TABLE {self._name} ({self._COLUMN_TYPES})")
        rows.write.jdbc(self._database.url, self._name, "append", self._loading)
        with Transaction(self._spark, self._database) as transaction:
            has_retry_duplicates = transaction.count(self._name) != rows.count()
        if has_retry_duplicates:
            self.overwrite(rows)

    def read(self, providers: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to exact matches of ``providers``."""
        rows = read_table(self._spark, self._database, "published_forecast")
        if providers is None:
            return rows
        # The pushed-down filter uses the database's collation, so Spark rechecks for an exact match.
        names = list(providers)
        return rows.filter(
            F.col("csp").isin(names) & F.array_contains(F.lit(names), F.col("csp"))
        )

    def read_any_case(self, provider: str) -> DataFrame:
        """Read a provider's rows case-insensitively, materializing them once because reports reread them."""
        path = scratch_folder(self._spark, "published")
        rows = fetch(
            self._spark,
            self._database,
            "published_forecast",
            exact_match_sql("UPPER(csp)", provider.upper()),
        )
        conform_to_schema(rows, "published_forecast").filter(
            F.upper("csp") == provider.upper()
        ).write.parquet(path)
        return self._spark.read.parquet(path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        with self._staged(rows) as (transaction, _):
            transaction.execute(f"DELETE FROM {self._name}")

    def append(self, rows: DataFrame) -> None:
        """Append rows, leaving existing rows unchanged."""
        with self._staged(rows):
            pass

    def replace(self, providers: Collection[str], rows: DataFrame) -> ReplaceCounts:
        """Replace the existing rows for ``providers`` with ``rows``, which must cover exactly those providers."""
        delete_sql = f"DELETE FROM {self._name} WHERE csp = ? AND csp || '.' = ?"
        with self._staged(rows, providers) as (transaction, added):
            removed = sum(
                transaction.execute(delete_sql, provider, f"{provider}.")
                for provider in providers
            )
        return ReplaceCounts(removed, added)

    @contextmanager
    def _staged(
        self, rows: DataFrame, providers: Collection[str] | None = None
    ) -> Iterator[tuple[Transaction, int]]:
        """Stage ``rows`` and yield a transaction and the row count. The transaction inserts the staged rows on exit.

        A task that is retried after committing stages its rows twice. Assigning row IDs beforehand distinguishes
        these duplicates from legitimately identical rows.
        """
        spark = self._spark
        columns = self._COLUMNS
        staging_table = f"{self._name}_{uuid4().hex[:12]}"
        with Transaction(spark, self._database) as transaction:
            transaction.execute(
                f"CREATE TABLE {staging_table} (row_no BIGINT NOT NULL, {self._COLUMN_TYPES})"
            )
        try:
            with temporary_folder(spark, "publish") as tmp_dir:
                counter = _RowCounter(rows, providers or ())
                counter.rows.withColumn(
                    "row_no", F.monotonically_increasing_id()
                ).write.parquet(f"{tmp_dir}/numbered")
                rows_with_ids = spark.read.parquet(f"{tmp_dir}/numbered")
                expected_count = (
                    rows_with_ids.count()
                    if providers is None
                    else counter.checked_count()
                )
                rows_with_ids.write.jdbc(
                    self._database.url, staging_table, "append", self._loading
                )
            with Transaction(spark, self._database) as transaction:
                has_duplicates = transaction.count(staging_table) != expected_count
                source = (
                    f"(SELECT DISTINCT row_no, {columns} FROM {staging_table}) staged"
                    if has_duplicates
                    else staging_table
                )
                yield transaction, expected_count
                added = transaction.execute(
                    f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {source}"
                )
                if added != expected_count:
                    raise PublishError(
                        f"Staged {added} rows instead of {expected_count}"
                    )
        finally:
            with Transaction(spark, self._database) as transaction:
                transaction.execute(f"DROP TABLE {staging_table}")


Published = PublishedFolder | PublishedCatalogTable | PublishedSqlTable


def open_published(spark: SparkSession, target: str | Catalog | Database) -> Published:
    """Return the published table backend for a customer's configured target."""
    if isinstance(target, Catalog):
        return PublishedCatalogTable(spark, target)
    return (
        PublishedSqlTable(spark, target)
        if isinstance(target, Database)
        else PublishedFolder(spark, target)
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trial runs, and drop it on exit.

    It runs in the driver JVM and opens no port, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SettingsError(
            "Executors in other processes can't reach an embedded database; configure a real one"
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:outlook{uuid4().hex}"

    def stop_database(action: str) -> None:
        # Derby signals a successful shutdown or drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};{action}=true")

    # Derby loads several times faster with table-level locking than when tasks contend for rows and
    # pages. These properties take effect after the database restarts.
    properties = {
        "derby.storage.rowLocking": "false",
        "derby.storage.pageSize": "32768",
        "derby.locks.waitTimeout": "3600",
    }
    with Transaction(spark, Database(f"{url};create=true")) as transaction:
        for setting in properties.items():
            transaction.execute(
                "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY(?, ?)", *setting
            )
    stop_database("shutdown")
    try:
        yield Database(url)
    finally:
        stop_database("drop")
