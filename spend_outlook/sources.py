"""Read input tables from any supported source and conform them to their declared schemas.

Every query and job reads through this module, so they all accept numeric or string months and costs of any
numeric type, and fail on a missing column instead of reading it as null.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructType

from spend_outlook.columns import month_text
from spend_outlook.errors import SettingsError
from spend_outlook.providers import is_provider
from spend_outlook.schemas import TABLE_SCHEMAS, COST_COLUMNS, conform_to_schema
from spend_outlook.settings import Catalog, Database, Source, normalize_provider
from spend_outlook.storage import VersionedFolder, exists, file_stamp, is_file

# Number of rows per JDBC round trip, for both reads and writes.
JDBC_BATCH_SIZE = "10000"

# Costs stored with mixed types are cast to this type, which sums exactly and is wide enough for all of them.
_COMMON_COST_TYPE = "decimal(38,10)"

# Files from the same write either share a UUID in their names or differ only in their task number.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-?[0-9a-f]{4}){3}-?[0-9a-f]{12}(?=[^/]*$)")
_TASK_NUMBER = re.compile(r"(part-\d+|\d{6}_\d+)(?=[^/]*$)")

# Match a path's trailing partition folders and file name, and the characters Spark treats as glob syntax.
_PARTITION_PATH_SUFFIX = re.compile(r"(/[^/=]+=[^/]*)*/[^/]*$")
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally only ``columns``. Raise if the table or a column is missing."""
    if isinstance(source, Catalog):
        if not spark.catalog.tableExists(source.table_name(table)):
            raise SettingsError(f"The catalog has no table {source.table_name(table)}")
        df = spark.table(source.table_name(table))
    elif isinstance(source, Database):
        df = fetch(spark, source, table)
    elif isinstance(source, Mapping):
        df = source[table]
    else:
        return read_folder(spark, f"{source}/{table}.parquet", table, columns)
    return conform_to_schema(df, table, columns)


def read_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Read provider, business unit, month and cost, the only chargeback columns that a forecast requires."""
    return read_table(spark, source, "chargeback", COST_COLUMNS)


def read_provider_costs(
    spark: SparkSession, source: Source, provider: str, open_month: str
) -> DataFrame:
    """Read one provider's costs (case-insensitive), excluding the open month. Filters are pushed down to databases."""
    provider = normalize_provider(provider)
    open_month = month_text(open_month)
    if not isinstance(source, Database):
        return read_costs(spark, source).filter(
            is_provider(provider) & (F.col("month") != open_month)
        )

    # Not every database accepts every case variant of the name, so filter on UPPER(csp) in the SQL query itself.
    schema = spark.read.jdbc(
        source.url, source.table_name("chargeback"), properties=source.login()
    ).schema
    month_type = {field.name.lower(): field.dataType for field in schema}.get("month")
    condition = exact_match_sql("UPPER(csp)", provider)
    if isinstance(month_type, StringType):
        condition += f" AND NOT {exact_match_sql('month', open_month)}"
    elif isinstance(month_type, NumericType):
        condition += f" AND month <> {open_month}"
    costs_df = conform_to_schema(
        fetch(spark, source, "chargeback", condition), "chargeback", COST_COLUMNS
    )
    return costs_df.filter(
        (F.upper("csp") == provider) & (F.col("month") != open_month)
    )


# Parquet sources


def read_folder(
    spark: SparkSession, path: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table from a single file, a folder with any subfolders and partitions, or a versioned folder.

    Column types and name casing may drift over years of history, so files are grouped by schema and each group is
    validated and cast separately. Predicate pushdown and column pruning still apply to every group.
    """
    if not exists(spark, path):
        raise SettingsError(f"There is no table {table} at {path}")
    versioned_folder = VersionedFolder(spark, path)
    if versioned_folder.has_commits():
        snapshot_df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            *versioned_folder.folders()
        )
        return conform_to_schema(snapshot_df, table, columns)

    dfs = [
        conform_to_schema(df, table, columns)
        for df in _read_files_by_schema(spark, path, TABLE_SCHEMAS[table])
    ]
    if len({tuple(df.dtypes) for df in dfs}) > 1:
        # Only cost keeps its source precision. The union would widen it to double, making sums order-dependent.
        dfs = [
            df.withColumn("cost", F.col("cost").cast(_COMMON_COST_TYPE)) for df in dfs
        ]
    return reduce(DataFrame.union, dfs)


def _read_files_by_schema(
    spark: SparkSession, path: str, declared: StructType
) -> list[DataFrame]:
    """Read the files under a path into one DataFrame per distinct schema.

    Spark infers the schema from a single file, and schema merging would hide missing columns and reject type
    changes. This reads one Parquet footer per write, regardless of how many files that write produced.
    """
    if is_file(spark, path):
        return [
            spark.read.schema(
                _read_file_schema(spark, path, file_stamp(spark, path))
            ).parquet(_escape_glob(path))
        ]
    listing_df = (
        spark.read.schema(declared).option("recursiveFileLookup", True).parquet(path)
    )
    file_uris = listing_df.inputFiles()
    files_by_write = defaultdict(list)
    files_by_schema = defaultdict(list)
    for uri in file_uris:
        file = unquote(uri)
        write_id = _WRITE_ID.search(file)
        files_by_write[write_id[0] if write_id else _TASK_NUMBER.sub("", file)].append(
            file
        )
    for files in files_by_write.values():
        files_by_schema[
            _read_file_schema(spark, min(files), file_stamp(spark, min(files)))
        ] += map(_escape_glob, files)

    is_standard_layout = all(
        _PARTITION_PATH_SUFFIX.sub("", unquote(uri)).endswith(path.rstrip("/"))
        for uri in file_uris
    )
    if is_standard_layout and len(files_by_schema) <= 1:
        return [spark.read.schema(next(iter(files_by_schema), declared)).parquet(path)]
    # Set basePath so that partition discovery derives partition columns from the folder names.
    return [
        spark.read.schema(schema).option("basePath", path).parquet(*files)
        for schema, files in files_by_schema.items()
    ]


@lru_cache(maxsize=4096)
def _read_file_schema(
    spark: SparkSession, file: str, stamp: tuple[int, int]
) -> StructType:
    """Read a file's schema. This triggers a Spark job, so the result is cached until the file's ``stamp`` changes."""
    return spark.read.parquet(_escape_glob(file)).schema.toNullable()


def _escape_glob(file: str) -> str:
    """Escape glob characters so that Spark reads the path literally."""
    return _WILDCARD.sub(r"\\\g<0>", file)


# JDBC sources


def exact_match_sql(expression: str, text: str) -> str:
    """Build a SQL equality predicate with ``text`` escaped as a string literal.

    Standard SQL ignores trailing spaces in comparisons, so a sentinel character is appended to both sides.
    """
    if "\\" in text:
        raise SettingsError(
            f"Databases disagree on what a backslash means, so they can't be asked for {text!r}"
        )
    escaped = text.replace("'", "''")
    return f"({expression} || '.' = '{escaped}.')"


def fetch(
    spark: SparkSession, database: Database, table: str, condition: str = "1 = 1"
) -> DataFrame:
    """Read the rows of a database table that match a SQL condition, using parallel JDBC connections.

    Rows are partitioned by ID modulo the connection count. Unlike range partitioning, this avoids skew from outlier
    IDs. Taking the ID modulo a prime first also avoids skew when IDs are assigned with a fixed stride.
    """
    partition_col = next(
        field.name for field in TABLE_SCHEMAS[table] if field.dataType == LongType()
    )
    bucket_expr = (
        f"MOD(ABS(MOD(COALESCE({partition_col}, 0), 1009)), {database.connections})"
    )
    predicates = [
        f"{condition} AND {bucket_expr} = {bucket}"
        for bucket in range(database.connections)
    ]
    properties = {
        "fetchsize": JDBC_BATCH_SIZE,
        "preferTimestampNTZ": "true",
        **database.login(),
    }
    return spark.read.jdbc(
        database.url,
        database.table_name(table),
        predicates=predicates,
        properties=properties,
    )
