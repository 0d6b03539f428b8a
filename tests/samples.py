"""Small hand-written test datasets and helpers for building tables and time series from rows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from spend_outlook import schemas
from spend_outlook.columns import first_day
from spend_outlook.storage import VersionedFolder

OPEN_MONTH = "202404"
GAP = None
FAILURE_MESSAGE = "made-up failure"

SHIPMENTS_SCHEMA = (
    StructType()
    .add("l_suppkey", LongType())
    .add("l_shipdate", TimestampNTZType())
    .add("l_extendedprice", DoubleType())
)
SCHEMAS = {**schemas.TABLE_SCHEMAS, "lineitem": SHIPMENTS_SCHEMA}

UNITS = [
    (1, "All", True, False),
    (2, "Unallocated", False, True),
    (10, "Engineering", False, False),
    (11, "Platform", False, False),
    (12, "Sandbox", False, True),
    (20, "Sales", False, False),
    (30, "Legacy", False, None),
]
HIERARCHY = [
    (1, 10),
    (1, 11),
    (2, 2),
    (10, 10),
    (10, 11),
    (10, 11),
    (10, 12),
    (11, 11),
    (12, 12),
    (20, 20),
    (30, 30),
]
COSTS = [
    ("aws", 10, "202401", 100),
    ("AWS", 11, "202401", 50),
    ("Aws", 11, "202403", 210),
    ("aws", 11, "202403", -10),
    ("aws", 12, "202401", 5),
    ("aws", 2, "202401", 7),
    ("aws", 99, "202402", 3),
    ("aws", 30, "202402", 4),
    ("aws", 10, OPEN_MONTH, 999),
    ("gcp", 10, "202401", 500),
    (None, 10, "202401", 1),
    ("aws", 10, None, 1),
]
PUBLISHED = [("AWS", 10, "202312", 1.0, False), ("GCP", 10, "202312", 2.0, False)]


def make_charge_rows(costs: Iterable[tuple], first_id: int = 0) -> list[tuple]:
    """Expand (provider, unit, month, cost) tuples into full chargeback rows."""
    return [
        (
            charge_id,
            csp,
            unit_id,
            month,
            None if cost is None else Decimal(str(cost)),
            datetime(2024, 4, 2),
        )
        for charge_id, (csp, unit_id, month, cost) in enumerate(costs, first_id)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_company(
    folder: Path, costs: Iterable[tuple] = COSTS, **overrides: Iterable[tuple]
) -> str:
    tables = {
        "business_units": UNITS,
        "bu_hierarchy": HIERARCHY,
        "published_forecast": PUBLISHED,
        **overrides,
    }
    return write_tables(folder, chargeback=make_charge_rows(costs), **tables)


def make_monthly_totals(
    spark: SparkSession, series: Mapping[int, Sequence[float | None]], start: int = 0
) -> DataFrame:
    """Build monthly totals per unit, beginning ``start`` months after January 2020. ``GAP`` omits that month's row."""
    rows = [
        ("AWS", unit_id, first_day("202001", month_offset), float(value))
        for unit_id, values in series.items()
        for month_offset, value in enumerate(values, start)
        if value is not GAP
    ]
    return make_df(spark, rows, "csp STRING, bu_id BIGINT, month DATE, cost DOUBLE")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def inject_failure(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Wrap ``df`` so that a task fails when it evaluates ``column`` for a row matching ``condition``."""
    return df.repartition(2).withColumn(
        column,
        F.when(condition, F.raise_error(FAILURE_MESSAGE)).otherwise(F.col(column)),
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator that counts rows read, including repeated reads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def stopped_at_commit() -> Iterator[None]:
    """Make the enclosed job fail after writing its rows but before committing them, and assert that it raises."""
    with patch.object(
        VersionedFolder, "commit", side_effect=OSError(FAILURE_MESSAGE)
    ), pytest.raises(OSError, match=FAILURE_MESSAGE):
        yield
