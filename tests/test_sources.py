"""Tests for reading a customer's tables from folders, DataFrames, a catalog and a database."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spend_outlook import (
    Catalog,
    Customer,
    Customers,
    Database,
    RunOptions,
    read_monthly_spend,
    schemas,
    sources,
)
from spend_outlook.analysis.rollup import monthly_spend
from spend_outlook.errors import (
    MalformedMonthError,
    NoRowsError,
    SchemaError,
    SettingsError,
)
from spend_outlook.jobs.tables import (
    Transaction,
    embedded_database,
    provider_key,
    provider_partition,
)
from spend_outlook.sources import read_table
from tests.awkward import EDGE_CASE_PROVIDERS, PROVIDERS
from tests.samples import (
    COSTS,
    HIERARCHY,
    OPEN_MONTH,
    to_multiset,
    make_df,
    write_company,
)

INPUT_TABLES = ("chargeback", "business_units", "bu_hierarchy")


def read_customer_spend(spark, source, provider="aws"):
    customers = Customers([Customer("acme", source, "")])
    return read_monthly_spend(
        spark, customers, "ACME", provider, RunOptions(OPEN_MONTH)
    )


def test_missing_column_raises_even_after_successful_read(spark, tmp_path):
    folder = write_company(tmp_path)
    assert read_table(spark, folder, "bu_hierarchy").count() == len(HIERARCHY)
    pq.write_table(pa.table({"root_bu_id": [1]}), tmp_path / "bu_hierarchy.parquet")
    with pytest.raises(SchemaError, match="bu_hierarchy lacks the columns bu_id"):
        read_table(spark, folder, "bu_hierarchy")


def test_normalises_column_case_and_types_without_rounding_costs(spark):
    schema = "CHARGE_ID INT, CSP STRING, BUSINESS_UNIT_ID INT, MONTH INT, COST DOUBLE, LOADED_AT STRING, NOTE STRING"
    rows = [
        (1, "aws", 2, 202401, cost, "2024-02-01", "") for cost in (1e-9, float("nan"))
    ]
    charges_df = schemas.conform_to_schema(make_df(spark, rows, schema), "chargeback")
    assert charges_df.columns == schemas.CHARGES_SCHEMA.names
    assert to_multiset(charges_df.select("month", "cost")) == to_multiset(
        [("202401", 1e-9), ("202401", None)]
    )


def test_string_costs_are_cast_to_decimal_or_null(spark, company):
    charges_df = read_table(spark, company, "chargeback").limit(2)
    string_costs_df = charges_df.withColumn(
        "cost", F.when(F.col("charge_id") == 0, "2.5").otherwise("n/a")
    )
    assert to_multiset(
        schemas.conform_to_schema(string_costs_df, "chargeback").select("cost")
    ) == to_multiset([(Decimal("2.5"),), (None,)])


def test_timezone_aware_timestamps_are_read_as_utc(spark, company):
    timestamp = datetime(2024, 4, 30, 23, 30)
    tz_aware_df = read_table(spark, company, "chargeback").withColumn(
        "loaded_at", F.lit(timestamp.replace(tzinfo=UTC))
    )
    assert (
        schemas.conform_to_schema(tz_aware_df, "chargeback").first().loaded_at
        == timestamp
    )


def test_jobs_read_catalog_tables_across_schemas(spark, company):
    for schema in ("finance", "people"):
        spark.sql(f"CREATE SCHEMA {schema}")
    catalog = Catalog(
        "finance", {"chargeback": "lines", "business_units": "people.units"}
    )
    with pytest.raises(SettingsError, match="no table finance.lines"):
        read_customer_spend(spark, catalog)
    for table, qualified_name in zip(
        INPUT_TABLES,
        ("finance.lines", "people.units", "finance.bu_hierarchy"),
        strict=True,
    ):
        read_table(spark, company, table).write.saveAsTable(qualified_name)
    assert to_multiset(read_customer_spend(spark, catalog)) == to_multiset(
        monthly_spend(spark, company, OPEN_MONTH).filter(F.col("csp") == "AWS")
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    costs = [
        *COSTS,
        ("aws ", 10, "202401", 7),
        ("o'cloud", 20, "202401", 3),
        ("azure", 10, f"{OPEN_MONTH} ", 1),
    ]
    pairs = [
        *HIERARCHY,
        (None, 5),
        (-(2**63), None),
        *((3 * unit, 0) for unit in range(100, 700)),
    ]
    folder = write_company(
        tmp_path_factory.mktemp("warehouse"), costs, bu_hierarchy=pairs
    )
    with embedded_database(spark) as database:
        for table in INPUT_TABLES:
            df = read_table(spark, folder, table)
            df.write.jdbc(database.url, f"quoted_{table}")
            columns = [
                f'CAST("{name}" AS VARCHAR(99))' if dtype == "string" else f'"{name}"'
                for name, dtype in df.dtypes
            ]
            with Transaction(spark, database) as transaction:
                view = f"own_{table} ({', '.join(df.columns)})"
                transaction.execute(
                    f"CREATE VIEW {view} AS SELECT {', '.join(columns)} FROM quoted_{table}"
                )
        yield Database(
            database.url,
            tables={table: f"own_{table}" for table in INPUT_TABLES},
            connections=3,
        ), folder


def test_jdbc_read_is_complete_and_balanced_despite_outlier_id(spark, warehouse):
    database, folder = warehouse
    hierarchy_df = read_table(spark, database, "bu_hierarchy")
    assert to_multiset(hierarchy_df) == to_multiset(
        read_table(spark, folder, "bu_hierarchy")
    )
    partition_sizes = to_multiset(hierarchy_df.select(F.spark_partition_id())).values()
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_provider_and_open_month_filters_are_pushed_down(spark, warehouse, monkeypatch):
    original_fetch, fetched = sources.fetch, {}
    monkeypatch.setattr(
        sources,
        "fetch",
        lambda *args: fetched.setdefault(args[2], original_fetch(*args)),
    )
    database, folder = warehouse
    assert to_multiset(read_customer_spend(spark, database, "aWs")) == to_multiset(
        read_customer_spend(spark, folder)
    )
    assert to_multiset(fetched["chargeback"].select("csp", "month")) == to_multiset(
        (csp, month) for csp, _, month, _ in COSTS[:8]
    )


def test_quotes_in_provider_name_are_escaped(spark, warehouse):
    database, _ = warehouse
    assert {
        row.monthly_spent
        for row in read_customer_spend(spark, database, "O'Cloud").collect()
    } == {3}
    # Simulated SQL injection attempts.
    with pytest.raises(NoRowsError):
        read_customer_spend(spark, database, "x.' OR 'a' <> '")
    with pytest.raises(SettingsError):
        read_customer_spend(spark, database, "x\\' OR 1 = 1 --")


def test_space_padded_open_month_from_database_is_rejected_as_malformed(
    spark, warehouse
):
    with pytest.raises(MalformedMonthError):
        read_customer_spend(spark, warehouse[0], "azure")


def test_provider_partition_names_match_between_spark_and_python(spark):
    providers = [*PROVIDERS, *EDGE_CASE_PROVIDERS[1:], "AWS\n", "straße"]
    keys_df = make_df(spark, [(name,) for name in providers], "csp STRING").select(
        "csp", provider_key(F.col("csp"))
    )
    partition_names = {name: f"provider={key}" for name, key in keys_df.collect()}
    assert partition_names == {name: provider_partition(name) for name in providers}
    assert len({partition.lower() for partition in partition_names.values()}) == len(
        providers
    )


def test_collect_providers_raises_above_max_providers(spark):
    with pytest.raises(SchemaError, match="csp"):
        schemas.collect_providers(spark.range(schemas.MAX_PROVIDERS + 1).toDF("csp"))
