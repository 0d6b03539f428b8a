"""Audit a customer's production input and published tables, looked up by customer name.

These tables are never modified. Customer lookup is case-insensitive; an unknown customer or missing table is an error.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.published import review_series
from spend_outlook.errors import SettingsError
from spend_outlook.jobs.forecast import run_forecast
from spend_outlook.jobs.tables import PublishedFolder, open_published
from spend_outlook.schemas import TABLE_SCHEMAS
from spend_outlook.settings import OPEN_MONTH, Customer, Customers, RunOptions, Source
from spend_outlook.sources import read_table
from spend_outlook.storage import scratch_folder


class CustomerTables(Mapping[str, DataFrame]):
    """A customer's tables as a query source, e.g. ``forecast_vs_billed(spark, CustomerTables(spark, customer))``.

    ``published_forecast`` resolves to the customer's publish target; all other tables come from its source. Tables
    are loaded on access, so a query sees the latest run and requires only the tables that it reads.
    """

    def __init__(self, spark: SparkSession, customer: Customer) -> None:
        self._spark, self._customer = spark, customer

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise KeyError(table)
        if table != "published_forecast":
            return read_table(self._spark, self._customer.source, table)
        published_table = open_published(self._spark, self._customer.published)
        if (
            isinstance(published_table, PublishedFolder)
            and not published_table.exists()
        ):
            raise SettingsError(f"There is no table {table} at {published_table.path}")
        return published_table.read()

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def review_published(
    spark: SparkSession,
    customers: Customers,
    customer: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Return data quality issues, horizon and current-year spend for each series in a customer's published table."""
    published_df = CustomerTables(spark, customers[customer])["published_forecast"]
    return review_series(published_df, (options or RunOptions()).open_month)


def publish_then_audit(
    spark: SparkSession,
    tables: Source,
    provider: str = "aws",
    open_month: str = OPEN_MONTH,
) -> DataFrame:
    """Publish one provider's forecast to a copy of the published table, and audit each series before and after."""
    published_table = PublishedFolder(spark, scratch_folder(spark, "published"))
    published_table.overwrite(read_table(spark, tables, "published_forecast"))
    customers = Customers([Customer("trial", tables, published_table.path)])
    options = RunOptions(open_month, set_aside_malformed=True)
    keys = ["csp", "fo_business_unit_id"]

    # This DataFrame is pinned to the current table version, whose files the forecast run leaves in place.
    before_df = review_published(spark, customers, "trial", options).select(
        *keys, F.col("is_sound").alias("was_sound")
    )
    run_forecast(spark, customers, "trial", provider, options)
    after_df = review_published(spark, customers, "trial", options)
    quality_cols = ["row_count", "extra_rows", "negative_rows", "is_sound", "was_sound"]
    outlook_cols = ["last_actual_month", "months_left", "year_spend"]
    return after_df.join(before_df, keys, "left").select(
        *keys, *quality_cols, *outlook_cols
    )
