"""Tests for analysing the source and published tables used by a customer's runs."""

from datetime import date
from uuid import uuid4

import pytest

from spend_outlook import (
    Catalog,
    Customer,
    Customers,
    CustomerTables,
    RunOptions,
    review_published,
    run_forecast,
    schemas,
)
from spend_outlook.analysis.published import published_audit
from spend_outlook.cli import main
from spend_outlook.errors import NoRowsError, SettingsError
from spend_outlook.jobs.reports import forecast_report
from spend_outlook.jobs.tables import PublishedFolder
from spend_outlook.sources import read_table
from tests.samples import OPEN_MONTH, PUBLISHED, to_multiset, make_df, get_physical_plan

OPTIONS = RunOptions(OPEN_MONTH)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_audit_reflects_latest_run_and_is_read_only(spark, company, tmp_path, kind):
    existing_df = make_df(spark, PUBLISHED, schemas.PUBLISHED_SCHEMA)
    target = str(tmp_path / "published")
    if kind == "folder":
        PublishedFolder(spark, target).overwrite(existing_df)
    else:
        table_name = f"outlook_{uuid4().hex}"
        existing_df.write.saveAsTable(table_name, path=target)
        target = Catalog("default", {"published_forecast": table_name})
    customers = Customers([Customer("Acme", company, target)])
    tables = CustomerTables(spark, customers["acme"])

    def get_audit_results():
        return {
            (row.csp, row.fo_business_unit_id): row.is_sound
            for row in published_audit(spark, tables).collect()
        }

    assert get_audit_results() == {("AWS", 10): False, ("GCP", 10): False}
    run_forecast(spark, customers, "acme", "aws", OPTIONS)
    files_before = sorted(tmp_path.rglob("*"))
    assert get_audit_results() == {
        ("AWS", 1): True,
        ("AWS", 10): True,
        ("AWS", 11): True,
        ("GCP", 10): False,
    }

    review_df = review_published(spark, customers, "ACME", OPTIONS)
    assert (
        get_physical_plan(review_df).count("FileScan")
        == get_physical_plan(review_df).count("Exchange")
        == 1
    )
    actual = {
        row[:2]: (row.last_actual_month, row.months_left, row.year_spend)
        for row in review_df.collect()
    }
    # Unit 11 has actuals of 50, 0 and 200, so its linear forecast starts at 233.33 and rises by 75 per month.
    assert actual["AWS", 11] == (
        date(2024, 3, 1),
        12,
        pytest.approx(250 + 9 * 233.33 + 36 * 75),
    )
    assert actual["GCP", 10] == (date(2023, 12, 1), 0, None)
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("kind", ["frames", "catalog"])
def test_report_reads_from_dataframes_or_catalog(spark, company, kind):
    tables = {
        table: read_table(spark, company, table)
        for table in ("business_units", "published_forecast")
    }
    if kind == "catalog":
        table_names = {table: f"{table}_{uuid4().hex}" for table in tables}
        for table, df in tables.items():
            df.write.saveAsTable(table_names[table])
        tables = Catalog("default", table_names)
    expected = [(1, 10, "Engineering", "202312", 2.0, False, date(2023, 12, 1))]
    assert to_multiset(forecast_report(spark, tables, "gcp")) == to_multiset(expected)
    with pytest.raises(NoRowsError):
        forecast_report(spark, tables, "azure")


@pytest.mark.parametrize(
    ("name", "message"),
    [("nobody", "Unknown customer"), ("acme", "no table published_forecast")],
)
def test_review_raises_on_unknown_customer_or_missing_table(
    spark, company, tmp_path, name, message
):
    with pytest.raises(SettingsError, match=message):
        review_published(
            spark,
            Customers([Customer("acme", company, str(tmp_path / "nowhere"))]),
            name,
        )


def test_cli_resolves_tables_by_customer_name(spark, company, tmp_path):
    PublishedFolder(spark, f"{tmp_path}/published").overwrite(
        make_df(spark, PUBLISHED[1:], schemas.PUBLISHED_SCHEMA)
    )
    settings_path = tmp_path / "customers.toml"
    settings_path.write_text(
        f'[customers.acme]\nsource = "{company}"\npublished = "{tmp_path}/published"'
    )

    def run_command(*command):
        options = [
            "--settings",
            str(settings_path),
            "--customer",
            "Acme",
            "--open-month",
            OPEN_MONTH,
        ]
        assert main([*command, *options, "--output", f"{tmp_path}/{command[0]}"]) == 0
        return spark.read.parquet(f"{tmp_path}/{command[0]}")

    assert to_multiset(run_command("audit").select("csp", "row_count")) == to_multiset(
        [("GCP", 1)]
    )
    assert to_multiset(
        run_command("analyse", "run_preflight").select("csp", "can_report")
    ) == to_multiset([("AWS", 0), ("GCP", 1)])
    assert ("AWS", 11, date(2024, 3, 1), 2, 200) in to_multiset(run_command("history"))
