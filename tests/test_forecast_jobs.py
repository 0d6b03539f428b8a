import logging
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from spend_outlook import (
    Customer,
    Customers,
    RunOptions,
    Task,
    read_chart_table,
    read_report,
    run_all_customers,
    run_all_providers,
    run_forecast,
    run_new_providers,
    run_resumable,
    run_scheduled,
    schemas,
)
from spend_outlook.errors import (
    MalformedMonthError,
    NoRowsError,
    SettingsError,
    UnitIdError,
)
from spend_outlook.jobs.forecast import ForecastCounts
from spend_outlook.jobs.tables import PublishedFolder, ReplaceCounts
from spend_outlook.jobs.tasks import TaskLog
from spend_outlook.sources import read_table
from spend_outlook.storage import VersionedFolder
from tests.samples import (
    COSTS,
    FAILURE_MESSAGE,
    OPEN_MONTH,
    PUBLISHED,
    UNITS,
    to_multiset,
    with_read_counter,
    make_df,
    write_company,
)

OPTIONS = RunOptions(OPEN_MONTH)


class CustomerFixture:
    """A test customer with the sample company tables as its source and a published table seeded with two rows."""

    def __init__(self, spark, folder, name="Acme", **overrides):
        task = Task(str(folder / "task-log"), client_id=7)
        self.customer = Customer(
            name,
            write_company(folder / "tables", **overrides),
            str(folder / "published"),
            task,
        )
        self.customers = Customers([self.customer])
        self.published = PublishedFolder(spark, self.customer.published)
        self.published.overwrite(make_df(spark, PUBLISHED, schemas.PUBLISHED_SCHEMA))
        self.task_log = TaskLog(spark, task.log)


@pytest.fixture
def acme(spark, tmp_path):
    return CustomerFixture(spark, tmp_path)


def test_run_replaces_provider_rows_and_is_idempotent(spark, acme, caplog):
    with caplog.at_level(logging.INFO, "spend_outlook"):
        result = run_forecast(spark, acme.customers, "ACME", "aWs", OPTIONS)
    assert (result.providers, result.swap) == (
        ["AWS"],
        ReplaceCounts(removed=1, added=45),
    )
    assert "7 monthly rows of 3 units" in caplog.text
    assert caplog.text.count("('AWS', 1, '2024") == 5

    published_rows = to_multiset(acme.published.read())
    assert published_rows.total() == 46
    assert {
        PUBLISHED[1],
        ("AWS", 10, "202404", 163.33, True),
        ("AWS", 11, "202503", 1058.33, True),
    } <= published_rows.keys()
    run_forecast(spark, acme.customers, "acme", "AWS", OPTIONS)
    assert to_multiset(acme.published.read()) == published_rows


def test_run_with_month_validation_scans_chargeback_once(spark, acme):
    source = {
        name: read_table(spark, acme.customer.source, name)
        for name in schemas.TABLE_SCHEMAS
    }
    source["chargeback"], rows_read = with_read_counter(source["chargeback"])
    run_forecast(
        spark,
        Customers([Customer("acme", source, acme.published.path)]),
        "acme",
        "aws",
        OPTIONS,
    )
    assert rows_read.value == len(COSTS)


def test_run_computes_counts_and_validates_without_extra_actions(
    spark, acme, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    scanned_files = []

    def track_input_files(action):
        return lambda df: scanned_files.extend(df.inputFiles()) or action(df)

    existing_files = acme.published.read(["AWS"]).inputFiles()
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(
            dataframe_cls, name, track_input_files(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        logging.getLogger("spend_outlook.jobs.forecast"), "disabled", True
    )
    result = run_forecast(spark, acme.customers, "acme", "aws", OPTIONS)
    assert result.counts == {
        "AWS": ForecastCounts(
            monthly_rows=7, units_with_costs=3, long_units=0, output_rows=45
        )
    }
    assert [
        file for file in scanned_files if "business_units" not in file
    ] == existing_files

    all_providers_result = run_all_providers(spark, acme.customers, "acme", OPTIONS)
    assert all_providers_result.counts == {
        **result.counts,
        "GCP": ForecastCounts(2, 2, 0, 26),
    }


def test_unversioned_parquet_table_supports_reports_but_rejects_publishing(
    spark, company, tmp_path
):
    target = str(tmp_path / "ordinary")
    make_df(spark, PUBLISHED, schemas.PUBLISHED_SCHEMA).write.partitionBy(
        "csp"
    ).parquet(target)
    customers = Customers([Customer("acme", company, target)])
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SettingsError, match="ordinary table"):
        run_forecast(spark, customers, "acme", "aws", OPTIONS)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert [
        row.spend for row in read_report(spark, customers, "Acme", "aws").collect()
    ] == [1.0]


def test_open_month_defaults_to_current_month():
    assert RunOptions().open_month == f"{datetime.now(UTC):%Y%m}"


@pytest.mark.parametrize(
    ("customer", "provider", "changes", "error"),
    [
        ("nobody", "aws", {}, SettingsError),
        ("acme", "", {}, SettingsError),
        ("acme", "azure", {}, NoRowsError),
        (
            "acme",
            "aws",
            {"business_units": [(2, "Unallocated", False, True)]},
            NoRowsError,
        ),
        ("acme", "aws", {"business_units": [*UNITS, UNITS[0]]}, UnitIdError),
        (
            "acme",
            "aws",
            {"business_units": [*UNITS, (None, "All", True, False)]},
            UnitIdError,
        ),
        (
            "acme",
            "aws",
            {"costs": [*COSTS, ("aws", 10, "2024-01", 1)]},
            MalformedMonthError,
        ),
    ],
)
def test_run_with_invalid_input_fails_before_writing(
    spark, tmp_path, customer, provider, changes, error
):
    setup = CustomerFixture(spark, tmp_path, **changes)
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(error):
        run_forecast(spark, setup.customers, customer, provider, OPTIONS)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_malformed_month_fails_only_affected_provider_and_can_be_skipped(
    spark, tmp_path
):
    setup = CustomerFixture(spark, tmp_path, costs=[*COSTS, ("aws", 10, "2024-01", 1)])
    assert run_forecast(spark, setup.customers, "acme", "gcp", OPTIONS).providers == [
        "GCP"
    ]
    with pytest.raises(MalformedMonthError):
        run_all_providers(spark, setup.customers, "acme", OPTIONS)
    result = run_all_providers(
        spark, setup.customers, "acme", RunOptions(OPEN_MONTH, set_aside_malformed=True)
    )
    assert (result.providers, result.swap.added) == (["AWS", "GCP"], 45 + 26)


def test_new_providers_are_appended_once_without_rewriting_existing_files(
    spark, tmp_path
):
    setup = CustomerFixture(spark, tmp_path, costs=[*COSTS, ("azure", 10, "202403", 8)])
    existing_files = set(setup.published.read().inputFiles())
    assert run_new_providers(spark, setup.customers, "acme", OPTIONS) == ["AZURE"]
    assert run_new_providers(spark, setup.customers, "acme", OPTIONS) == []
    assert existing_files < set(setup.published.read().inputFiles())
    assert setup.published.read().count() == 2 + 26


def test_scheduled_run_records_failure_then_success(spark, tmp_path):
    setup = CustomerFixture(spark, tmp_path, costs=[])
    run_key = (7, "Acme", "Spend Outlook", "prod", datetime.now(UTC).date())
    with pytest.raises(NoRowsError):
        run_scheduled(spark, setup.customers, "acme", OPTIONS)
    failure_row = (*run_key, "failed", "Found no monthly spend to forecast")
    assert to_multiset(setup.task_log.read().drop("updated_at")) == to_multiset(
        [failure_row]
    )

    write_company(tmp_path / "tables")
    run_scheduled(spark, setup.customers, "acme", OPTIONS)
    assert to_multiset(setup.task_log.read().drop("updated_at")) == to_multiset(
        [(*run_key, "success", None)]
    )


def test_failures_are_isolated_per_customer(spark, tmp_path):
    idle = CustomerFixture(spark, tmp_path / "a", "Idle", costs=[])
    busy = CustomerFixture(spark, tmp_path / "b", "Busy")
    missing_source_customer = Customer(
        "Lost", str(tmp_path / "missing"), str(tmp_path / "unused")
    )
    outcomes_path = str(tmp_path / "outcomes")
    results = run_all_customers(
        spark,
        Customers([idle.customer, missing_source_customer, busy.customer]),
        "aws",
        outcomes_path,
        OPTIONS,
    )
    assert isinstance(results["idle"], NoRowsError)
    assert results["busy"].swap.added == 45
    assert to_multiset(idle.published.read()) == to_multiset(PUBLISHED)
    outcomes_df = spark.read.parquet(*VersionedFolder(spark, outcomes_path).folders())
    status_df = outcomes_df.select("customer_name", "status", F.isnull("error_message"))
    assert to_multiset(status_df) == to_multiset(
        [
            ("idle", "failed", False),
            ("lost", "failed", False),
            ("busy", "success", True),
        ]
    )


def test_interrupted_run_resumes_only_uncommitted_providers(
    spark, tmp_path, acme, monkeypatch
):
    def run_job():
        return run_resumable(
            spark, acme.customers, "acme", "april", str(tmp_path / "staging"), OPTIONS
        )

    original_commit = VersionedFolder.commit

    def fail_on_gcp_commit(table, version, mode, label=""):
        if label == "april_GCP":
            raise OSError(FAILURE_MESSAGE)
        original_commit(table, version, mode, label)

    with monkeypatch.context() as patch, pytest.raises(OSError, match=FAILURE_MESSAGE):
        patch.setattr(VersionedFolder, "commit", fail_on_gcp_commit)
        run_job()
    assert (
        acme.published.read(["AWS"]).count(),
        to_multiset(acme.published.read(["GCP"])),
    ) == (45, to_multiset(PUBLISHED[1:]))

    uninterrupted = CustomerFixture(spark, tmp_path / "other")
    run_all_providers(spark, uninterrupted.customers, "acme", OPTIONS)
    write_company(tmp_path / "tables", costs=[])
    assert run_job() == ["GCP"]
    assert run_job() == []
    assert to_multiset(acme.published.read()) == to_multiset(
        uninterrupted.published.read()
    )


def test_reports_include_unit_missing_from_business_units_table(spark, tmp_path):
    setup = CustomerFixture(spark, tmp_path, business_units=[])
    (row,) = read_report(spark, setup.customers, "ACME", "gcp").collect()
    assert (row.row_no, row.business_unit_name, row.spend) == (1, None, 2.0)
    (point,) = read_chart_table(spark, setup.customers, "acme", "Gcp").collect()
    assert (point.title, point.divider, point.month_label) == (
        "BU 10  (BU ID: 10)",
        None,
        "Dec 2023",
    )


@pytest.mark.parametrize("read", [read_report, read_chart_table])
def test_reports_raise_on_unknown_customer_or_no_rows(spark, acme, read):
    with pytest.raises(SettingsError):
        read(spark, acme.customers, "nobody", "aws")
    with pytest.raises(NoRowsError):
        read(spark, acme.customers, "acme", "azure")
