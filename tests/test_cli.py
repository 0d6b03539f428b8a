import pytest

from spend_outlook import Catalog, Customers, Database, Task
from spend_outlook.cli import main
from spend_outlook.errors import SettingsError
from spend_outlook.jobs.loading import CostTable, merge_staged_charges
from spend_outlook.jobs.tasks import TaskLog, task_status_upsert
from tests.samples import OPEN_MONTH, to_multiset

# The JDBC URL and credentials below are dummy test values.
SETTINGS_TOML = """
[customers.Acme]
source = { catalog = "lake.acme", tables = { bu_hierarchy = "people.unit_tree" } }
task = { log = "/ops/task-log", client_id = 7, environment = "stage" }

[customers.Acme.published]
url = "jdbc:postgresql://db.example.com/finance"
properties = { user = "outlook" }
password_variable = "ACME_PASSWORD"
tables = { published_forecast = "analytics.outlook" }
"""


def test_loads_settings_from_toml(tmp_path, monkeypatch):
    monkeypatch.setenv("ACME_PASSWORD", "made-up password")
    (tmp_path / "customers.toml").write_text(SETTINGS_TOML)
    acme = Customers.from_toml(tmp_path / "customers.toml")["ACME"]
    assert acme.source == Catalog("lake.acme", {"bu_hierarchy": "people.unit_tree"})
    assert acme.task == Task("/ops/task-log", 7, environment="stage")
    assert acme.published == Database(
        "jdbc:postgresql://db.example.com/finance",
        {"user": "outlook"},
        "ACME_PASSWORD",
        {"published_forecast": "analytics.outlook"},
    )
    assert acme.published.login() == {"user": "outlook", "password": "made-up password"}
    assert "made-up password" not in repr(acme)


def test_missing_password_raises_only_on_login(tmp_path):
    (tmp_path / "customers.toml").write_text(SETTINGS_TOML)
    customers = Customers.from_toml(tmp_path / "customers.toml")
    with pytest.raises(SettingsError, match="ACME_PASSWORD"):
        customers["acme"].published.login()


@pytest.mark.parametrize(
    "text",
    [
        "[customers.a",
        "[customers.a]\nsource = 'in'",
        "[customers.a]\nsource = 'in'\npublished = { address = 'out' }",
        "[customers.a]\nsource = 'in'\npublished = 'out'\ntask = { log = 'log' }",
        "[customers]\na = { source = 'in', published = 'out' }\nA = { source = 'in', published = 'out' }",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "customers.toml").write_text(text)
    with pytest.raises(SettingsError):
        Customers.from_toml(tmp_path / "customers.toml")


def test_forecast_then_report_and_draw(spark, company, tmp_path, capsys):
    settings_path = tmp_path / "customers.toml"
    settings_path.write_text(
        f"[customers.acme]\nsource = '{company}'\npublished = '{tmp_path / 'published'}'"
    )
    customer_args = ["--settings", str(settings_path), "--customer", "Acme"]
    assert main(["report", *customer_args]) == 1
    assert main(["forecast", *customer_args, "--open-month", OPEN_MONTH]) == 0
    assert main(["repair", *customer_args]) == 0
    assert main(["spend", *customer_args, "--open-month", OPEN_MONTH]) == 0
    assert "162.0" in capsys.readouterr().out
    assert main(["report", *customer_args, "--output", str(tmp_path / "report")]) == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 45
    assert main(["draw", *customer_args, "--unit", "11"]) == 0
    assert "Platform  (BU ID: 11)</text>" in capsys.readouterr().out


def test_load_commands_initialize_tables_only_on_first_run(
    spark, company, awkward_tables, tmp_path
):
    for source in (awkward_tables, company):
        assert (
            main(
                ["apply-reports", "--source", source, "--table", str(tmp_path / "log")]
            )
            == 0
        )
        assert (
            main(
                [
                    "merge-delivery",
                    "--source",
                    source,
                    "--table",
                    str(tmp_path / "costs"),
                ]
            )
            == 0
        )
    assert to_multiset(TaskLog(spark, str(tmp_path / "log")).read()) == to_multiset(
        task_status_upsert(spark, awkward_tables)
    )
    costs_df = CostTable(spark, str(tmp_path / "costs")).read()
    assert to_multiset(costs_df.drop("loaded_at")) == to_multiset(
        merge_staged_charges(spark, awkward_tables)
    )


def test_query_command_forwards_supported_arguments(spark, company, capsys):
    assert (
        main(
            [
                "query",
                "lines_outside_open_month",
                "--source",
                company,
                "--open-month",
                OPEN_MONTH,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "202403" in stdout and OPEN_MONTH not in stdout
