"""Command-line interface. See ``python -m spend_outlook --help``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook import analysis, jobs
from spend_outlook.errors import NoRowsError, SpendOutlookError
from spend_outlook.jobs.audit import CustomerTables, review_published
from spend_outlook.jobs.forecast import (
    read_monthly_spend,
    read_spend_history,
    repair,
    run_all_customers,
    run_all_providers,
    run_forecast,
    run_new_providers,
    run_resumable,
    run_scheduled,
)
from spend_outlook.jobs.loading import CostTable, LandedCharges
from spend_outlook.jobs.reports import read_chart_table, read_charts, read_report
from spend_outlook.jobs.restating import RestatedStates
from spend_outlook.jobs.tables import open_published
from spend_outlook.jobs.tasks import TaskLog
from spend_outlook.settings import SESSION_CONFIG, Customers, RunOptions, Source
from spend_outlook.sources import read_costs, read_table

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries by name: public functions that take ``spark``, then ``tables`` or ``data_dir``."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (analysis, jobs)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "tables"], ["spark", "data_dir"])
    }


_ANALYSES = sorted(
    name
    for name, query in all_queries().items()
    if query.__module__.startswith(analysis.__name__)
    and "tables" in inspect.signature(query).parameters
)
_OPTIONS = {
    "analysis": {
        "choices": _ANALYSES,
        "metavar": "NAME",
        "help": "the analysis, one of: %(choices)s",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "the query, one of: %(choices)s",
    },
    "--settings": {"required": True, "help": "the customers' settings, a TOML file"},
    "--customer": {"required": True, "help": "the customer, in any case"},
    "--provider": {
        "default": "aws",
        "help": "the cloud provider, in any case (default: aws)",
    },
    "--open-month": {
        "default": RunOptions().open_month,
        "help": "the month being billed, yyyyMM (default: this one)",
    },
    "--set-aside-malformed": {
        "action": "store_true",
        "help": "skip cost lines with a malformed month, don't fail",
    },
    "--run-id": {"required": True, "help": "names the run; the same id resumes it"},
    "--staging": {
        "required": True,
        "help": "the folder in which the run keeps its forecast",
    },
    "--outcomes": {
        "required": True,
        "help": "the folder in which each customer's outcome is recorded",
    },
    "--unit": {"required": True, "type": int, "help": "the business unit's id"},
    "--batch": {
        "required": True,
        "type": int,
        "help": "the number of this load; the same number never counts twice",
    },
    "--source": {
        "required": True,
        "help": "the folder that holds the tables, each as NAME.parquet",
    },
    "--table": {"required": True, "help": "the folder of the stored table"},
    "--output": {
        "help": "a new folder for the whole result, as Parquet (default: show the first rows)"
    },
}
_RUN_FLAGS = ("--settings", "--open-month", "--set-aside-malformed")


def _run_options(args: Arguments) -> RunOptions:
    return RunOptions(args.open_month, args.set_aside_malformed)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast one provider and replace its published rows."""
    run_forecast(
        spark,
        Customers.from_toml(args.settings),
        args.customer,
        args.provider,
        _run_options(args),
    )


def _scheduled(spark: SparkSession, args: Arguments) -> None:
    """Forecast AWS with idle units refitted, and record the outcome in the task log."""
    run_scheduled(
        spark, Customers.from_toml(args.settings), args.customer, _run_options(args)
    )


def _all_providers(spark: SparkSession, args: Arguments) -> None:
    """Forecast every provider, and replace their published rows together."""
    run_all_providers(
        spark, Customers.from_toml(args.settings), args.customer, _run_options(args)
    )


def _resumable(spark: SparkSession, args: Arguments) -> None:
    """Forecast every provider and publish them sequentially, resuming the run if it was interrupted."""
    customers = Customers.from_toml(args.settings)
    run_resumable(
        spark, customers, args.customer, args.run_id, args.staging, _run_options(args)
    )


def _new_providers(spark: SparkSession, args: Arguments) -> None:
    """Append an initial forecast for providers that have never been published."""
    run_new_providers(
        spark, Customers.from_toml(args.settings), args.customer, _run_options(args)
    )


def _all_customers(spark: SparkSession, args: Arguments) -> None:
    """Forecast one provider for every customer, then exit with an error if any run failed."""
    customers = Customers.from_toml(args.settings)
    outcomes = run_all_customers(
        spark, customers, args.provider, args.outcomes, _run_options(args)
    )
    if failed := [
        name for name, outcome in outcomes.items() if isinstance(outcome, Exception)
    ]:
        raise SpendOutlookError(f"The forecast failed for {', '.join(failed)}")


def _spend(spark: SparkSession, args: Arguments) -> None:
    """Roll up one provider's costs to monthly spend per unit."""
    customers = Customers.from_toml(args.settings)
    _write_or_show(
        read_monthly_spend(
            spark, customers, args.customer, args.provider, _run_options(args)
        ),
        args,
    )


def _history(spark: SparkSession, args: Arguments) -> None:
    """Roll up the full cost history for every provider, handling column types that differ between files."""
    _write_or_show(
        read_spend_history(
            spark, Customers.from_toml(args.settings), args.customer, _run_options(args)
        ),
        args,
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Remove duplicate loads and rows with legacy provider spellings from the published table."""
    repair(
        open_published(
            spark, Customers.from_toml(args.settings)[args.customer].published
        )
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Read a provider's published rows as a sorted report with unit names."""
    _write_or_show(
        read_report(
            spark, Customers.from_toml(args.settings), args.customer, args.provider
        ),
        args,
    )


def _chart(spark: SparkSession, args: Arguments) -> None:
    """Read a provider's published rows as chart data for each unit."""
    _write_or_show(
        read_chart_table(
            spark, Customers.from_toml(args.settings), args.customer, args.provider
        ),
        args,
    )


def _draw(spark: SparkSession, args: Arguments) -> None:
    """Print one unit's chart as SVG."""
    charts_df = read_charts(
        spark, Customers.from_toml(args.settings), args.customer, args.provider
    )
    chart = charts_df.filter(F.col("fo_business_unit_id") == args.unit).first()
    if chart is None:
        raise NoRowsError(f"Found no published rows for unit {args.unit}")
    print(chart.svg)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Ingest the source's cost records by provider, and quarantine invalid records."""
    LandedCharges(spark, args.table).land(read_table(spark, args.source, "chargeback"))


def _merge_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge the source's staged cost records into a cost table, initializing it from the source if needed."""
    cost_table = CostTable(spark, args.table)
    if not cost_table.versions.folders():
        cost_table.create(read_table(spark, args.source, "chargeback"))
    cost_table.merge(
        read_table(spark, args.source, "staged_charges"), datetime.now(UTC)
    )


def _apply_reports(spark: SparkSession, args: Arguments) -> None:
    """Apply the source's status messages to a task log, initializing it from the source if needed."""
    task_log = TaskLog(spark, args.table)
    if not task_log.runs.folders():
        task_log.create(read_table(spark, args.source, "task_log"))
    task_log.apply(read_table(spark, args.source, "task_reports"))


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Apply the source's cost records to the stored model states as one batch, refitting only affected series."""
    RestatedStates(spark, args.table).apply(read_costs(spark, args.source), args.batch)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Validate every series in a customer's published table, and show its horizon and current-year spend."""
    customers = Customers.from_toml(args.settings)
    _write_or_show(
        review_published(spark, customers, args.customer, RunOptions(args.open_month)),
        args,
    )


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run an analysis on a customer's source and published tables."""
    customer = Customers.from_toml(args.settings)[args.customer]
    _run_query(spark, args.analysis, CustomerTables(spark, customer), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a directory of tables."""
    _run_query(spark, args.name, args.source, args)


def _run_query(
    spark: SparkSession, query_name: str, source: Source, args: Arguments
) -> None:
    query = all_queries()[query_name]
    supported_params = inspect.signature(query).parameters.keys() & {
        "provider",
        "open_month",
    }
    _write_or_show(
        query(
            spark, source, **{name: getattr(args, name) for name in supported_params}
        ),
        args,
    )


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], tuple[str, ...]]
] = {
    "forecast": (_forecast, (*_RUN_FLAGS, "--customer", "--provider")),
    "scheduled": (_scheduled, (*_RUN_FLAGS, "--customer")),
    "all-providers": (_all_providers, (*_RUN_FLAGS, "--customer")),
    "resumable": (_resumable, (*_RUN_FLAGS, "--customer", "--run-id", "--staging")),
    "new-providers": (_new_providers, (*_RUN_FLAGS, "--customer")),
    "all-customers": (_all_customers, (*_RUN_FLAGS, "--provider", "--outcomes")),
    "spend": (_spend, (*_RUN_FLAGS, "--customer", "--provider", "--output")),
    "history": (_history, (*_RUN_FLAGS, "--customer", "--output")),
    "repair": (_repair, ("--settings", "--customer")),
    "report": (_report, ("--settings", "--customer", "--provider", "--output")),
    "chart": (_chart, ("--settings", "--customer", "--provider", "--output")),
    "draw": (_draw, ("--settings", "--customer", "--provider", "--unit")),
    "land": (_land, ("--source", "--table")),
    "merge-delivery": (_merge_delivery, ("--source", "--table")),
    "apply-reports": (_apply_reports, ("--source", "--table")),
    "restate": (_restate, ("--source", "--table", "--batch")),
    "audit": (_audit, ("--settings", "--customer", "--open-month", "--output")),
    "analyse": (
        _analyse,
        (
            "analysis",
            "--settings",
            "--customer",
            "--provider",
            "--open-month",
            "--output",
        ),
    ),
    "query": (_query, ("name", "--source", "--provider", "--open-month", "--output")),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spend-outlook", description="Cloud spend roll-ups and budget forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spend_outlook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName("spend-outlook")
            .config(map=SESSION_CONFIG)
            .getOrCreate()
        )
    try:
        args.handler(spark, args)
    except SpendOutlookError as error:
        log.error("%s", error)
        return 1
    return 0
