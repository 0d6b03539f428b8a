"""Cloud spend roll-ups and budget forecasts on Apache Spark."""

from spend_outlook.analysis.models import forecast_amounts
from spend_outlook.errors import SpendOutlookError
from spend_outlook.jobs.audit import CustomerTables, review_published
from spend_outlook.jobs.forecast import (
    read_monthly_spend,
    read_spend_history,
    run_all_customers,
    run_all_providers,
    run_forecast,
    run_new_providers,
    run_resumable,
    run_scheduled,
)
from spend_outlook.jobs.reports import read_chart_table, read_charts, read_report
from spend_outlook.settings import (
    Catalog,
    Customer,
    Customers,
    Database,
    ForecastSettings,
    RunOptions,
    Smoothing,
    Task,
)

__all__ = [
    "Catalog",
    "Customer",
    "CustomerTables",
    "Customers",
    "Database",
    "ForecastSettings",
    "RunOptions",
    "Smoothing",
    "SpendOutlookError",
    "Task",
    "forecast_amounts",
    "read_chart_table",
    "read_charts",
    "read_monthly_spend",
    "read_report",
    "read_spend_history",
    "review_published",
    "run_all_customers",
    "run_all_providers",
    "run_forecast",
    "run_new_providers",
    "run_resumable",
    "run_scheduled",
]
