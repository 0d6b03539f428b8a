"""Configuration: forecast parameters, run options and each customer's table locations."""

import os
import tomllib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spend_outlook.errors import SettingsError

# Queries must be reproducible, so their open month is fixed unless the caller overrides it.
# Jobs and the CLI default to the current month instead.
OPEN_MONTH = "202606"

# Spark configuration for the CLI's session. The library itself works with any session.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use adaptive query execution to plan joins from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Model fitting costs far more per byte than scanning, so even small partitions are worth a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming and iterative jobs repeat the same stages, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session with the same cluster and config, then apply ``overrides`` without affecting other jobs."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class Smoothing:
    """Parameters of additive damped-trend smoothing (Gardner and McKenzie, 1985).

    Attributes:
        alpha: smoothing factor for the level.
        beta: smoothing factor for the trend.
        phi: damping factor, the fraction of the trend carried over from one month to the next.
    """

    alpha: float = 0.6
    beta: float = 0.5
    phi: float = 0.8

    def __post_init__(self) -> None:
        if not all(0 <= value <= 1 for value in (self.alpha, self.beta, self.phi)):
            raise SettingsError(
                f"Smoothing parameters must lie between 0 and 1: {self}"
            )

    def trend_weights(self, horizon: int) -> list[float]:
        """Return the cumulative damped-trend multipliers for 1, 2, ... ``horizon`` months ahead."""
        return list(accumulate(self.phi**step for step in range(1, horizon + 1)))


@dataclass(frozen=True)
class ForecastSettings:
    """Parameters for cleaning and forecasting time series.

    Attributes:
        horizon: number of months to forecast after each series' own last month.
        min_history: minimum number of observed months for a series to count as long, and be clipped and smoothed.
        smoothing: the damped-trend parameters.
        fence_width: outlier fences lie this many interquartile ranges beyond the quartiles.
        recent_months: number of trailing values in the recent mean.
        collapse_mean_share: a forecast counts as collapsed if its mean is below this fraction of the recent mean.
        collapse_min_share: it also counts as collapsed if its minimum is below this fraction of the recent mean.
        wind_down_share: a declining series is winding down if it ends below this fraction of its recent mean.
        floor_last_share: floor for a refitted forecast, as a fraction of the last value. Ignored when winding down.
        floor_recent_share: a second floor, as a fraction of the recent mean. Also ignored when winding down.
        refit_when_idle: check for collapse even if the recent mean is 0, which prevents negative forecasts.
    """

    horizon: int = 12
    min_history: int = 6
    smoothing: Smoothing = Smoothing()
    fence_width: float = 1.5
    recent_months: int = 3
    collapse_mean_share: float = 0.6
    collapse_min_share: float = 0.4
    wind_down_share: float = 0.5
    floor_last_share: float = 0.05
    floor_recent_share: float = 0.02
    refit_when_idle: bool = False

    def __post_init__(self) -> None:
        for name in ("horizon", "min_history", "recent_months"):
            if getattr(self, name) < 1:
                raise SettingsError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.fence_width < 0:
            raise SettingsError(
                f"fence_width must not be negative, but is {self.fence_width}"
            )


DEFAULT_SETTINGS = ForecastSettings()
REFIT_IDLE_SETTINGS = ForecastSettings(refit_when_idle=True)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run.

    Attributes:
        open_month: the month that is still being billed, as ``yyyyMM``. Defaults to the current month in UTC. Its
            incomplete costs are excluded.
        set_aside_malformed: skip cost rows with a malformed month instead of failing.
        settings: the forecast parameters.
    """

    open_month: str = field(default_factory=lambda: f"{datetime.now(UTC):%Y%m}")
    set_aside_malformed: bool = False
    settings: ForecastSettings = DEFAULT_SETTINGS


def normalize_provider(provider: str | None) -> str:
    """Uppercase a provider name to match its stored form. Whitespace is not trimmed."""
    if not provider:
        raise SettingsError("The provider must not be empty")
    return provider.upper()


@dataclass(frozen=True)
class Catalog:
    """Tables and views in the session's catalog.

    Attributes:
        namespace: the schema that contains them, such as ``finance`` or ``lake.finance``.
        tables: overrides that map this library's table names to the customer's. A name containing a dot is treated
            as fully qualified and may refer to another schema.
    """

    namespace: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def table_name(self, table: str) -> str:
        name = self.tables.get(table, table)
        return name if "." in name else f"{self.namespace}.{name}"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database that supports standard SQL.

    Attributes:
        url: the JDBC URL.
        properties: JDBC properties, such as ``user``.
        password_variable: the environment variable that holds the password, which keeps it out of settings files.
        tables: overrides that map this library's table names to the database's.
        connections: maximum number of concurrent connections Spark may open.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    password_variable: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def login(self) -> dict[str, str]:
        """Return the JDBC connection properties, including the password if one is configured."""
        properties = {key: str(value) for key, value in self.properties.items()}
        if self.password_variable:
            if self.password_variable not in os.environ:
                raise SettingsError(
                    f"The environment variable {self.password_variable} is not set"
                )
            properties["password"] = os.environ[self.password_variable]
        return properties

    def table_name(self, table: str) -> str:
        return self.tables.get(table, table)


# A folder that holds each table as NAME.parquet, a catalog, a database, or DataFrames keyed by table name.
Source = str | Catalog | Database | Mapping[str, DataFrame]


@dataclass(frozen=True)
class Task:
    """Identifies a customer's scheduled run in the task log, which is stored at the path ``log``."""

    log: str
    client_id: int
    name: str = "Spend Outlook"
    environment: str = "prod"


@dataclass(frozen=True)
class Customer:
    """A customer's input tables, its published table (in a folder, a catalog or a database), and its scheduled task."""

    name: str
    source: Source
    published: str | Catalog | Database
    task: Task | None = None


class Customers:
    """Registry of configured customers, with case-insensitive lookup by name."""

    def __init__(self, customers: Iterable[Customer]) -> None:
        self._by_name: dict[str, Customer] = {}
        for customer in customers:
            if (
                self._by_name.setdefault(customer.name.lower(), customer)
                is not customer
            ):
                raise SettingsError(f"Customer {customer.name!r} is configured twice")

    def __iter__(self) -> Iterator[str]:
        return iter(self._by_name)

    def __getitem__(self, name: str) -> Customer:
        if name.lower() not in self._by_name:
            raise SettingsError(f"Unknown customer {name!r}")
        return self._by_name[name.lower()]

    @classmethod
    def from_toml(cls, path: str | Path) -> "Customers":
        """Load a settings file with one ``[customers.NAME]`` table per customer. See the README for an example."""
        try:
            configs = tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
                "customers", {}
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"Can't read the settings in {path}: {error}"
            ) from error
        return cls(_customer(name, config) for name, config in configs.items())


def _customer(name: str, config: Mapping[str, Any]) -> Customer:
    try:
        task = Task(**config["task"]) if "task" in config else None
        return Customer(
            name,
            _parse_location(config["source"]),
            _parse_location(config["published"]),
            task,
        )
    except (KeyError, TypeError) as error:
        raise SettingsError(
            f"The settings of customer {name!r} are incomplete: {error}"
        ) from error


def _parse_location(config: str | Mapping[str, Any]) -> str | Catalog | Database:
    if isinstance(config, str):
        return config
    return (
        Catalog(config["catalog"], config.get("tables", {}))
        if "catalog" in config
        else Database(**config)
    )
