import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from spend_outlook.settings import SESSION_CONFIG
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        **SESSION_CONFIG,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Asuncion",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = SparkSession.builder.master("local[*]").config(map=config).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def company(tmp_path_factory) -> str:
    """Write the handcrafted company dataset from ``samples`` and return its path."""
    return samples.write_company(tmp_path_factory.mktemp("company"))


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering partition size thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_config = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_config.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write during the test, keyed by output folder name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[Path(path).name] = samples.get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
