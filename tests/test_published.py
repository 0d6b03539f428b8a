"""Tests that replacing a provider's rows behaves the same for a directory, a catalog table and a SQL database."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spend_outlook.errors import NoRowsError, PublishError, SettingsError
from spend_outlook.jobs.forecast import repair
from spend_outlook.jobs.tables import (
    ReplaceCounts,
    Transaction,
    embedded_database,
    open_published,
)
from spend_outlook.schemas import PUBLISHED_SCHEMA
from spend_outlook.settings import Catalog
from tests.samples import FAILURE_MESSAGE, to_multiset, inject_failure, make_df

OLD_ROWS = [
    ("GCP", 1, "202312", 1.0, False),
    ("GCP", 1, "202312", 1.0, False),
    ("GCP", 2, "202401", 2.0, True),
]
OTHER_PROVIDER_ROWS = [
    (csp, 1, "202312", None, False) for csp in ("gcp", "GCP ", "", "AWS", "AWS")
]
NEW_ROWS = [("GCP", 1, "202402", 3.0, False), ("GCP", 3, "202403", -4.5, True)]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


@pytest.fixture(params=["folder", "catalog", "database"])
def published(request, spark, tmp_path):
    df = make_df(spark, OLD_ROWS + OTHER_PROVIDER_ROWS, PUBLISHED_SCHEMA)
    if request.param == "folder":
        table = open_published(spark, str(tmp_path))
        table.overwrite(df)
    elif request.param == "database":
        table = open_published(spark, request.getfixturevalue("database"))
        table.create(df)
    else:
        table_name = f"outlook_{uuid4().hex}"
        df.write.saveAsTable(table_name)
        table = open_published(
            spark, Catalog("default", {"published_forecast": table_name})
        )
    return table


def test_replace_matches_provider_exactly_and_is_idempotent(spark, published):
    assert published.replace(
        ["GCP"], make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA)
    ) == ReplaceCounts(removed=3, added=2)
    assert published.replace(
        ["GCP"], make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA)
    ) == ReplaceCounts(removed=2, added=2)
    assert to_multiset(published.read()) == to_multiset(NEW_ROWS + OTHER_PROVIDER_ROWS)


def test_read_filters_by_provider(published):
    assert to_multiset(published.read(["GCP"])) == to_multiset(OLD_ROWS)
    assert to_multiset(published.read_any_case("Gcp")) == to_multiset(
        [*OLD_ROWS, OTHER_PROVIDER_ROWS[0]]
    )


def test_append_preserves_duplicates(spark, published):
    published.append(make_df(spark, OLD_ROWS, PUBLISHED_SCHEMA))
    assert to_multiset(published.read()) == to_multiset(
        OLD_ROWS + OTHER_PROVIDER_ROWS + OLD_ROWS
    )


def test_rejected_and_failed_writes_preserve_existing_rows(spark, published):
    with pytest.raises(NoRowsError):
        published.replace(["GCP"], make_df(spark, [], PUBLISHED_SCHEMA))
    with pytest.raises(PublishError):
        published.replace(
            ["GCP"], make_df(spark, NEW_ROWS + OTHER_PROVIDER_ROWS, PUBLISHED_SCHEMA)
        )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        published.replace(
            ["GCP"],
            inject_failure(
                make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA),
                "spend",
                F.col("forecast_flag"),
            ),
        )
    assert to_multiset(published.read()) == to_multiset(OLD_ROWS + OTHER_PROVIDER_ROWS)


def test_constraint_violation_rolls_back_delete(spark, database):
    published = open_published(spark, database)
    published.create(make_df(spark, OLD_ROWS, PUBLISHED_SCHEMA))
    with Transaction(spark, database) as transaction:
        transaction.execute(
            "ALTER TABLE published_forecast ADD CONSTRAINT no_credit CHECK (spend >= 0)"
        )
    with pytest.raises(Exception, match="NO_CREDIT"):
        published.replace(["GCP"], make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA))
    assert to_multiset(published.read()) == to_multiset(OLD_ROWS)
    with Transaction(spark, database) as transaction:
        assert transaction.count("sys.systables WHERE tabletype = 'T'") == 1


def test_repair_is_idempotent(published):
    assert repair(published) == 3
    repaired = to_multiset(published.read())
    assert repair(published) == 0
    assert (
        to_multiset(published.read())
        == repaired
        == to_multiset([*OLD_ROWS[1:], *OTHER_PROVIDER_ROWS[1:-1]])
    )


@pytest.mark.parametrize(
    ("file_format", "partitioning"), [("parquet", None), ("orc", "csp")]
)
def test_externally_created_catalog_table_remains_readable_by_other_sessions(
    spark, file_format, partitioning
):
    table_name = f"outlook_{uuid4().hex}"
    existing_rows = [*OLD_ROWS, OTHER_PROVIDER_ROWS[0], OTHER_PROVIDER_ROWS[-1]]
    existing_df = make_df(spark, existing_rows, PUBLISHED_SCHEMA).select(
        F.lit("theirs").alias("note"), *reversed(PUBLISHED_SCHEMA.names)
    )
    existing_df.write.saveAsTable(table_name, file_format, partitionBy=partitioning)
    published = open_published(
        spark, Catalog("default", {"published_forecast": table_name})
    )

    def read_from_new_session():
        return to_multiset(
            spark.newSession().table(table_name).select(*PUBLISHED_SCHEMA.names, "note")
        )

    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        published.replace(
            ["GCP"],
            inject_failure(
                make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA),
                "spend",
                F.col("forecast_flag"),
            ),
        )
    assert read_from_new_session() == to_multiset(
        (*row, "theirs") for row in existing_rows
    )

    new_rows = [*NEW_ROWS, ("O'CLOUD", 1, "202402", 1.0, True)]
    for _ in range(2):
        assert published.replace(
            ["GCP", "O'CLOUD"], make_df(spark, new_rows, PUBLISHED_SCHEMA)
        ) == ReplaceCounts(removed=3, added=3)
    assert read_from_new_session() == to_multiset(
        [
            *((*row, "theirs") for row in existing_rows[3:]),
            *((*row, None) for row in new_rows),
        ]
    )


def test_missing_catalog_table_raises_settings_error(spark):
    with pytest.raises(SettingsError, match="no table default.published_forecast"):
        open_published(spark, Catalog("default"))


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def insert_twice(*args):
        """Simulate a task retry after an executor commits its rows but is lost before reporting success."""
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", insert_twice)
    published = open_published(spark, database)
    published.create(make_df(spark, OLD_ROWS + OTHER_PROVIDER_ROWS, PUBLISHED_SCHEMA))
    assert published.replace(
        ["GCP"], make_df(spark, NEW_ROWS, PUBLISHED_SCHEMA)
    ) == ReplaceCounts(removed=3, added=2)
    assert to_multiset(published.read()) == to_multiset(NEW_ROWS + OTHER_PROVIDER_ROWS)
