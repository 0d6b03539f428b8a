from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.jobs.tables import embedded_database
from spend_outlook.storage import (
    VersionedFolder,
    scratch_folder,
    shared_folder,
    temporary_folder,
)
from tests.samples import FAILURE_MESSAGE, to_multiset, inject_failure, make_df

SCHEMA = "kind STRING, amount INT"
INITIAL_ROWS = [("a", 1), ("a", 1), ("b", None)]


def write_version(table, df):
    version = table.new_version()
    df.withColumn("part", F.col("kind")).write.partitionBy("part").parquet(version)
    return version


def read_current_version(spark, table, partitions=None):
    return spark.read.schema(SCHEMA).parquet(*table.folders(partitions))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedFolder(spark, str(tmp_path))
    versioned_table.commit(
        write_version(versioned_table, make_df(spark, INITIAL_ROWS, SCHEMA)),
        "overwrite",
    )
    return versioned_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = read_current_version(spark, VersionedFolder(spark, str(tmp_path / "nothing")))
    assert df.dtypes == [("kind", "string"), ("amount", "int")]
    assert df.isEmpty()


def test_append_replace_and_overwrite(spark, table):
    table.commit(
        write_version(table, make_df(spark, [("a", 2), ("c", 3)], SCHEMA)), "append"
    )
    assert to_multiset(read_current_version(spark, table)) == to_multiset(
        [*INITIAL_ROWS, ("a", 2), ("c", 3)]
    )
    table.commit(
        write_version(table, make_df(spark, [("a", 4)], SCHEMA)),
        "replace",
        partitions=["part=c"],
    )
    assert to_multiset(read_current_version(spark, table)) == to_multiset(
        [("a", 4), ("b", None)]
    )
    assert read_current_version(spark, table, ["part=c"]).isEmpty()
    table.commit(write_version(table, make_df(spark, [("d", 5)], SCHEMA)), "overwrite")
    assert to_multiset(read_current_version(spark, table)) == to_multiset([("d", 5)])


def test_rewriting_table_from_itself_preserves_reader_snapshots(spark, table):
    snapshot_df = read_current_version(spark, table)
    updated_df = read_current_version(spark, table, ["part=a"]).withColumn(
        "amount", F.col("amount") + 1
    )
    table.commit(write_version(table, updated_df), "replace")
    assert to_multiset(snapshot_df) == to_multiset(INITIAL_ROWS)
    assert to_multiset(read_current_version(spark, table, ["part=a"])) == to_multiset(
        [("a", 2), ("a", 2)]
    )


def test_failed_write_commits_no_rows_or_label(spark, table):
    df = make_df(spark, [("a", 7), ("b", 8)], SCHEMA)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.commit(
            write_version(table, inject_failure(df, "amount", F.col("kind") == "b")),
            "replace",
            "june",
        )
    assert (to_multiset(read_current_version(spark, table)), table.labels()) == (
        to_multiset(INITIAL_ROWS),
        {},
    )
    version = write_version(table, df)
    table.commit(version, "replace", "june")
    assert (to_multiset(read_current_version(spark, table)), table.labels()) == (
        to_multiset(df),
        {"june": version},
    )


def test_concurrent_writes_to_different_partitions_do_not_conflict(
    spark, tmp_path, table
):
    other_writer = VersionedFolder(spark, str(tmp_path))
    pending_version = write_version(table, make_df(spark, [("a", 7)], SCHEMA))
    other_writer.commit(
        write_version(other_writer, make_df(spark, [("b", 8)], SCHEMA)), "replace"
    )
    assert to_multiset(read_current_version(spark, other_writer)) == to_multiset(
        [("a", 1), ("a", 1), ("b", 8)]
    )
    table.commit(pending_version, "replace")
    assert to_multiset(read_current_version(spark, other_writer)) == to_multiset(
        [("a", 7), ("b", 8)]
    )


def test_append_committed_after_rewrite_is_visible(spark, table):
    pending_version = write_version(table, make_df(spark, [("a", 7)], SCHEMA))
    table.commit(
        write_version(table, read_current_version(spark, table, ["part=a"]).distinct()),
        "replace",
    )
    table.commit(pending_version, "append")
    assert to_multiset(read_current_version(spark, table, ["part=a"])) == to_multiset(
        [("a", 1), ("a", 7)]
    )


def test_commit_rejects_path_traversal_in_label(table):
    with pytest.raises(SettingsError):
        table.commit(table.new_version(), "append", "../elsewhere")


def test_working_folders_use_checkpoint_dir_and_temporary_folder_is_deleted(spark):
    scratch_dir = scratch_folder(spark, "numbers")
    spark.range(3).write.parquet(scratch_dir)
    with temporary_folder(spark, "numbers") as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/rows")
    assert (
        Path(scratch_dir).parent
        == Path(temp_dir).parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert Path(scratch_dir).exists() and not Path(temp_dir).exists()


def test_local_folder_and_embedded_database_are_rejected_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    with pytest.raises(SettingsError, match="embedded"), embedded_database(
        cluster_session
    ):
        pass
