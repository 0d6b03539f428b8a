"""Storage locations: scratch folders shared by all executors, and the folders of persisted tables.

This module only manages paths. Jobs read and write the data with Spark's own readers and writers.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Literal
from uuid import uuid4

from pyspark.sql import SparkSession

from spend_outlook.errors import SettingsError

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMMIT_MARKER_FOLDER = "_complete"


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and working tables, which outlive a lost executor: ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then gets a temporary folder, which goes when the process ends.
    Either way, ``DataFrame.checkpoint`` can be used afterwards.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write"
            )
        folder = tempfile.mkdtemp(prefix="spend-outlook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for files that a returned DataFrame still depends on."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder for intermediate tables and delete it when the context exits.

    Shuffle files are no longer needed once a step has materialized its result. Within this context, Spark therefore
    cleans them up as each query finishes instead of waiting for garbage collection.
    """
    folder = scratch_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    original_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield folder
    finally:
        if original_cleanup_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_cleanup_setting)
        fs.delete(hadoop_path, True)


class VersionedFolder:
    """Folder layout for a versioned Parquet table with atomic commits.

    Overwriting in place is not atomic: the old files are deleted before the new ones are written. Instead, a job
    writes each change to a ``new_version()`` and then commits it with an empty marker file::

        published/
          4f1c/  provider=AWS/  provider=GCP/
          9b2e/  provider=AWS/             <- current data for AWS
          77d0/  provider=GCP/             <- uncommitted write, never read
          _complete/  0000000001.overwrite..4f1c  0000000002.replace.june.9b2e

    A marker can include a label, such as a batch ID. The label is committed atomically with the data, so a restarted
    job knows exactly what it has completed. Concurrent appends are safe, but replacing a partition requires a
    single writer. Old versions are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def is_plain(self) -> bool:
        """Whether the path holds an ordinary table, which some other program has written."""
        names = _names(self._spark, self.path)
        return any(
            not name.startswith("_") and not re.fullmatch("[0-9a-f]{32}", name)
            for name in names
        )

    def has_commits(self) -> bool:
        """Return whether any version has been committed."""
        return exists(self._spark, f"{self.path}/{_COMMIT_MARKER_FOLDER}")

    def new_version(self) -> str:
        """Return the output path for a new version."""
        if self.is_plain():
            raise SettingsError(
                f"{self.path} holds an ordinary table, which writing versions into it would break"
            )
        return f"{self.path}/{uuid4().hex}"

    def commit(
        self,
        version_path: str,
        mode: Literal["append", "replace", "overwrite"],
        label: str = "",
        partitions: Collection[str] = (),
    ) -> None:
        """Commit a written version, making it visible to readers.

        ``append`` keeps the existing rows and ``overwrite`` supersedes them all. ``replace`` supersedes only the
        partitions present in the version, plus any listed in ``partitions`` even if the version has no rows for them.
        """
        if not re.fullmatch("[A-Za-z0-9_-]*", label):
            raise SettingsError(
                f"A label may hold only letters, digits, hyphens and underscores: {label!r}"
            )
        fs, hadoop_path = _resolve_hadoop_path(self._spark, version_path)
        for partition in partitions:
            fs.mkdirs(hadoop_path.suffix(f"/{partition}"))
        commit_number = 1 + max(
            (int(marker[0]) for marker in self._markers()), default=0
        )
        _, marker = _resolve_hadoop_path(
            self._spark,
            f"{self.path}/{_COMMIT_MARKER_FOLDER}/{commit_number:010d}.{mode}.{label}.{hadoop_path.getName()}",
        )
        fs.create(marker, False).close()

    def labels(self) -> dict[str, str]:
        """Map each commit label to its version's path, skipping unlabeled commits."""
        return {
            label: f"{self.path}/{version_id}"
            for _, _, label, version_id in self._markers()
            if label
        }

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition, such as ``provider=AWS``, to its current paths. Unpartitioned data uses the key ""."""
        paths_by_partition: dict[str, list[str]] = {}
        for _, mode, _, version_id in self._since_overwrite():
            version_path = f"{self.path}/{version_id}"
            for partition in [
                entry for entry in _names(self._spark, version_path) if "=" in entry
            ] or [""]:
                retained_paths = (
                    paths_by_partition.get(partition, []) if mode == "append" else []
                )
                paths_by_partition[partition] = [
                    *retained_paths,
                    f"{version_path}/{partition}",
                ]
        return paths_by_partition

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data paths for ``partitions`` (default: all). Empty if nothing has been committed."""
        selected = (
            paths
            for name, paths in self.partitions().items()
            if partitions is None or name in partitions
        )
        return [path for paths in selected for path in paths]

    def layers(self) -> int:
        """Return the number of versions a reader has to inspect."""
        return len(self._since_overwrite())

    def _since_overwrite(self) -> list[list[str]]:
        markers = self._markers()
        return markers[
            max(
                (
                    index
                    for index, marker in enumerate(markers)
                    if marker[1] == "overwrite"
                ),
                default=0,
            ) :
        ]

    def _markers(self) -> list[list[str]]:
        """Return the commit number, mode, label and version ID of each commit, oldest first."""
        return [
            name.split(".")
            for name in _names(self._spark, f"{self.path}/{_COMMIT_MARKER_FOLDER}")
        ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time, for detecting whether it has changed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``, which work with any storage that Spark is configured to read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones such as checksums. Empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))
