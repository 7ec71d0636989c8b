"""Utilities for the cluster's shared file system: scratch folders and atomically replaced outputs."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    if not path:
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def escape_glob(path: str) -> str:
    """Escape characters that Hadoop and Spark readers interpret as glob syntax."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in `folder` that match `pattern`."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            make_folder(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadrel-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder for intermediate files that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}-{generate_unique_name()}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new subfolder of `parent`. The subfolder is deleted only if the block exits without an error."""
    folder = make_folder(spark, f"{parent}/{generate_unique_name()}")
    yield folder
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class VersionedFolder:
    """An output that is replaced atomically by publishing a new versioned subfolder.

    A version is committed only once its completion marker exists, so partial writes are never visible and several
    tables can be replaced together. Old versions are retained for active readers; `superseded` lists them for a
    retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def versions(self) -> dict[int, str]:
        """Return the folder of each committed version, keyed by version number."""
        folders = (
            marker.rpartition("/")[0]
            for marker in glob(self.spark, self.root, f"v*-*/{COMPLETE_MARKER}")
        )
        return {_parse_version_number(folder): folder for folder in folders}

    def current(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return versions[max(versions)]

    def superseded(self) -> list[str]:
        """List folders older than the current version, including uncommitted ones."""
        latest_version = max(self.versions(), default=0)
        return [
            folder
            for folder in glob(self.spark, self.root, "v*-*")
            if _parse_version_number(folder) < latest_version
        ]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new output folder and commit it on success as `version`, which defaults to the next number."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        folder = f"{self.root}/v{version:08d}-{generate_unique_name()}"
        yield folder
        file_system, marker = resolve_hadoop_path(
            self.spark, f"{folder}/{COMPLETE_MARKER}"
        )
        file_system.create(marker).close()


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2].partition("-")[0])
