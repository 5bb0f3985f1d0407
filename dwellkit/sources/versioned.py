"""Versioned Parquet tables: readers only ever see a complete version.

A Parquet overwrite deletes the old files before the new ones are complete,
so a reader could see a half-written report. Instead every publish writes a
new ``v=<number>`` folder; Spark's committer drops ``_SUCCESS`` into it only
after all tasks have committed. Readers pick the highest-numbered version
that has ``_SUCCESS``. Publishing a version number that is already complete
(a retried streaming micro-batch) leaves it untouched, so publishing is
idempotent per version and a complete version is never rewritten under a
reader.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and published versions.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh private folder, which
    is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="dwellkit-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when complete."""
    fs, jpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(draft, jpath) and not fs.exists(jpath):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


class VersionedTable:
    """A table whose every publish is a new, complete version folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._own: set[int] = set()

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:020d}"

    def complete_versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        versions = self.complete_versions()
        return versions[-1] if versions else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def is_complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self._version_path(version)}/_SUCCESS")

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a complete new version and return its number.

        With an explicit ``version`` that is already complete nothing is written.
        """
        if version is None:
            version = self.next_version()
        elif self.is_complete(version):
            return version
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self._version_path(version)
        )
        self._own.add(version)
        return version

    def expire(self) -> None:
        """Delete the versions that this object wrote, but for the latest complete one."""
        old = self._own - {self.latest_version()}
        for version in old:
            delete_dir(self.spark, self._version_path(version))
        self._own -= old

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the latest complete one; empty if none yet."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))


class UnknownSelector(ValueError):
    """A report read whose filter does not start with a known selector."""


def select_versioned(table: "VersionedTable", filter_values) -> DataFrame:
    """Read the latest complete version through a filter list.

    Only the first value is examined and only ``all`` is known; any other
    value (or an empty filter) raises ``UnknownSelector``.
    """
    selector = filter_values[0] if filter_values else None
    if selector != "all":
        raise UnknownSelector(f"unknown report selector: {selector!r}")
    return table.read()


__all__ = ["UnknownSelector", "VersionedTable", "delete_dir", "list_dirs", "list_files", "new_run_dir", "path_exists",
           "read_text", "select_versioned", "work_root", "write_text"]
