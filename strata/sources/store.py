"""Versioned Parquet tables in the shared checkpoint folder.

Parquet has no merge and a table must never be overwritten while it is being
read, so every write of a stored table goes to a new version directory
``<root>/<table>/<version>/``.  A version counts once Spark has written its
``_SUCCESS`` marker; readers only ever see committed versions, and the latest
committed version is the table's current state.  Failed attempts leave
uncommitted directories that are simply ignored.

The root lives under the cluster's shared ``spark.checkpoint.dir`` so that
every executor and a restarted driver see the same tables.
"""

from __future__ import annotations

import atexit
import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

STORE_FOLDER = "strata-store"

# Up to so many buckets a task writes side by side; it sorts the rows of further ones.
OPEN_BUCKETS = 32


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return value.rstrip("/")


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Store root for the deployment whose raw tables live in ``source_dir``."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/{STORE_FOLDER}/{tag}"


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder on any storage, or None if there is none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.getFileStatus(place) if storage.exists(place) else None


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this application wrote before Python exits, or with the JVM if Python is ended first."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    storage.deleteOnExit(place)

    def delete() -> None:
        with suppress(Py4JError, OSError):      # the JVM may have ended already
            storage.delete(place, True)

    atexit.register(delete)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold one session setting at ``value``, then restore it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_temporary(df: DataFrame, parent: str, label: str) -> str:
    """Write ``df`` to a new folder below ``parent``, which is removed when the application ends."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    _delete_on_exit(df.sparkSession, path)
    return path


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths ---------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        fs, p = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if st.isDirectory():
                v = st.getPath().getName()
                if fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(v)
        return sorted(out)

    def latest_version(self, name: str) -> str | None:
        vs = self.versions(name)
        return vs[-1] if vs else None

    def version_path(self, name: str, version: str) -> str:
        return f"{self.table_dir(name)}/{version}"

    @staticmethod
    def new_version(prefix: int | None = None) -> str:
        """A fresh, sortable version name; ``prefix`` orders stream epochs."""
        head = prefix if prefix is not None else int(time.time() * 1000)
        return f"{head:016d}-{uuid.uuid4().hex[:8]}"

    # -- reads and writes ------------------------------------------------------
    def write(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Write ``df`` as a new committed version of ``name`` and return it read back."""
        version = version or self.new_version()
        path = self.version_path(name, version)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` for this application alone and return it read back."""
        return self.spark.read.parquet(write_temporary(df, f"{self.root}/_staged", name))

    def stage_by_key(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """:meth:`stage` in buckets of ``key``, so that steps per key on the stored rows need no shuffle.

        Spark keeps what it must know about the buckets in its catalog, under a temporary name.  By
        default it sorts a task's rows by bucket before it writes them, which holds all of them in memory
        or spills them, beside what the steps before hold.  Rows that come partitioned by ``key`` are
        of few buckets per task, so these are written side by side instead.
        """
        label = f"{name}_{uuid.uuid4().hex}"
        path = f"{self.root}/_staged/{label}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with _setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_BUCKETS)):
            (df.write.format("parquet").option("compression", "zstd").option("path", path)
             .bucketBy(buckets, key).saveAsTable(f"staged_{label}"))
        _delete_on_exit(self.spark, path)
        return self.spark.table(f"staged_{label}")

    def read(self, name: str, version: str | None = None) -> DataFrame | None:
        """The given or latest committed version of ``name``, or None."""
        version = version or self.latest_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(name, version))


def open_store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, store_root(spark, source_dir))
