"""Helpers that the corpus operators share: staging, running totals and text batches."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.store import checkpoint_dir, write_temporary

PACKAGE = Path(__file__).parents[1]
#: Applications whose workers have this package.
_EQUIPPED: set[str] = set()
#: The open ``StagedTables`` blocks.
_OPEN: list[StagedTables] = []

#: A key is frequent if it makes up one in so many rows; so there are at most as many of them.
FREQUENT_PART = 1000
#: Parts into which the rows of a frequent key are dealt.
SALTS = 64
#: Rows whose texts are Python objects at the same time.
TEXTS_AT_ONCE = 200


def shared_root(spark: SparkSession) -> str:
    """The corpus folder below ``spark.checkpoint.dir``, which driver and executors all reach.

    Only a local session without that setting gets a temporary folder of its own.
    """
    try:
        root = checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        root = tempfile.mkdtemp(prefix="strata-corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root}/strata-corpus"


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name in the corpus folder."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


class StagedTables:
    """A block that notes the tables which ``stage`` writes in it, so that they can go early."""

    def __enter__(self) -> StagedTables:
        self._written: list[tuple[SparkSession, str]] = []
        _OPEN.append(self)
        return self

    def __exit__(self, *_) -> None:
        _OPEN.remove(self)

    def note(self, spark: SparkSession, path: str) -> None:
        self._written.append((spark, path))

    def keep_last(self) -> None:
        """Remove all tables of this block but the last, once nothing reads them any more."""
        *used, last = self._written
        for spark, path in used:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        self._written = [last]


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The files stay until the application ends.
    """
    path = write_temporary(df, shared_root(df.sparkSession), label)
    for block in _OPEN:
        block.note(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def frequent_keys(counts: DataFrame, key: str, rows: int) -> list:
    """The keys of ``counts`` (``key`` and ``count``) that make up much of ``rows``; at most ``FREQUENT_PART``."""
    return [r[0] for r in counts.filter(F.col("count") * FREQUENT_PART >= max(rows, 10 * FREQUENT_PART)).select(key).collect()]


def spread_join(large: DataFrame, small: DataFrame, key: str, frequent: list, spread_by: Column, how: str = "inner") -> DataFrame:
    """Join on ``key``, with the rows of ``frequent`` keys dealt over many tasks.

    ``small`` has one row per key, and only those of frequent keys are repeated. ``spread_by`` tells
    the rows of a key apart.
    """
    if not frequent:
        return large.join(small, key, how)
    is_frequent, salt = F.col(key).isin(frequent), free_name(large, "salt")
    return (large.withColumn(salt, F.when(is_frequent, F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).otherwise(0))
            .join(small.withColumn(salt, F.explode(F.when(is_frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))), [key, salt], how)
            .drop(salt))


def running_total(df: DataFrame, key: str, bucket: str, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key that come before a row.

    Rows are ordered by ``bucket`` and then ``order``. No task sorts a whole key: sums run
    within (key, bucket), and each bucket starts from the totals of the buckets before it.
    ``df`` is read twice, so pass a staged table.
    """
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(key, bucket).agg(F.sum(value).alias("bucket_sum"))
              .select(key, bucket, F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("bucket_start")))
    local = df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (local.join(starts, [key, bucket])
            .withColumn(name, F.col(name) + F.col("bucket_start")).drop("bucket_start"))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` for functions of this package, which is sent to the workers once."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _EQUIPPED:
        base = f"{tempfile.mkdtemp(prefix='strata-package-')}/{PACKAGE.name}"
        context.addPyFile(shutil.make_archive(base, "zip", PACKAGE.parent, PACKAGE.name))
        _EQUIPPED.add(context.applicationId)
    return df.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", at_once: int = TEXTS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Small slices of Arrow batches, each with one text column as UTF-8 bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            part = batch.slice(at, at_once)
            yield part, part.column(column).cast(pa.binary()).to_pylist()
