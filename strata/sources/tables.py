"""Raw source scans with declared schemas.

Sources are Parquet tables (one file or a directory each).  They are always
read with the declared schema from :mod:`strata.schemas`, so a file whose
columns cannot take those types fails the read instead of silently changing
types downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.sources.store import file_status


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``name.parquet`` or ``name/``)."""
    base = source_dir.rstrip("/")
    folder = f"{base}/{name}"
    return folder if file_status(spark, folder) else f"{folder}.parquet"


def state_name(spark: SparkSession, source_dir: str, job: str, tables: tuple[str, ...] = ("well_status_feed",)) -> str:
    """Name of what a job remembers between runs.  A table that is one file has a state per
    content of that file, so a replaced file is read anew."""
    for table in tables:
        status = file_status(spark, table_path(spark, source_dir, table))
        if status.isFile():
            job = f"{job}_{status.getModificationTime()}_{status.getLen()}"
    return job


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema; a declared column that it lacks is an error."""
    missing = set(schemas.RAW_SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks {', '.join(sorted(missing))}")
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(path)


def load_lookup(spark: SparkSession, path: str, schema=schemas.JV_INTEREST) -> DataFrame:
    """Load a small lookup with a fixed schema, failing on malformed rows.

    CSV seeds (with a header) are parsed in FAILFAST mode; Parquet lookups are
    read with the declared schema, which fails on a type mismatch.
    """
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")
    return spark.read.schema(schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL readers under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


class Sources:
    """The six raw inputs of one deployment, read lazily from ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.spark, self.source_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.path(name), name)

    @cached_property
    def well(self) -> DataFrame:
        return self.read("well")

    @cached_property
    def well_status(self) -> DataFrame:
        return self.read("well_status")

    @cached_property
    def feed(self) -> DataFrame:
        return self.read("well_status_feed")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.read("well_status_snapshot")

    @cached_property
    def native(self) -> DataFrame:
        return self.read("well_status_native")

    @cached_property
    def jv_interest(self) -> DataFrame:
        return load_lookup(self.spark, self.path("jv_interest"))


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking the side's size; else leave it to the planner."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
