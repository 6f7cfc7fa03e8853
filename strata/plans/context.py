"""What a job needs: the model graph of its sources and the table store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans.models import WellModels
from strata.sources.store import TableStore, store_root


class JobContext:
    """Models of ``source_dir`` plus the versioned store they are written to.

    Intermediate models that several steps of a job read (the replayed
    versions, lifecycle periods, change logs, coverage) are staged once as
    tables in the store, which also cuts their lineage: a lost executor then
    costs a re-read, not a recomputation from the raw feed.

    ``keep_history`` also stages the version history, by well.  That pays for jobs with several
    ordered steps over it: the feed is then replayed and shuffled once for all of them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, keep_history: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.models = WellModels(spark, source_dir, stage=self.stage, stage_history=self.stage_by_key if keep_history else None)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, store_root(self.spark, self.source_dir))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as a new version of table ``name`` and return the stored rows."""
        return self.store.write(df, name)

    def write_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Store independent tables, submitting their Spark jobs concurrently.

        The writes share nothing, so running them side by side lets their
        stages fill the cluster instead of waiting on each other.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.write, df, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate model for reuse within this job; it goes when the application ends."""
        return self.store.stage(df, name)

    def stage_by_key(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """:meth:`stage` for ordered steps per ``key``, which then need no shuffle."""
        return self.store.stage_by_key(df, name, key)
