"""Epoch-versioned state tables for ``foreachBatch`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.store import TableStore


def epoch_of(version: str) -> int:
    return int(version.split("-", 1)[0])


class EpochTables:
    """State tables of one streaming job, versioned by micro-batch id."""

    def __init__(self, store: TableStore, prefix: str):
        self.store = store
        self.prefix = prefix

    def name(self, table: str) -> str:
        return f"{self.prefix}_{table}"

    def committed(self, table: str, epoch: int) -> bool:
        return any(epoch_of(v) == epoch for v in self.store.versions(self.name(table)))

    def before(self, table: str, epoch: int) -> DataFrame | None:
        """Latest committed version written by an earlier micro-batch, or None."""
        earlier = [v for v in self.store.versions(self.name(table)) if epoch_of(v) < epoch]
        return self.store.read(self.name(table), earlier[-1]) if earlier else None

    def at(self, table: str, epoch: int) -> DataFrame:
        """The last committed version that micro-batch ``epoch`` wrote."""
        return self.store.read(self.name(table), max(
            v for v in self.store.versions(self.name(table)) if epoch_of(v) == epoch))

    def replay_from(self, batch: DataFrame, epoch: int) -> tuple[int | None, DataFrame]:
        """Store arriving rows; return the micro-batch to start from and all rows that arrived since.

        A capture batch may be spread over micro-batches, and batches may arrive out of order.
        The state of an earlier micro-batch is a start only if every capture batch that arrived
        after it is later than all those before.  None stands for the initial state.  In-order
        arrivals start from the previous micro-batch.
        """
        arrived = self.commit(batch, "arrived", epoch)
        low, high = arrived.agg(F.min("batch_id"), F.max("batch_id")).first()
        earlier = sorted({epoch_of(v) for v in self.store.versions(self.name("span"))
                          if epoch_of(v) < epoch}, reverse=True)
        start, since, need, reached = None, arrived, low, None
        for e in earlier:
            span = self.at("span", e).first()
            reached = span["reached"] if reached is None else reached
            if need is None or span["reached"] is None or span["reached"] < need:
                start = e
                break
            since = since.unionByName(self.at("arrived", e))
            need = need if span["low"] is None else min(need, span["low"])
        reached = max((x for x in (reached, high) if x is not None), default=None)
        self.commit(self.store.spark.createDataFrame([(low, reached)], "low long, reached long"),
                    "span", epoch)
        return start, since

    def arrived_until(self, table: str, epoch: int | None = None) -> DataFrame | None:
        """What micro-batches before ``epoch`` (or all) added to an append-only table, or None."""
        last = {epoch_of(v): v for v in self.store.versions(self.name(table))}
        paths = [self.store.version_path(self.name(table), v) for e, v in last.items() if epoch is None or e < epoch]
        return self.store.spark.read.parquet(*paths) if paths else None

    def latest(self, table: str) -> DataFrame | None:
        return self.store.read(self.name(table))

    def commit(self, df: DataFrame, table: str, epoch: int) -> DataFrame:
        return self.store.write(df, self.name(table), TableStore.new_version(epoch))
