"""Streaming jobs over the captured feed.

* :func:`stream_status_snapshot` - apply each micro-batch to the type-2 history;
* :func:`stream_change_log` - snapshot, then refresh the change log with the
  lookback, as if after every capture batch;
* :func:`stream_latest_status` - latest captured status per well (state store);
* :func:`stream_feed_quarantine` - divert untrustworthy rows to a quarantine table.

All run with ``trigger(availableNow=True)``: each call processes whatever has
arrived since the last committed micro-batch and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import changes, scd2
from strata.operators.history import version_history
from strata.plans.observed import quarantine_rows
from strata.sources.store import TableStore, file_status, store_root
from strata.sources.tables import Sources, state_name, table_path
from strata.streaming.state import EpochTables


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                table: str = "well_status_feed") -> DataFrame:
    """The captured feed, or another raw table, as a file stream with its declared schema."""
    path = table_path(spark, source_dir, table)
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_status(spark, path).isFile():
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, store_root(spark, source_dir))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process what has arrived since the last committed micro-batch, then stop."""
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_status_snapshot(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                           job: str = "stream_status_snapshot") -> DataFrame:
    """Streaming snapshot of the feed, starting from the stored type-2 history.

    Each micro-batch is replayed in (batch, update time, sequence) order onto
    an earlier snapshot and committed as a complete new version; if rows of an
    earlier capture batch arrive late, everything since is replayed with them
    (see :meth:`EpochTables.replay_from`).  Null-key or null-time rows go to a
    quarantine table.  Each ``job`` has a state of its own.
    """
    store = _store(spark, source_dir)
    name = state_name(spark, source_dir, job)
    state = EpochTables(store, name)
    initial = Sources(spark, source_dir).snapshot

    def apply(batch: DataFrame, epoch: int) -> None:
        if state.committed("snapshot", epoch):
            return
        start, updates = state.replay_from(batch, epoch)
        prior = initial if start is None else state.at("snapshot", start)
        state.commit(scd2.quarantined_updates(state.at("arrived", epoch)), "quarantine", epoch)
        state.commit(scd2.replay_updates(prior, updates).snapshot, "snapshot", epoch)

    run_available(feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(apply),
         f"{store.root}/_streams/{name}")
    result = state.latest("snapshot")
    return result if result is not None else initial


def stream_change_log(spark: SparkSession, source_dir: str, lookback_days: int = 7,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming change log: per capture batch, snapshot then refresh with the lookback.

    A micro-batch may hold several capture batches; :func:`changes.lookback_refresh`
    gives exactly the result of processing them one at a time in order.  The
    snapshot and the log of a micro-batch are committed under its id, and a
    later micro-batch starts from such a pair, so a retry after a partial commit
    recomputes both.  Late rows of an earlier capture batch are replayed with
    everything since.  Each lookback has a state of its own.
    """
    store = _store(spark, source_dir)
    name = state_name(spark, source_dir, f"stream_change_log_{int(lookback_days)}d")
    state = EpochTables(store, name)
    initial = Sources(spark, source_dir).snapshot
    initial_log = changes.field_changes(version_history(initial))

    def apply(batch: DataFrame, epoch: int) -> None:
        if state.committed("log", epoch):
            return
        start, updates = state.replay_from(batch, epoch)
        if start is None:
            prior, prior_log = initial, state.commit(initial_log, "initial_log", epoch)
        else:
            prior, prior_log = state.at("snapshot", start).select(*initial.columns), state.at("log", start)
        step = changes.lookback_refresh(prior, prior_log, updates,
                                        lambda df, table: state.commit(df, table, epoch),
                                        lookback_days)
        state.commit(step.log, "log", epoch)

    run_available(feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(apply),
         f"{store.root}/_streams/{name}")
    result = state.latest("log")
    return result if result is not None else initial_log


LATEST_COLUMNS = ["uwi", "change_seq", "well_status_id", *schemas.RAW_FACETS, "last_updated_at"]


def stream_latest_status(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest captured status per well, kept in the streaming state store.

    The per-well best row (greatest update time, then earliest batch and
    sequence) is a streaming aggregation; each micro-batch's changed wells are
    upserted into the keyed table, committed as a new version.
    """
    store = _store(spark, source_dir)
    name = state_name(spark, source_dir, "stream_latest_status")
    state = EpochTables(store, name)
    feed = feed_stream(spark, source_dir, max_files_per_trigger)
    valid = feed.where(F.col("uwi").isNotNull() & F.col("last_updated_at").isNotNull())
    best = valid.groupBy("uwi").agg(F.max(F.struct(
        F.col("last_updated_at").alias("k1"), (-F.col("batch_id")).alias("k2"),
        (-F.col("change_seq")).alias("k3"),
        F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]]).alias("row"))).alias("__best"))
    rows = best.select("uwi", *[F.col("__best.row")[c].alias(c) for c in LATEST_COLUMNS[1:]])

    def upsert(batch: DataFrame, epoch: int) -> None:
        if state.committed("table", epoch):
            return
        prior = state.before("table", epoch)
        merged = batch if prior is None else changes.upsert(prior, batch, ["uwi"])
        state.commit(merged.select(*LATEST_COLUMNS), "table", epoch)

    run_available(rows.writeStream.outputMode("update").foreachBatch(upsert),
         f"{store.root}/_streams/{name}")
    result = state.latest("table")
    if result is None:
        return spark.createDataFrame([], rows.schema).select(*LATEST_COLUMNS)
    return result


def stream_feed_quarantine(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append untrustworthy feed rows to a quarantine table as they arrive.

    A stream-static join against the well master; the Parquet file sink with
    its checkpoint makes the appends exactly-once across restarts.
    """
    store = _store(spark, source_dir)
    name = state_name(spark, source_dir, "stream_feed_quarantine")
    out = f"{store.root}/{name}"
    well = Sources(spark, source_dir).well
    rows = quarantine_rows(feed_stream(spark, source_dir, max_files_per_trigger), well)
    run_available(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{store.root}/_streams/{name}")
    return spark.read.schema(rows.schema).parquet(out)
