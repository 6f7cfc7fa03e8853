"""The model graph of one deployment, built lazily from its raw sources.

Each property is one model of the pipeline, defined in terms of the models it
depends on.  Nothing is computed until a job writes or returns a model, and
Catalyst sees the whole plan of whatever is asked for, so filters and column
pruning reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from strata.operators import changes, history, reconcile, scd2
from strata.operators.sequence import busy_rows
from strata.plans import wells
from strata.schemas import CHANGE_LOG_COLUMNS, FACETS
from strata.sources.tables import Sources, broadcast_if_small

# A lookup larger than this is joined without a broadcast hint.
LOOKUP_BROADCAST_ROWS = 100_000
# A list of well identifiers is broadcast up to this length.
WELLS_BROADCAST_ROWS = 1_000_000


class WellModels:
    """Lazily built models over the raw tables in ``source_dir``.

    ``stage`` (optional) materialises intermediate models that several
    consumers read: it receives a DataFrame and a name and returns the stored
    rows.  Without it every model stays a lazy plan.  ``stage_history``
    (optional) does so for the version history, and gets the key of its steps too.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 stage: Callable[[DataFrame, str], DataFrame] | None = None,
                 stage_history: Callable[[DataFrame, str, str], DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.src = Sources(spark, source_dir)
        self._stage = stage
        self._stage_history = stage_history

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        return self._stage(df, name) if self._stage is not None else df

    # -- staging ---------------------------------------------------------------
    @cached_property
    def staged_well(self) -> DataFrame:
        return wells.stage_well(self.src.well)

    @cached_property
    def staged_status(self) -> DataFrame:
        return wells.stage_status(self.src.well_status)

    @cached_property
    def staged_native(self) -> DataFrame:
        return wells.stage_native_status(self.src.native)

    @cached_property
    def jv_interest(self) -> DataFrame:
        return self.src.jv_interest

    # -- current state ----------------------------------------------------------
    @cached_property
    def dim_well(self) -> DataFrame:
        lookup = broadcast_if_small(self.jv_interest, LOOKUP_BROADCAST_ROWS)
        return wells.build_dim(self.staged_well, lookup)

    @cached_property
    def well_current_status(self) -> DataFrame:
        return wells.current_status(self.staged_status, self.staged_well)

    @cached_property
    def well_reporting_current(self) -> DataFrame:
        return wells.current_report(self.dim_well, self.well_current_status)

    # -- observed history -------------------------------------------------------
    @cached_property
    def replay(self) -> scd2.Replay:
        """The feed replayed onto the stored snapshot."""
        return scd2.replay_updates(self.src.snapshot, self.src.feed)

    @cached_property
    def busy_wells(self) -> Column | bool:
        """Condition on ``uwi`` for wells with very many updates or versions, or False if there are none."""
        updates = self.src.feed.where("last_updated_at IS NOT NULL AND uwi IS NOT NULL")
        return busy_rows(updates.select("uwi").unionByName(self.src.snapshot.select("uwi")), ["uwi"])

    @cached_property
    def history_parts(self) -> list[tuple[DataFrame, bool]]:
        """The version history with capture batches: that of ordinary wells, and apart that of busy wells.

        Replay and one ordered step after it share a shuffle, so the first is only stored, by well,
        for jobs with several such steps.
        """
        prior, feed, busy = self.src.snapshot, self.src.feed, self.busy_wells

        def part(chosen: Column | None, is_busy: bool) -> DataFrame:
            old, new = (prior, feed) if chosen is None else (prior.where(chosen), feed.where(chosen))
            return history.version_history(scd2.replay_snapshot(old, new, is_busy), ["batch_id"])

        ordinary = part(None if busy is False else ~busy, False)
        if self._stage_history is not None:
            ordinary = self._stage_history(ordinary, "history", "well_id")
        return [(ordinary, False)] if busy is False else [(ordinary, False), (self._kept(part(busy, True), "busy_history"), True)]

    def in_order(self, step: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
        """Apply an ordered step per well, which is told whether it gets busy wells, to the version history."""
        return reduce(DataFrame.unionByName, (step(rows, busy) for rows, busy in self.history_parts))

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.replay.snapshot

    @cached_property
    def status_history(self) -> DataFrame:
        return self.in_order(lambda rows, busy: rows.drop("batch_id"))

    @cached_property
    def prior_history(self) -> DataFrame:
        """History of the stored snapshot alone, before the feed."""
        return history.version_history(self.src.snapshot)

    @cached_property
    def lifecycle_periods(self) -> DataFrame:
        return self._kept(self.observed_periods, "lifecycle_periods")

    @cached_property
    def observed_periods(self) -> DataFrame:
        return self.in_order(lambda rows, busy: history.collapse_periods(rows, busy=busy))

    # -- change log ---------------------------------------------------------------
    @cached_property
    def change_log_full(self) -> DataFrame:
        return self.change_events.select(*CHANGE_LOG_COLUMNS)

    @cached_property
    def change_events(self) -> DataFrame:
        """The full change log with the capture batch of each event's version."""
        return self._kept(self.observed_changes(carry=["batch_id"]), "change_events")

    def observed_changes(self, fields: Sequence[str] = FACETS, carry: Sequence[str] = ()) -> DataFrame:
        return self.in_order(lambda rows, busy: changes.field_changes(rows, fields, busy=busy, carry=carry))

    @cached_property
    def prior_change_log(self) -> DataFrame:
        return self._kept(changes.field_changes(self.prior_history), "prior_change_log")

    def refreshed_log(self, stored: DataFrame, lookback_days: int = 7) -> DataFrame:
        """A stored log of the prior history after one incremental run, as :func:`changes.refresh_changes` defines it."""
        cutoff = changes.lookback_cutoff(stored, lookback_days)
        events = self._kept(self.in_order(lambda rows, busy: changes.recomputed_changes(rows, cutoff, busy=busy, carry=["batch_id"])),
                            "recomputed_events")
        # New versions are not in the stored log yet.
        kept = changes.unmatched(stored, events.where("batch_id IS NULL"))
        return kept.unionByName(events.select(*kept.columns))

    @cached_property
    def latest_starts(self) -> DataFrame:
        return self._kept(self.in_order(lambda rows, busy: changes.latest_starts(rows)), "latest_starts")

    @cached_property
    def maintained(self) -> changes.MaintainedLog:
        """The change log as maintained batch by batch with the 7-day lookback, by :func:`changes.lookback_refresh`.

        The versions are stored with their events, found in the ordered pass of the replay.
        """
        versions = self._kept(self.in_order(lambda rows, busy: changes.logged_versions(rows, busy=busy)), "logged_versions")
        return changes.maintained_versions(versions, self._kept)

    @cached_property
    def lookback_log(self) -> DataFrame:
        return self.maintained.log

    # -- business history and reconciliation --------------------------------------
    @cached_property
    def native_lifecycle(self) -> DataFrame:
        return history.lifecycle_history(self.staged_native)

    @cached_property
    def alignment(self) -> DataFrame:
        return reconcile.align_periods(self.lifecycle_periods, self.native_lifecycle)

    @cached_property
    def coverage(self) -> DataFrame:
        return self._kept(reconcile.period_coverage(self.native_lifecycle, self.lifecycle_periods),
                          "coverage")

    @cached_property
    def fidelity(self) -> DataFrame:
        return reconcile.period_fidelity(self.coverage)
