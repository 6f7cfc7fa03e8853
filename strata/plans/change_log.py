"""Change-log jobs: full and incremental builds, repair, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import norm
from strata.operators import changes
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    CHANGE_LOG_CTE,
    NORM,
    PRIOR_CHANGE_LOG_CTE,
    with_ctes,
)
from strata.plans.models import WELLS_BROADCAST_ROWS
from strata.sources.tables import broadcast_if_small

LOG_TABLE = "well_status_change_log"


def build_change_log_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the change log, written as ``well_status_change_log``."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.observed_changes(), LOG_TABLE)


def refresh_change_log_incremental(spark: SparkSession, source_dir: str,
                                   lookback_days: int = 7) -> DataFrame:
    """One incremental run over the history after the feed.

    The stored log is the one built from the prior snapshot; wells with a
    version after its high-water mark minus the lookback are recomputed in full
    and merged on (status_version_id, changed_field).  The merged log is
    written as a new version; rerunning yields the same rows.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    stored = ctx.write(changes.field_changes(m.prior_history), LOG_TABLE + "_prior")
    return ctx.write(m.refreshed_log(stored, lookback_days), LOG_TABLE)


def refresh_affected_wells(spark: SparkSession, source_dir: str,
                           lookback_days: int = 7) -> DataFrame:
    """Plan of an incremental run: the cutoff and the wells to recompute."""
    m = JobContext(spark, source_dir).models
    cutoff = changes.lookback_cutoff(changes.field_changes(m.prior_history), lookback_days)
    h = m.status_history
    recent = F.col("valid_from") > cutoff
    per_well = h.groupBy("well_id").agg(
        F.count_if(recent).alias("new_version_count"),
        F.min(F.when(recent, F.col("valid_from"))).alias("first_new_valid_from"),
        F.count(F.lit(1)).alias("total_version_count"))
    return per_well.where(F.col("new_version_count") > 0).select(
        "well_id", cutoff.alias("cutoff"), "new_version_count", "first_new_valid_from",
        "total_version_count")


def backfill_change_log(spark: SparkSession, source_dir: str,
                        lookback_days: int = 7) -> DataFrame:
    """Repair the maintained log for wells with updates captured too late.

    Wells with an update captured more than the lookback after it was made get
    exactly the full refresh's events; every other well keeps the log as is.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    late = ctx.stage(changes.late_captured_keys(m.src.feed, lookback_days), "late_wells")
    repaired = changes.backfill_changes(m.maintained.log, m.maintained.full, broadcast_if_small(late, WELLS_BROADCAST_ROWS))
    return ctx.write(repaired, LOG_TABLE)


def recent_status_changes(spark: SparkSession, source_dir: str,
                          start: str = "2024-12-01 00:00:00",
                          end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Change events taking effect in ``[start, end)``."""
    log = JobContext(spark, source_dir).models.observed_changes()
    return log.where((F.col("changed_at") >= F.lit(start).cast("timestamp_ntz"))
                     & (F.col("changed_at") < F.lit(end).cast("timestamp_ntz")))


def field_change_summary_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per month, field and change type."""
    log = JobContext(spark, source_dir).models.observed_changes()
    return log.groupBy(F.trunc("changed_at", "month").alias("change_month"), "changed_field",
                       "change_type").agg(F.count(F.lit(1)).alias("change_count"),
                                          F.count_distinct("well_id").alias("well_count"))


def lifecycle_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often wells moved from one (normalised) lifecycle to another."""
    log = JobContext(spark, source_dir).models.observed_changes(["lifecycle"])
    moves = log.where(F.col("change_type") == "VALUE_CHANGE")
    return moves.groupBy(norm("old_value").alias("from_lifecycle"),
                         norm("new_value").alias("to_lifecycle")).agg(
        F.count(F.lit(1)).alias("transition_count"),
        F.count_distinct("well_id").alias("well_count"))


def lookback_missed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the lookback cost: the maintained log against a full refresh."""
    # Events that entered the log are the same in both.
    maintained = JobContext(spark, source_dir).models.maintained
    return changes.compare_logs(maintained.missed, maintained.kept)


def change_log_latency(spark: SparkSession, source_dir: str, lookback_days: int = 7) -> DataFrame:
    """Per capture batch, how long its versions waited to enter the maintained change log.

    Beside the capture delay profile, this shows whether the lookback is long enough.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    changed = ctx.stage(m.in_order(lambda rows, busy: changes.changed_versions(rows, busy=busy)), "changed_versions")
    return changes.entry_delays(m.latest_starts, changed, changes.field_changes(m.prior_history), lookback_days)


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

CHANGE_LOG_SQL = with_ctes(CHANGE_LOG_CTE, "SELECT * FROM change_log")
_LOOKBACK_CTES = CHANGE_LOG_CTE + "," + PRIOR_CHANGE_LOG_CTE + """,
cut AS (SELECT coalesce(max(changed_at), TIMESTAMP '1900-01-01') - INTERVAL 7 DAY AS cutoff
        FROM prior_change_log)"""
INCREMENTAL_LOG_SQL = with_ctes(_LOOKBACK_CTES, """,
affected AS (SELECT DISTINCT well_id FROM history, cut WHERE valid_from > cutoff),
e AS (SELECT * FROM change_log WHERE well_id IN (SELECT well_id FROM affected))
SELECT * FROM e
UNION ALL
SELECT * FROM prior_change_log p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.status_version_id = p.status_version_id
                                    AND e.changed_field = p.changed_field)""")
AFFECTED_WELLS_SQL = with_ctes(_LOOKBACK_CTES, """
SELECT h.well_id, any_value(cutoff) AS cutoff,
       count(*) FILTER (WHERE h.valid_from > cutoff) AS new_version_count,
       min(h.valid_from) FILTER (WHERE h.valid_from > cutoff) AS first_new_valid_from,
       count(*) AS total_version_count
FROM history h, cut
GROUP BY h.well_id
HAVING count(*) FILTER (WHERE h.valid_from > cutoff) > 0""")
RECENT_CHANGES_SQL = with_ctes(CHANGE_LOG_CTE, """
SELECT * FROM change_log
WHERE changed_at >= TIMESTAMP '2024-12-01' AND changed_at < TIMESTAMP '2025-01-01'""")
MONTHLY_SUMMARY_SQL = with_ctes(CHANGE_LOG_CTE, """
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS change_month, changed_field,
       change_type, count(*) AS change_count, count(DISTINCT well_id) AS well_count
FROM change_log GROUP BY 1, 2, 3""")
TRANSITION_COUNTS_SQL = with_ctes(CHANGE_LOG_CTE, f"""
SELECT {NORM.format('old_value')} AS from_lifecycle, {NORM.format('new_value')} AS to_lifecycle,
       count(*) AS transition_count, count(DISTINCT well_id) AS well_count
FROM change_log
WHERE changed_field = 'lifecycle' AND change_type = 'VALUE_CHANGE'
GROUP BY 1, 2""")
