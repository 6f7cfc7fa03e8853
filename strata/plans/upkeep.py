"""Scheduled upkeep: runs that continue from stored state, repair, model checks and housekeeping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes, history, scd2
from strata.operators.identifiers import find_replacements, replace_identifiers
from strata.operators.sequence import busy_rows
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    CHANGE_LOG_CTE,
    SNAPSHOT_CTE,
    change_log_cte,
    history_cte,
    with_ctes,
)
from strata.plans.observed import EXTRACT_APPLIED_SQL
from strata.schemas import FACETS, SNAPSHOT_COLUMNS
from strata.sources.landing import LandedFeed, day_report
from strata.sources.tables import Sources, broadcast_if_small, state_name
from strata.streaming.jobs import stream_status_snapshot


def scheduled_incremental_run(spark: SparkSession, source_dir: str,
                              lookback_days: int = 7) -> DataFrame:
    """Take in new captures, apply the current source, and merge the changes into the stored log.

    Captures that arrived since the last run are replayed first, late ones at their place in the
    capture order.  The feed never held the versions that earlier runs took from the source, so
    these are remembered and put back.  The log is recomputed only for wells with a version after
    its latest change less the lookback.  Without new data nothing changes.
    """
    ctx = JobContext(spark, source_dir)
    name = state_name(spark, source_dir, "scheduled")
    captured = stream_status_snapshot(spark, source_dir, job="scheduled_feed")
    remembered, log = (ctx.store.read(f"{name}_{table}") for table in ("extract_versions", "change_log"))
    snapshot = captured if remembered is None else ctx.stage(scd2.restore_versions(captured, remembered), "restored_snapshot")
    # The source adds at most one version per well, so the same wells are busy before and after it.
    busy = busy_rows(history.version_history(snapshot), ["well_id"])
    if log is None:
        log = ctx.stage(changes.field_changes(history.version_history(captured), busy=busy), "first_change_log")
    applied, added, quarantined = scd2.apply_extract(snapshot, ctx.models.src.well_status, keep=ctx.stage)
    ctx.write(quarantined, "extract_quarantine")
    stored = ctx.write(applied.select(*SNAPSHOT_COLUMNS), f"{name}_snapshot")
    added = added.select(*SNAPSHOT_COLUMNS)
    ctx.write(added if remembered is None else remembered.unionByName(added), f"{name}_extract_versions")
    merged = changes.refresh_changes(log, history.version_history(stored), lookback_days,
                                     keep=ctx.stage, busy=busy)
    return ctx.write(merged, f"{name}_change_log")


def repair_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close versions wrongly left open and store the result as a new snapshot version.

    The stored rows are checked again, and the job fails if any still needs repair.
    """
    ctx = JobContext(spark, source_dir)
    repaired = ctx.models.in_order(lambda rows, busy: scd2.repair_versions(history.stored_versions(rows), busy=busy))
    stored = ctx.write(repaired, "well_status_snapshot_repaired")
    left = scd2.repair_versions(stored.drop("repaired")).where("repaired").count()
    if left:
        raise RuntimeError(f"{left} status versions still overlap their successors")
    return stored


def repair_well_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring status history under misspelt well identifiers into the history of the right well.

    Each replaced identifier is stored with its replacement as ``replaced_well_identifiers``.  The
    feed is then replayed with the right identifiers, so updates of both spellings count in one order.
    """
    ctx = JobContext(spark, source_dir)
    src = ctx.models.src
    replaced = ctx.write(find_replacements(src.snapshot.select("uwi").unionByName(src.feed.select("uwi")), src.well),
                         "replaced_well_identifiers")
    replaced = broadcast_if_small(replaced)
    replay = scd2.replay_updates(replace_identifiers(src.snapshot, replaced), replace_identifiers(src.feed, replaced))
    return ctx.write(replay.snapshot.select(*SNAPSHOT_COLUMNS), "well_status_snapshot")


def land_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the captured feed by day of capture and report what each day holds.

    Later runs add what has been delivered since.
    """
    ctx = JobContext(spark, source_dir)
    feed = ctx.models.src.feed
    landed = LandedFeed(spark, ctx.store.table_dir(state_name(spark, source_dir, "landed_feed")))
    return day_report(landed.land(feed), feed)


def store_version_expiry(spark: SparkSession, source_dir: str, as_of: str = "2025-02-01 00:00:00",
                         retention_days: int = 30) -> DataFrame:
    """Committed table versions older than the retention, but never a table's current one."""
    committed = (Sources(spark, source_dir).read("store_version").dropDuplicates(["version_id"])
                 .where(F.col("committed_at").isNotNull()))
    newest = committed.groupBy(F.col("table_name").alias("__table")).agg(
        F.max(F.struct("committed_at", "version_id")).alias("__newest"))
    limit = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    return (committed.where(F.col("committed_at") < limit)
            .join(newest, F.col("table_name").eqNullSafe(F.col("__table")))
            .where(F.col("version_id") != F.col("__newest.version_id"))
            .select("version_id", "table_name", "committed_at", "size_bytes"))


CHANGE_TYPES = ["VALUE_POPULATED", "VALUE_CLEARED", "FORMAT_ONLY_CHANGE", "VALUE_CHANGE"]
#: Declared checks per model: columns that are never null, unique columns, the column that names a
#: well of the dimension, and accepted values.
DECLARATIONS = {
    "build_native_lifecycle_history": (
        ["status_id", "well_id", "source_system", "lifecycle", "effective_date", "row_created_at",
         "row_changed_at"], ["status_id"], "well_id", {"active_ind": ["Y", "N"]}),
    "resolve_current_native_status": (
        ["status_id", "well_id", "status_type", "status_value"], ["status_id"], "well_id",
        {"current_resolution_status": ["RESOLVED", "MULTIPLE_CURRENT_RECORDS"]}),
    "build_dim_well": (["well_id"], ["well_id"], None, {}),
    "build_well_current_status": (["well_id", "well_status_id"], ["well_id", "well_status_id"],
                                  "well_id", {}),
    "build_lifecycle_periods": (["lifecycle"], [], "well_id", {}),
    "build_snapshot_native_alignment": (
        ["snapshot_lifecycle"], ["starting_status_version_id"], "well_id",
        {"alignment_status": ["NO_NATIVE_PERIOD", "EXACT_MATCH", "FORMAT_ONLY_MATCH",
                              "VALUE_MISMATCH"]}),
    "build_native_snapshot_coverage": (
        ["native_status_id", "well_id", "native_lifecycle", "native_effective_date"],
        ["native_status_id"], "well_id",
        {"coverage_status": ["BEFORE_SNAPSHOT_OBSERVATION", "MISSED_WITHIN_SNAPSHOT_WINDOW",
                             "OBSERVED_WITHIN_SNAPSHOT_WINDOW",
                             "PARTIALLY_OBSERVED_WITHIN_SNAPSHOT_WINDOW"]}),
    "build_native_snapshot_fidelity": (
        ["native_status_id"], ["native_status_id"], None,
        {"reconstruction_status": ["BEFORE_SNAPSHOT_OBSERVATION", "MISSED_NATIVE_PERIOD",
                                   "FULLY_RECONSTRUCTED", "PARTIALLY_RECONSTRUCTED"]}),
    "build_change_log_full": (["well_status_id"], [], "well_id",
                              {"changed_field": list(FACETS), "change_type": CHANGE_TYPES}),
    "build_well_reporting_current": (["well_id"], ["well_id"], None, {}),
}


def failing_rows(models: dict[str, DataFrame], wells: DataFrame) -> DataFrame:
    """The rows that break a declaration: ``model_name``, ``column_name``, ``check_type`` and the row as JSON.

    Null and accepted-value checks of a model share one scan.  All rows with a repeated value
    count, and nulls break only the not-null checks.  ``wells`` holds the known ids as ``well_id``.
    """
    known = wells.where(F.col("well_id").isNotNull()).select(F.col("well_id").alias("__known")).distinct()
    found = []
    for name, model in models.items():
        not_null, unique, well, accepted = DECLARATIONS[name]
        row = F.to_json(F.struct(*model.columns), {"ignoreNullFields": "false"}).alias("row")

        def report(rows: DataFrame, column: Column, check: Column, name=name, row=row) -> DataFrame:
            return rows.select(F.lit(name).alias("model_name"), column.alias("column_name"), check.alias("check_type"), row)

        broken = {(c, "not_null"): F.col(c).isNull() for c in not_null}
        broken |= {(c, "accepted_values"): F.coalesce(~F.col(c).isin(values), F.lit(False)) for c, values in accepted.items()}
        checks = F.array_compact(F.array(*[F.when(condition, F.struct(F.lit(c).alias("c"), F.lit(kind).alias("k")))
                                           for (c, kind), condition in broken.items()]))
        found.append(report(model.withColumn("__failed", F.explode(checks)), F.col("__failed.c"), F.col("__failed.k")))
        for c in unique:
            repeated = model.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("__value")).count().where("count > 1")
            found.append(report(model.join(repeated, F.col(c) == F.col("__value"), "left_semi"), F.lit(c), F.lit("unique")))
        if well:
            lost = model.where(F.col(well).isNotNull()).join(known, F.col(well) == F.col("__known"), "left_anti")
            found.append(report(lost, F.lit(well), F.lit("relationships")))
    return reduce(DataFrame.unionByName, found)


def violation_counts(failed: DataFrame) -> DataFrame:
    """One row per broken declaration, from :func:`failing_rows`."""
    return failed.groupBy("model_name", "column_name", "check_type").agg(F.count(F.lit(1)).alias("violation_count"))


def check_model_declarations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared column checks on every built model; one row per failing check.

    The rows that fail are stored as ``dq_model_declaration_rows``, for inspection.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    models = {
        "build_native_lifecycle_history": m.native_lifecycle,
        "resolve_current_native_status": history.resolve_current(m.staged_native, "2025-01-01"),
        "build_dim_well": m.dim_well,
        "build_well_current_status": m.well_current_status,
        "build_lifecycle_periods": m.lifecycle_periods,
        "build_snapshot_native_alignment": ctx.stage(m.alignment, "alignment"),
        "build_native_snapshot_coverage": m.coverage,
        "build_native_snapshot_fidelity": m.fidelity,
        "build_change_log_full": m.change_log_full,
        "build_well_reporting_current": m.well_reporting_current,
    }
    failed = ctx.write(failing_rows(models, m.staged_well), "dq_model_declaration_rows")
    return ctx.write(violation_counts(failed), "dq_model_declarations")


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

SCHEDULED_LOG_SQL = with_ctes(
    CHANGE_LOG_CTE + f", applied AS ({EXTRACT_APPLIED_SQL}), " + history_cte("history2", "applied")
    + "," + change_log_cte("log2", "history2"), """,
cut AS (SELECT coalesce(max(changed_at), TIMESTAMP '1900-01-01') - INTERVAL 7 DAY AS cutoff
        FROM change_log),
e AS (SELECT * FROM log2 WHERE well_id IN (SELECT well_id FROM history2, cut WHERE valid_from > cutoff))
SELECT * FROM e
UNION ALL
SELECT * FROM change_log p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.status_version_id = p.status_version_id
                                    AND e.changed_field = p.changed_field)""")
REPAIRED_SQL = with_ctes(SNAPSHOT_CTE, """,
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY uwi ORDER BY valid_from, snapshot_version_id) AS nxt
      FROM snapshot)
SELECT * EXCLUDE (nxt) REPLACE (CASE WHEN nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt)
                                     THEN nxt ELSE valid_to END AS valid_to),
       nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt) AS repaired
FROM n""")
_RIGHT_UWI = """CASE WHEN uwi IN (SELECT uwi FROM well) THEN uwi
  ELSE coalesce((SELECT min(w.uwi) FROM well w WHERE upper(trim(w.uwi, ' ')) = upper(trim(x.uwi, ' ')) HAVING count(DISTINCT w.uwi) = 1), uwi) END AS uwi"""
REPAIRED_IDENTIFIERS_SQL = with_ctes(
    "".join(f"{t} AS (SELECT * REPLACE ({_RIGHT_UWI}) FROM main.{t} x)," for t in ("well_status_feed", "well_status_snapshot"))
    + SNAPSHOT_CTE, "SELECT * FROM snapshot")
LANDED_DAYS_SQL = """
SELECT CAST(captured_at AS DATE), count(DISTINCT change_seq), count(*) - count(DISTINCT change_seq), min(change_seq), max(change_seq),
       min(last_updated_at)
FROM well_status_feed GROUP BY 1"""
EXPIRED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM store_version WHERE committed_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, version_id DESC) AS age
      FROM v)
SELECT version_id, table_name, committed_at, size_bytes FROM r
WHERE age > 1 AND committed_at < TIMESTAMP '2025-01-02'"""
