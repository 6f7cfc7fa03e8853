"""The scheduled production run: snapshot, build every model, run every check.

Steps run in dependency order and each stored model is read back by the steps
after it, so every table is computed once and a failure part-way leaves the
committed tables of the finished steps in place.  Check violations are stored
and counted but never stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks, history, reconcile
from strata.plans import quality, wells
from strata.plans.context import JobContext
from strata.sources.tables import broadcast_if_small, publish_view

REPORT_VIEW = "well_reporting_current"


def build_and_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole pipeline and return one row per step.

    Columns: ``step_no``, ``step`` (table or check name), ``kind`` (``model``
    or ``check``), ``row_count`` (rows stored, or violations) and ``outcome``
    (``BUILT``, ``PASS`` or ``FAIL``).
    """
    ctx = JobContext(spark, source_dir, keep_history=True)
    m = ctx.models
    built: list[tuple[str, str, DataFrame]] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        stored = ctx.write(df, name)
        built.append((name, "model", stored))
        return stored

    # 1. snapshot: replay the captured feed onto the stored history
    keep(m.replay.quarantined, "feed_quarantine")
    keep(history.stored_versions(m.status_history), "well_status_snapshot")

    # 2. current state
    staged_well = m.staged_well
    dim = keep(wells.build_dim(staged_well, broadcast_if_small(m.jv_interest)), "dim_well")
    current = keep(wells.current_status(m.staged_status, staged_well), "well_current_status")
    publish_view(wells.current_report(dim, current), REPORT_VIEW)

    # 3. observed history and the change log
    status_history = keep(m.status_history, "well_status_history")
    periods = keep(m.observed_periods, "well_lifecycle_history_snapshot")
    log = keep(m.refreshed_log(m.prior_change_log), "well_status_change_log")

    # 4. reconciliation with business history
    native = m.native_lifecycle
    keep(reconcile.align_periods(periods, native), "well_lifecycle_snapshot_native_alignment")
    coverage = keep(reconcile.period_coverage(native, periods),
                    "well_lifecycle_native_snapshot_coverage")
    fidelity = keep(reconcile.period_fidelity(coverage), "well_lifecycle_native_snapshot_fidelity")

    # 5. checks over the stored models
    results = {
        "check_source_not_null": quality.not_null_violations(m),
        "check_source_unique": quality.unique_violations(m),
        "check_native_accepted_values": quality.accepted_value_violations(m),
        "check_source_references": quality.reference_violations(m),
        "check_change_log_grain": checks.repeated_groups(log, ["status_version_id",
                                                               "changed_field"]),
        "check_one_current_version": checks.more_than_one_current(status_history),
        "check_history_overlap": m.in_order(lambda rows, busy: quality.history_overlaps(rows, busy)),
        "check_native_overlap": quality.native_overlaps(native),
        "check_lifecycle_period_overlap": quality.period_overlaps(periods),
        "check_native_date_range": checks.reversed_ranges(native, "effective_date",
                                                          "expiry_date"),
        "check_jv_mapping_consistency": checks.mapping_inconsistencies(dim),
        "check_coverage_grain": quality.coverage_grain(coverage, fidelity),
        "check_current_vs_history": quality.current_vs_history(m.staged_status, status_history),
    }
    stored = ctx.write_all({"dq_" + name: df for name, df in results.items()})
    checked = [(name, "check", stored["dq_" + name]) for name in results]

    steps = None
    for i, (name, kind, df) in enumerate([*built, *checked], start=1):
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), F.lit(kind).alias("kind"),
            "row_count")
        steps = row if steps is None else steps.unionByName(row)
    outcome = (F.when(F.col("kind") == "model", F.lit("BUILT"))
                .when(F.col("row_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))
    return steps.withColumn("outcome", outcome)
