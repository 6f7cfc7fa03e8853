"""Reconciliation of observed lifecycle periods with effective-dated business history.

* :func:`align_periods` - each observed period against the business rows in
  force on the date it started;
* :func:`period_coverage` - how much of each business period was observed;
* :func:`period_fidelity` - whether its start and end dates were reproduced;
* :func:`recording_delay` - how long after it took effect it was recorded.

Observation is compared as instants in coverage and as dates in alignment and
fidelity; the two are never derived from one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import max_date, max_ts, midnight, norm
from strata.operators.intervals import keyed_overlap_join, point_in_period_join

ALIGNMENT_COLUMNS = [
    "well_id", "snapshot_lifecycle", "snapshot_valid_from", "snapshot_valid_to",
    "snapshot_is_current", "starting_status_version_id", "native_status_id", "native_lifecycle",
    "native_effective_date", "native_expiry_date", "native_active_ind", "alignment_status",
]
COVERAGE_COLUMNS = [
    "native_status_id", "well_id", "native_lifecycle", "native_effective_date",
    "native_expiry_date", "native_active_ind", "first_snapshot_observed_at", "snapshot_lifecycle",
    "snapshot_valid_from", "snapshot_valid_to", "starting_status_version_id", "coverage_status",
]
FIDELITY_COLUMNS = [
    *COVERAGE_COLUMNS[:11], "observation_coverage_status", "start_boundary_matches",
    "end_boundary_matches", "reconstruction_status",
]


def align_periods(periods: DataFrame, native: DataFrame) -> DataFrame:
    """Match each observed period with the business rows containing its start date.

    Every containing row matches whatever its value, so overlapping business
    periods multiply rows; a period with none appears once.  The containment
    join is binned by year (see :func:`point_in_period_join`), so a well with a
    long history never compares every pair of its periods.
    """
    p = periods.select(
        "well_id", F.col("lifecycle").alias("snapshot_lifecycle"), "snapshot_valid_from",
        "snapshot_valid_to", F.col("is_current").alias("snapshot_is_current"),
        "starting_status_version_id")
    v = native.select(
        F.col("well_id").alias("__vw"), F.col("status_id").alias("native_status_id"),
        F.col("lifecycle").alias("native_lifecycle"),
        F.col("effective_date").alias("native_effective_date"),
        F.col("expiry_date").alias("native_expiry_date"),
        F.col("active_ind").alias("native_active_ind"))
    j = point_in_period_join(p, v, "well_id", "__vw", F.to_date("snapshot_valid_from"),
                             "native_effective_date", "native_expiry_date")
    status = (F.when(F.col("__vw").isNull(), F.lit("NO_NATIVE_PERIOD"))
               .when(F.col("snapshot_lifecycle") == F.col("native_lifecycle"), F.lit("EXACT_MATCH"))
               .when(norm("snapshot_lifecycle") == norm("native_lifecycle"),
                     F.lit("FORMAT_ONLY_MATCH"))
               .otherwise(F.lit("VALUE_MISMATCH")))
    return j.withColumn("alignment_status", status).select(*ALIGNMENT_COLUMNS)


def period_coverage(native: DataFrame, periods: DataFrame) -> DataFrame:
    """Classify how much of each business period the observed periods cover.

    ``first`` is the well's earliest observed start (over all values).  A match
    is an observed period of the same well with the same normalised value that
    strictly overlaps the business period, whose dates count as midnight.  Only
    wells with very many periods are joined by year (see :func:`keyed_overlap_join`).
    """
    first = periods.groupBy(F.col("well_id").alias("__fw")).agg(
        F.min("snapshot_valid_from").alias("first_snapshot_observed_at"))
    v = native.select(
        F.col("status_id").alias("native_status_id"), "well_id",
        F.col("lifecycle").alias("native_lifecycle"),
        F.col("effective_date").alias("native_effective_date"),
        F.col("expiry_date").alias("native_expiry_date"),
        F.col("active_ind").alias("native_active_ind"),
        norm("lifecycle").alias("__vn"))
    v = v.join(first, v["well_id"] == first["__fw"], "left").drop("__fw")
    p = periods.select(
        F.col("well_id").alias("__pw"), F.col("lifecycle").alias("snapshot_lifecycle"),
        "snapshot_valid_from", "snapshot_valid_to", "starting_status_version_id",
        norm("lifecycle").alias("__pn"))
    j = keyed_overlap_join(v, p, [("well_id", "__pw"), ("__vn", "__pn")],
                           midnight("native_effective_date"), midnight("native_expiry_date"),
                           "snapshot_valid_from", "snapshot_valid_to", max_ts())
    first_c = F.col("first_snapshot_observed_at")
    status = (
        F.when(F.col("native_expiry_date").isNotNull()
               & (midnight("native_expiry_date") <= first_c), F.lit("BEFORE_SNAPSHOT_OBSERVATION"))
         .when(F.col("__pw").isNull(), F.lit("MISSED_WITHIN_SNAPSHOT_WINDOW"))
         .when((F.col("snapshot_valid_from") <= F.greatest(midnight("native_effective_date"), first_c))
               & (F.coalesce("snapshot_valid_to", max_ts())
                  >= F.coalesce(midnight("native_expiry_date"), max_ts())),
               F.lit("OBSERVED_WITHIN_SNAPSHOT_WINDOW"))
         .otherwise(F.lit("PARTIALLY_OBSERVED_WITHIN_SNAPSHOT_WINDOW")))
    return j.withColumn("coverage_status", status).select(*COVERAGE_COLUMNS)


def recording_delay(native: DataFrame, periods: DataFrame, versions: DataFrame) -> DataFrame:
    """When each business period took effect, was recorded by the source and was captured.

    The period counts as recorded at the start of its first match (see :func:`period_coverage`).
    ``versions`` are the replayed versions with their ``captured_at``; older ones have none.
    Business rows that repeat stay repeated.
    """
    row = ["native_status_id", "well_id", "native_lifecycle", "native_effective_date",
           "native_expiry_date", "native_active_ind", "first_snapshot_observed_at"]
    match = ["snapshot_valid_from", "starting_status_version_id"]
    first = (period_coverage(native, periods).groupBy(*row, *match).agg(F.count(F.lit(1)).alias("copies"))
             .groupBy(*row).agg(F.min(F.struct(*match, "copies")).alias("first"))
             .select(*row, "first.*").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    captured = versions.select(F.col("snapshot_version_id").alias("__version"), "captured_at")
    observable = midnight("native_effective_date") >= F.col("first_snapshot_observed_at")
    return (first.join(captured, F.col("starting_status_version_id") == F.col("__version"), "left")
            .select("native_status_id", "well_id", "native_lifecycle",
                    F.col("native_effective_date").alias("effective_date"),
                    F.col("snapshot_valid_from").alias("source_updated_at"), "captured_at",
                    F.datediff(F.to_date("snapshot_valid_from"), "native_effective_date").alias("days_to_source"),
                    F.coalesce(observable, F.lit(False)).alias("start_observable")))


def period_fidelity(coverage: DataFrame) -> DataFrame:
    """Grade whether each business period's start and end dates were reproduced."""
    matched = F.col("snapshot_lifecycle").isNotNull()
    start_ok = F.coalesce(
        matched & (F.to_date("snapshot_valid_from") == F.col("native_effective_date")), F.lit(False))
    end_ok = F.coalesce(
        matched & (F.coalesce(F.to_date("snapshot_valid_to"), max_date())
                   == F.coalesce(F.col("native_expiry_date"), max_date())), F.lit(False))
    status = (
        F.when(F.col("native_expiry_date").isNotNull()
               & (midnight("native_expiry_date") <= F.col("first_snapshot_observed_at")),
               F.lit("BEFORE_SNAPSHOT_OBSERVATION"))
         .when(~matched, F.lit("MISSED_NATIVE_PERIOD"))
         .when(F.col("__s") & F.col("__e"), F.lit("FULLY_RECONSTRUCTED"))
         .otherwise(F.lit("PARTIALLY_RECONSTRUCTED")))
    return (coverage.withColumn("__s", start_ok).withColumn("__e", end_ok)
            .select(*COVERAGE_COLUMNS[:11],
                    F.col("coverage_status").alias("observation_coverage_status"),
                    F.col("__s").alias("start_boundary_matches"),
                    F.col("__e").alias("end_boundary_matches"),
                    status.alias("reconstruction_status")))
