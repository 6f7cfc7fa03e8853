"""Data-quality checks of the well pipeline and the suite that runs them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import max_date, max_ts, norm
from strata.operators import checks
from strata.operators.intervals import month_bin, overlapping_pairs, year_bin
from strata.operators.sequence import neighbour, time_bucket
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    DIM_CTE,
    FACETS as SQL_FACETS,
    HISTORY_CTE,
    MAX_DATE as SQL_MAX_DATE,
    MAX_TS as SQL_MAX_TS,
    NATIVE_LIFECYCLE_CTE,
    NORM,
    PERIODS_CTE,
    RECONCILE_CTE,
    STAGED_NATIVE_CTE,
    STAGED_STATUS_CTE,
    with_ctes,
)
from strata.plans.models import WellModels
from strata.schemas import ACCEPTED_ACTIVE_IND, ACCEPTED_STATUS_TYPES, FACETS

# -- source checks --------------------------------------------------------------


def not_null_violations(m: WellModels) -> DataFrame:
    lifecycle = norm("status_type") == F.lit("LIFECYCLE")
    native_cols = ["status_id", "uwi", "source", "status_type", "status", "effective_date",
                   "row_changed_date", "row_created_date"]
    return (checks.null_counts(m.src.well, "well", ["uwi"])
            .unionByName(checks.null_counts(m.src.well_status, "well_status",
                                            ["well_status_id", "uwi", "last_updated_at"]))
            .unionByName(checks.null_counts(m.src.native, "well_status_native", native_cols,
                                            {"row_created_date": lifecycle})))


def unique_violations(m: WellModels) -> DataFrame:
    return (checks.repeated_values(m.src.well, "well", "uwi")
            .unionByName(checks.repeated_values(m.src.well_status, "well_status", "uwi"))
            .unionByName(checks.repeated_values(m.src.well_status, "well_status",
                                                "well_status_id"))
            .unionByName(checks.repeated_values(m.src.native, "well_status_native",
                                                "status_id")))


def reference_violations(m: WellModels) -> DataFrame:
    return (checks.orphans(m.src.well_status, "uwi", m.src.well, "uwi", "well_status")
            .unionByName(checks.orphans(m.src.native, "uwi", m.src.well, "uwi",
                                        "well_status_native")))


def accepted_value_violations(m: WellModels) -> DataFrame:
    n = m.staged_native
    return (checks.unaccepted_values(n, "status_type", ACCEPTED_STATUS_TYPES)
            .unionByName(checks.unaccepted_values(n, "active_ind", ACCEPTED_ACTIVE_IND)))


def source_checks(m: WellModels) -> dict[str, DataFrame]:
    return {
        "check_source_not_null": not_null_violations(m),
        "check_source_unique": unique_violations(m),
        "check_source_references": reference_violations(m),
    }


# -- history checks -------------------------------------------------------------


def history_overlaps(h: DataFrame, busy: Column | bool | None = None) -> DataFrame:
    pairs = overlapping_pairs(h, "well_id", "valid_from", "valid_to", "status_version_id",
                              ["valid_from", "valid_to"], max_ts(), time_bucket("valid_from"),
                              month_bin, busy)
    return pairs.select(
        "well_id", F.col("status_version_id_a").alias("version_a"),
        F.col("valid_from_a").alias("a_valid_from"), F.col("valid_to_a").alias("a_valid_to"),
        F.col("status_version_id_b").alias("version_b"),
        F.col("valid_from_b").alias("b_valid_from"), F.col("valid_to_b").alias("b_valid_to"))


def period_overlaps(p: DataFrame) -> DataFrame:
    pairs = overlapping_pairs(p, "well_id", "snapshot_valid_from", "snapshot_valid_to",
                              "starting_status_version_id",
                              ["lifecycle", "snapshot_valid_from", "snapshot_valid_to"], max_ts(),
                              time_bucket("snapshot_valid_from"), month_bin)
    return pairs.select(
        "well_id", F.col("starting_status_version_id_a").alias("version_a"),
        F.col("lifecycle_a"), F.col("snapshot_valid_from_a").alias("a_valid_from"),
        F.col("snapshot_valid_to_a").alias("a_valid_to"),
        F.col("starting_status_version_id_b").alias("version_b"), F.col("lifecycle_b"),
        F.col("snapshot_valid_from_b").alias("b_valid_from"),
        F.col("snapshot_valid_to_b").alias("b_valid_to"))


def native_overlaps(v: DataFrame) -> DataFrame:
    pairs = overlapping_pairs(v, "well_id", "effective_date", "expiry_date", "status_id",
                              ["lifecycle", "effective_date", "expiry_date"], max_date(),
                              F.trunc("effective_date", "year"), year_bin)
    return pairs.select(
        "well_id", "status_id_a", "lifecycle_a", "effective_date_a", "expiry_date_a",
        "status_id_b", "lifecycle_b", "effective_date_b", "expiry_date_b")


def current_vs_history(current: DataFrame, h: DataFrame) -> DataFrame:
    """Current source rows against open versions, paired on non-null well_id."""
    s = current.select(F.col("well_id").alias("__sw"), "well_status_id",
                       F.col("source_last_updated_at").alias("current_updated_at"),
                       *[F.col(f).alias("s_" + f) for f in FACETS], F.lit(True).alias("__s"))
    o = h.where("is_current").select(F.col("well_id").alias("__ow"), "status_version_id",
                                     F.col("source_last_updated_at").alias("observed_updated_at"),
                                     *[F.col(f).alias("o_" + f) for f in FACETS],
                                     F.lit(True).alias("__o"))
    j = s.join(o, s["__sw"] == o["__ow"], "full_outer")
    diff = sum(F.when(~F.col("s_" + f).eqNullSafe(F.col("o_" + f)), 1).otherwise(0)
               for f in FACETS)
    both = F.col("__s").isNotNull() & F.col("__o").isNotNull()
    out = j.select(
        F.coalesce("__sw", "__ow").alias("well_id"), "well_status_id", "current_updated_at",
        "status_version_id", "observed_updated_at",
        F.when(both, diff).cast("int").alias("differing_fields"))
    return out.where(F.col("differing_fields").isNull() | (F.col("differing_fields") > 0))


def history_continuity(h: DataFrame) -> DataFrame:
    nxt = neighbour(h, ["well_id"], ["valid_from", "status_version_id"],
                    ["status_version_id", "valid_from"], time_bucket("valid_from"), "next",
                    prefix="next_")
    return checks.discontinuities(h, nxt).select(
        "well_id", "status_version_id", "valid_to", "next_status_version_id", "next_valid_from")


def coverage_grain(coverage: DataFrame, fidelity: DataFrame) -> DataFrame:
    def grain(df, name):
        return (df.where(F.col("native_status_id").isNotNull()).groupBy("native_status_id")
                .agg(F.count(F.lit(1)).alias("record_count")).where("record_count > 1")
                .select(F.lit(name).alias("result_name"), "native_status_id", "record_count"))
    return grain(coverage, "coverage").unionByName(grain(fidelity, "fidelity"))


def all_checks(m: WellModels, change_log: DataFrame | None = None) -> dict[str, DataFrame]:
    """The thirteen checks of the suite, keyed by name, in their fixed order."""
    log = change_log if change_log is not None else m.lookback_log
    return {
        "check_source_not_null": not_null_violations(m),
        "check_source_unique": unique_violations(m),
        "check_native_accepted_values": accepted_value_violations(m),
        "check_source_references": reference_violations(m),
        "check_change_log_grain": checks.repeated_groups(log, ["status_version_id",
                                                               "changed_field"]),
        "check_one_current_version": checks.more_than_one_current(m.status_history),
        "check_history_overlap": m.in_order(lambda rows, busy: history_overlaps(rows, busy)),
        "check_native_overlap": native_overlaps(m.native_lifecycle),
        "check_lifecycle_period_overlap": period_overlaps(m.lifecycle_periods),
        "check_native_date_range": checks.reversed_ranges(m.native_lifecycle, "effective_date",
                                                          "expiry_date"),
        "check_jv_mapping_consistency": checks.mapping_inconsistencies(m.dim_well),
        "check_coverage_grain": coverage_grain(m.coverage, m.fidelity),
        "check_current_vs_history": current_vs_history(m.staged_status, m.status_history),
    }


# -- jobs -------------------------------------------------------------------------------


def _models(spark, source_dir) -> WellModels:
    return JobContext(spark, source_dir).models


def check_source_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the declared not-null source columns (failing columns only)."""
    return not_null_violations(_models(spark, source_dir))


def check_source_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of declared unique source keys."""
    return unique_violations(_models(spark, source_dir))


def check_native_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status types and active indicators outside their accepted lists."""
    return accepted_value_violations(_models(spark, source_dir))


def check_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and business-history wells missing from the well master."""
    return reference_violations(_models(spark, source_dir))


def check_change_log_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version and field pairs occurring more than once in the maintained log."""
    return checks.repeated_groups(_models(spark, source_dir).lookback_log,
                                  ["status_version_id", "changed_field"])


def check_one_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells with more than one current version."""
    return checks.more_than_one_current(_models(spark, source_dir).status_history)


def check_history_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one well whose validity intervals overlap."""
    return _models(spark, source_dir).in_order(lambda rows, busy: history_overlaps(rows, busy))


def check_native_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping business lifecycle periods of one well, across sources."""
    return native_overlaps(_models(spark, source_dir).native_lifecycle)


def check_lifecycle_period_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping collapsed lifecycle periods of one well."""
    return period_overlaps(_models(spark, source_dir).lifecycle_periods)


def check_native_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business lifecycle periods ending before they start."""
    return checks.reversed_ranges(_models(spark, source_dir).native_lifecycle,
                                  "effective_date", "expiry_date")


def check_jv_mapping_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAPPED wells without interest and UNMAPPED wells with interest."""
    return checks.mapping_inconsistencies(_models(spark, source_dir).dim_well)


def check_coverage_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business periods appearing more than once in coverage or fidelity."""
    m = _models(spark, source_dir)
    return coverage_grain(m.coverage, m.fidelity)


def check_current_vs_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current source rows that disagree with, or lack, an open observed version."""
    m = _models(spark, source_dir)
    return current_vs_history(m.staged_status, m.status_history)


def check_history_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive versions whose bounds do not meet exactly."""
    return history_continuity(_models(spark, source_dir).status_history)


def check_native_active_flag(spark: SparkSession, source_dir: str,
                             as_of: str = "2025-01-01") -> DataFrame:
    """Business rows whose active indicator disagrees with their dates on ``as_of``."""
    n = _models(spark, source_dir).staged_native
    d = F.lit(as_of).cast("date")
    active = (F.col("effective_date") <= d) & (F.col("expiry_date").isNull()
                                               | (F.col("expiry_date") > d))
    expected = F.when(F.coalesce(active, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))
    return (n.withColumn("expected_active_ind", expected)
            .where(norm("active_ind").isNull() | (norm("active_ind") != F.col("expected_active_ind")))
            .select("status_id", "well_id", "status_type", "effective_date", "expiry_date",
                    "active_ind", "expected_active_ind"))


def data_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all thirteen checks, store each one's violations, report one count per check.

    Shared models are staged once while the checks are defined; each check is
    then written as a table (``dq_<check>``), the writes running side by side,
    and counted from the stored rows, so every plan runs a single time.
    """
    ctx = JobContext(spark, source_dir, keep_history=True)
    m = ctx.models
    stored = ctx.write_all({"dq_" + name: df for name, df in all_checks(m).items()})
    return checks.violation_summary({name[3:]: df for name, df in stored.items()})



# -- reference SQL (DuckDB) of the checks above ------------------------------------------


def _nulls(table: str, column: str, where: str = "true") -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NULL AND {where}) AS null_count FROM {table}")


SOURCE_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([
    _nulls("well", "uwi"),
    *[_nulls("well_status", c) for c in ("well_status_id", "uwi", "last_updated_at")],
    *[_nulls("well_status_native", c) for c in (
        "status_id", "uwi", "source", "status_type", "status", "effective_date",
        "row_changed_date")],
    _nulls("well_status_native", "row_created_date",
           "upper(trim(status_type, ' ')) = 'LIFECYCLE'"),
]) + "\n) WHERE null_count > 0"


def _repeats(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS value, count(*) AS record_count FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


SOURCE_UNIQUE_SQL = "\nUNION ALL\n".join([
    _repeats("well", "uwi"), _repeats("well_status", "uwi"),
    _repeats("well_status", "well_status_id"), _repeats("well_status_native", "status_id")])
ACCEPTED_VALUES_SQL = with_ctes(STAGED_NATIVE_CTE, """
SELECT 'status_type' AS column_name, status_type AS value, count(*) AS record_count
FROM staged_native
WHERE status_type IS NOT NULL AND status_type NOT IN ('LIFECYCLE', 'CONDITION', 'PRODUCT_TYPE')
GROUP BY status_type
UNION ALL
SELECT 'active_ind', active_ind, count(*) FROM staged_native
WHERE active_ind IS NOT NULL AND active_ind NOT IN ('Y', 'N') GROUP BY active_ind""")
SOURCE_REFERENCES_SQL = """
SELECT 'well_status' AS table_name, uwi AS well_id, count(*) AS record_count
FROM well_status
WHERE uwi IS NOT NULL AND uwi NOT IN (SELECT uwi FROM well WHERE uwi IS NOT NULL)
GROUP BY uwi
UNION ALL
SELECT 'well_status_native', uwi, count(*) FROM well_status_native
WHERE uwi IS NOT NULL AND uwi NOT IN (SELECT uwi FROM well WHERE uwi IS NOT NULL)
GROUP BY uwi"""
ONE_CURRENT_SQL = with_ctes(HISTORY_CTE, """
SELECT well_id, count(*) AS current_status_count FROM history WHERE is_current
GROUP BY well_id HAVING count(*) > 1""")
HISTORY_OVERLAP_SQL = with_ctes(HISTORY_CTE, f"""
SELECT a.well_id, a.status_version_id AS version_a, a.valid_from AS a_valid_from,
       a.valid_to AS a_valid_to, b.status_version_id AS version_b,
       b.valid_from AS b_valid_from, b.valid_to AS b_valid_to
FROM history a JOIN history b
  ON a.well_id = b.well_id AND a.status_version_id < b.status_version_id
 AND a.valid_from < coalesce(b.valid_to, {SQL_MAX_TS})
 AND b.valid_from < coalesce(a.valid_to, {SQL_MAX_TS})""")
NATIVE_OVERLAP_SQL = with_ctes(NATIVE_LIFECYCLE_CTE, f"""
SELECT a.well_id, a.status_id AS status_id_a, a.lifecycle AS lifecycle_a,
       a.effective_date AS effective_date_a, a.expiry_date AS expiry_date_a,
       b.status_id AS status_id_b, b.lifecycle AS lifecycle_b,
       b.effective_date AS effective_date_b, b.expiry_date AS expiry_date_b
FROM native_lifecycle a JOIN native_lifecycle b
  ON a.well_id = b.well_id AND a.status_id < b.status_id
 AND a.effective_date < coalesce(b.expiry_date, {SQL_MAX_DATE})
 AND b.effective_date < coalesce(a.expiry_date, {SQL_MAX_DATE})""")
PERIOD_OVERLAP_SQL = with_ctes(PERIODS_CTE, f"""
SELECT a.well_id, a.starting_status_version_id AS version_a, a.lifecycle AS lifecycle_a,
       a.snapshot_valid_from AS a_valid_from, a.snapshot_valid_to AS a_valid_to,
       b.starting_status_version_id AS version_b, b.lifecycle AS lifecycle_b,
       b.snapshot_valid_from AS b_valid_from, b.snapshot_valid_to AS b_valid_to
FROM periods a JOIN periods b
  ON a.well_id = b.well_id AND a.starting_status_version_id < b.starting_status_version_id
 AND a.snapshot_valid_from < coalesce(b.snapshot_valid_to, {SQL_MAX_TS})
 AND b.snapshot_valid_from < coalesce(a.snapshot_valid_to, {SQL_MAX_TS})""")
NATIVE_DATE_RANGE_SQL = with_ctes(NATIVE_LIFECYCLE_CTE, """
SELECT * FROM native_lifecycle WHERE expiry_date IS NOT NULL AND expiry_date < effective_date""")
MAPPING_CONSISTENCY_SQL = with_ctes(DIM_CTE, """
SELECT * FROM dim_well
WHERE (jv_mapping_status = 'MAPPED' AND interest_pct IS NULL)
   OR (jv_mapping_status = 'UNMAPPED' AND interest_pct IS NOT NULL)""")
COVERAGE_GRAIN_SQL = with_ctes(RECONCILE_CTE, """
SELECT 'coverage' AS result_name, native_status_id, count(*) AS record_count FROM coverage
WHERE native_status_id IS NOT NULL GROUP BY native_status_id HAVING count(*) > 1
UNION ALL
SELECT 'fidelity', native_status_id, count(*) FROM fidelity
WHERE native_status_id IS NOT NULL GROUP BY native_status_id HAVING count(*) > 1""")
_DIFFERING = " + ".join(f"CASE WHEN s.{f} IS DISTINCT FROM o.{f} THEN 1 ELSE 0 END"
                        for f in SQL_FACETS)
CURRENT_VS_HISTORY_SQL = with_ctes(HISTORY_CTE + "," + STAGED_STATUS_CTE, f"""
SELECT coalesce(s.well_id, o.well_id) AS well_id, s.well_status_id,
       s.source_last_updated_at AS current_updated_at, o.status_version_id,
       o.source_last_updated_at AS observed_updated_at,
       CAST(CASE WHEN s.well_status_id IS NOT NULL OR s.well_id IS NOT NULL
                      OR s.source_last_updated_at IS NOT NULL THEN
                 CASE WHEN o.status_version_id IS NOT NULL THEN {_DIFFERING} END
            END AS INTEGER) AS differing_fields
FROM (SELECT *, true AS present FROM staged_status) s
FULL OUTER JOIN (SELECT *, true AS present FROM history WHERE is_current) o
  ON s.well_id = o.well_id
WHERE s.present IS NULL OR o.present IS NULL OR ({_DIFFERING}) > 0""")
HISTORY_CONTINUITY_SQL = with_ctes(HISTORY_CTE, """
SELECT well_id, status_version_id, valid_to, next_status_version_id, next_valid_from FROM (
  SELECT well_id, status_version_id, valid_to,
         lead(status_version_id) OVER w AS next_status_version_id,
         lead(valid_from) OVER w AS next_valid_from
  FROM history WINDOW w AS (PARTITION BY well_id ORDER BY valid_from, status_version_id))
WHERE next_status_version_id IS NOT NULL AND valid_to IS DISTINCT FROM next_valid_from""")
ACTIVE_FLAG_SQL = with_ctes(STAGED_NATIVE_CTE, f"""
SELECT status_id, well_id, status_type, effective_date, expiry_date, active_ind,
       expected_active_ind
FROM (SELECT *, CASE WHEN effective_date <= DATE '2025-01-01'
                      AND (expiry_date IS NULL OR expiry_date > DATE '2025-01-01')
                     THEN 'Y' ELSE 'N' END AS expected_active_ind
      FROM staged_native)
WHERE {NORM.format('active_ind')} IS NULL OR {NORM.format('active_ind')} <> expected_active_ind""")
