"""Reconciliation jobs: business history against observed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import max_date, norm
from strata.operators import changes, checks, history, reconcile
from strata.operators.intervals import (
    merge_periods,
    midnights,
    settle_periods,
    uncovered_gaps,
)
from strata.operators.lifecycles import agreement_stretches
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    HISTORY_CTE,
    NATIVE_LIFECYCLE_CTE,
    NORM,
    RECONCILE_CTE,
    STAGED_NATIVE_CTE,
    with_ctes,
)
from strata.plans.quality import coverage_grain, native_overlaps, period_overlaps
from strata.schemas import ACCEPTED_STATUS_TYPES


def build_native_lifecycle_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycle periods of the business history (status type normalised)."""
    return JobContext(spark, source_dir).models.native_lifecycle


def build_native_facet_history(spark: SparkSession, source_dir: str,
                               facet: str = "CONDITION") -> DataFrame:
    """Periods of one business status facet, by normalised status type."""
    n = JobContext(spark, source_dir).models.staged_native
    return history.facet_history(n, facet).select(
        "status_id", "well_id", "source_system", "status_value", "effective_date",
        "expiry_date", "active_ind", "row_changed_at")


def resolve_current_native_status(spark: SparkSession, source_dir: str,
                                  as_of: str = "2025-01-01") -> DataFrame:
    """One effective business row per well and status type on ``as_of``."""
    return history.resolve_current(JobContext(spark, source_dir).models.staged_native, as_of)


def native_current_status_wide(spark: SparkSession, source_dir: str,
                               as_of: str = "2025-01-01") -> DataFrame:
    """Resolved lifecycle, condition and product type side by side per well."""
    r = history.resolve_current(JobContext(spark, source_dir).models.staged_native, as_of)
    r = r.where(F.col("status_type").isin(ACCEPTED_STATUS_TYPES))
    out = []
    for t, name in (("LIFECYCLE", "lifecycle"), ("CONDITION", "condition"),
                    ("PRODUCT_TYPE", "product_type")):
        pick = F.col("status_type") == t
        out += [F.max(F.when(pick, F.struct("status_value"))).status_value.alias(name),
                F.max(F.when(pick, F.col("current_resolution_status"))).alias(name + "_resolution")]
    return r.groupBy("well_id").agg(*out)


def build_snapshot_native_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed periods against the business lifecycle on their start date."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.alignment, "well_lifecycle_snapshot_native_alignment")


def build_native_snapshot_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each business lifecycle period was observed."""
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    return ctx.write(reconcile.period_coverage(m.native_lifecycle, m.lifecycle_periods),
                     "well_lifecycle_native_snapshot_coverage")


def build_native_snapshot_fidelity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each business period's start and end dates were reproduced."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.fidelity, "well_lifecycle_native_snapshot_fidelity")


def lifecycle_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole reconciliation job.

    Stores observed periods, alignment, coverage and fidelity (each built from
    the stored tables before it), stores the overlap, date-range and grain
    checks' violations without failing, and returns the fidelity table.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    periods = ctx.write(m.observed_periods,
                        "well_lifecycle_history_snapshot")
    native = m.native_lifecycle
    first = ctx.write_all({
        "well_lifecycle_snapshot_native_alignment": reconcile.align_periods(periods, native),
        "well_lifecycle_native_snapshot_coverage": reconcile.period_coverage(native, periods),
        "dq_check_native_overlap": native_overlaps(native),
        "dq_check_lifecycle_period_overlap": period_overlaps(periods),
        "dq_check_native_date_range": checks.reversed_ranges(native, "effective_date",
                                                             "expiry_date"),
    })
    coverage = first["well_lifecycle_native_snapshot_coverage"]
    fidelity = ctx.write(reconcile.period_fidelity(coverage),
                         "well_lifecycle_native_snapshot_fidelity")
    ctx.write(coverage_grain(coverage, fidelity), "dq_check_coverage_grain")
    return fidelity


def reconciliation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every reconciliation label in alignment, coverage and fidelity."""
    m = JobContext(spark, source_dir).models

    def count(df, name, label):
        return df.groupBy(F.col(label).alias("status")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("native_status_id").alias("native_status_count")) \
            .select(F.lit(name).alias("result_name"), "status", "row_count",
                    "native_status_count")
    return (count(m.alignment, "alignment", "alignment_status")
            .unionByName(count(m.coverage, "coverage", "coverage_status"))
            .unionByName(count(m.fidelity, "fidelity", "reconstruction_status")))


def native_vs_snapshot_current(spark: SparkSession, source_dir: str,
                               as_of: str = "2025-01-01") -> DataFrame:
    """Today's resolved business lifecycle against the currently observed one."""
    m = JobContext(spark, source_dir).models
    r = (history.resolve_current(m.staged_native, as_of).where(F.col("status_type") == "LIFECYCLE")
         .select(F.col("well_id").alias("__rw"), F.col("status_id").alias("native_status_id"),
                 F.col("status_value").alias("native_lifecycle"), F.lit(True).alias("__r")))
    o = (m.status_history.where("is_current")
         .select(F.col("well_id").alias("__ow"), "status_version_id",
                 F.col("lifecycle").alias("observed_lifecycle"), F.lit(True).alias("__o")))
    j = r.join(o, r["__rw"] == o["__ow"], "full_outer")
    status = (F.when(F.col("__r").isNull(), F.lit("NO_NATIVE"))
               .when(F.col("__o").isNull(), F.lit("NO_OBSERVED"))
               .when(F.col("native_lifecycle") == F.col("observed_lifecycle"), F.lit("EXACT_MATCH"))
               .when(norm("native_lifecycle") == norm("observed_lifecycle"),
                     F.lit("FORMAT_ONLY_MATCH"))
               .otherwise(F.lit("VALUE_MISMATCH")))
    return j.select(F.coalesce("__rw", "__ow").alias("well_id"), "native_status_id",
                    "native_lifecycle", "status_version_id", "observed_lifecycle",
                    status.alias("comparison_status"))


def native_lifecycle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days inside a well's business lifecycle history that nothing covers."""
    v = JobContext(spark, source_dir).models.native_lifecycle
    return uncovered_gaps(v, "well_id", "effective_date", "expiry_date",
                          F.trunc("effective_date", "year"), max_date())


def native_period_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous business lifecycle spans per well and normalised value.

    Overlapping or touching periods of one well with equal normalised lifecycle
    (across sources) merge into one span, the clean timeline reconciliation
    compares observed history against.
    """
    v = JobContext(spark, source_dir).models.native_lifecycle.where(F.col("well_id").isNotNull())
    v = v.withColumn("lifecycle_norm", norm("lifecycle"))
    return merge_periods(v, ["well_id", "lifecycle_norm"], "effective_date", "expiry_date",
                         F.trunc("effective_date", "year"), max_date()) \
        .select("well_id", "lifecycle_norm", "span_start", "span_end", "period_count")


def build_business_status_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """One authoritative timeline per well and status type from overlapping business periods.

    On any date it shows the value that :func:`resolve_current_native_status` picks for it.
    """
    return _business_timeline(JobContext(spark, source_dir))


def _business_timeline(ctx: JobContext) -> DataFrame:
    timeline = settle_periods(ctx.models.staged_native, ["well_id", "status_type"], "effective_date",
                              "expiry_date", ["row_changed_at", "status_id", "status_value"])
    return ctx.write(timeline, "business_status_timeline")


def build_business_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of each business status on the day they took effect, from the authoritative timeline.

    Unlike the log of observed changes, it also has those that the overwritten source never showed.
    """
    ctx = JobContext(spark, source_dir)
    events = changes.timeline_changes(_business_timeline(ctx), ["well_id", "status_type"], "status_value")
    return ctx.write(events, "business_status_change_log")


def lifecycle_recording_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each business lifecycle period took effect, was recorded and was captured."""
    m = JobContext(spark, source_dir).models
    return reconcile.recording_delay(m.native_lifecycle, m.lifecycle_periods, m.replay.new_versions)


def daily_lifecycle_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of 2024: wells observed, wells also in business history, and agreeing wells.

    Both histories are cut to the days whose midnight they contain.  Only the ends of stretches
    are compared and counted, so a long period costs no more than a short one.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    first, last = F.lit("2024-01-01").cast("date"), F.lit("2024-12-31").cast("date")
    after = F.date_add(last, 1)
    days = midnights(F.col("valid_from"), F.col("valid_to"), "2024-01-01", "2024-12-31")
    observed = (m.status_history.select("well_id", norm("lifecycle").alias("value"), days.alias("__days")).where(F.size("__days") > 0)
                .select("well_id", "value", F.col("__days")[0].alias("start"),
                        F.date_add(F.element_at("__days", -1), 1).alias("end"), F.lit(True).alias("observed")))
    business = (m.native_lifecycle.where("well_id IS NOT NULL AND effective_date IS NOT NULL")
                .select("well_id", norm("lifecycle").alias("value"), F.greatest("effective_date", first).alias("start"),
                        F.least("expiry_date", after).alias("end"), F.lit(False).alias("observed"))
                .where("end > start"))
    stretches = agreement_stretches(ctx.stage(observed.unionByName(business), "lifecycle_days"))
    wells = {"observed_wells": F.col("seen") > 0, "compared_wells": (F.col("seen") > 0) & (F.col("known") > 0),
             "agreeing_wells": F.col("equal") > 0}
    counts = {name: F.coalesce(condition, F.lit(False)).cast("long") for name, condition in wells.items()}
    steps = stretches.select(F.inline(F.array(
        F.struct(F.col("start").alias("census_date"), *(n.alias(name) for name, n in counts.items())),
        F.struct(F.col("end").alias("census_date"), *((-n).alias(name) for name, n in counts.items()))))) \
        .groupBy("census_date").agg(*(F.sum(name).alias(name) for name in wells))
    calendar = spark.range(1).select(F.explode(F.sequence(first, last)).alias("census_date"))
    so_far = Window.orderBy("census_date")      # one row per day of the year
    return calendar.join(steps, "census_date", "left").select(
        "census_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in wells])


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

NATIVE_LIFECYCLE_SQL = with_ctes(NATIVE_LIFECYCLE_CTE, "SELECT * FROM native_lifecycle")
NATIVE_CONDITION_SQL = with_ctes(STAGED_NATIVE_CTE, """
SELECT status_id, well_id, source_system, status_value, effective_date, expiry_date,
       active_ind, row_changed_at
FROM staged_native WHERE status_type = 'CONDITION'""")
_RESOLVED_CTE = STAGED_NATIVE_CTE + """,
candidates AS (
  SELECT n.*, count(*) OVER (PARTITION BY well_id, status_type) AS current_record_count,
         row_number() OVER (PARTITION BY well_id, status_type
           ORDER BY effective_date DESC, row_changed_at DESC NULLS FIRST,
                    status_id DESC NULLS FIRST) AS rn
  FROM staged_native n
  WHERE effective_date <= DATE '2025-01-01'
    AND (expiry_date IS NULL OR expiry_date > DATE '2025-01-01')),
resolved AS (
  SELECT status_id, well_id, source_system, status_type, status_value, effective_date,
         expiry_date, active_ind, remark, row_created_by, row_created_at, row_changed_by,
         row_changed_at, current_record_count,
         CASE WHEN current_record_count = 1 THEN 'RESOLVED'
              ELSE 'MULTIPLE_CURRENT_RECORDS' END AS current_resolution_status
  FROM candidates WHERE rn = 1)"""
RESOLVED_NATIVE_SQL = with_ctes(_RESOLVED_CTE, "SELECT * FROM resolved")
NATIVE_WIDE_SQL = with_ctes(_RESOLVED_CTE, """
SELECT well_id,
       max(CASE WHEN status_type = 'LIFECYCLE' THEN status_value END) AS lifecycle,
       max(CASE WHEN status_type = 'LIFECYCLE' THEN current_resolution_status END)
         AS lifecycle_resolution,
       max(CASE WHEN status_type = 'CONDITION' THEN status_value END) AS condition,
       max(CASE WHEN status_type = 'CONDITION' THEN current_resolution_status END)
         AS condition_resolution,
       max(CASE WHEN status_type = 'PRODUCT_TYPE' THEN status_value END) AS product_type,
       max(CASE WHEN status_type = 'PRODUCT_TYPE' THEN current_resolution_status END)
         AS product_type_resolution
FROM resolved WHERE status_type IN ('LIFECYCLE', 'CONDITION', 'PRODUCT_TYPE')
GROUP BY well_id""")
ALIGNMENT_SQL = with_ctes(RECONCILE_CTE, "SELECT * FROM alignment")
COVERAGE_SQL = with_ctes(RECONCILE_CTE, "SELECT * FROM coverage")
FIDELITY_SQL = with_ctes(RECONCILE_CTE, "SELECT * FROM fidelity")
RECONCILIATION_SUMMARY_SQL = with_ctes(RECONCILE_CTE, """
SELECT 'alignment' AS result_name, alignment_status AS status, count(*) AS row_count,
       count(DISTINCT native_status_id) AS native_status_count FROM alignment GROUP BY 2
UNION ALL
SELECT 'coverage', coverage_status, count(*), count(DISTINCT native_status_id)
FROM coverage GROUP BY 2
UNION ALL
SELECT 'fidelity', reconstruction_status, count(*), count(DISTINCT native_status_id)
FROM fidelity GROUP BY 2""")
NATIVE_VS_OBSERVED_SQL = with_ctes(HISTORY_CTE + "," + _RESOLVED_CTE, f"""
SELECT coalesce(r.well_id, o.well_id) AS well_id, r.status_id AS native_status_id,
       r.status_value AS native_lifecycle, o.status_version_id,
       o.lifecycle AS observed_lifecycle,
       CASE WHEN r.well_id IS NULL AND r.status_id IS NULL AND r.status_type IS NULL
              THEN 'NO_NATIVE'
            WHEN o.status_version_id IS NULL THEN 'NO_OBSERVED'
            WHEN r.status_value = o.lifecycle THEN 'EXACT_MATCH'
            WHEN {NORM.format('r.status_value')} = {NORM.format('o.lifecycle')}
              THEN 'FORMAT_ONLY_MATCH'
            ELSE 'VALUE_MISMATCH' END AS comparison_status
FROM (SELECT * FROM resolved WHERE status_type = 'LIFECYCLE') r
FULL OUTER JOIN (SELECT * FROM history WHERE is_current) o ON r.well_id = o.well_id""")
NATIVE_GAPS_SQL = with_ctes(NATIVE_LIFECYCLE_CTE, """,
v AS (SELECT * FROM native_lifecycle WHERE well_id IS NOT NULL AND effective_date IS NOT NULL),
bounds AS (
  SELECT well_id, min(effective_date) AS lo,
         max(effective_date) FILTER (WHERE expiry_date IS NULL OR expiry_date > effective_date)
           AS hi
  FROM v GROUP BY well_id),
days AS (
  SELECT b.well_id, CAST(d AS DATE) AS d
  FROM bounds b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)
  WHERE b.hi IS NOT NULL),
open_days AS (
  SELECT x.well_id, x.d FROM days x
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.well_id = x.well_id AND v.effective_date <= x.d
                    AND (v.expiry_date IS NULL OR v.expiry_date > x.d))),
islands AS (
  SELECT well_id, d, d - CAST(row_number() OVER (PARTITION BY well_id ORDER BY d) AS INTEGER)
           AS grp
  FROM open_days)
SELECT well_id, min(d) AS gap_start, CAST(max(d) + 1 AS DATE) AS gap_end,
       CAST(max(d) + 1 - min(d) AS INTEGER) AS gap_days
FROM islands GROUP BY well_id, grp""")
DAILY_AGREEMENT_SQL = with_ctes(HISTORY_CTE + "," + NATIVE_LIFECYCLE_CTE, f""",
days AS (SELECT CAST(d AS DATE) AS census_date
         FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
obs AS (
  SELECT DISTINCT census_date, h.well_id, {NORM.format('h.lifecycle')} AS v
  FROM days JOIN history h ON h.valid_from <= CAST(census_date AS TIMESTAMP)
   AND (h.valid_to IS NULL OR h.valid_to > CAST(census_date AS TIMESTAMP))),
bus AS (
  SELECT DISTINCT census_date, n.well_id, {NORM.format('n.lifecycle')} AS v
  FROM days JOIN native_lifecycle n ON n.effective_date <= census_date
   AND (n.expiry_date IS NULL OR n.expiry_date > census_date))
SELECT census_date,
       (SELECT count(DISTINCT well_id) FROM obs o WHERE o.census_date = days.census_date)
         AS observed_wells,
       (SELECT count(DISTINCT o.well_id) FROM obs o JOIN bus b
          ON o.census_date = b.census_date AND o.well_id = b.well_id
        WHERE o.census_date = days.census_date) AS compared_wells,
       (SELECT count(DISTINCT o.well_id) FROM obs o JOIN bus b
          ON o.census_date = b.census_date AND o.well_id = b.well_id AND o.v = b.v
        WHERE o.census_date = days.census_date) AS agreeing_wells
FROM days""")
NATIVE_SPANS_SQL = with_ctes(NATIVE_LIFECYCLE_CTE, f""",
v AS (
  SELECT well_id, {NORM.format('lifecycle')} AS lifecycle_norm, effective_date AS s,
         coalesce(expiry_date, DATE '9999-12-31') AS e
  FROM native_lifecycle
  WHERE well_id IS NOT NULL AND effective_date IS NOT NULL
    AND (expiry_date IS NULL OR expiry_date > effective_date)),
marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY well_id, lifecycle_norm ORDER BY s, e
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s
                 THEN 0 ELSE 1 END AS opens
  FROM v),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY well_id, lifecycle_norm ORDER BY s, e
                             ROWS UNBOUNDED PRECEDING) AS span_no
  FROM marked)
SELECT well_id, lifecycle_norm, min(s) AS span_start,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS span_end,
       count(*) AS period_count
FROM numbered GROUP BY well_id, lifecycle_norm, span_no""")
BUSINESS_TIMELINE_SQL = with_ctes(STAGED_NATIVE_CTE, """,
n AS (SELECT * FROM staged_native
      WHERE effective_date IS NOT NULL AND (expiry_date IS NULL OR expiry_date > effective_date)),
turns AS (SELECT well_id, status_type, effective_date AS d FROM n
          UNION SELECT well_id, status_type, expiry_date FROM n WHERE expiry_date IS NOT NULL),
covering AS (
  SELECT t.*, n.status_value, count(n.effective_date) OVER (PARTITION BY t.well_id, t.status_type, t.d) AS c,
         row_number() OVER (PARTITION BY t.well_id, t.status_type, t.d
           ORDER BY n.effective_date DESC, n.row_changed_at DESC NULLS FIRST,
                    n.status_id DESC NULLS FIRST, n.status_value DESC NULLS FIRST) AS rn
  FROM turns t LEFT JOIN n
    ON t.well_id IS NOT DISTINCT FROM n.well_id AND t.status_type IS NOT DISTINCT FROM n.status_type
   AND n.effective_date <= t.d AND (n.expiry_date IS NULL OR n.expiry_date > t.d)),
states AS (
  SELECT *, lead(d) OVER w AS next_d,
         CASE WHEN lag(d) OVER w IS NULL OR (c > 0) <> (lag(c) OVER w > 0)
                   OR status_value IS DISTINCT FROM lag(status_value) OVER w THEN 1 ELSE 0 END AS opens
  FROM covering WHERE rn = 1 WINDOW w AS (PARTITION BY well_id, status_type ORDER BY d)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY well_id, status_type ORDER BY d) AS run FROM states)
SELECT well_id, status_type, max(status_value) AS status_value, min(d) AS valid_from,
       CASE WHEN count(next_d) = count(*) THEN max(next_d) END AS valid_to, max(c) > 1 AS contested
FROM runs WHERE c > 0 GROUP BY well_id, status_type, run""")
BUSINESS_CHANGES_SQL = f"""
WITH t AS ({BUSINESS_TIMELINE_SQL}),
turns AS (SELECT well_id, status_type, valid_from AS d FROM t UNION SELECT well_id, status_type, valid_to FROM t WHERE valid_to IS NOT NULL),
days AS (SELECT *, min(d) OVER (PARTITION BY well_id, status_type) AS first_day FROM turns),
pairs AS (
  SELECT d.well_id, d.status_type, d.d AS changed_on, o.status_value AS old_value, n.status_value AS new_value
  FROM days d
  LEFT JOIN t o ON o.well_id IS NOT DISTINCT FROM d.well_id AND o.status_type IS NOT DISTINCT FROM d.status_type
    AND o.valid_from <= d.d - 1 AND (o.valid_to IS NULL OR o.valid_to > d.d - 1)
  LEFT JOIN t n ON n.well_id IS NOT DISTINCT FROM d.well_id AND n.status_type IS NOT DISTINCT FROM d.status_type
    AND n.valid_from <= d.d AND (n.valid_to IS NULL OR n.valid_to > d.d)
  WHERE d.d > d.first_day)
SELECT *, CASE WHEN old_value IS NULL THEN 'VALUE_POPULATED' WHEN new_value IS NULL THEN 'VALUE_CLEARED'
               WHEN {NORM.format('old_value')} = {NORM.format('new_value')} THEN 'FORMAT_ONLY_CHANGE' ELSE 'VALUE_CHANGE' END
FROM pairs WHERE old_value IS DISTINCT FROM new_value"""
RECORDING_DELAY_SQL = with_ctes(RECONCILE_CTE, f""",
v AS (SELECT *, row_number() OVER () AS n FROM native_lifecycle),
matches AS (
  SELECT v.*, f.first_obs, p.snapshot_valid_from, p.starting_status_version_id,
         row_number() OVER (PARTITION BY v.n ORDER BY p.snapshot_valid_from, p.starting_status_version_id) AS rn
  FROM v LEFT JOIN firsts f ON v.well_id = f.well_id
  LEFT JOIN periods p
    ON p.well_id = v.well_id AND {NORM.format('p.lifecycle')} = {NORM.format('v.lifecycle')}
   AND CAST(v.effective_date AS TIMESTAMP) < coalesce(p.snapshot_valid_to, TIMESTAMP '9999-12-31')
   AND p.snapshot_valid_from < coalesce(CAST(v.expiry_date AS TIMESTAMP), TIMESTAMP '9999-12-31'))
SELECT m.status_id AS native_status_id, m.well_id, m.lifecycle AS native_lifecycle, m.effective_date,
       m.snapshot_valid_from AS source_updated_at, c.captured_at,
       date_diff('day', m.effective_date, CAST(m.snapshot_valid_from AS DATE)) AS days_to_source,
       coalesce(CAST(m.effective_date AS TIMESTAMP) >= m.first_obs, false) AS start_observable
FROM matches m
LEFT JOIN feed_new c ON m.starting_status_version_id
    = md5(c.uwi || '|' || strftime(c.last_updated_at, '%Y-%m-%d %H:%M:%S.%f'))
WHERE m.rn = 1""")
