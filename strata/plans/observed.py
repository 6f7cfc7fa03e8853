"""Observed-history jobs: the snapshot of the captured feed, its audits, the
version history, lifecycle periods and activity summaries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import norm, seconds_between
from strata.operators import scd2
from strata.operators.history import state_as_of
from strata.operators.intervals import midnights
from strata.operators.sequence import neighbour, running_max_before, time_bucket
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    HISTORY_CTE,
    NORM,
    PERIODS_CTE,
    SNAPSHOT_CTE,
    STAGED_WELL_CTE,
    with_ctes,
)
from strata.schemas import RAW_FACETS, SNAPSHOT_COLUMNS
from strata.sources.tables import broadcast_if_small


# The known-well list is broadcast up to this many wells.
KNOWN_WELLS_BROADCAST_ROWS = 2_000_000


def quarantine_rows(feed: DataFrame, well: DataFrame) -> DataFrame:
    """Feed rows a snapshot must not trust, each with its first failing rule.

    The well list (one row per well) is broadcast when a row count shows it is
    small, so the busy wells of the feed are never gathered by key; beyond that
    size the join is shuffled and adaptive execution splits skewed keys.
    """
    known = broadcast_if_small(
        well.where(F.col("uwi").isNotNull()).select(F.col("uwi").alias("__known")).distinct(),
        KNOWN_WELLS_BROADCAST_ROWS)
    j = feed.join(known, feed["uwi"] == known["__known"], "left")
    reason = (F.when(F.col("uwi").isNull(), F.lit("NULL_UWI"))
               .when(F.col("last_updated_at").isNull(), F.lit("NULL_UPDATED_AT"))
               .when(F.col("__known").isNull(), F.lit("UNKNOWN_WELL"))
               .when(F.col("captured_at") < F.col("last_updated_at"),
                     F.lit("CAPTURED_BEFORE_UPDATE")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("change_seq", "batch_id", "captured_at", "uwi", "last_updated_at", "reason"))


def snapshot_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the captured feed onto the stored type-2 history.

    Feed rows with a null key or time are stored as ``feed_quarantine``; the new
    snapshot is written as a new version of ``well_status_snapshot`` (the stored
    input is never overwritten) and returned.
    """
    ctx = JobContext(spark, source_dir)
    replay = ctx.models.replay
    ctx.write(replay.quarantined, "feed_quarantine")
    return ctx.write(replay.snapshot, "well_status_snapshot")


def quarantine_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Untrustworthy feed rows with their first failing reason, stored as a table."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(quarantine_rows(ctx.models.src.feed, ctx.models.src.well),
                     "feed_quarantine_rows")


def dedupe_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per capture sequence number; redelivered copies removed."""
    feed = JobContext(spark, source_dir).models.src.feed
    return feed.dropDuplicates(["change_seq"])


def ignored_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid updates the replay discarded because their time did not advance."""
    ig = JobContext(spark, source_dir).models.replay.ignored
    return ig.select("change_seq", "uwi", "last_updated_at", "captured_at", "high_water",
                     "reason",
                     seconds_between("last_updated_at", "captured_at")
                     .alias("capture_delay_seconds"))


def build_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history with business names, written as ``well_status_history``."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.status_history, "well_status_history")


def status_as_of(spark: SparkSession, source_dir: str,
                 as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Each well's observed status at the instant ``as_of``."""
    h = JobContext(spark, source_dir).models.status_history
    return state_as_of(h, as_of).select(
        "well_id", "status_version_id", "lifecycle", "business_intention", "outcome",
        "play_type", "well_role", "well_condition", "product_type", "product_significance",
        "valid_from", "valid_to")


def build_lifecycle_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed lifecycle periods, written as ``well_lifecycle_history_snapshot``."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.observed_periods,
                     "well_lifecycle_history_snapshot")


def snapshot_current_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the current source, as one full extract, to the snapshot after the feed.

    Quarantined extract rows go to ``extract_quarantine``; the result is a new
    version of ``well_status_snapshot``.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    snap, _, quarantined = scd2.apply_extract(m.snapshot, m.src.well_status)
    ctx.write(quarantined, "extract_quarantine")
    return ctx.write(snap.select(*SNAPSHOT_COLUMNS), "well_status_snapshot")


# -- activity summaries -------------------------------------------------------------


def top_changing_wells(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` wells with the most versions starting in 2024 (a top-k report)."""
    h = JobContext(spark, source_dir).models.status_history
    in_2024 = ((F.col("valid_from") >= F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
               & (F.col("valid_from") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")))
    counts = h.where(in_2024).groupBy("well_id").agg(F.count(F.lit(1)).alias("version_count"))
    top = counts.orderBy(F.col("version_count").desc(), F.col("well_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("version_count").desc(),
                                              F.col("well_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "well_id", "version_count")


def daily_lifecycle_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells per normalised lifecycle at each midnight of 2024."""
    return wells_per_midnight(JobContext(spark, source_dir).models.status_history, "2024-01-01", "2024-12-31")


def wells_per_midnight(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct wells per normalised lifecycle at each midnight from ``first_day`` to ``last_day``.

    A version adds the days that no earlier version of its well and lifecycle covers.  Only the
    ends of these stretches are counted, so a long one costs no more than a short one.
    """
    days = midnights(F.col("valid_from"), F.col("valid_to"), first_day, last_day)
    spans = (history.select("well_id", norm("lifecycle").alias("lifecycle_norm"), days.alias("__days"))
             .where(F.size("__days") > 0)
             .select("well_id", "lifecycle_norm", F.col("__days")[0].alias("__first"),
                     F.element_at("__days", -1).alias("__last")))
    reached = running_max_before(spans, ["well_id", "lifecycle_norm"], ["__first", "__last"], "__last",
                                 F.col("__first"), "__reached")
    start, end = F.greatest(F.col("__first"), F.date_add("__reached", 1)), F.date_add("__last", 1)
    well = F.col("well_id").isNotNull().cast("long")
    edges = reached.where(start < end).select("lifecycle_norm", F.inline(F.array(
        F.struct(start.alias("__day"), well.alias("__wells"), F.lit(1).alias("__keys")),
        F.struct(end.alias("__day"), (-well).alias("__wells"), F.lit(-1).alias("__keys")))))
    # One row per lifecycle and day of the calendar from here on.
    steps = edges.groupBy("lifecycle_norm", "__day").agg(F.sum("__wells").alias("__wells"), F.sum("__keys").alias("__keys"))
    in_order = Window.partitionBy("lifecycle_norm").orderBy("__day")
    levels = steps.select("lifecycle_norm", "__day", F.lead("__day").over(in_order).alias("__next"),
                          F.sum("__wells").over(in_order).alias("well_count"), F.sum("__keys").over(in_order).alias("__keys"))
    return levels.where("__keys > 0").select(
        F.explode(F.sequence("__day", F.date_sub("__next", 1))).alias("census_date"), "lifecycle_norm", "well_count")


def lifecycle_time_in_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed time per well and normalised lifecycle, open periods cut at 2025."""
    p = JobContext(spark, source_dir).models.observed_periods
    horizon = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    return p.groupBy("well_id", norm("lifecycle").alias("lifecycle_norm")).agg(
        F.count(F.lit(1)).alias("period_count"),
        F.sum(seconds_between(F.col("snapshot_valid_from"),
                              F.coalesce(F.col("snapshot_valid_to"), horizon)))
         .alias("total_seconds"))


def approx_period_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentile hours of closed lifecycle periods."""
    p = JobContext(spark, source_dir).models.observed_periods
    hours = seconds_between(F.col("snapshot_valid_from"), F.col("snapshot_valid_to")) / 3600.0
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], 10000)
    agg = (p.where(F.col("snapshot_valid_to").isNotNull())
           .groupBy(norm("lifecycle").alias("lifecycle_norm"))
           .agg(F.count(F.lit(1)).alias("period_count"), q.alias("__q")))
    return agg.select("lifecycle_norm", "period_count",
                      F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p90_hours"),
                      F.col("__q")[2].alias("p99_hours"))


def approx_distinct_wells_changed_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates per day and an approximate (HyperLogLog++) distinct well count."""
    feed = JobContext(spark, source_dir).models.src.feed
    rows = feed.where(F.col("uwi").isNotNull() & F.col("last_updated_at").isNotNull())
    return rows.groupBy(F.to_date("last_updated_at").alias("update_date")).agg(
        F.count(F.lit(1)).alias("update_count"),
        F.approx_count_distinct("uwi", 0.01).alias("approx_well_count"))


def capture_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capture day: how late distinct updates were captured."""
    feed = JobContext(spark, source_dir).models.src.feed
    # Copies of one change_seq share the capture day, so de-duplicating per day is exact.
    once = (feed.where(F.col("last_updated_at").isNotNull())
            .groupBy(F.to_date("captured_at").alias("capture_date"), "change_seq")
            .agg(F.max(seconds_between("last_updated_at", "captured_at")).alias("delay")))
    return once.groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("delay") > 3600).alias("delayed_1h_count"),
        F.count_if(F.col("delay") > 604800).alias("delayed_7d_count"),
        F.count_if(F.col("delay") < 0).alias("negative_count"),
        F.max("delay").alias("max_delay_seconds"))


def status_value_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings of every facet value in the feed with their normalised form."""
    feed = JobContext(spark, source_dir).models.src.feed
    long = feed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in RAW_FACETS])))
    counted = (long.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value")
               .agg(F.count(F.lit(1)).alias("row_count"))
               .withColumn("norm_value", norm("raw_value")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "norm_value"))
    return counted.select("column_name", "raw_value", "norm_value", "row_count",
                          variants.alias("variant_count"))


def monthly_status_activity_by_basin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions per month and basin in 2024.

    Versions are counted per (month, well) first, so the join to the well
    master sees one row per well and month however busy a well is.
    """
    m = JobContext(spark, source_dir).models
    h = m.status_history
    in_2024 = F.year("valid_from") == 2024
    per_well = (h.where(in_2024)
                .groupBy(F.trunc("valid_from", "month").alias("activity_month"), "well_id")
                .agg(F.count(F.lit(1)).alias("__n")))
    latest = Window.partitionBy("well_id").orderBy(
        F.col("source_last_updated_at").desc_nulls_last(), F.col("basin").asc_nulls_last())
    basin = (m.staged_well.where(F.col("well_id").isNotNull())
             .select("well_id", "basin", F.row_number().over(latest).alias("__r"))
             .where("__r = 1").select(F.col("well_id").alias("__w"), "basin"))
    j = per_well.join(basin, per_well["well_id"] == basin["__w"], "left")
    return j.groupBy("activity_month", "basin").agg(
        F.sum("__n").alias("version_count"), F.count_distinct("well_id").alias("well_count"))


def latest_basin(staged_well: DataFrame) -> DataFrame:
    """Each well's basin from its latest master row (ties: smallest basin)."""
    latest = Window.partitionBy("well_id").orderBy(
        F.col("source_last_updated_at").desc_nulls_last(), F.col("basin").asc_nulls_last())
    return (staged_well.where(F.col("well_id").isNotNull())
            .select("well_id", "basin", F.row_number().over(latest).alias("__r"))
            .where("__r = 1").select(F.col("well_id").alias("__w"), "basin"))


def status_duration_by_basin(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Observed days per basin and normalised lifecycle within one calendar year.

    Each version contributes the part of its validity (open versions run to the
    year's end) inside the year.  Time is summed per (well, lifecycle) first,
    so the join to the well master sees one row per well and lifecycle.
    """
    m = JobContext(spark, source_dir).models
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    h = m.status_history.select(
        "well_id", norm("lifecycle").alias("lifecycle_norm"),
        F.greatest(F.col("valid_from"), lo).alias("__s"),
        F.least(F.coalesce(F.col("valid_to"), hi), hi).alias("__e"))
    per_well = (h.where(F.col("__e") > F.col("__s"))
                .groupBy("well_id", "lifecycle_norm")
                .agg(F.sum(seconds_between("__s", "__e")).alias("__sec")))
    basin = latest_basin(m.staged_well)
    j = per_well.join(basin, per_well["well_id"] == basin["__w"], "left")
    return j.groupBy("basin", "lifecycle_norm").agg(
        F.count_distinct("well_id").alias("well_count"),
        (F.sum("__sec") / 86400.0).alias("observed_days"))


def flapping_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells whose normalised condition leaves a value and returns within a day."""
    h = JobContext(spark, source_dir).models.status_history
    order = ["valid_from", "status_version_id"]
    v = h.select("well_id", "valid_from", "status_version_id",
                 norm("well_condition").alias("c"))
    prev = neighbour(v, ["well_id"], order, ["c", "status_version_id"],
                     time_bucket("valid_from"), "previous", prefix="__p_")
    runs = prev.where(F.col("__p_status_version_id").isNull()
                      | ~F.col("c").eqNullSafe(F.col("__p_c"))).select(*v.columns)
    r2 = neighbour(runs, ["well_id"], order, ["c", "valid_from", "status_version_id"],
                   time_bucket("valid_from"), "previous", prefix="r2_")
    r1 = neighbour(r2, ["well_id"], order, ["r2_c", "r2_status_version_id"],
                   time_bucket("valid_from"), "previous", prefix="r1_")
    flaps = r1.where(F.col("r1_r2_status_version_id").isNotNull()
                     & F.col("r1_r2_c").eqNullSafe(F.col("c"))
                     & (seconds_between(F.col("r2_valid_from"), F.col("valid_from")) <= 86400))
    return flaps.groupBy("well_id").agg(F.count(F.lit(1)).alias("flap_count"),
                                        F.max("valid_from").alias("last_flap_at"))


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

SNAPSHOT_SQL = with_ctes(SNAPSHOT_CTE, "SELECT * FROM snapshot")
STATUS_HISTORY_SQL = with_ctes(HISTORY_CTE, "SELECT * FROM history")
LIFECYCLE_PERIODS_SQL = with_ctes(PERIODS_CTE, "SELECT * FROM periods")
QUARANTINE_SQL = """
SELECT change_seq, batch_id, captured_at, uwi, last_updated_at,
       CASE WHEN uwi IS NULL THEN 'NULL_UWI'
            WHEN last_updated_at IS NULL THEN 'NULL_UPDATED_AT'
            WHEN uwi NOT IN (SELECT uwi FROM well WHERE uwi IS NOT NULL) THEN 'UNKNOWN_WELL'
            WHEN captured_at < last_updated_at THEN 'CAPTURED_BEFORE_UPDATE' END AS reason
FROM well_status_feed
WHERE uwi IS NULL OR last_updated_at IS NULL
   OR uwi NOT IN (SELECT uwi FROM well WHERE uwi IS NOT NULL)
   OR captured_at < last_updated_at"""
DEDUPED_FEED_SQL = "SELECT DISTINCT * FROM well_status_feed"
IGNORED_UPDATES_SQL = with_ctes(SNAPSHOT_CTE, """
SELECT change_seq, uwi, last_updated_at, captured_at,
       greatest(coalesce(run_max, TIMESTAMP '0001-01-01'),
                coalesce(pmax, TIMESTAMP '0001-01-01')) AS high_water,
       CASE WHEN last_updated_at = greatest(coalesce(run_max, TIMESTAMP '0001-01-01'),
                                            coalesce(pmax, TIMESTAMP '0001-01-01'))
            THEN 'SAME_TIME' ELSE 'OLDER' END AS reason,
       (epoch_us(captured_at) - epoch_us(last_updated_at)) / 1e6 AS capture_delay_seconds
FROM feed_ordered
WHERE last_updated_at <= greatest(coalesce(run_max, TIMESTAMP '0001-01-01'),
                                  coalesce(pmax, TIMESTAMP '0001-01-01'))""")
STATUS_AS_OF_SQL = with_ctes(HISTORY_CTE, """
SELECT well_id, status_version_id, lifecycle, business_intention, outcome, play_type,
       well_role, well_condition, product_type, product_significance, valid_from, valid_to
FROM history
WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-07-01 00:00:00')""")
EXTRACT_APPLIED_SQL = with_ctes(SNAPSHOT_CTE, """,
ex_counts AS (SELECT uwi, count(*) AS n FROM well_status WHERE uwi IS NOT NULL GROUP BY uwi),
ex_ok AS (SELECT w.* FROM well_status w JOIN ex_counts c ON w.uwi = c.uwi
          WHERE c.n = 1 AND w.last_updated_at IS NOT NULL),
snap_max AS (SELECT uwi, max(last_updated_at) AS m FROM snapshot GROUP BY uwi),
ex_new AS (SELECT e.* FROM ex_ok e LEFT JOIN snap_max s ON e.uwi = s.uwi
           WHERE s.m IS NULL OR e.last_updated_at > s.m)
SELECT s.snapshot_version_id, s.well_status_id, s.uwi, s.lifecycle, s.business_intention,
       s.outcome, s.play_type, s.role, s.condition, s.product_type, s.product_significance,
       s.last_updated_at, s.valid_from,
       CASE WHEN s.valid_to IS NULL AND n.uwi IS NOT NULL THEN n.last_updated_at
            ELSE s.valid_to END AS valid_to
FROM snapshot s LEFT JOIN ex_new n ON s.uwi = n.uwi
UNION ALL
SELECT md5(uwi || '|' || strftime(last_updated_at, '%Y-%m-%d %H:%M:%S.%f')), well_status_id,
       uwi, lifecycle, business_intention, outcome, play_type, role, condition, product_type,
       product_significance, last_updated_at, last_updated_at, NULL
FROM ex_new""")
TOP_CHANGING_SQL = with_ctes(HISTORY_CTE, """
SELECT CAST(row_number() OVER (ORDER BY version_count DESC, well_id) AS INTEGER) AS rank_no,
       well_id, version_count
FROM (SELECT well_id, count(*) AS version_count FROM history
      WHERE valid_from >= TIMESTAMP '2024-01-01' AND valid_from < TIMESTAMP '2025-01-01'
      GROUP BY well_id)
ORDER BY version_count DESC, well_id LIMIT 20""")
CENSUS_SQL = with_ctes(HISTORY_CTE, f""",
days AS (SELECT CAST(d AS DATE) AS census_date
         FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT census_date, {NORM.format('h.lifecycle')} AS lifecycle_norm,
       count(DISTINCT h.well_id) AS well_count
FROM days JOIN history h
  ON h.valid_from <= CAST(census_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR h.valid_to > CAST(census_date AS TIMESTAMP))
GROUP BY 1, 2""")
TIME_IN_STATUS_SQL = with_ctes(PERIODS_CTE, f"""
SELECT well_id, {NORM.format('lifecycle')} AS lifecycle_norm, count(*) AS period_count,
       sum((epoch_us(coalesce(snapshot_valid_to, TIMESTAMP '2025-01-01'))
            - epoch_us(snapshot_valid_from)) / 1e6) AS total_seconds
FROM periods GROUP BY 1, 2""")
DELAY_PROFILE_SQL = """
SELECT CAST(captured_at AS DATE) AS capture_date, count(*) AS row_count,
       count(*) FILTER (WHERE delay > 3600) AS delayed_1h_count,
       count(*) FILTER (WHERE delay > 604800) AS delayed_7d_count,
       count(*) FILTER (WHERE delay < 0) AS negative_count,
       max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT change_seq, captured_at,
             (epoch_us(captured_at) - epoch_us(last_updated_at)) / 1e6 AS delay
      FROM well_status_feed WHERE last_updated_at IS NOT NULL)
GROUP BY 1"""
VALUE_VARIANTS_SQL = "WITH long AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {c} AS raw_value FROM well_status_feed"
    for c in RAW_FACETS) + f"""),
counted AS (SELECT column_name, raw_value, count(*) AS row_count FROM long
            WHERE raw_value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, raw_value, {NORM.format('raw_value')} AS norm_value, row_count,
       count(*) OVER (PARTITION BY column_name, {NORM.format('raw_value')}) AS variant_count
FROM counted"""
ACTIVITY_BY_BASIN_SQL = with_ctes(HISTORY_CTE + "," + STAGED_WELL_CTE, """,
latest AS (
  SELECT well_id, basin FROM (
    SELECT well_id, basin, row_number() OVER (PARTITION BY well_id
      ORDER BY source_last_updated_at DESC NULLS LAST, basin ASC NULLS LAST) AS r
    FROM staged_well WHERE well_id IS NOT NULL) WHERE r = 1)
SELECT CAST(date_trunc('month', h.valid_from) AS DATE) AS activity_month, l.basin,
       count(*) AS version_count, count(DISTINCT h.well_id) AS well_count
FROM history h LEFT JOIN latest l ON h.well_id = l.well_id
WHERE year(h.valid_from) = 2024
GROUP BY 1, 2""")
FLAPPING_SQL = with_ctes(HISTORY_CTE, f""",
cond AS (
  SELECT well_id, valid_from, status_version_id, {NORM.format('well_condition')} AS c,
         lag(status_version_id) OVER w AS prev_id, lag({NORM.format('well_condition')}) OVER w
           AS prev_c
  FROM history WINDOW w AS (PARTITION BY well_id ORDER BY valid_from, status_version_id)),
runs AS (SELECT * FROM cond WHERE prev_id IS NULL OR c IS DISTINCT FROM prev_c),
triples AS (
  SELECT well_id, valid_from AS start3, c AS c3,
         lag(valid_from, 1) OVER w AS start2, lag(c, 2) OVER w AS c1,
         lag(status_version_id, 2) OVER w AS id1
  FROM runs WINDOW w AS (PARTITION BY well_id ORDER BY valid_from, status_version_id))
SELECT well_id, count(*) AS flap_count, max(start3) AS last_flap_at
FROM triples
WHERE id1 IS NOT NULL AND c1 IS NOT DISTINCT FROM c3
  AND epoch_us(start3) - epoch_us(start2) <= 86400000000
GROUP BY well_id""")
DURATION_BY_BASIN_SQL = with_ctes(HISTORY_CTE + "," + STAGED_WELL_CTE, f""",
latest AS (
  SELECT well_id, basin FROM (
    SELECT well_id, basin, row_number() OVER (PARTITION BY well_id
      ORDER BY source_last_updated_at DESC NULLS LAST, basin ASC NULLS LAST) AS r
    FROM staged_well WHERE well_id IS NOT NULL) WHERE r = 1),
clipped AS (
  SELECT well_id, {NORM.format('lifecycle')} AS lifecycle_norm,
         greatest(valid_from, TIMESTAMP '2024-01-01') AS s,
         least(coalesce(valid_to, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e
  FROM history)
SELECT l.basin, c.lifecycle_norm, count(DISTINCT c.well_id) AS well_count,
       sum((epoch_us(c.e) - epoch_us(c.s)) / 1e6) / 86400.0 AS observed_days
FROM clipped c LEFT JOIN latest l ON c.well_id = l.well_id
WHERE c.e > c.s
GROUP BY 1, 2""")
