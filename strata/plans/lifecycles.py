"""Jobs over whole lifecycles: agreement, survival and common paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lifecycles
from strata.plans.context import JobContext
from strata.plans.model_sql import HISTORY_CTE, NATIVE_LIFECYCLE_CTE, NORM, PERIODS_CTE, with_ctes

END_OF_2024 = "2025-01-01 00:00:00"


def _instant(text: str):
    return F.lit(text).cast("timestamp_ntz")


def lifecycle_agreement_hours(spark: SparkSession, source_dir: str, until: str = END_OF_2024) -> DataFrame:
    """How long each well's observed lifecycle agreed with its business lifecycle.

    A well with few agreeing hours has a history that can't be trusted.
    """
    ctx = JobContext(spark, source_dir)
    history = ctx.stage(ctx.models.status_history.select("well_id", "lifecycle", "valid_from", "valid_to"), "observed_lifecycles")
    return lifecycles.agreement_hours(history, ctx.models.native_lifecycle, _instant(until))


def lifecycle_survival(spark: SparkSession, source_dir: str, until: str = END_OF_2024) -> DataFrame:
    """The share of wells still in each lifecycle after each number of days."""
    return lifecycles.survival_curves(JobContext(spark, source_dir).models.lifecycle_periods, _instant(until))


def frequent_lifecycle_paths(spark: SparkSession, source_dir: str, min_support: float = 0.02) -> DataFrame:
    """The orders in which at least ``min_support`` of the wells pass through lifecycles."""
    ctx = JobContext(spark, source_dir)
    return lifecycles.frequent_paths(ctx.stage(lifecycles.lifecycle_paths(ctx.models.lifecycle_periods), "lifecycle_paths"), min_support)


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

AGREEMENT_HOURS_SQL = with_ctes(HISTORY_CTE + "," + NATIVE_LIFECYCLE_CTE, f""",
h AS (SELECT well_id, {NORM.format('lifecycle')} AS v, valid_from AS s,
             least(coalesce(valid_to, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e FROM history),
n AS (SELECT well_id, {NORM.format('lifecycle')} AS v, CAST(effective_date AS TIMESTAMP) AS s,
             least(coalesce(CAST(expiry_date AS TIMESTAMP), TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e FROM native_lifecycle),
both_sides AS (SELECT *, 1 AS seen FROM h WHERE e > s UNION ALL SELECT *, 0 FROM n WHERE e > s),
points AS (SELECT well_id, s AS t FROM both_sides UNION SELECT well_id, e FROM both_sides),
cuts AS (SELECT well_id, t, lead(t) OVER (PARTITION BY well_id ORDER BY t) AS u FROM points),
states AS (SELECT c.well_id, c.t, epoch(c.u - c.t) / 3600 AS hours, b.v, max(b.seen) AS seen, min(b.seen) AS known
           FROM cuts c JOIN both_sides b ON b.well_id = c.well_id AND b.s <= c.t AND b.e > c.t
           WHERE c.u IS NOT NULL GROUP BY ALL),
whole AS (SELECT well_id, t, hours, max(seen) AS seen, 1 - min(known) AS known, max(CASE WHEN v IS NOT NULL AND seen = 1 AND known = 0 THEN 1 ELSE 0 END) AS agreed
          FROM states GROUP BY ALL)
SELECT well_id, sum(hours) AS observed_hours, coalesce(sum(hours) FILTER (WHERE known = 1), 0) AS compared_hours,
       coalesce(sum(hours) FILTER (WHERE agreed = 1), 0) AS agreeing_hours
FROM whole WHERE seen = 1 GROUP BY well_id""")
SURVIVAL_SQL = with_ctes(PERIODS_CTE, f""",
n AS (SELECT *, {NORM.format('lifecycle')} AS v FROM periods),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS opens FROM n
           WINDOW w AS (PARTITION BY well_id ORDER BY snapshot_valid_from, starting_status_version_id)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY well_id ORDER BY snapshot_valid_from, starting_status_version_id) AS run FROM marked),
stays AS (SELECT v, min(snapshot_valid_from) AS s, CASE WHEN count(*) = count(snapshot_valid_to) THEN max(snapshot_valid_to) END AS e
          FROM runs GROUP BY well_id, run, v),
lengths AS (SELECT v, e IS NOT NULL AS finished, CAST(floor(epoch(coalesce(e, TIMESTAMP '2025-01-01') - s) / 86400) AS INT) AS days
            FROM stays WHERE e IS NOT NULL OR s < TIMESTAMP '2025-01-01'),
ended AS (SELECT v, days, count(*) AS ended_count FROM lengths WHERE finished GROUP BY ALL),
risk AS (SELECT e.*, (SELECT count(*) FROM lengths l WHERE l.v IS NOT DISTINCT FROM e.v AND l.days >= e.days) AS at_risk FROM ended e)
SELECT v AS lifecycle_norm, days AS duration_days, at_risk, ended_count,
       product(1 - ended_count / at_risk) OVER (PARTITION BY v ORDER BY days) AS survival_share
FROM risk""")
