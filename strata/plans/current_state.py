"""Current-state jobs: staging, the well dimension, current status and the
report BI readers query, plus summaries of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import norm
from strata.operators import checks
from strata.operators.similarity import similar_names
from strata.plans.context import JobContext
from strata.plans.model_sql import (
    CURRENT_STATUS_CTE,
    DIM_CTE,
    NORM,
    REPORT_CTE,
    STAGED_NATIVE_CTE,
    STAGED_STATUS_CTE,
    STAGED_WELL_CTE,
    with_ctes,
)
from strata.plans.quality import source_checks
from strata.plans.wells import current_report
from strata.sources.tables import broadcast_if_small, publish_view

REPORT_VIEW = "well_reporting_current"


def stage_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well master with fixed types and business column names."""
    return JobContext(spark, source_dir).models.staged_well


def stage_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-status source with fixed types and business column names."""
    return JobContext(spark, source_dir).models.staged_status


def stage_native_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business status history with fixed types; only status_type is normalised."""
    return JobContext(spark, source_dir).models.staged_native


def load_jv_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint-venture lookup read with its declared schema.

    The load also reports null or repeated contract names (stored as the
    ``jv_interest_key_violations`` table); such rows are still returned.
    """
    ctx = JobContext(spark, source_dir)
    lookup = ctx.models.jv_interest
    nulls = checks.null_counts(lookup, "jv_interest", ["jv_contract_name"]) \
        .select("table_name", "column_name", F.lit(None).cast("string").alias("value"),
                F.col("null_count").alias("record_count"))
    repeated = checks.repeated_values(lookup, "jv_interest", "jv_contract_name")
    ctx.write(nulls.unionByName(repeated), "jv_interest_key_violations")
    return lookup


def build_dim_well(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well dimension with interest and a MAPPED/UNMAPPED flag, written as ``dim_well``."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.dim_well, "dim_well")


def build_well_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status with legacy classification, written as ``well_current_status``."""
    ctx = JobContext(spark, source_dir)
    return ctx.write(ctx.models.well_current_status, "well_current_status")


def build_well_reporting_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The presentation report, published as a view (not stored)."""
    return publish_view(JobContext(spark, source_dir).models.well_reporting_current, REPORT_VIEW)


def current_state_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly current-state job.

    Stages the sources, writes ``dim_well`` and ``well_current_status``, stores
    the source checks' violations (never fatal) and publishes the report, built
    from the two stored tables, as a view.
    """
    ctx = JobContext(spark, source_dir)
    m = ctx.models
    stored = ctx.write_all({"dim_well": m.dim_well, "well_current_status": m.well_current_status,
                            **source_checks(m)})
    return publish_view(current_report(stored["dim_well"], stored["well_current_status"]),
                        REPORT_VIEW)


def current_status_by_basin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells per basin and normalised current lifecycle."""
    r = JobContext(spark, source_dir).models.well_reporting_current
    return r.groupBy("basin", norm("lifecycle").alias("lifecycle_norm")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("well_id").alias("well_count"),
        F.count_distinct(F.when(F.col("jv_mapping_status") == "MAPPED", F.col("well_id")))
         .alias("mapped_well_count"))


def net_interest_well_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and interest-weighted well counts per joint venture and lifecycle."""
    r = JobContext(spark, source_dir).models.well_reporting_current
    return r.groupBy("jv_contract_name", norm("lifecycle").alias("lifecycle_norm")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("well_id").alias("well_count"),
        F.sum(F.coalesce(F.col("interest_pct"), F.lit(0)).cast("double") / 100.0)
         .alias("net_well_count"))


def unmapped_jv_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract names missing from the lookup, with a case- and space-blind candidate."""
    m = JobContext(spark, source_dir).models
    names = (m.staged_well.where(F.col("jv_contract_name").isNotNull())
             .groupBy("jv_contract_name").agg(F.count(F.lit(1)).alias("well_count")))
    lookup = broadcast_if_small(m.jv_interest.select("jv_contract_name"))
    missing = names.join(lookup, "jv_contract_name", "left_anti")
    candidates = lookup.select(norm("jv_contract_name").alias("__n"),
                               F.col("jv_contract_name").alias("__c"))
    j = missing.join(candidates, norm(missing["jv_contract_name"]) == candidates["__n"], "left")
    return j.groupBy("jv_contract_name", "well_count").agg(F.min("__c").alias("candidate_name")) \
            .select("jv_contract_name", "well_count", "candidate_name")


def contract_name_candidates(spark: SparkSession, source_dir: str, percent: int = 50) -> DataFrame:
    """Lookup contracts whose names resemble a contract name that the lookup misses.

    One row per missing name and candidate, for whoever repairs the well master or extends the lookup.
    A name without a candidate has one row with nulls: it is probably a new contract.
    """
    m = JobContext(spark, source_dir).models
    known = m.jv_interest.select(F.col("jv_contract_name").alias("name"))
    missing = (m.staged_well.where(F.col("jv_contract_name").isNotNull())
               .groupBy(F.col("jv_contract_name").alias("name")).agg(F.count(F.lit(1)).alias("well_count"))
               .join(broadcast_if_small(known), "name", "left_anti"))
    return missing.join(similar_names(missing, known, percent), "name", "left").select(
        F.col("name").alias("jv_contract_name"), "well_count", F.col("similar_name").alias("candidate_name"), "similarity")


# -- reference SQL (DuckDB) of the jobs above ------------------------------------------

STAGED_WELL_SQL = with_ctes(STAGED_WELL_CTE, "SELECT * FROM staged_well")
STAGED_STATUS_SQL = with_ctes(STAGED_STATUS_CTE, "SELECT * FROM staged_status")
STAGED_NATIVE_SQL = with_ctes(STAGED_NATIVE_CTE, "SELECT * FROM staged_native")
JV_INTEREST_SQL = "SELECT jv_contract_name, interest_pct FROM jv_interest"
DIM_WELL_SQL = with_ctes(DIM_CTE, "SELECT * FROM dim_well")
WELL_CURRENT_STATUS_SQL = with_ctes(STAGED_WELL_CTE + "," + CURRENT_STATUS_CTE,
                                    "SELECT * FROM well_current_status")
REPORT_SQL = with_ctes(REPORT_CTE, "SELECT * FROM well_reporting_current")
STATUS_BY_BASIN_SQL = with_ctes(REPORT_CTE, f"""
SELECT basin, {NORM.format('lifecycle')} AS lifecycle_norm, count(*) AS row_count,
       count(DISTINCT well_id) AS well_count,
       count(DISTINCT CASE WHEN jv_mapping_status = 'MAPPED' THEN well_id END)
         AS mapped_well_count
FROM well_reporting_current GROUP BY 1, 2""")
NET_INTEREST_SQL = with_ctes(REPORT_CTE, f"""
SELECT jv_contract_name, {NORM.format('lifecycle')} AS lifecycle_norm, count(*) AS row_count,
       count(DISTINCT well_id) AS well_count,
       sum(coalesce(CAST(interest_pct AS DOUBLE), 0) / 100.0) AS net_well_count
FROM well_reporting_current GROUP BY 1, 2""")
UNMAPPED_CONTRACTS_SQL = with_ctes(STAGED_WELL_CTE, f"""
SELECT w.jv_contract_name, count(*) AS well_count,
       (SELECT min(j.jv_contract_name) FROM jv_interest j
        WHERE {NORM.format('j.jv_contract_name')} = {NORM.format('w.jv_contract_name')})
         AS candidate_name
FROM staged_well w
WHERE w.jv_contract_name IS NOT NULL
  AND w.jv_contract_name NOT IN (SELECT jv_contract_name FROM jv_interest
                                 WHERE jv_contract_name IS NOT NULL)
GROUP BY w.jv_contract_name""")
_GRAMS = "list_distinct([substr({0}, i, 3) for i in range(1, greatest(length({0}) - 2, 1) + 1)])".format(NORM.format("{0}"))
CONTRACT_CANDIDATES_SQL = with_ctes(STAGED_WELL_CTE, f""",
known AS (SELECT DISTINCT jv_contract_name AS candidate_name, {_GRAMS.format('jv_contract_name')} AS grams
          FROM jv_interest WHERE {NORM.format('jv_contract_name')} <> ''),
missing AS (SELECT jv_contract_name, count(*) AS well_count, {_GRAMS.format('jv_contract_name')} AS grams
            FROM staged_well w
            WHERE jv_contract_name IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM jv_interest j WHERE j.jv_contract_name = w.jv_contract_name)
            GROUP BY jv_contract_name),
pairs AS (SELECT m.jv_contract_name, k.candidate_name, len(list_intersect(m.grams, k.grams)) AS shared,
                 len(m.grams) + len(k.grams) - shared AS every
          FROM missing m, known k WHERE {NORM.format('m.jv_contract_name')} <> '')
SELECT m.jv_contract_name, m.well_count, p.candidate_name, p.shared / p.every AS similarity
FROM missing m LEFT JOIN pairs p ON p.jv_contract_name = m.jv_contract_name AND 2 * p.shared >= p.every""")
