"""Staging and current-state models of the well pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import FACETS, LEGACY, NATIVE_STAGED_COLUMNS, RAW_TO_FACET

DIM_COLUMNS = [
    "well_id", "well_name", "country", "state_province", "basin", "well_profile",
    "business_unit_code", "jv_contract_name", "interest_pct", "jv_mapping_status",
    "well_source_last_updated_at",
]
CURRENT_STATUS_COLUMNS = [
    "well_id", "well_status_id", *LEGACY, *FACETS, "status_source_last_updated_at",
]
REPORT_COLUMNS = [
    *DIM_COLUMNS[:10], "well_status_id", *LEGACY, *FACETS, "well_source_last_updated_at",
    "status_source_last_updated_at",
]


def stage_well(raw: DataFrame) -> DataFrame:
    """Fixed types and business names for the well master; nothing else changes."""
    text = ["well_name", "country", "state_province", "basin", *LEGACY, "well_profile",
            "business_unit_code", "jv_contract_name"]
    return raw.select(
        F.col("uwi").cast("string").alias("well_id"),
        *[F.col(c).cast("string").alias(c) for c in text],
        F.col("last_updated_at").cast("timestamp_ntz").alias("source_last_updated_at"))


def stage_status(raw: DataFrame) -> DataFrame:
    """Fixed types and business names for the current-status source."""
    return raw.select(
        F.col("well_status_id").cast("string"),
        F.col("uwi").cast("string").alias("well_id"),
        *[F.col(r).cast("string").alias(b) for r, b in RAW_TO_FACET.items()],
        F.col("last_updated_at").cast("timestamp_ntz").alias("source_last_updated_at"))


def stage_native_status(raw: DataFrame) -> DataFrame:
    """Fixed types and business names for business history; only status_type is normalised."""
    return raw.select(
        F.col("status_id").cast("string"),
        F.col("uwi").cast("string").alias("well_id"),
        F.col("source").cast("string").alias("source_system"),
        F.upper(F.trim(F.col("status_type").cast("string"), F.lit(" "))).alias("status_type"),
        F.col("status").cast("string").alias("status_value"),
        F.col("effective_date").cast("date"),
        F.col("expiry_date").cast("date"),
        F.col("active_ind").cast("string"),
        F.col("remark").cast("string"),
        F.col("row_created_by").cast("string"),
        F.col("row_created_date").cast("timestamp_ntz").alias("row_created_at"),
        F.col("row_changed_by").cast("string"),
        F.col("row_changed_date").cast("timestamp_ntz").alias("row_changed_at"),
    ).select(*NATIVE_STAGED_COLUMNS)


def enrich_dimension(wells: DataFrame, lookup: DataFrame, on: str = "jv_contract_name",
                     value: str = "interest_pct", flag: str = "jv_mapping_status") -> DataFrame:
    """Add the lookup value and MAPPED/UNMAPPED by exact key match.

    MAPPED means the lookup key matched, even when its value is null.  The
    lookup is a small seed; callers broadcast it after checking its size.
    """
    lk = lookup.select(F.col(on).alias("__lk"), F.col(value).alias(value))
    j = wells.join(lk, wells[on] == lk["__lk"], "left")
    return j.withColumn(flag, F.when(F.col("__lk").isNotNull(), F.lit("MAPPED"))
                        .otherwise(F.lit("UNMAPPED"))).drop("__lk")


def build_dim(staged_well: DataFrame, lookup: DataFrame) -> DataFrame:
    enriched = enrich_dimension(staged_well, lookup)
    return enriched.withColumn("well_source_last_updated_at",
                               F.col("source_last_updated_at")).select(*DIM_COLUMNS)


def current_status(staged_status: DataFrame, staged_well: DataFrame) -> DataFrame:
    """Status rows with the well's legacy classification beside the facets.

    Starts from status rows, so orphans survive with null legacy columns.
    """
    w = staged_well.select(F.col("well_id").alias("__w"), *LEGACY)
    j = staged_status.join(w, staged_status["well_id"] == w["__w"], "left")
    return j.withColumn("status_source_last_updated_at", F.col("source_last_updated_at")) \
            .select(*CURRENT_STATUS_COLUMNS)


def current_report(dim: DataFrame, current: DataFrame) -> DataFrame:
    """Every dimension row with its current status; status rows of unknown wells drop out."""
    c = current.withColumnRenamed("well_id", "__cw")
    j = dim.join(c, dim["well_id"] == c["__cw"], "left")
    return j.select(*REPORT_COLUMNS)
