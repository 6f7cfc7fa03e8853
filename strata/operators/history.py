"""Observed and business history: version history, collapsed periods,
state as of an instant, facet extraction and current-row resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import contains, distinct
from strata.operators.sequence import busy_rows, by_key_size, spread_neighbour, time_bucket
from strata.schemas import HISTORY_COLUMNS, RAW_TO_FACET


def version_history(snapshot: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Give snapshot rows business names and an ``is_current`` flag; ``carry`` names columns to keep as they are."""
    return snapshot.select(
        F.col("uwi").alias("well_id"), "well_status_id",
        *[F.col(raw).alias(biz) for raw, biz in RAW_TO_FACET.items()],
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("last_updated_at").alias("source_last_updated_at"),
        F.col("snapshot_version_id").alias("status_version_id"), *carry,
    ).select(*HISTORY_COLUMNS, *carry)


def stored_versions(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`version_history` undone: the snapshot rows under their source names."""
    return history.select(
        F.col("status_version_id").alias("snapshot_version_id"), "well_status_id", F.col("well_id").alias("uwi"),
        *[F.col(biz).alias(raw) for raw, biz in RAW_TO_FACET.items()],
        F.col("source_last_updated_at").alias("last_updated_at"), "valid_from", "valid_to", *carry)


def state_as_of(history: DataFrame, as_of, start: str = "valid_from",
                end: str = "valid_to") -> DataFrame:
    """Rows whose half-open validity interval contains the instant ``as_of``."""
    t = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    return history.where(contains(start, end, t))


def collapse_periods(history: DataFrame, key: str = "well_id", value: str = "lifecycle",
                     order: Sequence[str] = ("valid_from", "status_version_id"),
                     bucket_unit: str = "hour", busy: Column | bool | None = None) -> DataFrame:
    """Merge consecutive versions with one (raw, null-safe) value into periods.

    A version starts a period when it is its key's first or its value is
    distinct from the previous version's.  A period ends where the next period
    starts, so gaps are bridged, the input's own end is ignored and the last
    period stays open.  ``busy`` tells which keys are busy, if that is known.
    """
    start = order[0]
    in_order = Window.partitionBy(key).orderBy(*order)
    starts = F.col("__prev_status_version_id").isNull() | distinct(value, "__prev_" + value)

    def whole(rows: DataFrame) -> DataFrame:
        with_prev = rows.select("*", *[F.lag(c).over(in_order).alias("__prev_" + c)
                                       for c in (value, "status_version_id")])
        return with_prev.where(starts).select(*history.columns,
                                              F.lead(start).over(in_order).alias("__next_" + start))

    def spread(rows: DataFrame) -> DataFrame:
        bucket = time_bucket(start, bucket_unit)
        with_prev = spread_neighbour(rows, [key], list(order), [value, "status_version_id"], bucket,
                                     "previous", "__prev_")
        return spread_neighbour(with_prev.where(starts).select(*history.columns), [key], list(order),
                                [start], bucket, "next", "__next_")

    kept = by_key_size(history, busy_rows(history, [key]) if busy is None else busy, whole, spread)
    return kept.select(
        key, value,
        F.col(start).alias("snapshot_valid_from"),
        F.col("__next_" + start).alias("snapshot_valid_to"),
        F.col("__next_" + start).isNull().alias("is_current"),
        "source_last_updated_at",
        F.col("status_version_id").alias("starting_status_version_id"),
    )


def facet_history(native: DataFrame, status_type: str) -> DataFrame:
    """Rows of the staged long history whose (normalised) status type is ``status_type``."""
    return native.where(F.col("status_type") == F.lit(status_type))


def lifecycle_history(native: DataFrame) -> DataFrame:
    """The lifecycle facet of the staged business history, value named ``lifecycle``."""
    return facet_history(native, "LIFECYCLE").select(
        "status_id", "well_id", "source_system", F.col("status_value").alias("lifecycle"),
        "effective_date", "expiry_date", "active_ind", "remark", "row_created_by",
        "row_created_at", "row_changed_by", "row_changed_at")


def _desc_nulls_first(c: str) -> Column:
    """Sort key whose maximum is a null, else the greatest value."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def resolve_current(native: DataFrame, as_of, keys: Sequence[str] = ("well_id", "status_type"),
                    start: str = "effective_date", end: str = "expiry_date") -> DataFrame:
    """Pick one effective row per key on ``as_of`` and count its rivals.

    The chosen row is the first by ``effective_date`` descending, then
    ``row_changed_at`` and ``status_id`` descending with nulls first.  Written
    as one aggregation (max over a sort-key struct plus a count), so it is
    partially aggregated map-side and a key with many rows is never one task.
    """
    d = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    cols = native.columns
    candidates = native.where(contains(start, end, d))
    best = F.max(F.struct(
        F.col(start).alias("__k1"), _desc_nulls_first("row_changed_at").alias("__k2"),
        _desc_nulls_first("status_id").alias("__k3"),
        F.struct(*[F.col(c) for c in cols]).alias("row")))
    resolved = candidates.groupBy(*keys).agg(best.alias("__best"),
                                             F.count(F.lit(1)).alias("current_record_count"))
    return resolved.select(
        *[F.col("__best.row")[c].alias(c) for c in cols],
        "current_record_count",
        F.when(F.col("current_record_count") == 1, F.lit("RESOLVED"))
         .otherwise(F.lit("MULTIPLE_CURRENT_RECORDS")).alias("current_resolution_status"),
    )
