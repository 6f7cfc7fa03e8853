"""Data-quality checks.  Each returns its violating rows; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import distinct


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str],
                conditions: dict[str, Column] | None = None) -> DataFrame:
    """One row per column with nulls: ``table_name, column_name, null_count``.

    All columns are counted in one scan with ``count_if``; ``conditions``
    restricts the count of a column to rows meeting a predicate.
    """
    conditions = conditions or {}
    aggs = []
    for c in columns:
        pred = F.col(c).isNull()
        if c in conditions:
            pred = pred & F.coalesce(conditions[c], F.lit(False))
        aggs.append(F.count_if(pred).alias(c))
    counts = df.agg(*aggs)
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("null_count")) for c in columns])))
    return stacked.where(F.col("null_count") > 0)


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("record_count")).where("record_count > 1")
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "record_count"))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-null values outside ``accepted`` (case-sensitive), with their count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(column).alias("column_name"), F.col(column).alias("value"),
                    "record_count"))


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
            table_name: str) -> DataFrame:
    """Non-null child keys with no equal parent key, with the child row count.

    Children are counted per key first, so the anti-join sees one row per key.
    """
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("__p")) \
                 .distinct()
    counted = (child.where(F.col(child_key).isNotNull()).groupBy(child_key)
               .agg(F.count(F.lit(1)).alias("record_count")))
    return (counted.join(keys, counted[child_key] == keys["__p"], "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.col(child_key).alias("well_id"),
                    "record_count"))


def repeated_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups (nulls grouping together) with more than one row: columns + record_count."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("record_count"))
            .where("record_count > 1"))


def more_than_one_current(history: DataFrame, key: str = "well_id") -> DataFrame:
    """Keys with more than one current row (zero passes)."""
    return (history.where(F.col("is_current")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("current_status_count"))
            .where("current_status_count > 1"))


def reversed_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows ending before they start; equal bounds and null bounds pass."""
    return df.where(F.col(end).isNotNull() & (F.col(end) < F.col(start)))


def mapping_inconsistencies(dim: DataFrame, flag: str = "jv_mapping_status",
                            value: str = "interest_pct") -> DataFrame:
    """MAPPED rows without a value and UNMAPPED rows with one."""
    return dim.where(((F.col(flag) == "MAPPED") & F.col(value).isNull())
                     | ((F.col(flag) == "UNMAPPED") & F.col(value).isNotNull()))


def discontinuities(history: DataFrame, with_next: DataFrame) -> DataFrame:
    """Versions with a successor whose end is null or differs from the successor's start."""
    return with_next.where(F.col("next_status_version_id").isNotNull()
                           & distinct("valid_to", "next_valid_from"))


def violation_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name, violation_count, outcome``."""
    rows = None
    for name, df in results.items():
        one = df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(name).alias("check_name"), "violation_count")
        rows = one if rows is None else rows.unionByName(one)
    return rows.withColumn("outcome", F.when(F.col("violation_count") == 0, F.lit("PASS"))
                           .otherwise(F.lit("FAIL")))
