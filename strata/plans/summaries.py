"""Small stored summaries that answer questions about the large feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.context import JobContext

#: Registers of a daily sketch as a power of two; the standard error is about 0.8 %.
SKETCH_BITS = 14


def daily_well_sketches(feed: DataFrame) -> DataFrame:
    """Per update day, the number of rows and a mergeable sketch of the distinct wells."""
    return (feed.where(F.col("uwi").isNotNull() & F.col("last_updated_at").isNotNull())
            .groupBy(F.to_date("last_updated_at").alias("update_day"))
            .agg(F.count(F.lit(1)).alias("update_count"), F.hll_sketch_agg("uwi", F.lit(SKETCH_BITS)).alias("wells")))


def merged_days(days: DataFrame, *groups) -> DataFrame:
    """Rows and approximate distinct wells of whole groups of days; a well counts once per group."""
    return days.groupBy(*groups).agg(F.sum("update_count").alias("update_count"),
                                     F.hll_sketch_estimate(F.hll_union_agg("wells")).alias("approx_well_count"))


def distinct_wells_between(days: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Approximate distinct wells updated from ``first_day`` to ``last_day``, from stored days alone."""
    return merged_days(days.where(F.col("update_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))))


def distinct_wells_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct wells updated per month, quarter and year, merged from one stored sketch per day."""
    ctx = JobContext(spark, source_dir)
    days = ctx.write(daily_well_sketches(ctx.models.src.feed), "daily_well_sketches")
    periods = F.explode(F.array(*(F.struct(F.lit(unit).alias("period_type"), F.trunc("update_day", unit).alias("period_start"))
                                  for unit in ("MONTH", "QUARTER", "YEAR")))).alias("period")
    return merged_days(days.select("*", periods), F.col("period.period_type"), F.col("period.period_start"))
