"""What whole lifecycles tell: agreement between two histories, survival and common paths."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import midnight, norm, seconds_between
from strata.operators.history import collapse_periods
from strata.operators.sequence import busy_rows, by_key_size
from strata.operators.sweep import cover_segments


def agreement_stretches(periods: DataFrame) -> DataFrame:
    """Stretches of each well's time that were observed, and those at which both histories agree.

    ``periods`` have ``well_id``, ``value``, ``start``, ``end`` and whether they were ``observed`` or
    come from the business.  Observed stretches have ``seen > 0``, and ``known > 0`` if the business
    has a period then; stretches with equal values have ``equal > 0`` instead.  The periods of an
    ordinary well are brought together once, for all steps.
    """
    sides = {"seen": F.col("observed"), "known": ~F.col("observed")}

    def compared(rows: DataFrame, busy: bool) -> DataFrame:
        cover = cover_segments(rows, ["well_id"], "start", "end", sides, busy=busy)
        equal = cover_segments(rows.where("value IS NOT NULL"), ["well_id", "value"], "start", "end", sides, busy=busy)
        agreed = cover_segments(equal.where("seen > 0 AND known > 0"), ["well_id"], "start", "end", {"equal": F.lit(True)}, busy=busy)
        return (cover.where("seen > 0").withColumn("equal", F.lit(0).cast("long"))
                .unionByName(agreed.where("equal > 0"), allowMissingColumns=True))

    return by_key_size(periods, busy_rows(periods, ["well_id"]), lambda rows: compared(rows.repartition("well_id"), False),
                       lambda rows: compared(rows, True))


def agreement_hours(history: DataFrame, native: DataFrame, until: Column) -> DataFrame:
    """Per well, the hours before ``until`` that were observed, compared and in agreement.

    ``history`` holds status versions, ``native`` business lifecycle periods. Time is compared while
    both have a row, and agrees while rows of both with the same normalised lifecycle are in force.
    Overlapping rows count time once.
    """
    def side(rows: DataFrame, start: Column, end: Column, observed: bool) -> DataFrame:
        return rows.select("well_id", norm("lifecycle").alias("value"), start.alias("start"),
                           F.least(F.coalesce(end, until), until).alias("end"), F.lit(observed).alias("observed"))

    periods = (side(history, F.col("valid_from"), F.col("valid_to"), True)
               .unionByName(side(native, midnight("effective_date"), midnight("expiry_date"), False))
               .where("well_id IS NOT NULL AND end > start"))
    parts = agreement_stretches(periods)
    hours = seconds_between("start", "end") / 3600

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), hours).otherwise(0.0))

    return (parts.groupBy("well_id").agg(total("seen > 0").alias("observed_hours"), total("seen > 0 AND known > 0").alias("compared_hours"),
                                         total("equal > 0").alias("agreeing_hours"))
            .where("observed_hours > 0"))


def survival_curves(periods: DataFrame, until: Column) -> DataFrame:
    """Per lifecycle and length of finished stays in days: the share of stays that last longer.

    This is the product-limit estimate: a stay that has not ended by ``until`` counts as at risk up
    to then, but not as ended. Stays that start at ``until`` or later are left out.
    """
    stays = collapse_periods(periods.select(
        "well_id", norm("lifecycle").alias("lifecycle"), F.col("snapshot_valid_from").alias("valid_from"), "source_last_updated_at",
        F.col("starting_status_version_id").alias("status_version_id")))
    finished = F.col("snapshot_valid_to").isNotNull()
    length = F.timestamp_diff("SECOND", F.col("snapshot_valid_from"), F.coalesce("snapshot_valid_to", until))
    by_days = (stays.where(finished | (F.col("snapshot_valid_from") < until))
               .groupBy(F.col("lifecycle").alias("lifecycle_norm"), F.floor(length / 86400).cast("int").alias("duration_days"))
               .agg(F.count(F.lit(1)).alias("stays"), F.count_if(finished).alias("ended_count")))
    # One row per lifecycle and number of days.
    longer = Window.partitionBy("lifecycle_norm").orderBy(F.desc("duration_days"))
    shorter = Window.partitionBy("lifecycle_norm").orderBy("duration_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_days.withColumn("at_risk", F.sum("stays").over(longer))
    return (at_risk.withColumn("survival_share", F.product(1 - F.col("ended_count") / F.col("at_risk")).over(shorter))
            .where("ended_count > 0").select("lifecycle_norm", "duration_days", "at_risk", "ended_count", "survival_share"))


def lifecycle_paths(periods: DataFrame) -> DataFrame:
    """``path`` per well: its normalised lifecycles in order, without nulls and repeats in a row."""
    steps = F.sort_array(F.collect_list(F.when(F.col("lifecycle").isNotNull(), F.struct(
        "snapshot_valid_from", "starting_status_version_id", norm("lifecycle").alias("value")))))["value"]
    return (periods.groupBy("well_id").agg(steps.alias("steps"))
            .select("well_id", F.filter("steps", lambda x, i: (i == 0) | (x != F.get("steps", i - 1))).alias("path"))
            .where(F.size("path") > 0))


def frequent_paths(paths: DataFrame, min_support: float) -> DataFrame:
    """Sequences of two or more values that occur in this order in at least ``min_support`` of the paths.

    The search grows frequent beginnings value by value and looks only at the paths that hold them.
    """
    wells, longest = paths.agg(F.count("*"), F.max(F.size("path"))).first()
    if not wells:
        return paths.sparkSession.createDataFrame([], "path string, step_count int, well_count long")
    # The miner rounds its threshold up, so it gets a lower one and the exact one follows.
    miner = PrefixSpan(minSupport=max(min_support - 0.5 / wells, 0.0), maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda v: F.array(v)).alias("sequence")))
    return (found.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("well_count"))
            .where((F.size("steps") > 1) & (F.col("well_count") >= F.lit(str(min_support)).cast("decimal(20,10)") * wells)
                   & (F.size("steps") == F.size(F.col("sequence"))))
            .select(F.array_join("steps", " > ").alias("path"), F.size("steps").alias("step_count"), "well_count"))
