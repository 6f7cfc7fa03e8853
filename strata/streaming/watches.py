"""Streams that watch the feed: silent wells, bursts of updates and unconfirmed business changes.

Each job keeps a compact summary per well in tables that are versioned by micro-batch. Summaries
are merged, never recounted, so the result is the same however the feed is split, in whatever order
its files arrive and however often a job is restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import max_ts, midnight, norm
from strata.operators.history import lifecycle_history
from strata.operators.intervals import merge_periods, month_bin
from strata.operators.sequence import time_bucket
from strata.plans.wells import stage_native_status
from strata.sources.store import open_store
from strata.sources.tables import state_name
from strata.streaming.jobs import feed_stream, run_available
from strata.streaming.state import EpochTables


def _interval(length: str) -> Column:
    return F.expr(f"INTERVAL {length}")


def merge_spells(prior: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge new spells (``uwi``, ``starts``, ``reaches``, ``events``) into those known before.

    Spells that overlap or touch become one. Only wells with new spells are touched.
    """
    if prior is None:
        known, rest = new, None
    else:
        wells = new.select("uwi").distinct()
        known = prior.join(wells, "uwi", "left_semi").unionByName(new)
        rest = prior.join(wells, "uwi", "left_anti")
    merged = merge_periods(known, ["uwi"], "starts", "reaches", time_bucket("starts"), max_ts(), F.col("events")).select(
        "uwi", F.col("span_start").alias("starts"), F.col("span_end").alias("reaches"), F.col("period_count").alias("events"))
    return merged if rest is None else merged.unionByName(rest.select(*merged.columns))


def stream_silent_wells(spark: SparkSession, source_dir: str, silent_days: int = 90,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Wells that sent nothing for ``silent_days``, each time it happened.

    A capture keeps its well alive for that long; captures that keep it alive together are one
    spell. An alert is raised once the feed has moved past the end of a spell. It stays when the
    well is heard from again, and goes only if a capture arrives late that proves it wrong.
    """
    name = state_name(spark, source_dir, f"stream_silent_wells_{int(silent_days)}d")
    store = open_store(spark, source_dir)
    state = EpochTables(store, name)
    patience = _interval(f"{int(silent_days) * 24} HOURS")

    def apply(batch: DataFrame, epoch: int) -> None:
        if state.committed("alerts", epoch):
            return
        signs = (batch.where("uwi IS NOT NULL").select("uwi", F.col("captured_at").alias("starts")).distinct()
                 .select("uwi", "starts", (F.col("starts") + patience).alias("reaches"), F.lit(1).cast("long").alias("events")))
        spells = state.commit(merge_spells(state.before("spells", epoch), signs), "spells", epoch)
        marks, earlier = batch.select(F.max("captured_at").alias("latest")), state.before("mark", epoch)
        mark = state.commit(marks if earlier is None else marks.unionByName(earlier).select(F.max("latest").alias("latest")), "mark", epoch)
        over = F.col("reaches") < F.lit(mark.first()["latest"]).cast("timestamp_ntz")
        state.commit(spells.where(over).select("uwi", (F.col("reaches") - patience).alias("silent_since"), F.col("reaches").alias("alerted_at")),
                     "alerts", epoch)

    run_available(feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(apply), f"{store.root}/_streams/{name}")
    alerts = state.latest("alerts")
    return alerts if alerts is not None else spark.createDataFrame([], "uwi string, silent_since timestamp_ntz, alerted_at timestamp_ntz")


def _burst_state(spark: SparkSession, source_dir: str) -> EpochTables:
    return EpochTables(open_store(spark, source_dir), state_name(spark, source_dir, "stream_update_bursts"))


def stream_update_bursts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of at least two updates of a well, each less than 30 minutes after the one before.

    An update counts once however often it is sent. Updates that were only ever captured more than
    7 days late are left out; :func:`late_update_count` tells how many.
    """
    state = _burst_state(spark, source_dir)
    gap = _interval("30 MINUTES") - _interval("1 MICROSECOND")

    def apply(batch: DataFrame, epoch: int) -> None:
        if state.committed("sessions", epoch):
            return
        on_time = F.max(F.col("captured_at") <= F.col("last_updated_at") + _interval("7 DAYS"))
        updates = state.commit(batch.where("uwi IS NOT NULL AND last_updated_at IS NOT NULL")
                               .groupBy("uwi", F.col("last_updated_at").alias("starts")).agg(on_time.alias("on_time")), "updates", epoch)
        new, earlier = updates.where("on_time"), state.arrived_until("updates", epoch)
        if earlier is not None:
            low, high = new.agg(F.min("starts"), F.max("starts")).first()
            known = earlier.where(F.col("on_time") & F.col("starts").between(*(F.lit(t).cast("timestamp_ntz") for t in (low, high))))
            new = new.join(known, ["uwi", "starts"], "left_anti")
        spells = new.select("uwi", "starts", (F.col("starts") + gap).alias("reaches"), F.lit(1).cast("long").alias("events"))
        state.commit(merge_spells(state.before("sessions", epoch), spells), "sessions", epoch)

    run_available(feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(apply), f"{state.store.root}/_streams/{state.prefix}")
    sessions = state.latest("sessions")
    if sessions is None:
        return spark.createDataFrame([], "uwi string, burst_start timestamp_ntz, burst_end timestamp_ntz, update_count long")
    return sessions.where("events > 1").select("uwi", F.col("starts").alias("burst_start"), (F.col("reaches") - gap).alias("burst_end"),
                                               F.col("events").alias("update_count"))


def late_update_count(spark: SparkSession, source_dir: str) -> int:
    """How many updates the burst watch has left out because they were only captured late."""
    updates = _burst_state(spark, source_dir).arrived_until("updates")
    if updates is None:
        return 0
    return updates.groupBy("uwi", "starts").agg(F.max("on_time").alias("on_time")).where("NOT on_time").count()


def match_recordings(business: DataFrame, sightings: DataFrame, least: Column, greatest: Column) -> DataFrame:
    """Business changes with the first capture within a week that confirms them, and those that stay unconfirmed.

    ``sightings`` has the first capture per well, lifecycle and day; a day may come more than once. A
    week is made of whole days, so this decides the same as all captures. Changes whose week is not
    over yet are left out.

    Both are put in one order in time per well, lifecycle and month, where each change finds the next
    capture from the start of its week on. A change is in one month only, and a capture also in the
    month before if a week that began there can reach it.
    """
    week, start, moment = _interval("7 DAYS"), midnight("effective_date"), F.col("moment")
    changes = business.withColumns({"value": norm("lifecycle"), "moment": start - week}).withColumn("month", month_bin(moment))
    seen = (sightings.where("uwi IS NOT NULL AND seen_value IS NOT NULL")
            .select(F.col("uwi").alias("well_id"), F.col("seen_value").alias("value"), F.col("first.captured_at").alias("moment"), "first")
            .withColumn("month", F.explode(F.array_distinct(F.array(month_bin(moment), month_bin(moment - week - week))))))
    from_here = Window.partitionBy("well_id", "value", "month").orderBy(F.desc("moment"))
    found = (changes.unionByName(seen, allowMissingColumns=True).withColumn("first", F.min("first").over(from_here))
             .where("effective_date IS NOT NULL"))          # captures have none
    over = start + week
    status = (F.when(F.col("first").isNotNull(), "CONFIRMED").when(over < least, "BEFORE_CAPTURE").when(over < greatest, "UNCONFIRMED"))
    return (found.withColumn("first", F.when(F.col("first.captured_at") <= over, F.col("first")))
            .withColumn("match_status", status).where("match_status IS NOT NULL")
            .select(F.col("status_id").alias("native_status_id"), "well_id", F.col("lifecycle").alias("native_lifecycle"), "effective_date",
                    "match_status", "first.change_seq", "first.captured_at"))


def stream_recording_match(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whether each business lifecycle change was captured in the feed within a week.

    Both tables are streams. Of the feed, only the first capture per well, lifecycle and day is kept.
    """
    name = state_name(spark, source_dir, "stream_recording_match", ("well_status_feed", "well_status_native"))
    store = open_store(spark, source_dir)
    state = EpochTables(store, name)

    def keep_changes(batch: DataFrame, epoch: int) -> None:
        if not state.committed("business", epoch):
            changes = lifecycle_history(stage_native_status(batch)).select("status_id", "well_id", "lifecycle", "effective_date")
            state.commit(changes.dropna(subset=["well_id", "lifecycle", "effective_date"]), "business", epoch)

    def keep_sightings(batch: DataFrame, epoch: int) -> None:
        if not state.committed("sightings", epoch):
            first = F.min(F.struct("captured_at", "change_seq")).alias("first")
            state.commit(batch.select(F.min("captured_at").alias("least"), F.max("captured_at").alias("greatest")), "span", epoch)
            state.commit(batch.groupBy("uwi", norm("lifecycle").alias("seen_value"), F.to_date("captured_at").alias("seen_day")).agg(first),
                         "sightings", epoch)

    for table, keep in (("well_status_native", keep_changes), ("well_status_feed", keep_sightings)):
        run_available(feed_stream(spark, source_dir, max_files_per_trigger, table).writeStream.foreachBatch(keep), f"{store.root}/_streams/{name}_{table}")
    business, sightings, span = (state.arrived_until(t) for t in ("business", "sightings", "span"))
    if business is None or sightings is None:
        return spark.createDataFrame([], "native_status_id string, well_id string, native_lifecycle string, effective_date date, "
                                         "match_status string, change_seq long, captured_at timestamp_ntz")
    least, greatest = span.agg(F.min("least"), F.max("greatest")).first()
    return match_recordings(business, sightings, *(F.lit(t).cast("timestamp_ntz") for t in (least, greatest)))


# -- reference SQL (DuckDB) of the final results ----------------------------------------

SILENT_WELLS_SQL = """
WITH signs AS (SELECT DISTINCT uwi, captured_at AS s FROM well_status_feed WHERE uwi IS NOT NULL),
n AS (SELECT *, lead(s) OVER (PARTITION BY uwi ORDER BY s) AS nxt FROM signs)
SELECT uwi, s AS silent_since, s + INTERVAL 90 DAY AS alerted_at FROM n
WHERE s + INTERVAL 90 DAY < (SELECT max(captured_at) FROM well_status_feed) AND (nxt IS NULL OR nxt > s + INTERVAL 90 DAY)"""
UPDATE_BURSTS_SQL = """
WITH u AS (SELECT uwi, last_updated_at AS t FROM well_status_feed WHERE uwi IS NOT NULL AND last_updated_at IS NOT NULL
           GROUP BY ALL HAVING min(captured_at) <= last_updated_at + INTERVAL 7 DAY),
m AS (SELECT *, CASE WHEN t < lag(t) OVER (PARTITION BY uwi ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM u),
r AS (SELECT *, sum(opens) OVER (PARTITION BY uwi ORDER BY t) AS run FROM m)
SELECT uwi, min(t) AS burst_start, max(t) AS burst_end, count(*) AS update_count FROM r GROUP BY uwi, run HAVING count(*) > 1"""
RECORDING_MATCH_SQL = """
WITH r AS (SELECT row_number() OVER () AS i, status_id, uwi, status, effective_date, CAST(effective_date AS TIMESTAMP) AS t
           FROM well_status_native
           WHERE upper(trim(status_type, ' ')) = 'LIFECYCLE' AND uwi IS NOT NULL AND status IS NOT NULL AND effective_date IS NOT NULL),
f AS (SELECT r.i, min({'a': f.captured_at, 'b': f.change_seq}) AS first FROM r JOIN well_status_feed f
      ON f.uwi = r.uwi AND upper(trim(f.lifecycle, ' ')) = upper(trim(r.status, ' '))
     AND f.captured_at BETWEEN r.t - INTERVAL 7 DAY AND r.t + INTERVAL 7 DAY GROUP BY r.i),
e AS (SELECT min(captured_at) AS least, max(captured_at) AS greatest FROM well_status_feed)
SELECT status_id, uwi, status, effective_date,
       CASE WHEN f.i IS NOT NULL THEN 'CONFIRMED' WHEN t + INTERVAL 7 DAY < least THEN 'BEFORE_CAPTURE' ELSE 'UNCONFIRMED' END,
       f.first.b, f.first.a
FROM r LEFT JOIN f USING (i), e WHERE f.i IS NOT NULL OR t + INTERVAL 7 DAY < greatest"""
