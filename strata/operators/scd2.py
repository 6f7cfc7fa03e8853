"""Type-2 snapshots of a source that overwrites itself.

Two ways to advance a snapshot:

* :func:`replay_updates` replays a captured update feed (many updates per key,
  in capture batches) in one pass;
* :func:`apply_extract` applies one full extract of the current source.

A key gets a new version only when its update time advances past every time
seen before; equal or older times add nothing and nothing is ever deleted.
Both are pure functions: callers write the result as a new table version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions import contains, version_id
from strata.operators.sequence import busy_rows, by_key_size, neighbour, spread_neighbour, time_bucket


@dataclass
class SnapshotColumns:
    """Column names of a snapshot and of the rows that feed it."""

    key: str = "uwi"
    updated_at: str = "last_updated_at"
    version: str = "snapshot_version_id"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    batch: str = "batch_id"
    seq: str = "change_seq"
    captured_at: str = "captured_at"


DEFAULT = SnapshotColumns()


@dataclass
class Replay:
    """Result of replaying updates: the new snapshot plus audit tables."""

    snapshot: DataFrame
    new_versions: DataFrame   # payload + version id, valid_from/valid_to, batch and capture time
    ignored: DataFrame        # valid updates that did not advance the update time
    quarantined: DataFrame    # updates with a null key or time


def _payload(snapshot_columns: list[str], c: SnapshotColumns) -> list[str]:
    return [x for x in snapshot_columns if x not in (c.version, c.valid_from, c.valid_to)]


def quarantined_updates(updates: DataFrame, c: SnapshotColumns = DEFAULT) -> DataFrame:
    """Updates with a null key or time, which no replay takes, and the ``reason``."""
    key, t = F.col(c.key), F.col(c.updated_at)
    return (updates.where(key.isNull() | t.isNull())
            .withColumn("reason", F.when(key.isNull(), F.lit("NULL_UWI")).otherwise(F.lit("NULL_UPDATED_AT"))))


def replay_updates(prior: DataFrame, updates: DataFrame, c: SnapshotColumns = DEFAULT,
                   bucket_unit: str = "hour") -> Replay:
    """Replay captured updates onto a prior snapshot in one pass.

    Updates of a key are taken in (batch, update time, sequence) order; one
    becomes a version only when its update time is strictly later than that of
    every earlier update of the key and every prior version.  Copies of one
    sequence number count once.

    The updates of an ordinary key are decided and closed in one ordered pass, so the
    feed is shuffled once.  A busy key is spread over its batches.  The snapshot does not
    read the new versions: it comes from such a pass over prior versions and updates.
    """
    payload = _payload(prior.columns, c)
    key, t, b, s = c.key, c.updated_at, c.batch, c.seq
    valid = updates.where(F.col(key).isNotNull() & F.col(t).isNotNull())
    busy = busy_rows(valid, [key])
    prior_max = prior.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(t).alias(t))
    in_order = Window.partitionBy(key).orderBy("__update", b, t, s)

    def close_in_order(rows: DataFrame) -> DataFrame:
        return (_decide_in_order(rows, prior_max, in_order, c).where("__advances")
                .select(*updates.columns, F.lead(t).over(in_order).alias("__next_" + t)))

    def close_spread(rows: DataFrame) -> DataFrame:
        new = _decide_spread(rows, prior_max, c).where("__advances").select(*updates.columns)
        return spread_neighbour(new, [key], [t], [t], time_bucket(t, bucket_unit), "next", "__next_")

    new_versions = by_key_size(valid, busy, close_in_order, close_spread).select(
        version_id(key, t).alias(c.version), *payload,
        F.col(t).alias(c.valid_from), F.col("__next_" + t).alias(c.valid_to), b, c.captured_at,
    )

    decided = by_key_size(valid, busy, lambda rows: _decide_in_order(rows, prior_max, in_order, c).drop("__update"),
                          lambda rows: _decide_spread(rows, prior_max, c))
    ignored = (decided.where(~F.col("__advances"))
               .select(s, key, t, c.captured_at, "high_water")
               .withColumn("reason", F.when(F.col(t) == F.col("high_water"), F.lit("SAME_TIME"))
                           .otherwise(F.lit("OLDER"))))

    snapshot = replay_snapshot(prior, updates, busy, c, bucket_unit).select(*prior.columns)
    return Replay(snapshot, new_versions, ignored, quarantined_updates(updates, c))


def replay_snapshot(prior: DataFrame, updates: DataFrame, busy: Column | bool, c: SnapshotColumns = DEFAULT,
                    bucket_unit: str = "hour") -> DataFrame:
    """The snapshot after ``updates``, as :func:`replay_updates` defines it, and the batch of each new version.

    ``busy`` tells which keys are busy (see :func:`by_key_size`).  The result for ordinary keys is
    partitioned by key, so ordered steps per key that follow need no further shuffle.
    """
    if not isinstance(busy, bool):
        return (replay_snapshot(prior.where(~busy), updates.where(~busy), False, c, bucket_unit)
                .unionByName(replay_snapshot(prior.where(busy), updates.where(busy), True, c, bucket_unit)))
    key, t, b = c.key, c.updated_at, c.batch
    payload = _payload(prior.columns, c)
    valid = updates.where(F.col(key).isNotNull() & F.col(t).isNotNull())
    if busy:
        prior_max = prior.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(t).alias(t))
        new = _decide_spread(valid, prior_max, c).where("__advances").select(*payload, b)
        new = spread_neighbour(new, [key], [t], [t], time_bucket(t, bucket_unit), "next", "__next_").select(
            version_id(key, t).alias(c.version), *payload, F.col(t).alias(c.valid_from),
            F.col("__next_" + t).alias(c.valid_to), b)
        return close_and_append(prior.withColumn(b, F.lit(None).cast(updates.schema[b].dataType)), new, c)
    in_order = Window.partitionBy(key).orderBy("__update", b, t, c.seq)
    high_water = F.max(t).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = (prior.withColumn("__update", F.lit(False))
            .unionByName(valid.select(*payload, b, c.seq, F.lit(True).alias("__update")), allowMissingColumns=True)
            .withColumn("__high_water", high_water)
            .where(~F.col("__update") | F.col("__high_water").isNull() | (F.col(t) > F.col("__high_water"))))
    first_new = F.min(F.when(F.col("__update"), F.col(t))).over(Window.partitionBy(key))
    new = F.col("__update")
    return rows.withColumns({"__next": F.lead(t).over(in_order), "__first_new": first_new}).select(
        F.when(new, version_id(key, t)).otherwise(F.col(c.version)).alias(c.version), *payload,
        F.when(new, F.col(t)).otherwise(F.col(c.valid_from)).alias(c.valid_from),
        F.when(new, F.col("__next")).otherwise(F.coalesce(c.valid_to, "__first_new")).alias(c.valid_to), b)


def known_versions(prior: DataFrame, updates: DataFrame, instants: Sequence[str], busy: Column | bool,
                   c: SnapshotColumns = DEFAULT) -> DataFrame:
    """The versions in force at each of ``instants``, as the captures up to then showed them (``known_at``).

    Equal to one replay per instant of what had been captured, but ordinary keys are read and
    ordered once for all instants.  ``busy`` tells which keys are busy.
    """
    if not isinstance(busy, bool):
        return (known_versions(prior.where(~busy), updates.where(~busy), instants, False, c)
                .unionByName(known_versions(prior.where(busy), updates.where(busy), instants, True, c)))
    times = [F.lit(at).cast("timestamp_ntz") for at in instants]
    if busy:
        return reduce(DataFrame.unionByName, (
            replay_snapshot(prior, updates.where(F.col(c.captured_at) <= at), True, c).select(*prior.columns)
            .where(contains(c.valid_from, c.valid_to, at)).withColumn("known_at", at) for at in times))
    key, t, start, end = c.key, c.updated_at, c.valid_from, c.valid_to
    payload, new = _payload(prior.columns, c), F.col("__update")
    in_order = Window.partitionBy(key).orderBy("__update", c.batch, t, c.seq)
    before, whole = in_order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(key)
    valid = updates.where(F.col(key).isNotNull() & F.col(t).isNotNull())
    rows = (prior.withColumn("__update", F.lit(False))
            .unionByName(valid.select(*payload, c.batch, c.seq, c.captured_at, F.lit(True).alias("__update")), allowMissingColumns=True))
    marks = rows.select("*", *[F.max(F.when(~new | (F.col(c.captured_at) <= at), F.col(t))).over(before).alias(f"__mark_{i}")
                               for i, at in enumerate(times)])
    advances = [new & (F.col(c.captured_at) <= at) & (F.col(f"__mark_{i}").isNull() | (F.col(t) > F.col(f"__mark_{i}")))
                for i, at in enumerate(times)]
    decided = (marks.select(*rows.columns, *[a.alias(f"__new_{i}") for i, a in enumerate(advances)])
               .where(~new | reduce(Column.__or__, (F.col(f"__new_{i}") for i in range(len(times))))))
    bounds = []
    for i, at in enumerate(times):
        time = F.when(F.col(f"__new_{i}"), F.col(t))
        bounds += [F.min(time).over(whole).alias(f"__first_{i}"), F.max(F.when(time <= at, time)).over(whole).alias(f"__last_{i}"),
                   F.min(F.when(time > at, time)).over(whole).alias(f"__next_{i}")]
    found = []
    for i, at in enumerate(times):
        closed = F.coalesce(F.col(end), F.col(f"__first_{i}"))
        found += [F.when(F.col(f"__new_{i}") & (F.col(t) == F.col(f"__last_{i}")),
                         F.struct(at.alias("known_at"), F.col(t).alias(start), F.col(f"__next_{i}").alias(end))),
                  F.when(~new & contains(F.col(start), closed, at), F.struct(at.alias("known_at"), F.col(start).alias(start), closed.alias(end)))]
    return (decided.select("*", *bounds)
            .select(F.when(new, version_id(key, t)).otherwise(F.col(c.version)).alias(c.version), *payload,
                    F.inline(F.array_compact(F.array(*found))))
            .select(*prior.columns, "known_at"))


def _decide_in_order(valid: DataFrame, prior_max: DataFrame, in_order: WindowSpec, c: SnapshotColumns) -> DataFrame:
    """Mark updates that advance their key and add the greatest time before each.

    A key's greatest prior time goes first as a row of its own.  Copies of a sequence
    number are neighbours and only the first one stays.
    """
    t = c.updated_at
    place = F.struct(c.batch, t, c.seq)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (valid.withColumn("__update", F.lit(True))
            .unionByName(prior_max.withColumn("__update", F.lit(False)), allowMissingColumns=True))
    return (rows.select("*", F.max(t).over(before).alias("high_water"),
                        (F.lag("__update").over(in_order) & F.lag(place).over(in_order).eqNullSafe(place)).alias("__copy"))
            .where(F.col("__update") & ~F.coalesce("__copy", F.lit(False))).drop("__copy")
            .withColumn("__advances", F.col("high_water").isNull() | (F.col(t) > F.col("high_water"))))


def _decide_spread(valid: DataFrame, prior_max: DataFrame, c: SnapshotColumns) -> DataFrame:
    """:func:`_decide_in_order` for busy keys, spread over their capture batches.

    Within one capture batch the order is by update time, so an update advances
    the key exactly when it is the first with its time in the batch and its time
    exceeds the *carry*: the greatest time of the prior versions and of all
    earlier batches.  The carry is a running max over one row per (key, batch).
    """
    key, t, b, s = c.key, c.updated_at, c.batch, c.seq
    w = Window.partitionBy(key, b).orderBy(t, s)
    # Copies of one sequence number are identical; collapsing them first (an
    # aggregate, combined map-side) keeps a flood of redelivered copies from
    # landing in one window partition.
    ranked = valid.dropDuplicates([s]).select("*", F.lag(t).over(w).alias("__prev_t"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (valid.groupBy(key, b).agg(F.max(t).alias("__bmax"))
             .join(prior_max.withColumnRenamed(t, "__pmax"), key, "left")
             .select(key, b, F.greatest(F.col("__pmax"), F.max("__bmax").over(earlier)).alias("__carry")))
    return (ranked.join(carry, [key, b], "left")
            .select(*valid.columns, F.greatest("__carry", "__prev_t").alias("high_water"))
            .withColumn("__advances", F.col("high_water").isNull() | (F.col(t) > F.col("high_water"))))


def close_and_append(prior: DataFrame, new_versions: DataFrame,
                     c: SnapshotColumns = DEFAULT) -> DataFrame:
    """Close the open prior versions of keys with new versions and add those versions.

    Only open prior rows (about one per key) take part in the join; closed rows,
    the bulk of a long history, pass through untouched.
    """
    cols = prior.columns
    first_new = new_versions.groupBy(c.key).agg(F.min(c.valid_from).alias("__first_new"))
    closed = prior.where(F.col(c.valid_to).isNotNull())
    opened = (prior.where(F.col(c.valid_to).isNull())
              .join(first_new, c.key, "left")
              .withColumn(c.valid_to, F.col("__first_new"))
              .select(*cols))
    return closed.unionByName(opened).unionByName(new_versions.select(*cols))


def repair_versions(snapshot: DataFrame, c: SnapshotColumns = DEFAULT,
                    bucket_unit: str = "hour", busy: Column | bool | None = None) -> DataFrame:
    """Close versions at the start of their key's next one where they last longer.

    Adds ``repaired``.  Gaps stay gaps, and no row is added or dropped.  Afterwards
    no two versions of a key overlap, at most the last one is open, and a second
    repair changes nothing.  ``busy`` tells which keys are busy, if that is known.
    """
    nxt = neighbour(snapshot, [c.key], [c.valid_from, c.version], [c.valid_from],
                    time_bucket(c.valid_from, bucket_unit), "next", prefix="__next_", busy=busy)
    start, end = F.col("__next_" + c.valid_from), F.col(c.valid_to)
    late = start.isNotNull() & (end.isNull() | (end > start))
    return (nxt.withColumn("repaired", late)
            .withColumn(c.valid_to, F.when(F.col("repaired"), start).otherwise(end))
            .select(*snapshot.columns, "repaired"))


def restore_versions(snapshot: DataFrame, remembered: DataFrame, c: SnapshotColumns = DEFAULT,
                     bucket_unit: str = "hour") -> DataFrame:
    """Put remembered versions that a snapshot lacks back at their places in time.

    A source that overwrites itself shows some states only in an extract, never in its feed.  When
    the snapshot is replayed from the feed, those versions are missing.  One later than all others
    of its key is added like a new version.  One between others ends where the next one starts, and
    ends the one before it.
    """
    key, start, end = c.key, c.valid_from, c.valid_to
    latest = snapshot.groupBy(key).agg(F.max(c.updated_at).alias("__latest"))
    lost = (remembered.select(*snapshot.columns).dropDuplicates([c.version])
            .join(snapshot.select(c.version), c.version, "left_anti").join(latest, key, "left")
            .withColumn("__beyond", F.col("__latest").isNull() | (F.col(c.updated_at) > F.col("__latest"))))
    bucket = time_bucket(start, bucket_unit)
    beyond = neighbour(lost.where("__beyond").select(*snapshot.columns), [key], [start, c.version], [start], bucket, "next", prefix="__next_")
    between = lost.where("NOT __beyond").select(*snapshot.columns)
    rows = (snapshot.join(between.select(key).distinct(), key, "left_semi").select(*snapshot.columns).withColumn("__lost", F.lit(False))
            .unionByName(between.withColumn("__lost", F.lit(True))))
    placed = neighbour(rows, [key], [start, c.version], [start, "__lost"], bucket, "next", prefix="__next_")
    nxt = F.col("__next_" + start)
    cut = F.col("__lost") | (F.col("__next___lost") & (F.col(end).isNull() | (F.col(end) > nxt)))
    placed = placed.withColumn(end, F.when(cut, nxt).otherwise(F.col(end))).select(*snapshot.columns)
    others = snapshot.join(between.select(key).distinct(), key, "left_anti").select(*snapshot.columns)
    return close_and_append(others.unionByName(placed), beyond.withColumn(end, F.col("__next_" + start)).select(*snapshot.columns), c)


def apply_extract(prior: DataFrame, extract: DataFrame, c: SnapshotColumns = DEFAULT,
                  keep: Callable[[DataFrame, str], DataFrame] | None = None):
    """Apply one full extract of the current source to a snapshot.

    Rows with a null key or time, and every row of a key that occurs more than
    once in the extract, are quarantined.  A remaining row adds a version when
    its key has no prior version or its time is later than the key's latest
    prior time.  Keys missing from the extract keep their versions unchanged.
    Returns ``(snapshot, new_versions, quarantined)``.  ``keep`` may store the new versions, which
    the snapshot reads twice.
    """
    payload = _payload(prior.columns, c)
    key, t = c.key, c.updated_at
    counts = extract.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n"))
    marked = extract.join(counts, key, "left").withColumn(
        "reason",
        F.when(F.col(key).isNull(), F.lit("NULL_UWI"))
         .when(F.col("__n") > 1, F.lit("REPEATED_KEY"))
         .when(F.col(t).isNull(), F.lit("NULL_UPDATED_AT")))
    quarantined = marked.where(F.col("reason").isNotNull()).select(*extract.columns, "reason")
    usable = marked.where(F.col("reason").isNull()).select(*extract.columns)

    prior_max = prior.groupBy(key).agg(F.max(t).alias("__pmax"))
    new = (usable.join(prior_max, key, "left")
           .where(F.col("__pmax").isNull() | (F.col(t) > F.col("__pmax"))))
    new_versions = new.select(version_id(key, t).alias(c.version), *payload,
                              F.col(t).alias(c.valid_from),
                              F.lit(None).cast("timestamp_ntz").alias(c.valid_to))
    if keep is not None:
        new_versions = keep(new_versions, "extract_versions")
    return close_and_append(prior, new_versions, c), new_versions, quarantined
