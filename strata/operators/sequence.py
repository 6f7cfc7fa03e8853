"""Skew-safe ordered operations per key: previous row, next row, running max.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task.  That
is the cheapest way for ordinary keys: their rows are shuffled once.  A busy key
(an automated well can produce a third of all updates) would become a single
task that sorts a third of the data.  Keys with more than ``BUSY_KEY_ROWS`` rows
are therefore handled apart (:func:`by_key_size`): their ordered rows are split
into consecutive *buckets* (for example the hour of the first ordering column),
the window runs per ``(key, bucket)`` and the first or last row of each bucket is
repaired with a value carried across bucket edges.

The carry comes from a per-``(key, bucket)`` aggregate (partial aggregation, so
map-side combined), ordered by a second window over buckets.  That window sees
one row per non-empty bucket, whose count is bounded by the time span divided
by the bucket width, not by the data volume.  The repaired rows are joined back
on ``(key, bucket)``, which the big side is already partitioned by, so only the
small carry table is shuffled for the join.

Requirements: ``order`` columns sort ascending and ``bucket`` is non-decreasing
along that order.  Keys may be null (compared null-safely via a struct).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# A key with more rows than this is spread over several tasks.
BUSY_KEY_ROWS = 500_000

_K = "__seq_key"
_B = "__seq_bucket"


def time_bucket(col: str | Column, unit: str = "hour") -> Column:
    """Bucket a timestamp by truncating it to ``unit`` (hour, day, month ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(unit, c)


def busy_rows(df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Condition on ``keys`` that holds for the rows of busy keys, or False if there are none.

    Counts the rows per key, reading only ``keys``.  There is at most one busy key per
    ``BUSY_KEY_ROWS`` rows, so their values fit a filter, which reaches the scans below ``df``.
    """
    return has_key(keys, frequent_keys(df, keys, BUSY_KEY_ROWS))


def frequent_keys(df: DataFrame, keys: Sequence[str], most: int) -> list[Row]:
    """The keys with more than ``most`` rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > most).drop("__rows").collect()


def has_key(keys: Sequence[str], values: Sequence[Row]) -> Column | bool:
    """Condition that ``keys`` hold one of ``values``, or False if there are none."""
    found = [reduce(Column.__and__, (F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, row, strict=True))) for row in values]
    return reduce(Column.__or__, found) if found else False


def by_key_size(df: DataFrame, busy: Column | bool, whole: Callable[[DataFrame], DataFrame],
                spread: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``spread`` to the rows that ``busy`` selects (see :func:`busy_rows`) and ``whole`` to the rest.

    Every split reads ``df`` twice.  Jobs of several steps therefore split once and tell each
    step with True or False which rows it gets.
    """
    if isinstance(busy, bool):
        return spread(df) if busy else whole(df)
    return whole(df.where(~busy)).unionByName(spread(df.where(busy)))


def _prepare(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return (df.withColumn(_K, F.struct(*[F.col(k) for k in keys]))
              .withColumn(_B, F.struct(bucket.alias("b"))))


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
              bucket: Column, direction: str = "previous", prefix: str | None = None,
              busy: Column | bool | None = None) -> DataFrame:
    """Add the values of ``columns`` on the previous or next row of the same key.

    Equivalent to ``F.lag(c)`` / ``F.lead(c)`` over
    ``Window.partitionBy(*keys).orderBy(*order)``, including nulls for a key's
    first (or last) row.  ``order`` should be unique per key.  Rows are counted per key
    unless ``busy`` tells which keys are busy.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prev = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if prev else "next_")
    shift = F.lag if prev else F.lead
    in_order = Window.partitionBy(*keys).orderBy(*order)
    return by_key_size(
        df, busy_rows(df, keys) if busy is None else busy,
        lambda d: d.select("*", *[shift(c).over(in_order).alias(prefix + c) for c in columns]),
        lambda d: spread_neighbour(d, keys, order, columns, bucket, direction, prefix))


def spread_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                     bucket: Column, direction: str, prefix: str) -> DataFrame:
    """:func:`neighbour` with every key spread over its buckets."""
    prev = direction == "previous"
    shift = F.lag if prev else F.lead
    d = _prepare(df, keys, bucket)
    w = Window.partitionBy(_K, _B).orderBy(*[F.col(c) for c in order])

    fields = list(dict.fromkeys([*order, *columns]))
    edge = F.struct(*[F.col(c) for c in fields])
    edges = d.groupBy(_K, _B).agg((F.max(edge) if prev else F.min(edge)).alias("__edge"))
    carry = edges.select(_K, _B, shift("__edge").over(Window.partitionBy(_K).orderBy(_B))
                         .alias("__carry"))

    inner = d.select(
        "*",
        shift(F.lit(True)).over(w).isNull().alias("__at_edge"),
        *[shift(F.col(c)).over(w).alias(f"__in_{i}") for i, c in enumerate(columns)],
    )
    joined = inner.join(carry, [_K, _B], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("__at_edge"), F.col("__carry")[c]).otherwise(F.col(f"__in_{i}"))
          .alias(prefix + c) for i, c in enumerate(columns)],
    )


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's strictly earlier rows (null if none)."""
    earlier = (Window.partitionBy(*keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return by_key_size(df, busy_rows(df, keys), lambda d: d.select("*", F.max(value).over(earlier).alias(out)),
                       lambda d: _spread_running_max(d, keys, order, value, bucket, out))


def _spread_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        bucket: Column, out: str) -> DataFrame:
    d = _prepare(df, keys, bucket)
    w = (Window.partitionBy(_K, _B).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = d.groupBy(_K, _B).agg(F.max(value).alias("__bmax"))
    carry = per_bucket.select(
        _K, _B,
        F.max("__bmax").over(Window.partitionBy(_K).orderBy(_B)
                             .rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    inner = d.select("*", F.max(value).over(w).alias("__inner"))
    joined = inner.join(carry, [_K, _B], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("__inner"), F.col("__carry")).alias(out))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                 bucket: Column, busy: Column | bool | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to and including this one."""
    so_far = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_key_size(
        df, busy_rows(df, keys) if busy is None else busy,
        lambda d: d.select(*[F.sum(c).over(so_far).alias(c) if c in values else F.col(c) for c in d.columns]),
        lambda d: _spread_running_sums(d, keys, order, values, bucket))


def _spread_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                         bucket: Column) -> DataFrame:
    d = _prepare(df, keys, bucket)
    w = (Window.partitionBy(_K, _B).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.groupBy(_K, _B).agg(*[F.sum(v).alias(f"__sum_{i}") for i, v in enumerate(values)])
    carry = per_bucket.select(_K, _B, *[F.coalesce(F.sum(f"__sum_{i}").over(earlier), F.lit(0)).alias(f"__carry_{i}")
                                        for i in range(len(values))])
    inner = d.select("*", *[F.sum(v).over(w).alias(f"__inner_{i}") for i, v in enumerate(values)])
    summed = {v: (F.col(f"__inner_{i}") + F.col(f"__carry_{i}")).alias(v) for i, v in enumerate(values)}
    return inner.join(carry, [_K, _B]).select(*[summed.get(c, F.col(c)) for c in df.columns])
