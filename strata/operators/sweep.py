"""Sweeping over the boundaries of many periods at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import busy_rows, neighbour, running_sums, time_bucket


def cover_segments(periods: DataFrame, keys: Sequence[str], start: str, end: str, sides: dict[str, Column],
                   bucket_of: Callable[[Column], Column] = time_bucket, busy: Column | bool | None = None) -> DataFrame:
    """The stretches of time between boundaries, with how many periods of each side cover them.

    ``periods`` lie in ``[start, end)``; a period counts for a side where the side's condition is
    true. Only boundaries become rows, two per period at most, however long it lasts. Returns
    ``keys``, ``start``, ``end`` and a count per side; stretches without a period are included
    between others.  ``busy`` tells which keys are busy, if that is known.
    """
    counts = {name: condition.cast("long") for name, condition in sides.items()}
    edges = periods.select(*keys, F.inline(F.array(
        F.struct(F.col(start).alias("__at"), *(n.alias(name) for name, n in counts.items())),
        F.struct(F.col(end).alias("__at"), *((-n).alias(name) for name, n in counts.items())))))
    edges = edges.groupBy(*keys, "__at").agg(*(F.sum(name).alias(name) for name in sides))
    bucket = bucket_of(F.col("__at"))
    busy = busy_rows(edges, keys) if busy is None else busy
    levels = running_sums(edges, keys, ["__at"], list(sides), bucket, busy)
    return (neighbour(levels, keys, ["__at"], ["__at"], bucket, "next", prefix="__next_", busy=busy)
            .where(F.col("__next___at").isNotNull())
            .select(*keys, F.col("__at").alias(start), F.col("__next___at").alias(end), *sides))
