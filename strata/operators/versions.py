"""Comparing two versions of a large table without comparing all their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of keys that have a checksum each.
KEY_RANGES = 4096


def _range_of(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int")


def differing_ranges(before: DataFrame, after: DataFrame, key: str, ranges: int = KEY_RANGES) -> list[int]:
    """Key ranges whose rows are not the same in both versions, in any order and number of files.

    Each range has its row count and the sum of its row hashes, so a comparison moves ``ranges``
    rows per task at most, whatever the size of the table.
    """
    columns = before.columns

    def checksums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(_range_of(key, ranges).alias("__range"), (F.xxhash64(*columns).cast("decimal(38,0)") * sign).alias("__hash"),
                         F.lit(sign).alias("__one"))

    sums = (checksums(before, 1).unionByName(checksums(after, -1)).groupBy("__range")
            .agg(F.sum("__hash").alias("__hash"), F.sum("__one").alias("__one")).where("__hash != 0 OR __one != 0"))
    return [r["__range"] for r in sums.collect()]


def changed_keys(before: DataFrame, after: DataFrame, key: str, ident: str, ranges: int = KEY_RANGES) -> DataFrame:
    """Per key, how many of its rows were added, removed and changed between two versions.

    Rows are matched by ``key`` and ``ident``. Only key ranges with different checksums are
    compared row by row, so two equal versions cost one pass over each and no join.
    """
    found = differing_ranges(before, after, key, ranges)
    inside = _range_of(key, ranges).isin(found) if found else F.lit(False)
    others = [c for c in before.columns if c not in (key, ident)]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(inside).select(key, ident, F.struct(*others).alias(name))

    both = side(before, "__old").join(side(after, "__new"), [key, ident], "full_outer")
    kinds = {"added_count": F.col("__old").isNull(), "removed_count": F.col("__new").isNull(),
             "changed_count": F.col("__old").isNotNull() & F.col("__new").isNotNull() & ~F.col("__old").eqNullSafe(F.col("__new"))}
    return (both.groupBy(key).agg(*(F.count_if(condition).alias(name) for name, condition in kinds.items()))
            .where(" + ".join(kinds) + " > 0"))
