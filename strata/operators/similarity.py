"""Pairs of similar names, found through the character n-grams that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import norm


def name_grams(name: Column, length: int = 3) -> Column:
    """The distinct n-grams of a normalised name; a shorter name is one gram, a blank one has none."""
    text = norm(name)
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda at: F.substr(text, at, F.lit(length))))
    return F.when(F.char_length(text) > 0, grams)


def _needed(size: Column, percent: int) -> Column:
    """The least whole number that is ``percent`` of ``size`` or more."""
    return F.ceil(size * percent / F.lit(100).cast("decimal(3,0)")).cast("int")


def similar_names(left: DataFrame, right: DataFrame, percent: int = 50, length: int = 3) -> DataFrame:
    """All pairs of a ``name`` in ``left`` and one in ``right`` whose n-grams overlap enough.

    The similarity is the number of shared grams over that of all grams of both names, and
    ``percent`` (1 to 100) is the least that counts.  With the grams of each name sorted from rare to
    common, two such names share one of their first few: so many that the others alone could not
    reach the threshold.  Only names that meet in such a gram are compared, never all pairs, and
    very common grams are rarely among them.  Null and blank names have no partner; repeated names
    count once.  Returns ``name``, ``similar_name`` and ``similarity``.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    sides = [side.select("name").distinct().withColumn("grams", name_grams(F.col("name"), length)).where(F.col("grams").isNotNull())
             for side in (left, right)]
    single = [side.select("name", F.explode("grams").alias("gram")) for side in sides]
    uses = single[0].unionByName(single[1]).groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))

    def first_grams(grams: DataFrame, name: str) -> DataFrame:
        ordered = (grams.join(uses, "gram").groupBy("name")
                   .agg(F.array_sort(F.collect_list(F.struct("uses", "gram")))["gram"].alias("grams")))
        size = F.size("grams")
        return ordered.select(F.col("name").alias(name), F.col("grams").alias(f"{name}_grams"),
                              F.explode(F.slice("grams", F.lit(1), size - _needed(size, percent) + 1)).alias("gram"))

    one, other = F.size("name_grams"), F.size("similar_name_grams")
    shared = F.size(F.array_intersect("name_grams", "similar_name_grams"))
    met = (first_grams(single[0], "name").join(first_grams(single[1], "similar_name"), "gram")
           .where((one * 100 >= other * percent) & (other * 100 >= one * percent)))
    return (met.withColumn("shared", shared).withColumn("all", one + other - F.col("shared"))
            .where(F.col("shared") * 100 >= F.col("all") * percent)
            .select("name", "similar_name", (F.col("shared") / F.col("all")).alias("similarity")).distinct())
