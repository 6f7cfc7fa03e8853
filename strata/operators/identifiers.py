"""Misspelt identifiers and the known ones that they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import norm


def find_replacements(used: DataFrame, known: DataFrame, key: str = "uwi") -> DataFrame:
    """Identifiers in ``used`` that are unknown but for case and outer spaces.

    Returns ``key`` and its ``replacement``.  One that several known identifiers could stand for
    is left out.  Both sides are reduced to distinct identifiers first.
    """
    exact = known.where(F.col(key).isNotNull()).select(key).distinct()
    meant = (exact.groupBy(norm(key).alias("__norm")).agg(F.min(key).alias("replacement"), F.count(F.lit(1)).alias("__n"))
             .where("__n = 1"))
    return (used.where(F.col(key).isNotNull()).select(key).distinct().join(exact, key, "left_anti")
            .withColumn("__norm", norm(key)).join(meant, "__norm").select(key, "replacement"))


def replace_identifiers(df: DataFrame, replacements: DataFrame, key: str = "uwi") -> DataFrame:
    """``df`` with each identifier that has a replacement replaced; all other rows stay as they are."""
    return (df.join(replacements, key, "left")
            .withColumn(key, F.coalesce("replacement", key)).select(*df.columns))
