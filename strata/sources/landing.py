"""A capture feed stored by the day of capture, so that later reads touch only the days they need."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.store import file_status

#: Column that names the folder of a day.
DAY = "capture_date"


class LandedFeed:
    """One row per sequence number of a feed, filed under the calendar date of its capture.

    Each delivery adds only the rows that its days lack.  Landing a delivery again stores nothing
    twice, and landing one whose write was cut short adds what is missing.  Deliveries are landed
    one at a time.
    """

    def __init__(self, spark: SparkSession, path: str, seq: str = "change_seq", captured_at: str = "captured_at"):
        self.spark = spark
        self.path = path
        self.seq = seq
        self.captured_at = captured_at

    def land(self, delivery: DataFrame) -> DataFrame:
        """Add a delivery to the days already stored; returns all stored rows."""
        dated = delivery.withColumn(DAY, F.to_date(self.captured_at))
        new = dated.dropDuplicates([self.seq])
        if file_status(self.spark, self.path):
            days = [r[0] for r in dated.select(DAY).distinct().collect()]     # bounded by the calendar
            new = new.join(self.read(days, dated).select(self.seq), self.seq, "left_anti").select(*dated.columns)
        new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.path)
        return self.read(None, dated)

    def read(self, days: Sequence[date] | None, like: DataFrame) -> DataFrame:
        """Stored rows of the given days (all if None), with the columns of ``like``."""
        stored = self.spark.read.schema(like.schema).parquet(self.path)
        return stored if days is None else stored.where(F.col(DAY).isin(list(days)))


def day_report(stored: DataFrame, delivered: DataFrame, seq: str = "change_seq", captured_at: str = "captured_at",
               updated_at: str = "last_updated_at") -> DataFrame:
    """What each stored day holds, and how many surplus copies of its rows were delivered."""
    copies = (delivered.groupBy(F.to_date(captured_at).alias(DAY), seq).agg((F.count(F.lit(1)) - 1).alias("__more"))
              .groupBy(DAY).agg(F.sum("__more").alias("__copies")))
    held = stored.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"), F.min(seq).alias("first_change_seq"),
                                   F.max(seq).alias("last_change_seq"), F.min(updated_at).alias("oldest_updated_at"))
    return held.join(copies, DAY, "left").select(
        DAY, "row_count", F.coalesce("__copies", F.lit(0)).alias("copy_count"), "first_change_seq", "last_change_seq",
        "oldest_updated_at")
