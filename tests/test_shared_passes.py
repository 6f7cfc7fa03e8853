"""Jobs with several ordered steps over the version history shuffle it once."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import intervals
from strata.operators.sequence import time_bucket
from strata.plans.context import JobContext
from strata.schemas import WELL_STATUS_FEED, WELL_STATUS_SNAPSHOT
from tests.conftest import rows

START = dt.datetime(2024, 1, 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_staged_by_key_are_ordered_without_a_shuffle(spark):
    ctx = JobContext(spark, "/wells")
    made = spark.range(100).select((F.col("id") % 7).alias("well_id"), "id")
    staged = ctx.stage_by_key(made, "numbers", "well_id")
    later = staged.select("*", F.lead("id").over(Window.partitionBy("well_id").orderBy("id")).alias("next"))
    assert "Exchange" not in plan(later)
    assert rows(later) == [(i % 7, i, i + 7 if i + 7 < 100 else None) for i in sorted(range(100), key=lambda i: (str(i % 7), str(i)))]


def test_buckets_are_written_side_by_side(spark, monkeypatch):
    """Else Spark sorts a task's rows by bucket first, beside the memory of the steps before."""
    made = spark.range(1000).select((F.col("id") % 70).alias("well_id"), "id")
    writer, setting, held = type(made.write), "spark.sql.maxConcurrentOutputFileWriters", []
    save = writer.saveAsTable
    monkeypatch.setattr(writer, "saveAsTable", lambda self, name: held.append(int(spark.conf.get(setting, "0"))) or save(self, name))
    before = spark.conf.get(setting, None)
    assert rows(JobContext(spark, "/wells").stage_by_key(made, "numbers", "well_id")) == rows(made)
    assert held[0] > 1 and spark.conf.get(setting, None) == before


def test_overlaps_of_busy_and_ordinary_keys_agree(spark):
    # Made-up periods: every fifth one of a well lasts past the next two.
    made = spark.createDataFrame([(f"w{w}", START + dt.timedelta(days=20 * i), START + dt.timedelta(days=20 * i + (50 if i % 5 == w else 20)), f"v{w}-{i:02d}")
                                  for w in range(4) for i in range(12)], "well_id string, s timestamp_ntz, e timestamp_ntz, v string")

    def found(busy):
        return rows(intervals.overlapping_pairs(made, "well_id", "s", "e", "v", ["s", "e"], F.lit("9999-12-31").cast("timestamp_ntz"),
                                                time_bucket("s"), busy=busy))
    expected = sorted((f"w{w}", f"v{w}-{i:02d}", f"v{w}-{j:02d}") for w in range(4) for i in range(12) if i % 5 == w for j in (i + 1, i + 2) if j < 12)
    assert sorted((r[0], r[1], r[4]) for r in found(False)) == expected
    assert found(False) == found(True) == found(F.col("well_id") == "w1")
