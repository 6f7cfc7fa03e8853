"""The bucketed previous/next/running-max operators equal plain windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

import pytest

from strata import schemas
from strata.operators import scd2, sequence
from strata.operators.history import collapse_periods, version_history
from strata.operators.sequence import neighbour, running_max_before, running_sums, time_bucket
from tests.conftest import rows
from tests.test_replay import _df, _feed, _prior


@pytest.fixture(params=["ordinary keys", "busy keys"], autouse=True)
def key_sizes(request, monkeypatch):
    """Every test runs with all keys whole and with the larger ones spread over buckets."""
    if request.param == "busy keys":
        monkeypatch.setattr(sequence, "BUSY_KEY_ROWS", 20)


def _events(spark, n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    data = []
    for i in range(n):
        # one hot key holding half the rows, a null key, and a long tail
        key = "HOT" if i % 2 == 0 else (None if i % 29 == 0 else f"K{rnd.randint(0, 20)}")
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        value = rnd.choice(["A", "B", None, " a"])
        data.append((key, t, f"id{i:04d}", value))
    return spark.createDataFrame(data, "k string, t timestamp_ntz, id string, v string")


def test_previous_and_next_equal_lag_and_lead(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = df.select("*", F.lag("v").over(w).alias("prev_v"),
                         F.lag("id").over(w).alias("prev_id"),
                         F.lead("t").over(w).alias("next_t"))
    prev = neighbour(df, ["k"], ["t", "id"], ["v", "id"], time_bucket("t", "hour"), "previous")
    both = neighbour(prev, ["k"], ["t", "id"], ["t"], time_bucket("t", "hour"), "next")
    assert rows(both) == rows(expected)


def test_running_max_before_equals_window(spark):
    df = _events(spark).withColumn("x", F.hour("t"))
    w = (Window.partitionBy("k").orderBy("t", "id")
         .rowsBetween(Window.unboundedPreceding, -1))
    expected = df.select("*", F.max("x").over(w).alias("m"))
    got = running_max_before(df, ["k"], ["t", "id"], "x", time_bucket("t", "day"), "m")
    assert rows(got) == rows(expected)


def test_running_sums_equal_window(spark):
    df = _events(spark).withColumn("x", F.hour("t"))
    expected = df.withColumn("x", F.sum("x").over(Window.partitionBy("k").orderBy("t", "id")))
    got = running_sums(df, ["k"], ["t", "id"], ["x"], time_bucket("t", "day"))
    assert rows(got) == rows(expected)


def test_ordinary_keys_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUSY_KEY_ROWS", 1000)
    found = neighbour(_events(spark), ["k"], ["t", "id"], ["v"], time_bucket("t"), "previous")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_busy_wells_have_the_same_history(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUSY_KEY_ROWS", 1000)
    prior, feed = _df(spark, _prior(), schemas.WELL_STATUS_SNAPSHOT), _df(spark, _feed(3), schemas.WELL_STATUS_FEED)

    def results():
        replay = scd2.replay_updates(prior, feed)
        return [rows(df) for df in (replay.new_versions, replay.ignored, collapse_periods(version_history(replay.snapshot)))]

    expected = results()
    monkeypatch.setattr(sequence, "BUSY_KEY_ROWS", 5)
    assert results() == expected
