"""Jobs read and order the feed once, however many results they derive from it."""

import pytest

from strata import schemas
from strata.functions import contains
from strata.operators import lifecycles, scd2
from strata.operators.history import version_history
from tests.test_replay import _df, _feed, _prior, rows

from pyspark.sql import functions as F


@pytest.fixture
def tables(spark):
    # Made-up wells and updates.
    return _df(spark, _prior(), schemas.WELL_STATUS_SNAPSHOT), _df(spark, _feed(5), schemas.WELL_STATUS_FEED)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("busy", [False, True])
def test_known_versions_equal_one_replay_per_instant(tables, busy):
    prior, feed = tables
    first, last = feed.agg(F.min("captured_at"), F.max("captured_at")).first()
    instants = [str(first + (last - first) * share / 4) for share in range(5)]
    expected = []
    for at in instants:
        time = F.lit(at).cast("timestamp_ntz")
        known = scd2.replay_updates(prior, feed.where(F.col("captured_at") <= time)).snapshot
        expected += rows(known.where(contains("valid_from", "valid_to", time)).withColumn("known_at", time))
    assert len(expected) > len(instants)
    assert sorted(rows(scd2.known_versions(prior, feed, instants, busy)), key=repr) == sorted(expected, key=repr)


def test_lifecycles_are_compared_after_one_shuffle_per_side(spark):
    history = spark.createDataFrame([], "well_id string, lifecycle string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    native = spark.createDataFrame([], "well_id string, lifecycle string, effective_date date, expiry_date date")
    until = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    assert exchanges(lifecycles.agreement_hours(history, native, until)) <= 3
