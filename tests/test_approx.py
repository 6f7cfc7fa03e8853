"""Approximate queries stay within their stated error against exact answers."""

import os
from bisect import bisect_right

from pyspark.sql import functions as F

from strata.functions import norm, seconds_between
from strata.plans import observed
from strata.plans.models import WellModels


def test_distinct_wells_per_day_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.update_date: (r.update_count, r.approx_well_count)
           for r in observed.approx_distinct_wells_changed_daily(spark, folder).collect()}
    feed = WellModels(spark, folder).src.feed.where("uwi IS NOT NULL AND last_updated_at IS NOT NULL")
    exact = feed.groupBy(F.to_date("last_updated_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("uwi").alias("w")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, approx = got[r.d]
        assert n == r.n
        assert abs(approx - r.w) <= 0.05 * r.w


def test_duration_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = observed.approx_period_duration_quantiles(spark, folder).collect()
    p = WellModels(spark, folder).lifecycle_periods.where("snapshot_valid_to IS NOT NULL")
    durations = {}
    for r in p.select(norm("lifecycle").alias("k"),
                      (seconds_between("snapshot_valid_from", "snapshot_valid_to") / 3600.0)
                      .alias("h")).collect():
        durations.setdefault(r.k, []).append(r.h)
    assert {r.lifecycle_norm for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r.lifecycle_norm])
        n = len(values)
        assert r.period_count == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            at_or_below = bisect_right(values, v + 1e-9)
            below = at_or_below - values.count(v) if v in values else at_or_below
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert below <= hi and at_or_below >= lo
