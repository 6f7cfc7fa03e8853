"""Plan shape: filters and columns reach the scan, and no join degenerates."""

import os
from strata.plans import quality
from strata.plans.models import WellModels


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_and_projection_reach_the_scan(spark, data_dir):
    m = WellModels(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(m.staged_native.where("effective_date > DATE '2024-01-01'")
                 .select("status_id", "effective_date"))
    assert "PushedFilters: [IsNotNull(effective_date), GreaterThan(effective_date" in plan
    assert "ReadSchema: struct<status_id:string,effective_date:date>" in plan


def test_no_nested_loop_or_cartesian_joins(spark, data_dir):
    m = WellModels(spark, os.path.join(data_dir, "sf0.001"))
    frames = [quality.history_overlaps(m.status_history), quality.native_overlaps(m.native_lifecycle),
              quality.period_overlaps(m.lifecycle_periods), m.alignment, m.coverage,
              m.lookback_log]
    for df in frames:
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan
