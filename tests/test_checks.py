"""Each check fails on an injected fault and passes on the nearby legal case."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from strata import schemas
from strata.functions import max_date, max_ts
from strata.operators import checks
from strata.operators.history import lifecycle_history
from strata.plans import quality, wells
from tests.fixtures import lookup_df, native_df, wells_df


def test_not_null_counts_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("W1",)], "uwi string")
    got = checks.null_counts(df, "well", ["uwi"]).collect()
    assert [(r.table_name, r.column_name, r.null_count) for r in got] == [("well", "uwi", 1)]
    assert checks.null_counts(df.where("uwi IS NOT NULL"), "well", ["uwi"]).count() == 0


def test_unique_reports_repeats_but_not_nulls(spark):
    df = spark.createDataFrame([("W1",), ("W1",), (None,), (None,)], "uwi string")
    got = checks.repeated_values(df, "well", "uwi").collect()
    assert [(r.value, r.record_count) for r in got] == [("W1", 2)]


def test_accepted_values_case_sensitive_nulls_pass(spark):
    df = spark.createDataFrame([("Y",), ("y",), (None,), ("N",)], "active_ind string")
    got = checks.unaccepted_values(df, "active_ind", ["Y", "N"]).collect()
    assert [(r.value, r.record_count) for r in got] == [("y", 1)]


def test_orphans_ignore_null_children(spark):
    parent = spark.createDataFrame([("W1",), (None,)], "uwi string")
    child = spark.createDataFrame([("W9",), ("W9",), (None,), ("W1",)], "uwi string")
    got = checks.orphans(child, "uwi", parent, "uwi", "well_status").collect()
    assert [(r.well_id, r.record_count) for r in got] == [("W9", 2)]


def test_compound_unique_groups_nulls(spark):
    df = spark.createDataFrame([("v1", "a"), ("v1", "b"), (None, "a"), (None, "a")],
                               "status_version_id string, changed_field string")
    got = checks.repeated_groups(df, ["status_version_id", "changed_field"]).collect()
    assert [(r.status_version_id, r.record_count) for r in got] == [(None, 2)]


def test_one_current_zero_passes(spark):
    df = spark.createDataFrame([("W1", True), ("W1", True), ("W2", False)],
                               "well_id string, is_current boolean")
    got = checks.more_than_one_current(df).collect()
    assert [(r.well_id, r.current_status_count) for r in got] == [("W1", 2)]


def _history(spark, first_end):
    t = dt.datetime
    data = [("W1", "v1", t(2024, 1, 1), first_end), ("W1", "v2", t(2024, 1, 10), None)]
    return spark.createDataFrame(
        data, "well_id string, status_version_id string, valid_from timestamp_ntz, "
              "valid_to timestamp_ntz")


def test_history_overlap_fault_and_touching(spark):
    assert quality.history_overlaps(_history(spark, dt.datetime(2024, 1, 11))).count() == 1
    assert quality.history_overlaps(_history(spark, dt.datetime(2024, 1, 10))).count() == 0


def test_native_overlap_fault_and_touching(spark):
    staged = wells.stage_native_status(native_df(spark))
    clean = lifecycle_history(staged)
    assert quality.native_overlaps(clean.where("well_id = 'W1'")).count() == 0
    faulty = clean.withColumn("expiry_date", F.when(F.col("status_id") == "N2",
                                                    F.lit("2024-01-11").cast("date"))
                              .otherwise(F.col("expiry_date")))
    assert quality.native_overlaps(faulty.where("well_id = 'W1'")).count() == 1


def test_date_range_zero_length_passes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), dt.date(2024, 1, 1)),
                                (dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
                                (None, dt.date(2024, 1, 1))],
                               "effective_date date, expiry_date date")
    assert checks.reversed_ranges(df, "effective_date", "expiry_date").count() == 1


def test_mapping_consistency(spark):
    dim = wells.build_dim(wells.stage_well(wells_df(spark)), lookup_df(spark))
    assert checks.mapping_inconsistencies(dim).count() == 0
    null_b = spark.createDataFrame([("JV A", decimal.Decimal("62.50")), ("JV B", None)],
                                   schemas.JV_INTEREST)
    dim2 = wells.build_dim(wells.stage_well(wells_df(spark)), null_b)
    got = checks.mapping_inconsistencies(dim2).collect()
    assert [r.well_id for r in got] == ["W3"]


def test_overlap_sentinels_are_far_future(spark):
    got = spark.range(1).select(max_ts().alias("t"), max_date().alias("d")).first()
    assert got.t.year == 9999 and got.d.year == 9999
