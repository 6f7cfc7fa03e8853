"""Model declarations and repeated scheduled runs."""

import os
import shutil

from pyspark.sql import functions as F

from strata import schemas
from strata.operators import scd2, sequence
from strata.plans import upkeep
from strata.plans.context import JobContext
from strata.sources.tables import state_name
from tests.conftest import rows, ts
from tests.fixtures import status_row


def test_each_declared_check_catches_a_fault(spark):
    wells = spark.createDataFrame([("W1",), ("W2",)], "well_id string")
    current = spark.createDataFrame([("W1", "S1"), ("W1", "S2"), ("W3", None), (None, "S3")], "well_id string, well_status_id string")
    log = spark.createDataFrame([("W1", "S1", "lifecycle", "VALUE_CHANGE"), ("W1", "S1", "colour", "OTHER"), ("W2", "S1", None, None)],
                                "well_id string, well_status_id string, changed_field string, change_type string")
    failed = upkeep.failing_rows({"build_well_current_status": current, "build_change_log_full": log}, wells)
    found = upkeep.violation_counts(failed)
    assert rows(found) == rows([
        ("build_well_current_status", "well_id", "not_null", 1), ("build_well_current_status", "well_status_id", "not_null", 1),
        ("build_well_current_status", "well_id", "unique", 2), ("build_well_current_status", "well_id", "relationships", 1),
        ("build_change_log_full", "changed_field", "accepted_values", 1), ("build_change_log_full", "change_type", "accepted_values", 1)])
    assert [r.row for r in failed.where("check_type = 'relationships'").collect()] == ['{"well_id":"W3","well_status_id":null}']


def test_declarations_name_columns_of_the_models(spark, data_dir):
    found = upkeep.check_model_declarations(spark, os.path.join(data_dir, "sf0.001"))
    assert found.where("violation_count <= 0 OR check_type = 'accepted_values' AND column_name != 'active_ind'").count() == 0


def test_second_scheduled_run_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = rows(upkeep.scheduled_incremental_run(spark, folder))
    assert rows(upkeep.scheduled_incremental_run(spark, folder)) == first


def test_a_scheduled_run_counts_the_rows_per_well_once(spark, data_dir, tmp_path, monkeypatch):
    for table in ("well_status", "well_status_snapshot", "well_status_feed"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{table}.parquet"), tmp_path)
    counted, count = [], sequence.frequent_keys
    monkeypatch.setattr(sequence, "frequent_keys", lambda df, keys, most: counted.append(keys) or count(df, keys, most))
    upkeep.scheduled_incremental_run(spark, str(tmp_path))
    assert counted == [["uwi"], ["well_id"]]        # of the feed, and of the history


def test_new_versions_of_an_extract_are_found_once(spark):
    prior = spark.createDataFrame([("v1", *status_row("W1", "2024-01-01 00:00:00", "DRILLING").values(), ts("2024-01-01 00:00:00"), None)],
                                  schemas.WELL_STATUS_SNAPSHOT)
    extract = spark.createDataFrame([tuple(status_row(w, "2024-01-02 00:00:00", "PRODUCING").values()) for w in ("W1", "W2")],
                                    schemas.WELL_STATUS)
    kept = []
    snapshot, added, _ = scd2.apply_extract(prior, extract, keep=lambda df, name: kept.append(df.localCheckpoint()) or kept[-1])
    assert added is kept[0] and len(kept) == 1
    assert "__pmax" not in snapshot._jdf.queryExecution().toString()      # the snapshot reads the stored versions
    assert rows(snapshot) == rows(scd2.apply_extract(prior, extract)[0])


def _run(spark, root):
    log = rows(upkeep.scheduled_incremental_run(spark, str(root)))
    snapshot = JobContext(spark, str(root)).store.read(state_name(spark, str(root), "scheduled") + "_snapshot")
    return log, rows(snapshot), {r.snapshot_version_id for r in snapshot.collect()}


def test_scheduled_runs_take_in_new_and_late_captures(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    feed = spark.read.schema(schemas.WELL_STATUS_FEED).parquet(os.path.join(source, "well_status_feed.parquet"))
    parts = [feed.where("batch_id < 3000 AND batch_id % 50 != 0"), feed.where("batch_id >= 3000 AND batch_id < 6000"),
             feed.where("batch_id >= 6000 OR (batch_id < 3000 AND batch_id % 50 = 0)")]     # the last holds late ones
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
    for root in ("once", "bit-by-bit"):
        (tmp_path / root / "well_status_feed").mkdir(parents=True)
        for table in ("well_status", "well_status_snapshot"):
            shutil.copy(os.path.join(source, f"{table}.parquet"), tmp_path / root)

    def deliver(root, i):
        found = next((tmp_path / f"part-{i}").glob("*.parquet"))
        shutil.copy(found, tmp_path / root / "well_status_feed" / f"{i}.parquet")

    for i in range(3):
        deliver("once", i)
        deliver("bit-by-bit", i)
        now = _run(spark, tmp_path / "bit-by-bit")
    _, _, whole = _run(spark, tmp_path / "once")
    assert whole <= now[2]
    assert _run(spark, tmp_path / "bit-by-bit") == now      # nothing new has arrived


def test_remembered_versions_return_to_their_places(spark):
    def version(number, start, end):
        row = status_row("W1", start, "PRODUCING")
        return (f"v{number}", *(row[c] for c in schemas.STATUS_COLUMNS), ts(start), ts(end))

    days = [f"2024-01-0{i} 00:00:00" for i in range(1, 8)]
    snapshot = spark.createDataFrame([version(1, days[0], days[2]), version(3, days[2], None)], schemas.WELL_STATUS_SNAPSHOT)
    lost = spark.createDataFrame([version(2, days[1], None), version(3, days[2], None), version(5, days[4], None), version(6, days[5], None)],
                                 schemas.WELL_STATUS_SNAPSHOT)
    got = scd2.restore_versions(snapshot, lost).select("snapshot_version_id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"))
    assert rows(got) == [("v1", 1, 2), ("v2", 2, 3), ("v3", 3, 5), ("v5", 5, 6), ("v6", 6, None)]
