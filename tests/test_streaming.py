"""Streaming jobs equal their batch forms, however the feed is split and restarted."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans.models import WellModels
from strata.plans.observed import quarantine_rows
from strata.streaming import jobs
from tests.conftest import rows

STATIC = ["well", "well_status", "well_status_snapshot", "well_status_native", "jv_interest"]


@pytest.fixture(scope="module")
def feed_parts(spark, data_dir):
    """A deployment folder whose feed arrives as four files in batch order."""
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="strata-stream-")
    for t in STATIC:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    feed = spark.read.schema(schemas.WELL_STATUS_FEED).parquet(
        os.path.join(src, "well_status_feed.parquet"))
    bounds = feed.approxQuantile("batch_id", [0.25, 0.5, 0.75], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    staging = tempfile.mkdtemp(prefix="strata-feed-parts-")
    parts = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        out = os.path.join(staging, f"part{i}")
        feed.where((F.col("batch_id") > lo) & (F.col("batch_id") <= hi)).coalesce(1) \
            .write.parquet(out)
        parts.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    return root, parts, feed


def _deliver(root, parts, upto):
    target = os.path.join(root, "well_status_feed")
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        dest = os.path.join(target, f"part-{i:03d}.parquet")
        if not os.path.exists(dest):
            shutil.copy(p, dest)
            os.utime(dest, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def test_streams_equal_batch_across_restart(spark, feed_parts):
    root, parts, feed = feed_parts
    _deliver(root, parts, 2)
    jobs.stream_status_snapshot(spark, root, max_files_per_trigger=1)
    jobs.stream_change_log(spark, root, max_files_per_trigger=1)
    jobs.stream_latest_status(spark, root, max_files_per_trigger=1)
    jobs.stream_feed_quarantine(spark, root, max_files_per_trigger=1)
    _deliver(root, parts, 4)                       # restart after more files arrive
    snap = jobs.stream_status_snapshot(spark, root, max_files_per_trigger=1)
    log = jobs.stream_change_log(spark, root, max_files_per_trigger=1)
    latest = jobs.stream_latest_status(spark, root, max_files_per_trigger=1)
    quarantine = jobs.stream_feed_quarantine(spark, root, max_files_per_trigger=1)

    m = WellModels(spark, root)
    assert rows(snap) == rows(m.snapshot)
    assert rows(log) == rows(m.lookback_log)
    assert rows(quarantine) == rows(quarantine_rows(feed, m.src.well))

    valid = [r for r in feed.dropDuplicates(["change_seq"]).collect()
             if r.uwi is not None and r.last_updated_at is not None]
    best = {}
    for r in valid:
        k = (r.last_updated_at, -r.batch_id, -r.change_seq)
        if r.uwi not in best or k > best[r.uwi][0]:
            best[r.uwi] = (k, r)
    expected = [tuple(r[c] for c in jobs.LATEST_COLUMNS) for _, r in best.values()]
    assert rows(latest) == rows(expected)

    # a rerun with nothing new changes nothing
    assert rows(jobs.stream_change_log(spark, root)) == rows(log)


@pytest.fixture
def split_batches(spark, tmp_path):
    """Two capture batches of one made-up well, cut into files that arrive out of order."""
    for t, schema in (("well_status_snapshot", schemas.WELL_STATUS_SNAPSHOT), ("well", schemas.WELL)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / t))

    def update(seq, batch, hour, condition):
        at = dt.datetime(2024, 3, 1 + hour // 24, hour % 24)
        row = {c: None for c in schemas.WELL_STATUS_FEED.names}
        return row | {"change_seq": seq, "batch_id": batch, "captured_at": at, "uwi": "W1", "well_status_id": "S1",
                      "condition": condition, "last_updated_at": at}

    files = [[update(3, 2, 30, "IDLE")], [update(2, 1, 2, "ACTIVE")], [update(1, 1, 1, "IDLE"), update(4, 2, 31, "ACTIVE")]]

    def deliver(i):
        staged = tmp_path / f"staged-{i}"
        spark.createDataFrame([tuple(r[c] for c in schemas.WELL_STATUS_FEED.names) for r in files[i]],
                              schemas.WELL_STATUS_FEED).coalesce(1).write.parquet(str(staged))
        target = tmp_path / "well_status_feed"
        target.mkdir(exist_ok=True)
        shutil.copy(next(staged.glob("*.parquet")), target / f"{i}.parquet")
        os.utime(target / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))

    return str(tmp_path), deliver, len(files)


def test_batch_split_over_files_out_of_order(spark, split_batches):
    root, deliver, n = split_batches
    for i in range(n):                             # a restart after every file
        deliver(i)
        snap = jobs.stream_status_snapshot(spark, root)
        log = jobs.stream_change_log(spark, root)
    m = WellModels(spark, root)
    assert snap.count() == 4
    assert rows(snap) == rows(m.snapshot)
    assert log.count() == 3
    assert rows(log) == rows(m.lookback_log)


def test_replaced_feed_file_is_read_anew(spark, data_dir, tmp_path):
    for t in STATIC:
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{t}.parquet"), tmp_path / f"{t}.parquet")
    feed = spark.read.schema(schemas.WELL_STATUS_FEED).parquet(os.path.join(data_dir, "sf0.001", "well_status_feed.parquet"))
    for i, part in enumerate((feed.where("batch_id < 2000"), feed)):
        part.coalesce(1).write.parquet(str(tmp_path / f"staged-{i}"))
        shutil.copy(next((tmp_path / f"staged-{i}").glob("*.parquet")), tmp_path / "well_status_feed.parquet")
        assert rows(jobs.stream_status_snapshot(spark, str(tmp_path))) == rows(WellModels(spark, str(tmp_path)).snapshot)
