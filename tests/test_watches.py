"""Streams that watch the feed give the same result however the feed arrives."""

import os
import shutil

import duckdb
from pyspark.sql import functions as F

from strata import schemas
from strata.streaming import watches
from tests.conftest import d, rows, ts


def test_watches_do_not_depend_on_how_the_feed_arrives(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    shutil.copy(os.path.join(source, "well_status_native.parquet"), tmp_path)
    feed = spark.read.schema(schemas.WELL_STATUS_FEED).parquet(os.path.join(source, "well_status_feed.parquet"))
    # Made-up bursts, so that there are some that span files, and a re-send of each.
    burst = feed.where("uwi IS NOT NULL AND last_updated_at IS NOT NULL AND change_seq % 7 = 0").withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(3))))
    burst = burst.withColumn("last_updated_at", F.expr("last_updated_at + make_dt_interval(0, 0, cast(n * 13 AS int))")).select(*feed.columns)
    whole = feed.unionByName(burst).unionByName(burst.withColumn("captured_at", F.expr("captured_at + INTERVAL 9 DAYS")))
    whole.coalesce(1).write.parquet(str(tmp_path / "whole"))
    whole = spark.read.parquet(str(tmp_path / "whole"))
    (tmp_path / "well_status_feed").mkdir()
    jobs = [watches.stream_silent_wells, watches.stream_update_bursts, watches.stream_recording_match]
    for part in (2, 0, 1):                         # out of order, with a restart after every file
        whole.where(F.abs(F.xxhash64("change_seq", "captured_at", "last_updated_at")) % 3 == part).coalesce(1).write.parquet(str(tmp_path / f"part-{part}"))
        shutil.copy(next((tmp_path / f"part-{part}").glob("*.parquet")), tmp_path / "well_status_feed" / f"{part}.parquet")
        found = [job(spark, str(tmp_path)) for job in jobs]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW well_status_feed AS SELECT * FROM read_parquet('{tmp_path}/whole/*.parquet')")
    con.execute(f"CREATE VIEW well_status_native AS SELECT * FROM read_parquet('{source}/well_status_native.parquet')")
    for df, sql in zip(found, [watches.SILENT_WELLS_SQL, watches.UPDATE_BURSTS_SQL, watches.RECORDING_MATCH_SQL], strict=True):
        assert rows(df) == rows(con.execute(sql).fetchall())
        assert df.count() > 0
    late = con.execute("""SELECT count(*) FROM (SELECT uwi, last_updated_at FROM well_status_feed WHERE uwi IS NOT NULL AND last_updated_at IS NOT NULL
                          GROUP BY ALL HAVING min(captured_at) > last_updated_at + INTERVAL 7 DAY)""").fetchone()[0]
    assert watches.late_update_count(spark, str(tmp_path)) == late > 0


def test_changes_and_captures_meet_in_one_shuffle(spark):
    # Made-up changes and captures at the edges of a week and of a month.
    business = spark.createDataFrame(
        [("a", "W1", " Drilling", d("2024-03-05")), ("a", "W1", " Drilling", d("2024-03-05")), ("b", "W1", "DRILLING", d("2024-03-20")),
         ("c", "W1", "DRILLING", d("2024-03-21")), (None, "W2", "DRILLING", d("2024-03-05")), ("e", None, "DRILLING", d("2024-03-05")),
         ("f", "W1", "DRILLING", None), ("g", "W1", "PRODUCING", d("2024-01-01")), ("h", "W1", "PRODUCING", d("2024-06-01")), ("i", "W3", "drilling", d("2024-03-05"))],
        "status_id string, well_id string, lifecycle string, effective_date date")
    captures = [("W1", "DRILLING", 3, "2024-03-12 00:00:00"), ("W1", "DRILLING", 2, "2024-03-12 00:00:00"), ("W1", "DRILLING", 4, "2024-03-28 00:00:00"),
                ("W3", "DRILLING", 9, "2024-02-27 00:00:00"), ("W2", "DRILLING", 5, "2024-02-26 23:59:59"), ("W2", "DRILLING", 6, "2024-03-12 00:00:01"), (None, "DRILLING", 7, "2024-03-05 00:00:00"),
                ("W1", None, 8, "2024-03-05 00:00:00")]
    sightings = spark.createDataFrame([(w, v, (ts(at), seq)) for w, v, seq, at in captures],
                                      "uwi string, seen_value string, first struct<captured_at: timestamp_ntz, change_seq: bigint>")
    found = watches.match_recordings(business, sightings, *(F.lit(t).cast("timestamp_ntz") for t in ("2024-02-01", "2024-06-01")))
    early, late = ts("2024-03-12 00:00:00"), ts("2024-03-28 00:00:00")
    assert rows(found) == rows([
        *[("a", "W1", " Drilling", d("2024-03-05"), "CONFIRMED", 2, early)] * 2, ("b", "W1", "DRILLING", d("2024-03-20"), "UNCONFIRMED", None, None),
        ("c", "W1", "DRILLING", d("2024-03-21"), "CONFIRMED", 4, late), (None, "W2", "DRILLING", d("2024-03-05"), "UNCONFIRMED", None, None),
        ("e", None, "DRILLING", d("2024-03-05"), "UNCONFIRMED", None, None), ("g", "W1", "PRODUCING", d("2024-01-01"), "BEFORE_CAPTURE", None, None),
        ("i", "W3", "drilling", d("2024-03-05"), "CONFIRMED", 9, ts("2024-02-27 00:00:00"))])
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
