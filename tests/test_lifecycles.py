"""Survival, common paths, version comparison and mergeable sketches on small inputs."""

import itertools
import os
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import lifecycles, versions
from strata.plans import summaries
from strata.sources.tables import Sources
from tests.conftest import rows, ts


def _periods(spark, stays):
    """Periods of [(well, lifecycle, start, end)], made up for the test."""
    data = [(w, v, ts(s), ts(e), ts(s), f"{i:03d}") for i, (w, v, s, e) in enumerate(stays)]
    return spark.createDataFrame(data, "well_id string, lifecycle string, snapshot_valid_from timestamp_ntz, snapshot_valid_to timestamp_ntz, "
                                       "source_last_updated_at timestamp_ntz, starting_status_version_id string")


def test_survival_of_a_worked_example(spark):
    # Five stays in A: 1, 2, 2 days finished; one open since 2 days and one since 3 days. B is open.
    stays = [("1", "A", "2024-01-01", "2024-01-02"), ("1", "B", "2024-01-02", None), ("2", "a ", "2024-01-01", "2024-01-03"), ("2", "B", "2024-01-03", None),
             ("3", "A", "2024-01-01", "2024-01-03"), ("3", "B", "2024-01-03", None), ("4", "A", "2024-01-08", None), ("5", "A", "2024-01-07", None),
             ("6", "A", "2024-01-10", None)]
    got = lifecycles.survival_curves(_periods(spark, stays), F.lit("2024-01-10").cast("timestamp_ntz"))
    assert rows(got) == [("A", 1, 5, 1, 0.8), ("A", 2, 4, 2, 0.4)]


def test_frequent_paths_match_all_subsequences(spark):
    paths = ["ABCA", "ABC", "BA", "CAB", "ABAB", "D", "AC"]
    df = spark.createDataFrame([(str(i), list(p)) for i, p in enumerate(paths)], "well_id string, path array<string>")
    counts = Counter(s for p in paths for s in {"".join(c) for n in range(2, 5) for c in itertools.combinations(p, n)})
    expected = [(" > ".join(p), len(p), n) for p, n in counts.items() if n >= 2]
    assert rows(lifecycles.frequent_paths(df, 2 / 7)) == rows(expected)
    assert lifecycles.frequent_paths(df.limit(0), 0.1).count() == 0


def test_paths_drop_nulls_and_repeats(spark):
    stays = [("1", "A", "2024-01-01", None), ("1", None, "2024-01-02", None), ("1", " a", "2024-01-03", None), ("1", "B", "2024-01-04", None), ("2", None, "2024-01-01", None)]
    assert [(r.well_id, r.path) for r in lifecycles.lifecycle_paths(_periods(spark, stays)).collect()] == [("1", ["A", "B"])]


def test_equal_versions_differ_in_no_range(spark):
    before = spark.range(500).selectExpr("'w' || id % 50 AS k", "id AS i", "CASE WHEN id % 3 > 0 THEN id END AS v")
    assert versions.differing_ranges(before, before.orderBy(F.desc("i")).repartition(3), "k") == []
    after = before.where("i != 7").selectExpr("k", "i", "CASE WHEN i = 9 THEN 1 ELSE v END AS v").unionByName(before.where("i = 3").selectExpr("k", "i + 1000 AS i", "v"))
    assert len(versions.differing_ranges(before, after, "k")) == 3
    assert rows(versions.changed_keys(before, after, "k", "i")) == [("w3", 1, 0, 0), ("w7", 0, 1, 0), ("w9", 0, 0, 1)]
    assert rows(versions.changed_keys(after, before, "k", "i")) == [("w3", 0, 1, 0), ("w7", 1, 0, 0), ("w9", 0, 0, 1)]


def test_merged_sketches_stay_within_their_error(spark, data_dir):
    feed = Sources(spark, os.path.join(data_dir, "sf0.01")).feed
    exact = feed.where("uwi IS NOT NULL AND last_updated_at IS NOT NULL")
    days = summaries.daily_well_sketches(feed)
    for first, last in (("2024-03-05", "2024-03-05"), ("2024-02-10", "2024-06-01"), ("2024-01-01", "2024-12-31")):
        own = exact.where(F.to_date("last_updated_at").between(first, last))
        want = own.agg(F.count("*"), F.count_distinct("uwi")).first()
        got = summaries.distinct_wells_between(days, first, last).first()
        assert got[0] == want[0]
        assert abs(got[1] - want[1]) <= 0.05 * want[1]
