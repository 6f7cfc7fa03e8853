"""Overlap pairs and uncovered gaps against brute force on awkward intervals."""

import datetime as dt
import itertools
import random
import re

from pyspark.sql import functions as F

from strata.functions import max_date
from strata.operators.history import resolve_current
from strata.operators.intervals import overlapping_pairs, settle_periods, uncovered_gaps, year_bin
from strata.plans import wells
from tests.conftest import d, rows
from tests.fixtures import native_df

MAX = dt.date(9999, 12, 31)


def _periods(n=300, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else rnd.choice(["A", "B", "C", None])
        start = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randint(0, 2000))
        if i % 41 == 0:
            start = None
        kind = rnd.random()
        if kind < 0.15:
            end = None                                                  # open
        elif kind < 0.25:
            end = start - dt.timedelta(days=rnd.randint(0, 30)) if start else None  # reversed
        else:
            end = start + dt.timedelta(days=rnd.randint(1, 400)) if start else None
        ident = f"N{rnd.randint(0, 250)}"                               # ids repeat
        out.append((key, ident, start, end, rnd.choice(["X", "Y"])))
    return out


def _brute_pairs(data):
    found = []
    for a, b in itertools.permutations(data, 2):
        if a[0] is None or a[0] != b[0] or a[2] is None or b[2] is None:
            continue
        if not a[1] < b[1]:
            continue
        if a[2] < (b[3] or MAX) and b[2] < (a[3] or MAX):
            found.append((a[0], a[1], a[4], a[2], a[3], b[1], b[4], b[2], b[3]))
    return found


def test_overlapping_pairs_equal_brute_force(spark):
    data = _periods()
    df = spark.createDataFrame(data, "k string, id string, s date, e date, v string")
    got = overlapping_pairs(df, "k", "s", "e", "id", ["v", "s", "e"], max_date(),
                            F.trunc("s", "year"), year_bin)
    got = got.select("k", "id_a", "v_a", "s_a", "e_a", "id_b", "v_b", "s_b", "e_b")
    assert rows(got) == rows(_brute_pairs(data))


def test_touching_periods_do_not_overlap(spark):
    data = [("W", "a", dt.date(2024, 1, 1), dt.date(2024, 2, 1), "X"),
            ("W", "b", dt.date(2024, 2, 1), None, "Y")]
    df = spark.createDataFrame(data, "k string, id string, s date, e date, v string")
    got = overlapping_pairs(df, "k", "s", "e", "id", ["v"], max_date(),
                            F.trunc("s", "year"), year_bin)
    assert got.count() == 0


def _brute_gaps(data):
    out = []
    by_key = {}
    for k, _, s, e, _ in data:
        if k is None or s is None:
            continue
        by_key.setdefault(k, []).append((s, e))
    for k, spans in by_key.items():
        lo = min(s for s, _ in spans)
        covering = [(s, e) for s, e in spans if e is None or e > s]
        if not covering:
            continue
        hi = max(s for s, _ in covering)
        day, run = lo, None
        while day <= hi:
            covered = any(s <= day and (e is None or day < e) for s, e in covering)
            if not covered and run is None:
                run = day
            if covered and run is not None:
                out.append((k, run, day, (day - run).days))
                run = None
            day += dt.timedelta(days=1)
    return out


def test_uncovered_gaps_equal_day_by_day(spark):
    data = [p for p in _periods(120, seed=11)]
    df = spark.createDataFrame(data, "k string, id string, s date, e date, v string")
    got = uncovered_gaps(df, "k", "s", "e", F.trunc("s", "year"), max_date())
    assert rows(got) == rows(_brute_gaps(data))


def _spans(seed, n, with_time=False):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if i % 2 == 0 else rnd.choice(["A", "B", None])
        start = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randint(0, 5 * 8760))
        kind = rnd.random()
        if kind < 0.2:
            end = None
        elif kind < 0.3:
            end = start - dt.timedelta(hours=rnd.randint(0, 500))      # empty or reversed
        else:
            end = start + dt.timedelta(hours=rnd.randint(1, 6000))
        if i % 37 == 0:
            start = None
        out.append((key, f"r{i}", start, end, rnd.choice(["X", "Y"])))
    return out + out[:5]                                                # repeated rows


def test_overlap_join_equals_nested_loops(spark):
    from strata.functions import max_ts
    from strata.operators.intervals import overlap_join
    left, right = _spans(1, 120), _spans(2, 120)
    schema = "k string, id string, s timestamp_ntz, e timestamp_ntz, v string"
    ldf = spark.createDataFrame(left, schema)
    rdf = spark.createDataFrame(right, schema).select(
        *[F.col(c).alias("r_" + c) for c in ("k", "id", "s", "e", "v")])
    got = overlap_join(ldf, rdf, [("k", "r_k"), ("v", "r_v")], F.col("s"), F.col("e"),
                       "r_s", "r_e", max_ts())
    far = dt.datetime(9999, 12, 31)
    expected = []
    for a in left:
        hits = [b for b in right if a[0] is not None and a[0] == b[0] and a[4] == b[4]
                and a[2] is not None and b[2] is not None
                and a[2] < (b[3] or far) and b[2] < (a[3] or far)]
        expected += [a + b for b in hits] or [a + (None,) * 5]
    assert rows(got) == rows(expected)


def test_overlaps_within_ordinary_keys_need_one_shuffle_per_side(spark, monkeypatch):
    from strata.functions import max_ts
    from strata.operators import intervals
    schema = "k string, id string, s timestamp_ntz, e timestamp_ntz, v string"
    left, right = (spark.createDataFrame(_spans(seed, 120), schema) for seed in (1, 2))
    right = right.select(*[F.col(c).alias("r_" + c) for c in right.columns])
    args = (left, right, [("k", "r_k"), ("v", "r_v")], F.col("s"), F.col("e"), "r_s", "r_e", max_ts())
    expected = rows(intervals.overlap_join(*args))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = intervals.keyed_overlap_join(*args)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange") == 2
    assert rows(joined) == expected
    for most in (0, 25):      # every key is long, or some are
        monkeypatch.setattr(intervals, "LONG_KEY_ROWS", most)
        assert rows(intervals.keyed_overlap_join(*args)) == expected


def test_point_in_period_join_equals_nested_loops(spark):
    from strata.operators.intervals import point_in_period_join
    rnd = random.Random(5)
    points = [(rnd.choice(["HOT", "HOT", "A", None]),
               dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 1500))) for _ in range(150)]
    periods = [(k, f"p{i}", s, e) for i, (k, _, s, e, _) in enumerate(_periods(150, seed=9))]
    pdf = spark.createDataFrame(points, "k string, d date")
    vdf = spark.createDataFrame(periods, "vk string, id string, s date, e date")
    got = point_in_period_join(pdf, vdf, "k", "vk", F.col("d"), "s", "e")
    expected = []
    for p in points:
        hits = [v for v in periods if p[0] is not None and v[0] == p[0] and v[2] is not None
                and v[2] <= p[1] and (v[3] is None or p[1] < v[3])]
        expected += [p + v for v in hits] or [p + (None,) * 4]
    assert rows(got) == rows(expected)


def test_merge_periods_equal_day_union(spark):
    from strata.operators.intervals import merge_periods
    data = _periods(200, seed=17)
    df = spark.createDataFrame(data, "k string, id string, s date, e date, v string")
    got = merge_periods(df.where("k IS NOT NULL"), ["k", "v"], "s", "e",
                        F.trunc("s", "year"), max_date())
    spans = {}
    for k, _, s, e, v in data:
        if k is None or s is None or (e is not None and e <= s):
            continue
        spans.setdefault((k, v), []).append((s, e or MAX))
    expected = []
    for (k, v), items in spans.items():
        items.sort()
        cur_s, cur_e, n = items[0][0], items[0][1], 1
        for s, e in items[1:]:
            if s <= cur_e:
                cur_e, n = max(cur_e, e), n + 1
            else:
                expected.append((k, v, cur_s, None if cur_e == MAX else cur_e, n))
                cur_s, cur_e, n = s, e, 1
        expected.append((k, v, cur_s, None if cur_e == MAX else cur_e, n))
    assert rows(got) == rows(expected)


def test_far_future_date_adds_no_rows_to_other_keys(spark):
    from strata.functions import max_ts
    from strata.operators.intervals import _start_bins, overlap_join
    data = [(f"W{i}", f"r{i}", dt.datetime(2020, 1, 1), None) for i in range(50)]
    data.append(("W0", "far", dt.datetime(9998, 1, 1), None))
    df = spark.createDataFrame(data, "k string, id string, s timestamp_ntz, e timestamp_ntz")
    bins = {r["k"]: len(r["__key_bins"]) for r in
            _start_bins(df.withColumn("b", year_bin(F.col("s"))), ["k"], "b").collect()}
    assert bins == {"W0": 2} | {f"W{i}": 1 for i in range(1, 50)}
    right = df.select(*[F.col(c).alias("r_" + c) for c in df.columns])
    got = overlap_join(df, right, [("k", "r_k")], F.col("s"), F.col("e"), "r_s", "r_e", max_ts())
    assert sorted((r["id"], r["r_id"]) for r in got.collect() if r["k"] == "W0") == [
        ("far", "far"), ("far", "r0"), ("r0", "far"), ("r0", "r0")]
    assert got.count() == 49 + 4


def test_midnights_do_not_depend_on_the_time_zone(spark):
    from strata.operators.intervals import midnights
    df = spark.createDataFrame([(dt.datetime(2024, 4, 26, 1), dt.datetime(2024, 4, 27, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")     # no midnight on 26 April 2024
    try:
        found = df.select(midnights(F.col("s"), F.col("e"), "2024-01-01", "2024-12-31")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.date(2024, 4, 27)]


def test_settled_timeline_shows_what_resolution_picks(spark):
    data = [("N1", "W1", "LIFECYCLE", "PLANNED", "2020-01-01", None),
            ("N2", "W1", "LIFECYCLE", "DRILLING", "2021-03-01", "2021-05-01"),
            ("N3", "W1", "LIFECYCLE", "PLANNED", "2021-05-01", "2023-01-01"),
            ("N4", "W1", "LIFECYCLE", None, "2022-06-01", "2022-06-02"),
            ("N5", "W1", "LIFECYCLE", "LOST", "2022-07-01", "2022-07-01"),
            ("N6", "W2", "LIFECYCLE", "PLANNED", "2020-01-01", "2020-02-01"),
            ("N7", "W2", "LIFECYCLE", "PLANNED", "2020-03-01", "2020-04-01"),
            ("N8", None, "LIFECYCLE", "PLANNED", "9998-01-01", "9999-12-31")]
    native = wells.stage_native_status(native_df(spark, data))
    timeline = settle_periods(native, ["well_id", "status_type"], "effective_date", "expiry_date",
                              ["row_changed_at", "status_id", "status_value"])
    found = rows(timeline.drop("status_type"))
    assert found == rows([
        ("W1", "PLANNED", d("2020-01-01"), d("2021-03-01"), False),
        ("W1", "DRILLING", d("2021-03-01"), d("2021-05-01"), True),
        ("W1", "PLANNED", d("2021-05-01"), d("2022-06-01"), True),
        ("W1", None, d("2022-06-01"), d("2022-06-02"), True),
        ("W1", "PLANNED", d("2022-06-02"), None, True),
        ("W2", "PLANNED", d("2020-01-01"), d("2020-02-01"), False),
        ("W2", "PLANNED", d("2020-03-01"), d("2020-04-01"), False),
        (None, "PLANNED", d("9998-01-01"), d("9999-12-31"), False)])
    for day in ("2020-01-31", "2021-03-01", "2022-06-01", "2022-07-01", "2024-01-01"):
        shown = timeline.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to > '{day}')")
        assert rows(shown.select("well_id", "status_value")) == rows(
            resolve_current(native, day).select("well_id", "status_value"))


def test_busy_key_is_spread_by_every_interval_join(spark):
    """No exchange of the interval joins deals rows by the key alone."""
    from strata.functions import max_ts
    from strata.operators.intervals import overlap_join, point_in_period_join
    schema = "k string, id string, s timestamp_ntz, e timestamp_ntz, v string"
    left, right = (spark.createDataFrame(_spans(seed, 60), schema) for seed in (1, 2))
    right = right.select(*[F.col(c).alias("r_" + c) for c in right.columns])
    joins = [overlap_join(left, right, [("k", "r_k")], F.col("s"), F.col("e"), "r_s", "r_e", max_ts()),
             point_in_period_join(left, right, "k", "r_k", F.col("s"), "r_s", "r_e")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for joined in joins:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
        assert all("__bin" in keys or "__vbin" in keys or "__lrow" in keys or "struct" in keys for keys in dealt), dealt
        assert dealt
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
