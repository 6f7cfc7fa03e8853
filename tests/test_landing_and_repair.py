"""Feed landing, identifier repair, business changes and month-end reports on small inputs made up for the tests."""

import os
import shutil
from strata.operators import identifiers
from strata.sources.landing import LandedFeed, day_report
from tests.conftest import d, rows, ts


def _delivery(spark, numbers):
    """Rows of a feed with six sequence numbers a day; every third has no update time."""
    data = [(n, ts(f"2024-01-0{1 + n // 6} 0{n % 6}:00:00"), None if n % 3 == 0 else ts("2024-01-01 00:00:00"), f"w{n}") for n in numbers]
    return spark.createDataFrame(data, "change_seq long, captured_at timestamp_ntz, last_updated_at timestamp_ntz, uwi string")


def test_deliveries_add_only_what_their_days_lack(spark, tmp_path):
    landed = LandedFeed(spark, str(tmp_path / "feed"))
    first = _delivery(spark, [0, 1, 1, 7, 1])
    stored = landed.land(first)
    assert rows(day_report(stored, first)) == [(d("2024-01-01"), 2, 2, 0, 1, ts("2024-01-01")), (d("2024-01-02"), 1, 0, 7, 7, ts("2024-01-01"))]
    assert rows(landed.land(first)) == rows(stored)
    second = _delivery(spark, [1, 2, 9, 12, 12])      # a late row, a copy of a stored one and a new day
    stored = landed.land(second)
    assert rows(stored.select("change_seq")) == [(n,) for n in sorted([0, 1, 2, 7, 9, 12], key=str)]
    one_day = landed.read([d("2024-01-02")], stored)
    assert rows(one_day.select("change_seq")) == [(7,), (9,)]
    assert "PartitionFilters: [isnotnull(capture_date" in one_day._jdf.queryExecution().toString()


def test_landing_nothing(spark, tmp_path):
    landed = LandedFeed(spark, str(tmp_path / "feed"))
    nothing = _delivery(spark, [1]).limit(0)
    assert day_report(landed.land(nothing), nothing).count() == 0
    assert landed.land(_delivery(spark, [1])).count() == 1


def test_only_clear_misspellings_are_replaced(spark):
    known = spark.createDataFrame([("W1",), ("W1",), ("w2",), ("W2",), (" W3",), (None,)], "uwi string")
    used = spark.createDataFrame([(x,) for x in ("W1", " w1", "w1 ", "w1 ", " W2", "w3", "W9", "", None)], "uwi string")
    found = identifiers.find_replacements(used, known)
    assert rows(found) == rows([(" w1", "W1"), ("w1 ", "W1"), ("w3", " W3")])
    repaired = identifiers.replace_identifiers(used, found)
    assert rows(repaired) == rows([("W1",), ("W1",), ("W1",), ("W1",), (" W2",), (" W3",), ("W9",), ("",), (None,)])
    assert identifiers.find_replacements(repaired, known).count() == 0
