"""Wells counted per midnight."""

from strata.plans.observed import wells_per_midnight
from tests.conftest import d, rows, ts


def test_wells_count_once_per_midnight_without_a_row_per_day(spark):
    versions = [("A", "Active", ts("2023-05-01"), ts("2024-01-02 06:00")),
                ("A", "active ", ts("2024-01-01 12:00"), ts("2024-01-03")),       # overlaps the first
                ("B", "ACTIVE", ts("2024-01-02"), None),
                ("B", None, ts("2024-01-04"), ts("2024-01-04 12:00")),
                (None, "ACTIVE", ts("2024-01-01"), ts("2024-01-02"))]
    history = spark.createDataFrame(versions, "well_id string, lifecycle string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = wells_per_midnight(history, "2024-01-01", "2024-01-04")
    assert rows(found) == rows([(d("2024-01-01"), "ACTIVE", 1), (d("2024-01-02"), "ACTIVE", 2), (d("2024-01-03"), "ACTIVE", 1),
                                (d("2024-01-04"), "ACTIVE", 1), (d("2024-01-04"), None, 1)])
    days = wells_per_midnight(history.where("well_id = 'B'"), "2024-01-01", "2024-12-31")
    assert days.count() == 366
