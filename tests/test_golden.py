"""A hand-worked example: four full extracts of five wells, with answers worked out by hand."""

import pytest

from strata.operators import history
from strata.plans import wells
from tests.conftest import rows, ts
from tests.fixtures import ( native_df
                            )


FULL_CHANGES = [
    ("W1", ts("2024-01-10 09:00:00"), "lifecycle", "DRILLING", "PRODUCING", "VALUE_CHANGE"),
    ("W1", ts("2024-01-10 09:00:00"), "outcome", None, "GAS", "VALUE_POPULATED"),
    ("W1", ts("2024-02-01 00:00:00"), "well_condition", "ACTIVE", None, "VALUE_CLEARED"),
    ("W2", ts("2024-01-12 00:00:00"), "lifecycle", "PRODUCING", "Producing",
     "FORMAT_ONLY_CHANGE"),
    ("W3", ts("2024-01-25 00:00:00"), "lifecycle", "PRODUCING", "SHUT_IN", "VALUE_CHANGE"),
]


def test_resolution(spark):
    native = wells.stage_native_status(native_df(spark))
    got = rows(history.resolve_current(native, "2024-03-01").select(
        "well_id", "status_type", "status_id", "current_record_count",
        "current_resolution_status"))
    expected = [
        ("W1", "CONDITION", "N9", 2, "MULTIPLE_CURRENT_RECORDS"),
        ("W1", "LIFECYCLE", "N3", 1, "RESOLVED"),
        ("W2", "LIFECYCLE", "N4", 1, "RESOLVED"),
        ("W3", "LIFECYCLE", "N6", 1, "RESOLVED"),
    ]
    assert got == rows(expected)
