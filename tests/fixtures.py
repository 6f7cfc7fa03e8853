"""Small hand-built inputs with known answers (made up for the tests)."""

import datetime as dt

from pyspark.sql import SparkSession

from strata import schemas
from tests.conftest import d, ts

FACET_DEFAULTS = {c: "X" for c in schemas.RAW_FACETS}


def status_row(uwi, updated, lifecycle=None, outcome=None, condition=None, **extra):
    row = dict(FACET_DEFAULTS, lifecycle=lifecycle, outcome=outcome, condition=condition)
    row.update(extra)
    return {"well_status_id": "S-" + uwi if uwi else None, "uwi": uwi, **row,
            "last_updated_at": ts(updated)}


def status_df(spark: SparkSession, rows):
    cols = schemas.STATUS_COLUMNS
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.WELL_STATUS)


# Four successive full extracts of the current-status source.
EXTRACTS = [
    [status_row("W1", "2024-01-01 00:00:00", "DRILLING", None, "ACTIVE"),
     status_row("W2", "2024-01-01 00:00:00", "PRODUCING", "GAS", "ACTIVE"),
     status_row("W3", "2024-01-05 00:00:00", "PRODUCING", "OIL", "ACTIVE"),
     status_row("W4", "2024-01-01 00:00:00", "PLANNED", None, None)],
    [status_row("W1", "2024-01-10 09:00:00", "PRODUCING", "GAS", "ACTIVE"),
     status_row("W2", "2024-01-12 00:00:00", "Producing", "GAS", "ACTIVE"),
     status_row("W3", "2024-01-05 00:00:00", "SHUT_IN", "OIL", "ACTIVE")],
    [status_row("W1", "2024-02-01 00:00:00", "PRODUCING", "GAS", None),
     status_row("W2", "2024-01-20 00:00:00", "Producing", "GAS", "ACTIVE"),
     status_row("W3", "2024-01-02 00:00:00", "SUSPENDED", "OIL", "ACTIVE")],
    [status_row("W1", "2024-02-01 00:00:00", "PRODUCING", "GAS", None),
     status_row("W2", "2024-01-20 00:00:00", "Producing", "GAS", "ACTIVE"),
     status_row("W3", "2024-01-25 00:00:00", "SHUT_IN", "OIL", "ACTIVE")],
]

NATIVE = [
    ("N1", "W1", "LIFECYCLE", "PLANNED", "2023-11-01", "2024-01-01"),
    ("N2", "W1", "LIFECYCLE", "DRILLING", "2024-01-01", "2024-01-10"),
    ("N3", "W1", "LIFECYCLE", "PRODUCING", "2024-01-10", None),
    ("N4", "W2", "LIFECYCLE", "PRODUCING", "2023-06-01", None),
    ("N5", "W3", "LIFECYCLE", "PRODUCING", "2023-12-01", "2024-01-08"),
    ("N6", "W3", "LIFECYCLE", "SUSPENDED", "2024-01-08", None),
    ("N7", "W5", "LIFECYCLE", "ABANDONED", "2020-01-01", "2021-01-01"),
    ("N8", "W2", "PRODUCT_TYPE", "GAS", "2024-06-01", None),
    ("N9", "W1", " condition ", "ACTIVE", "2024-01-01", None),
    ("N10", "W1", "CONDITION", "INACTIVE", "2024-01-01", None),
    ("N11", "W3", "CONDITION", "ACTIVE", "2024-01-01", "2024-03-01"),
]


def native_df(spark: SparkSession, rows=NATIVE):
    when = dt.datetime(2024, 1, 1)
    data = [(sid, uwi, "SRC", st, val, d(eff), d(exp), "Y", None, "loader", when, "loader", when)
            for sid, uwi, st, val, eff, exp in rows]
    return spark.createDataFrame(data, schemas.WELL_STATUS_NATIVE)


def wells_df(spark: SparkSession):
    names = [("W1", "JV A"), ("W2", "jv a"), ("W3", "JV B"), ("W4", None), ("W5", "JV Z")]
    data = [(u, "name", "AU", "QLD", "B1", "C", "S", "I", "P", "BU", jv,
             dt.datetime(2024, 1, 1)) for u, jv in names]
    return spark.createDataFrame(data, schemas.WELL)


def lookup_df(spark: SparkSession):
    import decimal
    return spark.createDataFrame([("JV A", decimal.Decimal("62.50")),
                                  ("JV B", decimal.Decimal("100.00"))], schemas.JV_INTEREST)


def empty_snapshot(spark: SparkSession):
    return spark.createDataFrame([], schemas.WELL_STATUS_SNAPSHOT)
