"""Lookup loading with a declared schema, from Parquet or a CSV seed."""

import decimal
import os
import tempfile

import pytest

from strata.sources.tables import load_lookup


def _csv(text):
    folder = tempfile.mkdtemp(prefix="strata-seed-")
    path = os.path.join(folder, "jv_interest.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_seed_keeps_names_and_decimals(spark):
    path = _csv("jv_contract_name,interest_pct\nJV (North) / Block-1 ,62.50\njv a,\n")
    got = sorted(load_lookup(spark, path).collect(), key=lambda r: r.jv_contract_name)
    assert [(r.jv_contract_name, r.interest_pct) for r in got] == [
        ("JV (North) / Block-1 ", decimal.Decimal("62.50")), ("jv a", None)]


def test_csv_seed_with_unreadable_percentage_fails(spark):
    path = _csv("jv_contract_name,interest_pct\nJV A,sixty\n")
    with pytest.raises(Exception):
        load_lookup(spark, path).collect()


def test_parquet_lookup_reads_declared_types(spark, data_dir):
    df = load_lookup(spark, os.path.join(data_dir, "sf0.001", "jv_interest.parquet"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "decimal(5,2)"]
    assert df.count() > 0
