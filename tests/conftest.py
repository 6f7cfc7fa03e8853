import datetime as dt
import decimal
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    if "spark.checkpoint.dir" not in dict(SparkConf().getAll()):
        session = session.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    session = session.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def canon(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df_or_list):
    """Rows as a sorted list of tuples (a multiset), floats rounded."""
    data = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    return sorted((tuple(canon(v) for v in r) for r in data), key=_sort_key)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def d(text):
    return dt.date.fromisoformat(text) if text else None
