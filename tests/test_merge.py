"""Merges and raw scans that must fail loudly."""

import pytest

from strata import schemas
from strata.sources.tables import Sources


def test_missing_source_column_fails(spark, tmp_path):
    spark.createDataFrame([], schemas.WELL).drop("basin").write.parquet(str(tmp_path / "well"))
    with pytest.raises(ValueError, match="basin"):
        Sources(spark, str(tmp_path)).well


def test_source_folder_is_found_by_uri(spark, tmp_path):
    spark.createDataFrame([], schemas.WELL).write.parquet(str(tmp_path / "well"))
    assert Sources(spark, f"file://{tmp_path}").well.columns == schemas.WELL.names
