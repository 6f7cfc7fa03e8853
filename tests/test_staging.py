"""Staged tables last as long as the application that made them; results stay."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

JOB = """
import sys
from pyspark.sql import SparkSession
from strata.plans.context import JobContext

spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
ctx = JobContext(spark, "/wells")
staged = ctx.stage(spark.range(5), "numbers")
ctx.write(staged.selectExpr("id * 2 AS id"), "doubled")
assert staged.count() == 5
"""


def test_a_finished_application_leaves_only_its_results():
    folder = tempfile.mkdtemp(prefix="strata-test-store-")
    library = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", JOB, folder], check=True, timeout=120, cwd=library,
                   env={**os.environ, "PYTHONPATH": os.pathsep.join([library, os.environ.get("PYTHONPATH", "")])})
    written = {p.parts[-3] for p in Path(folder).rglob("*.parquet")}
    assert written == {"doubled"}
