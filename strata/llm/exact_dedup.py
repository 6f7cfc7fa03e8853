"""Exact deduplication by full content, safe for texts that make up much of the corpus.

Copies are merged three times: within each task before anything moves, then per salted group,
then between the winners of a frequent text's salts. Each merge groups by the whole text, and
a digest only decides where rows go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import SALTS, documents, free_name, frequent_keys, map_batches, spread_join, stage, text_slices


def _digests(docs: DataFrame, with_content: bool, row: str | None = None) -> DataFrame:
    """``doc_id``, the digest of the text in lower-case ASCII, that text if wanted, and the column ``row`` of row numbers if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            folded = [(t or b"").lower() for t in texts]     # bytes.lower changes A to Z only
            columns = {"doc_id": part.column("doc_id"), "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in folded])}
            yield pa.RecordBatch.from_pydict(columns | ({"content": pa.array(folded, pa.binary())} if with_content else {})
                                             | ({row: part.column(row)} if row else {}))

    schema = "doc_id long, text_sha256 string" + ", content binary" * with_content + (f", {row} long" if row else "")
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", *([row] if row else [])), run, schema)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per group of equal texts; Spark merges within each task first."""
    return rows.groupBy(*keys, "text_sha256", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def mark_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. The row
    with the largest ``doc_id`` stays. Rows without an id stay only if no copy has one, and
    copies that share the largest id are all marked as kept. ``row`` names a column of row numbers
    to add to the result.
    """
    digests = stage(_digests(docs, with_content=False, row=row), "digests")
    hot = frequent_keys(digests.groupBy("text_sha256").count(), "text_sha256", digests.count())
    rows = _digests(docs, with_content=True).select(
        "text_sha256", "content", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
    is_hot = F.col("text_sha256").isin(hot) if hot else F.lit(False)
    groups = [_merged(rows.filter(~is_hot)).drop("content")]
    if hot:
        salted = rows.filter(is_hot).withColumn("salt", F.pmod(F.xxhash64("keep_id"), F.lit(SALTS)))
        groups.append(_merged(_merged(salted, "salt")).drop("content"))
    found = (reduce(DataFrame.union, groups).groupBy("text_sha256")
             .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts"))
             .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size"))
                         .otherwise(F.raise_error(F.lit("two different texts have the same SHA-256")).cast("long"))))
    return spread_join(digests, found, "text_sha256", hot, F.col("doc_id")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *([row] if row else []))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per text, with all its columns.

    Ids may be null or repeated, so rows are numbered, and the numbers are written down to stay
    the same in every read.
    """
    row = free_name(docs, "copy_row")
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    marked = stage(mark_copies(numbered, row), "marked-copies")
    stays = marked.filter("kept").groupBy("text_sha256").agg(F.max(row).alias(row))
    return numbered.join(marked.join(stays, row, "left_anti").select(row), row, "left_anti").drop(row)


def text_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return mark_copies(documents(spark, source_dir))
