"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) times for certain.
What is missing is sampled without replacement: documents are ranked by their random odds
divided by their odds of inclusion, and taken in this order unless they exceed the words that are
still missing. Inclusion is proportional to a document's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import documents, map_batches, running_total, stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Parts into which a source's ranking is dealt, and copies of each source's row in the join.
RANK_PARTS = 4096
SALTS = 32


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take per source, of ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all words. No
    target exceeds ``most`` times its source; the excess goes to the others by weight until
    none does.
    """
    sources = stage(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") ** 2).alias("squares"),
                                                   F.count("*").alias("documents")), "sources")
    parts = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("source").asc_nulls_last()
    dealt = stage(sources.repartitionByRange(parts, order).withColumn("all", F.lit(0)).withColumn("part", F.spark_partition_id()), "source-order")
    turn = F.col("turn") % len(weights)
    weighed = stage(running_total(dealt, "all", "part", [order], F.lit(1), "turn")
                    .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                    .select("source", "source_size", "squares", "documents", "weight"), "source-weights")
    cap = F.col("source_size") * most
    level = 0.0
    while True:     # every turn caps at least one more source, and few are needed
        over = cap <= F.col("weight") * level
        all_words, capped, weight = weighed.agg(F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        reached = ((all_words or 0) - (capped or 0)) / weight if weight else level
        if reached <= level:
            break
        level = reached
    return weighed.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def fill_gaps(waiting: DataFrame) -> DataFrame:
    """The ``row`` of documents that fill what a source still misses, its ``gap``.

    Documents of ``key``, ``gap``, ``size``, ``part``, ``rank``, ``doc_id`` and ``row`` are taken in their order
    unless they exceed what is left. At the end, the smallest one that is left over is taken if that
    comes closer to the target. Of equal sizes only the first can fit, as many as the gap holds, and
    one more may end the sample. So a source's task sees a number of documents that depends on the
    gap, which is smaller than one document, and not on the source.
    """
    first = waiting.filter("size < 2 * gap")
    for group in (["key", "size", "part"], ["key", "size"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("rank", "doc_id", "row"))
        first = first.withColumn("place", place).filter("place <= floor(gap / size) + 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby(_rows(batches), key=lambda r: r[0]):
            taken, over, left = [], None, None
            for _, gap, size, row in own:
                left = gap if left is None else left
                if size <= left:
                    taken.append(row)
                    left -= size
                elif over is None or size < over[0]:
                    over = size, row
            if over and over[0] - left < left:
                taken.append(over[1])
            yield pa.RecordBatch.from_arrays([pa.array(taken, pa.int64())], ["row"])

    parts = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = first.repartition(parts, "key").sortWithinPartitions("key", "rank", "doc_id", "row")
    return map_batches(ordered.select("key", "gap", "size", "row"), run, "row long")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Per row of ``doc_id``, ``text`` and ``source``: ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``.

    Reruns take the same documents. A null text has no words and is taken for certain only.
    """
    sized = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "sizes")
    # Each source's row goes to every salt, so a source with much of the corpus is spread out.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    targets = (source_targets(sized).withColumn("key", key).drop("source", "weight")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))

    def odds_against(size):
        share = F.greatest(F.lit(1e-9), F.least(F.lit(0.999), F.col("missing") * size / F.greatest("squares", F.lit(1))))
        return (1 - share) / share

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    usual = odds_against(F.col("source_size") / F.col("documents"))     # of an average document, which spreads ranks over all parts
    ranked = stage(
        sized.withColumn("key", key).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(targets, ["key", "salt"])
        .withColumn("certain", F.floor(ratio + 1e-9)).withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumn("chance", chance).withColumn("rank", F.col("chance") / (1 - F.col("chance")) * odds_against(F.col("size")))
        .withColumn("part", F.floor(F.col("rank") / (usual + F.col("rank")) * RANK_PARTS))
        .drop("salt", "squares", "documents", "chance"), "ranked")
    summed = stage(running_total(ranked, "key", "part", ["rank", "doc_id", "row"], F.col("size"), "before"), "summed")
    chosen = (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("missing"))
    # Up to here all documents fit; one row per source says where that ends.
    ends = (summed.filter((F.col("size") > 0) & ~chosen).groupBy("key").agg((F.first("missing") - F.min("before")).alias("gap"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    waiting = (summed.filter((F.col("size") > 0) & ~chosen).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
               .join(ends, ["key", "salt"]))
    filling = fill_gaps(waiting).withColumn("filling", F.lit(1))
    copies = F.col("certain") + F.when(chosen | F.col("filling").isNotNull(), 1).otherwise(0)
    return (summed.join(filling, "row", "left").withColumn("copies", copies.cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows that share an id are taken alike."""
    taken = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter(F.col("copies") > 0)
    taken = taken.select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).select(*(docs[c] for c in docs.columns))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document goes into a mix of all sources."""
    return mix(documents(spark, source_dir))
