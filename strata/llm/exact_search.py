"""Exact nearest vectors by inner product, in tiles of queries and candidates.

Queries are written once. Every task turns its share of the candidates into a matrix, reads the
queries tile by tile, and multiplies them. From each tile it keeps only the best candidates per
query, and these short lists are merged in a tree. Nothing is approximated, and neither side is
ever whole in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ranking import merge_best
from strata.llm.shared import map_batches, shared_folder

BEST_VECTORS = 20
QUERIES_AT_ONCE = 512
CANDIDATES_AT_ONCE = 1 << 13
#: Candidates of a task that are a matrix at the same time, as numbers and as rows.
SHARE_VALUES = 1 << 24
SHARE_ROWS = 1 << 20
QUERIES_PER_FILE = 100_000

_PLACE = np.int64(SHARE_ROWS)
_NOWHERE = np.iinfo(np.int64).min


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of at least ``width`` numbers, short ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    row = np.repeat(np.arange(len(vectors)), lengths)
    rows[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return rows


def _query_tiles(folder: str) -> Iterator[pa.RecordBatch]:
    source, root = fs.FileSystem.from_uri(folder)
    for file in source.get_file_info(fs.FileSelector(root)):
        if file.base_name.endswith(".parquet"):
            with source.open_input_file(file.path) as opened:
                yield from pq.ParquetFile(opened).iter_batches(QUERIES_AT_ONCE)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
            part = batch.slice(at, CANDIDATES_AT_ONCE)
            if held and (sum(len(p.column("vector").flatten()) for p in [*held, part]) > SHARE_VALUES
                         or sum(p.num_rows for p in [*held, part]) > SHARE_ROWS):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _best_keys(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Per query its best candidates, each as one number: the score, then its place from the end.

    Candidates are sorted by id, so the greater number is the better candidate, ties included.
    """
    first, end = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
    kept = np.zeros((len(queries), 0), np.int64)
    for at in range(0, len(candidates), CANDIDATES_AT_ONCE):
        tile = (queries @ candidates[at:at + CANDIDATES_AT_ONCE].T).astype(np.int64)
        keys = tile * _PLACE + (_PLACE - 1 - np.arange(at, at + tile.shape[1]))
        for q in np.flatnonzero((first < end) & (end > at) & (first < at + tile.shape[1])):
            keys[q, max(first[q] - at, 0):end[q] - at] = _NOWHERE     # a query isn't its own neighbour
        if keys.shape[1] > most:
            keys = np.partition(keys, -most, axis=1)[:, -most:]
        kept = np.concatenate([kept, keys], axis=1)
        if kept.shape[1] > most:
            kept = np.partition(kept, -most, axis=1)[:, -most:]
    return kept


def nearest(queries: DataFrame, candidates: DataFrame, most: int = BEST_VECTORS) -> DataFrame:
    """The ``most`` candidates with the highest inner product per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as doubles without
    nulls. Equal scores are listed by ``vec_id``, and candidates with the query's own id are left
    out. A shorter vector counts as filled up with zeros. Rows without an id take no part. Rows
    that share an id are separate candidates, and as queries they have a list each. Products
    that are too large to be exact fail the job.
    """
    rows = queries.filter("vec_id IS NOT NULL").select(F.monotonically_increasing_id().alias("query"), F.col("vec_id").cast("long"), "vector")
    folder = shared_folder(queries.sparkSession, "query-vectors")
    rows.repartition(rows.count() // QUERIES_PER_FILE + 1).write.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share in _shares(batches):
            share = share.sort_by("vec_id").combine_chunks()
            ids, matrix = share.column("vec_id").to_numpy(), _matrix(share.column("vector").chunk(0), 0)
            largest = np.abs(matrix).max(initial=0)
            for tile in _query_tiles(folder):
                asked = _matrix(tile.column("vector"), matrix.shape[1])
                if asked.shape[1] > matrix.shape[1]:
                    matrix = np.pad(matrix, ((0, 0), (0, asked.shape[1] - matrix.shape[1])))
                if largest * np.abs(asked).max(initial=0) * asked.shape[1] * SHARE_ROWS >= 2.0 ** 62:
                    raise ValueError("vectors have components too large for exact products")
                own = tile.column("vec_id").to_numpy()
                keys = _best_keys(asked, own, matrix, ids, most)
                query, column = np.nonzero(keys != _NOWHERE)
                key = keys[query, column]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile.column("query").to_numpy()[query]), pa.array(own[query]), pa.array(ids[_PLACE - 1 - key % _PLACE]), pa.array(key // _PLACE)],
                    ["query", "query_id", "vec_id", "score"])

    asked_of = candidates.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "vector")
    found = map_batches(asked_of, run, "query long, query_id long, vec_id long, score long")
    return merge_best(found, "query", [F.col("score").desc(), F.col("vec_id")], most).select("query_id", "rank", "vec_id", "score")


def whole_steps(vector: Column, steps: int) -> Column:
    """Components in whole steps of 1 / ``steps``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))     # NaN is above infinity
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def nearest_embeddings(spark: SparkSession, source_dir: str, steps: int = 64, every: int = 20) -> DataFrame:
    """The nearest other embeddings of each whose id is divisible by ``every``."""
    vectors = (spark.read.parquet(f"{source_dir}/embeddings.parquet")
               .select("vec_id", whole_steps(F.col("embedding"), steps).alias("vector")).filter("vector IS NOT NULL"))
    return nearest(vectors.filter(F.col("vec_id") % every == 0), vectors, BEST_VECTORS)
