"""Best-two-fit packing of tokenised documents into training sequences of a fixed length.

A sequence is filled greedily with the longest piece that still fits. If a gap remains, its
shortest piece gives way to two unpacked pieces that together fill the gap more tightly.

Which pieces go together depends on their lengths alone, and there are at most ``capacity``
different lengths. So the plan is made from one count per length, whatever the corpus size,
and says how often each combination of lengths occurs. Pieces then find their places by
their number among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import documents, map_batches, running_total, stage, text_slices
from strata.llm.tokens import TEXTS_ENCODED_AT_ONCE, encode_texts, tokenizer_path

SEQUENCE_TOKENS = 2048

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of at most ``capacity`` ids per document, of ``doc_id`` and ``text``.

    A null text is empty and still has its end id. Only documents that are too long are cut,
    into full pieces behind a first piece that takes the remainder.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, at_once=TEXTS_ENCODED_AT_ONCE):
            out = []
            ids, starts = encode_texts(tokenizer, texts)
            for doc_id, (first, last) in zip(part.column("doc_id").to_pylist(), pairwise(starts.tolist()), strict=True):
                total = last - first
                end = (total - 1) % capacity + 1
                bounds = [0, *range(end, total + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[first + a:first + b]))
                        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one sequence, from the numbers of unpacked pieces per length."""
    left, chosen, gap = left.copy(), [], capacity
    while gap:
        fitting = np.flatnonzero(left[:gap + 1])
        if not len(fitting):
            break
        length = int(fitting[-1])
        times = int(min(left[length], gap // length))
        chosen += [length] * times
        left[length] -= times
        gap -= times * length
    if gap and chosen:
        shortest = chosen[-1]
        for room in range(min(shortest + gap, capacity), shortest, -1):
            small = np.arange(1, room // 2 + 1)
            pairs = small[(left[small] > 0) & (left[room - small] > (small * 2 == room))]
            if len(pairs):
                return [*chosen[:-1], int(room - pairs[-1]), int(pairs[-1])]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces, from the number of pieces of each length.

    A row (length, first, times, sequence, offset) places the pieces number ``first`` and
    following of a length: ``times`` of them at ``offset`` in consecutive sequences from
    ``sequence`` on, the next ``times`` right behind those, and so on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, sequence, places = np.zeros_like(left), 0, []
    while left.any():
        chosen = Counter(_fill(left, capacity))
        times = min(int(left[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            places.append((length, used[length], times, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece has a place, equal rows one each; an empty table stays empty. Other columns
    stay as they are. ``pieces`` is read more than once, so pass a staged table.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    numbered = running_total(dealt, "length", "deal", ["doc_id", "piece"], F.lit(1), "number").drop("deal")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}   # one row per length
    places = plan_sequences(counts, capacity)
    starts = (places[:, 0] << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, times, sequence, offset = places[np.searchsorted(starts, (length << 48) + number, "right") - 1].T
            row, turn = np.divmod(number - first, np.maximum(times, 1))
            kept = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence + turn), pa.array(offset + row * length)],
                [*kept, "sequence_id", "offset"])

    schema = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return map_batches(numbered, run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack a table of documents; one row per piece."""
    return pack(stage(cut_pieces(docs, tokenizer or tokenizer_path(), capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, source_dir))
