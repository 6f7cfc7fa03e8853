"""Token files: concatenated document ids with Elias-Fano coded boundaries.

A file holds documents in ascending ``doc_id`` order. Its ids come first, 16 bits each while
the vocabulary allows it, then the coded ends of the documents and their coded ``doc_id``
values, then a JSON footer and the footer's length. The end of document i is a ``select`` on
the boundaries, so no table of 64-bit offsets is needed.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import monotone
from strata.llm.shared import documents, map_batches, shared_folder, stage, text_slices
from strata.llm.tokens import TEXTS_ENCODED_AT_ONCE, encode_texts, encoder, tokenizer_path

PARTS = ("shape", "low", "high", "samples")
#: Ids that a reader holds at once, unless one document has more.
IDS_AT_ONCE = 4_000_000


def write_tokens(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write ``doc_id`` and ``text`` as token files; one row (file, part, documents, tokens) per file.

    Documents are sorted over all files, null ids first; rows with equal ids are ordered by
    their text's hash. A null text is empty and has only its end id. A task that runs twice
    writes a second file, and only the one that its row names counts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name = f"{root}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        kind = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        lengths, doc_ids = [], []
        with target.open_output_stream(name) as out:
            for part, texts in text_slices(batches, at_once=TEXTS_ENCODED_AT_ONCE):
                ids, bounds = encode_texts(tokenizer, texts)
                out.write(ids.astype(kind).tobytes())
                lengths += np.diff(bounds).tolist()
                doc_ids += part.column("doc_id").to_pylist()
            known = np.array([d for d in doc_ids if d is not None], np.int64)
            least = int(known[0]) if len(known) else 0
            footer = {"kind": kind, "documents": len(lengths), "tokens": sum(lengths),
                      "null_ids": len(lengths) - len(known), "least_id": least}
            for label, values in (("ends", np.cumsum(lengths)), ("doc_ids", known - least)):
                code = monotone.encode(values)
                footer[label] = [code[p].nbytes for p in PARTS]
                for p in PARTS:
                    out.write(code[p].tobytes())
            last = json.dumps(footer).encode()
            out.write(last + len(last).to_bytes(8, "little"))
        if lengths:
            yield pa.RecordBatch.from_pydict({"file": [name], "part": [TaskContext.get().partitionId()],
                                              "documents": [len(lengths)], "tokens": [sum(lengths)]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    return map_batches(ordered.select("doc_id", "text"), run, "file string, part long, documents long, tokens long")


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, target: fs.FileSystem, name: str):
        self.file = target.open_input_file(name)
        end = self.file.size()
        size = int.from_bytes(self.file.read_at(8, end - 8), "little")
        self.footer = json.loads(self.file.read_at(size, end - 8 - size))
        self.kind = np.dtype(self.footer["kind"])
        at = self.footer["tokens"] * self.kind.itemsize
        self.codes = {}
        for label in ("ends", "doc_ids"):
            code = {}
            for part, length in zip(PARTS, self.footer[label], strict=True):
                raw = self.file.read_at(length, at)
                code[part] = np.frombuffer(raw, np.int64 if part in ("shape", "samples") else np.uint8)
                at += length
            self.codes[label] = code

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from number ``first`` to before number ``last``."""
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, first * width), self.kind)

    def start(self, i: int) -> int:
        """How many ids come before document number ``i``."""
        return monotone.select(self.codes["ends"], i - 1) if i else 0

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i`` of this file."""
        return self.ids(self.start(i), self.start(i + 1))

    def doc_ids(self, first: int = 0, last: int | None = None) -> list[int | None]:
        """The ids of the documents from number ``first`` to before number ``last``, in their order."""
        last, nulls = self.footer["documents"] if last is None else last, self.footer["null_ids"]
        known = monotone.decode(self.codes["doc_ids"], max(first - nulls, 0), max(last - nulls, 0)) + self.footer["least_id"]
        return [None] * (min(last, nulls) - min(first, nulls)) + known.tolist()

    def blocks(self, most: int) -> Iterator[tuple[list[int | None], np.ndarray]]:
        """Blocks of documents with at most ``most`` ids, or one longer document: their ``doc_id`` values and bounds.

        Only the bounds of one block are decoded at a time; there is one more than documents.
        """
        first, count = 0, self.footer["documents"]
        while first < count:
            start = self.start(first)
            last = max(first + 1, bisect_right(range(count + 1), start + most, first + 1, key=self.start) - 1)
            yield self.doc_ids(first, last), np.concatenate([[start], monotone.decode(self.codes["ends"], first, last)])
            first = last


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the written ``files``: its start among all ids, its length and checksum."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)     # one row per file
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, base in zip(*(batch.column(c).to_pylist() for c in ("file", "base")), strict=True):
                source = TokenFile(target, name)
                for doc_ids, bounds in source.blocks(IDS_AT_ONCE):
                    ids = source.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
                    own = pairwise((bounds - bounds[0]).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(base + bounds[:-1]), pa.array(np.diff(bounds)),
                         pa.array([zlib.crc32(ids[a:b]) for a, b in own], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return map_batches(spread, run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the whole corpus as token files and list what they hold."""
    folder = shared_folder(spark, "token-files")
    files = stage(write_tokens(documents(spark, source_dir), folder, tokenizer_path()), "token-index")
    return read_tokens(files, folder)
