"""Ranked lexical search that scans whole documents with an Aho-Corasick automaton.

There is no index of the documents. The terms of many search items form one automaton, which is
broadcast and counts every term while it reads a text. Each term stands between two blanks in the
automaton, and every character that is in no term becomes a blank in the text, so only whole terms
are found. A first scan counts the documents that hold each term, a second one scores them, and
tasks keep only the best documents of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ranking import BestRows, merge_best
from strata.llm.shared import documents, map_batches, text_slices

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST_DOCUMENTS = 50
#: Limits of a block of items, whose automaton is broadcast; more items take further scans.
ITEMS_AT_ONCE = 10_000
TERMS_AT_ONCE = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class ItemBlock:
    """The terms of some items: which items each term belongs to, and the automaton that finds it."""

    def __init__(self, pairs: list[tuple[int, str]]):
        self.items = sorted({item for item, _ in pairs})
        self.terms = sorted({term for _, term in pairs})
        place = {item: i for i, item in enumerate(self.items)}
        number = {term: i for i, term in enumerate(self.terms)}
        by_term = np.array(sorted((number[term], place[item]) for item, term in pairs), np.int64).reshape(-1, 2)
        self.owners = by_term[:, 1]
        self.bounds = np.searchsorted(by_term[:, 0], np.arange(len(self.terms) + 1))
        self.finder: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None}     # every worker builds it once

    def counts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms per text, and per text and known term in it: number of the text, of the term, occurrences."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i, term in enumerate(self.terms):
                self.finder.add_word(f" {term.encode().decode('latin-1')} ", i)
            self.finder.make_automaton()
        plain = [(t or b"").translate(_BYTES) for t in texts]
        joined = b" " + b" ".join(plain) + b" "
        starts = np.cumsum([0, *(len(t) + 1 for t in plain)])
        blank = np.frombuffer(joined, np.uint8) == 32
        begun = np.concatenate([[0], np.cumsum(blank[:-1] & ~blank[1:])])
        sizes = np.diff(begun[starts])
        if not self.terms:
            return sizes, *np.zeros((3, 0), np.int64)
        # Bytes as characters: a blank never occurs within a longer character.
        found = np.fromiter(chain.from_iterable(self.finder.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, found[:, 0] - 1, "right") - 1
        both, times = np.unique(text * len(self.terms) + found[:, 1], return_counts=True)
        return sizes, *np.divmod(both, len(self.terms)), times


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Blocks of whole items within the limits, or with one item that alone exceeds them.

    Rows with the same ``item_id`` are one item with all their terms.
    """
    lowered = F.translate("text", _UPPER, _LOWER)
    pairs = (items.filter(F.col("item_id").isNotNull())
             .select(F.col("item_id").cast("long").alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
             .distinct().orderBy("item"))
    block: list[tuple[int, str]] = []
    own: list[tuple[int, str]] = []
    count = 0
    for item, term in pairs.toLocalIterator():
        if own and own[0][0] != item:
            block, own, count = block + own, [], count + 1
            if len(block) >= TERMS_AT_ONCE or count >= ITEMS_AT_ONCE:
                yield ItemBlock(block)
                block, count = [], 0
        own.append((item, term))
    if block or own:
        yield ItemBlock(block + own)


def _search_block(docs: DataFrame, block: ItemBlock, most: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for _, texts in text_slices(batches):
            sizes, _, term, _ = shared.value.counts(texts)
            holding += np.bincount(term, minlength=len(holding))
            filled, total = filled + np.count_nonzero(sizes), total + int(sizes.sum())
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *term.tolist()]), pa.array([total, filled, *holding[term].tolist()])], ["term", "documents"])

    # One row per term of the block.
    sums = {r["term"]: r["n"] for r in map_batches(docs, count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect()}
    everything, filled = max(sums.pop(-2, 0), 1), sums.pop(-1, 0)
    weights = np.zeros(len(block.terms), np.int64)
    for term, holding in sums.items():
        weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best = BestRows(len(own.items), most)
        for part, texts in text_slices(batches):
            sizes, text, term, times = own.counts(texts)
            length = 50 + 50 * sizes * filled // everything
            points = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
            shares = own.bounds[term + 1] - own.bounds[term]
            each = np.repeat(np.arange(len(term)), shares)
            owner = own.owners[own.bounds[term][each] + np.arange(len(each)) - np.repeat(np.cumsum(shares) - shares, shares)]
            scores = np.zeros((len(texts), len(own.items)), np.int64)
            np.add.at(scores.reshape(-1), text[each] * len(own.items) + owner, points[each])
            best.add(scores, part.column("doc_id").to_numpy())
        number, score, doc_id = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(np.array(own.items, np.int64)[number]), pa.array(score), pa.array(doc_id)], ["item_id", "score", "doc_id"])

    found = map_batches(docs.filter("doc_id IS NOT NULL"), score, "item_id long, score long, doc_id long")
    return merge_best(found, "item_id", [F.col("score").desc(), F.col("doc_id")], most)


def search(docs: DataFrame, items: DataFrame, most: int = BEST_DOCUMENTS) -> DataFrame:
    """The best ``most`` documents per item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A term counts more
    the fewer documents hold it, the more often it occurs in a document, and the shorter that is.
    Only documents that score above 0 are listed, equal scores by ``doc_id``; rows that share an id
    each have a place. Null and empty texts hold no term. Documents without an id count in the
    statistics but are not listed, and items without an id or a term have no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = [_search_block(docs, block, most) for block in item_blocks(items)]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, blocks).select("item_id", "rank", "doc_id", "score")


def item_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, by their words."""
    return search(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
