"""SimHash near-duplicates: a binary trie self-join within a budget of differing bits.

Two 64-bit fingerprints that differ in at most 3 bits agree in one of their four 16-bit
quarters. So each fingerprint is rotated to start with each quarter in turn, and rotated
fingerprints that start alike form a trie. The self-join of a trie walks pairs of nodes from
the root, adds up the bits in which their paths differ, and leaves a pair once these exceed the
budget. Subtrees that are already linked throughout are not compared again. Each trie returns
the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import documents, free_name, frequent_keys, map_batches, spread_join, stage, text_slices

SHINGLE_WORDS = 3
MOST_BITS = 3
QUARTER = 16
#: A trie with more fingerprints is split into pairs of subtrees, by so many further bits.
LARGE_TRIE = 4_000_000
SPLIT_BITS = 6
#: Rotated fingerprints per task, and those whose tries are joined at a time, unless one trie has more.
CODES_PER_TASK = 4_000_000
CODES_AT_ONCE = 200_000
#: Shingles whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A bit is set if it is set in over half of the XXH64 values of all word shingles, repeats
    included, after lower-casing A to Z. A shorter text is one shingle.
    """
    split = text.lower().split()     # bytes.split cuts at ASCII white space only
    if not split:
        return 0
    runs = [split[i:] for i in range(words)] if len(split) >= words else [[b" ".join(split)]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*runs, strict=False)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row`` and ``bits`` per row of ``doc_id``, ``row`` and ``text``; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array([fingerprint(t or b"", words) for t in texts], pa.int64())], ["doc_id", "row", "bits"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "row", "text"), run, "doc_id long, row long, bits long")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked members the smallest label of their group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (above := parent[parent]).tobytes() != parent.tobytes():
            parent = above
        labels = parent[labels]


def _pairs(*columns: np.ndarray) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns)).astype(np.int64)


def link_tries(codes: np.ndarray, roots: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Group labels after the self-joins of several tries.

    ``codes`` holds sorted distinct unsigned fingerprints, trie after trie. ``roots`` has the
    node pairs to start from as columns (first and end of one node, first and end of the other);
    a node paired with itself is a whole trie.
    """
    labels = np.arange(len(codes))
    waiting: list[dict[int, list[np.ndarray]]] = [{} for _ in range(most + 1)]
    waiting[0][0] = [roots]
    for differing in range(most + 1):     # closest pairs first, so that later ones meet linked subtrees
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])]) if len(labels) else labels
        for depth in range(65):     # below the last bit, every node is a single fingerprint
            if not (now := waiting[differing].pop(depth, None)):
                continue
            a, a_end, b, b_end = pairs = np.concatenate(now, axis=1)
            linked = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (labels[a] == labels[b])
            single = (a_end - a == 1) & (b_end - b == 1)
            x, y = a[single & ~linked], b[single & ~linked]
            close = np.bitwise_count(codes[x] ^ codes[y]) <= most
            if close.any():
                labels = _merge(labels, x[close], y[close])
                changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
            a, a_end, b, b_end = pairs[:, ~linked & ~single]
            if not len(a):
                continue
            ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)])
            a_cut, b_cut = (end - (ones[end] - ones[start]) for start, end in ((a, a_end), (b, b_end)))
            other = a != b
            same = [_pairs(a, a_cut, b, b_cut), _pairs(a_cut, a_end, b_cut, b_end)]
            cross = [_pairs(a, a_cut, b_cut, b_end), _pairs(a_cut, a_end, b, b_cut)[:, other]]
            for more, found in ((0, same), (1, cross)):
                if differing + more <= most:
                    found = np.concatenate(found, axis=1)
                    found = found[:, (found[1] > found[0]) & (found[3] > found[2])]
                    if found.size:
                        waiting[differing + more].setdefault(depth + 1, []).append(found)
    return labels


def _rotated(bits: Column, by: Column) -> Column:
    return F.when(by == 0, bits).otherwise(F.call_function("shiftleft", bits, by).bitwiseOR(F.call_function("shiftrightunsigned", bits, 64 - by)))


def near_links(distinct: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``bits`` within ``most`` (up to 3) differing bits.

    A trie that is too large for a task is split into all pairs of its subtrees that the budget
    allows, and each pair is joined on its own.
    """
    parts = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), distinct.count() * (64 // QUARTER) // CODES_PER_TASK)
    turned = (distinct.select("bits", F.explode(F.array(*map(F.lit, range(0, 64, QUARTER)))).alias("turn"))
              .withColumn("code", _rotated(F.col("bits"), F.col("turn")))
              .withColumn("trie", F.shiftrightunsigned("code", 64 - QUARTER) * 64 + F.col("turn")))
    large = turned.groupBy("trie").count().filter(F.col("count") > LARGE_TRIE).select("trie", F.lit(True).alias("large"))
    branch = F.shiftrightunsigned("code", 64 - QUARTER - SPLIT_BITS).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))
    masks = F.array(*[F.lit(m) for m in range(1 << SPLIT_BITS) if m.bit_count() <= most])
    split = (turned.join(large, "trie", "left").withColumn("branch", branch)
             .withColumn("mask", F.explode(F.when(F.col("large"), masks).otherwise(F.array(F.lit(-1)))))
             .withColumn("low", F.when(F.col("mask") < 0, 0).otherwise(F.least("branch", F.col("branch").bitwiseXOR(F.col("mask"))))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (filled := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(filled)
        trie, mask, low, turn, code = (table.column(c).to_numpy() for c in ("trie", "mask", "low", "turn", "code"))
        codes = code.view(np.uint64)
        order = np.lexsort((codes, low, mask, trie))
        trie, mask, low, turn, codes = trie[order], mask[order], low[order], turn[order], codes[order]
        fresh = np.flatnonzero(np.concatenate([[True], (trie[1:] != trie[:-1]) | (mask[1:] != mask[:-1]) | (low[1:] != low[:-1])]))
        end = np.concatenate([fresh[1:], [len(codes)]])
        # With a mask, the group holds two subtrees, one behind the other.
        branch_of = (codes >> np.uint64(64 - QUARTER - SPLIT_BITS)) & np.uint64((1 << SPLIT_BITS) - 1)
        before = np.concatenate([[0], np.cumsum(branch_of == low.astype(np.uint64))])
        cut = fresh + before[end] - before[fresh]
        two = mask[fresh] > 0
        roots = np.stack([fresh, np.where(two, cut, end), np.where(two, cut, fresh), end])
        first = 0
        while first < len(fresh):
            last = max(first + 1, int(np.searchsorted(end, fresh[first] + CODES_AT_ONCE, "right")))
            start, own = fresh[first], slice(fresh[first], end[last - 1])
            pairs = roots[:, first:last] - start
            labels = link_tries(codes[own], pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2])], most)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            turns = turn[own].astype(np.uint64)
            bits = np.where(turns == 0, codes[own], (codes[own] >> turns) | (codes[own] << ((np.uint64(64) - turns) % np.uint64(64)))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[labels[linked]])], ["a", "b"])
            first = last

    dealt = split.select("trie", "mask", "low", "turn", "code").repartition(parts, "trie", "mask", "low")
    return map_batches(dealt, run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its smallest reachable node, for all nodes of ``a`` and ``b`` that have a smaller one.

    Alternates two steps until nothing changes: link a node's larger neighbours to its smallest
    one, then its smaller neighbours. The number of rounds grows with the logarithm of the
    longest chain, and every round is a written table.
    """
    def least(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("m")), "a")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (found := state(now)) != before:
        before = found
        both = now.union(now.select("b", "a"))
        up = least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        down = least(up)
        now = stage(down.select("a", F.col("m").alias("b")).union(down.filter("b != m").select("b", "m")).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def grouped_copies(rows: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``row`` and ``bits`` per row of ``doc_id``, ``row`` and ``text``, and the ``first`` row of its component.

    The first row has the smallest id of the component, if any has one, and the smallest ``row``.
    """
    marked = stage(fingerprints(rows, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    distinct = stage(marked.groupBy("bits").agg(first, F.count("*").alias("count")), "distinct-fingerprints")
    roots = connected(near_links(distinct.select("bits"), most))
    placed = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("first"))
    frequent = frequent_keys(distinct, "bits", marked.count())
    return spread_join(marked, placed.select("bits", "root").join(named, "root").drop("root"), "bits", frequent, F.col("row"))


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.

    A component holds the rows that links of at most ``most`` differing bits connect, and its
    id is the smallest ``doc_id`` among them (null if none has one). Null texts and texts without
    words have fingerprint zero and are linked like others, and equal rows have equal results.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return grouped_copies(rows, words, most).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per component of near copies, with all its columns.

    The row with the smallest ``doc_id`` stays. Ids may be null or repeated, so rows are numbered,
    and the numbers are written down to stay the same in every read.
    """
    row = free_name(docs, "near_row")
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    copies = grouped_copies(numbered.select("doc_id", "text", F.col(row).alias("row"))).filter("row != first.row")
    return numbered.join(copies.select(F.col("row").alias(row)), row, "left_anti").drop(row)


def near_text_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_copies(documents(spark, source_dir))
