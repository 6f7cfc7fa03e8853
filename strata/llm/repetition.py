"""Quality rules on repetition inside a document, from a suffix array over its words.

Neighbours in the suffix array share the longest common prefixes. Where these are long enough
they form intervals, each of which is a maximal repeated run of words. The spans of all its
occurrences are united, and a document is kept if they cover a small part of it and the longest
repeat is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import documents, map_batches, text_slices

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
LEAST_WORDS = 20
#: Words from which a repeated run counts, and the percentage of a text that such runs may cover.
REPEAT_WORDS = 8
MOST_REPEATED = 30
#: For the suffix-array rule, shorter repeats count too.
SHORT_REPEAT = 4
MOST_COVERED = 40
LONGEST_REPEAT = 100


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """Per place, the length of the longest run of words from there that occurs elsewhere too.

    The suffix array comes from prefix doubling: suffixes are ranked by their first 1, 2, 4
    and so on words until all ranks differ. The ranks of each step then give the common
    prefixes of neighbours, from the longest step down.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.unique(words, return_inverse=True)[1]
    steps, width = [rank], 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            break
        steps.append(rank)
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n + 1, np.int64)
    for step in range(len(steps) - 1, -1, -1):
        size, ranks = 1 << step, np.concatenate([steps[step], [-1]])
        # Equal ranks near the end could stand for shorter suffixes, which are all different.
        same = (np.maximum(a, b) + size <= n) & (ranks[np.minimum(a, n)] == ranks[np.minimum(b, n)])
        common[1:n] += same * size
        a, b = a + same * size, b + same * size
    longest = np.empty(n, np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return longest


def covered(longest: np.ndarray, least: int) -> int:
    """Words in the union of all repeated runs of at least ``least`` words."""
    start = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + longest[start], -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, int, int, int, int, bool, bool, int, int]:
    """Counts and verdicts for a UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()     # bytes.split cuts at ASCII white space only
    numbers: dict[bytes, int] = {}
    longest = repeat_lengths(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    repeated, short, n = covered(longest, REPEAT_WORDS), covered(longest, SHORT_REPEAT), len(words)
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED * n
    top = int(longest.max(initial=0))
    return (n, len(text.translate(None, SPACE).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, not failed and 100 * short <= MOST_COVERED * n and top <= LONGEST_REPEAT, short, top)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_covered_words long, longest_repeat long")


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of each row's ``text``; a null text has no words and fails."""
    names = ["doc_id", *(m.split()[0] for m in MEASURES.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            columns = zip(*(measure(t or b"") for t in texts), strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, {MEASURES}")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition and other counts of every document, and whether it is kept."""
    return judge(documents(spark, source_dir))
