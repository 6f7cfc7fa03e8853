"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent sequences of one to three characters, in order. A document
belongs to the language whose profile its own is closest to, by the sum of the distances
between each sequence's places; a sequence that a profile lacks counts as the profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import documents, map_batches, text_slices
from strata.llm.toxicity import held_out

PROFILE = 400
#: Documents per language that profiles are learned from, at most.
MOST_PER_LANGUAGE = 2000
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _letters(text: bytes) -> np.ndarray:
    """Lower-case letters' code points, in words between single spaces."""
    if not _LETTERS:
        chars = np.full(0x110000, 32, np.int64)
        for code in range(0x110000):
            if chr(code).isalpha():
                chars[code] = ord(chr(code).lower()[0])
        _LETTERS.append(chars)
    codes = _LETTERS[0][np.frombuffer(b" \0\0\0" + text.decode("utf-8", "replace").encode("utf-32-le", "replace") + b" \0\0\0", np.uint32)]
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Different sequences of one to three characters as integers, and how often each occurs."""
    one = _letters(text)
    two = one[:-1] << 21 | one[1:]
    return np.unique(np.concatenate([one, two, two[:-1] << 21 | one[2:]]), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent codes in order; ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, most: int = MOST_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A profile per value of ``lang``, from at most ``most`` of its documents, chosen by a hash of their id."""
    known = docs.filter(F.col("lang").isNotNull()).select("lang", "doc_id", F.xxhash64("doc_id").alias("turn"))
    parts = Window.partitionBy("lang", F.pmod("turn", F.lit(64))).orderBy("turn", "doc_id")
    first = known.withColumn("place", F.row_number().over(parts)).filter(F.col("place") <= -(-most // 64))     # no task ranks a whole language
    chosen = first.select(F.col("lang").alias("chosen_lang"), F.col("doc_id").alias("chosen_id")).distinct()
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("chosen_lang")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
                codes, counts = ngrams(text or b"")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    counted = map_batches(sample.select("lang", "text"), run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE).orderBy("lang", "place").toPandas()
    return {lang: own["code"].to_numpy() for lang, own in top.groupby("lang")}


def identify(text: bytes, profiles: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple[str, float]:
    """The closest language and 1 less its distance as a part of the largest possible one.

    Profiles are given as codes in ascending order and their places. A text without letters is
    ``und`` with score 0, as are all texts if there is no profile. Ties go to the first name.
    """
    own = ranked(*ngrams(text))
    if len(own) <= 1 or not profiles:     # only the space
        return UNKNOWN, 0.0
    best, least = UNKNOWN, np.inf
    for lang, (codes, places) in profiles.items():
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        apart = np.where(codes[at] == own, np.abs(places[at] - np.arange(len(own))), PROFILE).sum()
        if apart < least:
            best, least = lang, apart
    return best, float(max(0.0, 1 - least / (PROFILE * len(own))))


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` per row of ``doc_id`` and ``text``."""
    by_code = {lang: (codes[order := np.argsort(codes)], order) for lang, codes in sorted(profiles.items())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [identify(t or b"", by_code) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, by profiles of the documents that are not held out."""
    docs = documents(spark, source_dir)
    found = predict(docs, learn_profiles(docs.filter(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
