"""Toxicity from a weighted lexicon that an Aho-Corasick automaton finds in folded text.

Folding maps look-alike letters and digits that stand for letters to plain ones, and every
other character to a space. The lexicon holds words and word beginnings that are much more
frequent in toxic documents. Longer exception phrases around a match, which are at home in
other documents, cancel it. The weights found are divided by the square root of the words.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.shared import documents, free_name, map_batches, stage, text_slices

#: Labelled documents that the lexicon is learned from, at most.
MOST_LABELLED = 8000
#: Lengths of word beginnings that can become entries.
STEMS = range(4, 9)
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5
#: Words added to every length, so that a few words are no strong evidence.
EXTRA_WORDS = 20

#: Digits and signs that stand for letters.
SUBSTITUTES = dict(zip("01345789@$", "oieastbgas", strict=True))
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеіјорсухѕԁһкмтвнαεικνορτυχ", "aeijopcyxsdhkmtbhaeiknoptux", strict=True))


def _folding() -> np.ndarray:
    """The folded code point of each code point; 32 for what is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if code > 0x24F and not 0xD800 <= code < 0xE000 and len(plain := unicodedata.normalize("NFKC", char)) == 1:
            char = plain     # full-width and mathematical letters
        char = char.lower()
        char = HOMOGLYPHS.get(char, SUBSTITUTES.get(char, char))
        if len(char) == 1 and char.isalpha():
            table[code] = ord(char)
    return table


_TABLE: list[np.ndarray] = []


def fold(text: bytes) -> str:
    """Folded letters of a UTF-8 text in words between single spaces, with one at each end."""
    if not _TABLE:
        _TABLE.append(_folding())
    codes = _TABLE[0][np.frombuffer(b" \0\0\0" + text.decode("utf-8", "replace").encode("utf-32-le", "replace") + b" \0\0\0", np.uint32)]
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].tobytes().decode("utf-32-le")


@dataclass
class Lexicon:
    """Entries with their weights, exceptions among them with weight 0, and the density that means even odds."""

    weights: dict[str, float]
    even: float = 1.0
    finder: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "even": self.even, "finder": None}

    def matches(self, text: str) -> dict[int, str]:
        """The longest entry at each place of a folded text where one begins."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for entry in self.weights:
                self.finder.add_word(entry, entry)
            self.finder.make_automaton()
        found: dict[int, str] = {}
        if self.weights:
            for end, entry in self.finder.iter(text):     # at one place, longer entries end later
                found[end - len(entry)] = entry
        return found

    def density(self, text: str) -> float:
        """Weights found in a folded text, over the square root of its length in words."""
        total = sum(self.weights[entry] for entry in self.matches(text).values())
        return total / math.sqrt(text.count(" ") + EXTRA_WORDS)

    def score(self, text: str) -> float:
        """0 to 1; 0.5 where toxic and other documents are equally likely."""
        density = self.density(text)
        return density / (density + self.even)


def _stems(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _phrases(text: str, lexicon: Lexicon) -> set[str]:
    """The whole word at each match, alone and with its neighbour behind it."""
    out = set()
    for start, entry in lexicon.matches(text).items():
        word = text.find(" ", start + 2)
        behind = text.find(" ", word + 1)
        out |= {phrase for end in (word, behind) if end > 0 and len(phrase := text[start + 1:end + 1]) > len(entry)}
    return out


def _counts(sample: DataFrame, found, total: dict[int, int], least: int, label: int) -> dict[str, float]:
    """Log odds of toxic documents per string that ``found`` returns for texts, if ``least`` documents of a label have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            for toxic, text in zip(part.column("toxic").to_pylist(), texts, strict=True):
                strings = sorted(found(fold(text or b"")))
                yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array([toxic] * len(strings), pa.int32())], ["entry", "toxic"])

    counted = (map_batches(sample, run, "entry string, toxic int").groupBy("entry")
               .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    own = F.col("toxic") if label else F.col("all") - F.col("toxic")
    weight = (F.log((F.col("toxic") + 0.5) / (total[1] + 1)) - F.log((F.col("all") - F.col("toxic") + 1) / (total[0] + 2)))
    kept = counted.filter(own >= least).select("entry", weight.alias("weight"))
    kept = kept.filter(F.col("weight") >= LEAST_WEIGHT) if label else kept.filter(F.col("weight") <= 0)
    return {r["entry"]: r["weight"] for r in kept.collect()}     # strings of a bounded sample


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Lexicon:
    """Learn from at most ``most`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) that have a document.

    Rows are chosen by a hash of their id. Without toxic rows the lexicon is empty, and all
    documents score 0.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("label_id"), "label_id", "toxic").limit(most))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("text", "toxic"), "labelled")
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    total = Counter({r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()})
    if not total[1]:
        return Lexicon({})
    weights = _counts(sample, _stems, total, LEAST_DOCUMENTS, 1)
    # An entry stays only if no beginning of it weighs as much.
    lexicon = Lexicon({e: w for e, w in weights.items() if all(weights.get(e[:n], 0) < w for n in range(2, len(e)))})
    exceptions = _counts(sample, lambda text: _phrases(text, lexicon), total, LEAST_DOCUMENTS, 0)
    lexicon = Lexicon(lexicon.weights | dict.fromkeys(exceptions, 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.density(fold(t or b"")) for t in texts]), part.column("toxic")], ["density", "toxic"])

    rows = sorted((r["density"], r["toxic"]) for r in map_batches(sample, run, "density double, toxic int").collect())
    density, toxic = (np.array(c, float) for c in zip(*rows, strict=True))
    # The cut between two densities with the fewest errors on both sides.
    errors = np.cumsum(toxic) + (len(toxic) - toxic.sum()) - np.cumsum(1 - toxic)
    errors[:-1][density[1:] == density[:-1]] = len(rows) + 1
    best = int(np.argmin(errors))
    above = density[min(best + 1, len(density) - 1)]
    lexicon.even = float(max((density[best] + above) / 2, 1e-6))
    return lexicon


def score_rows(docs: DataFrame, lexicon: Lexicon, name: str = "score") -> DataFrame:
    """Add the toxicity of ``text`` as a column; null and empty texts score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.append_column(name, pa.array([lexicon.score(fold(t or b"")) for t in texts], pa.float64()))

    return map_batches(docs, run, StructType([*docs.schema, StructField(name, DoubleType())]))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for measuring: its id's CRC-32 is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _lexicon_of(docs: DataFrame, source_dir: str) -> Lexicon:
    labels = docs.sparkSession.read.parquet(f"{source_dir}/labels.parquet")
    return learn_lexicon(docs, labels.filter(~held_out("doc_id")))


def drop_toxic(docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, by the labels in ``source_dir``."""
    name = free_name(docs, "score")
    return score_rows(docs, _lexicon_of(docs, source_dir), name).filter(F.col(name) < 0.5).drop(name)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, by a lexicon from the labels that are not held out."""
    docs = documents(spark, source_dir)
    scored = score_rows(docs.select("doc_id", "text"), _lexicon_of(docs, source_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
