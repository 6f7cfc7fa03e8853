"""Exact and near duplicates against brute force."""

import numpy as np
import pytest
import xxhash

from strata.llm import exact_dedup, simhash


def test_exact_copies(spark, odd_docs):
    rows = [(r["doc_id"], (r["text"] or "").encode().lower()) for r in odd_docs.collect()]
    found = exact_dedup.mark_copies(odd_docs).collect()
    assert len(found) == len(rows)
    by_id = dict(rows)
    for r in found:
        same = [d for d, t in rows if t == by_id[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"]) == (max(d for d in same if d is not None), len(same))
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"]) == [2, 3, 4, 6, 7, 9, 11, 12]
    assert exact_dedup.mark_copies(odd_docs.limit(0)).collect() == []


def test_one_row_per_text_stays_whatever_the_ids(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "A", "x"), (3, "c", "x"), (3, "C", "x"), (3, "c", "x"),
            (None, "d", "x"), (None, "d", "y"), (None, "a", "x"), (None, "e", "x"), (4, None, "x"), (4, "", "y")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string, copy_row string")).collect()
    assert all(tuple(r) in rows for r in kept)
    found = sorted(((r["text"] or "").lower(), r["doc_id"]) for r in kept)
    assert found == [("", 4), ("a", 2), ("b", 1), ("c", 3), ("d", None), ("e", None)]


def test_frequent_text_is_merged_over_salts(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'Common Text' ELSE concat('text ', id) END AS text")
    found = exact_dedup.mark_copies(docs)
    assert found.filter("group_size = 1000 AND keep_id = 2997").count() == 1000
    assert found.filter("group_size = 1 AND kept").count() == 2000


def brute_components(bits):
    values = np.array(bits, np.int64).view(np.uint64)
    label = list(range(len(bits)))
    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            a, b = sorted((label[i], label[j]))
            label = [a if x == b else x for x in label]
    return label


@pytest.mark.parametrize("large", [simhash.LARGE_TRIE, 3])
def test_links_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_TRIE", large)
    monkeypatch.setattr(simhash, "CODES_AT_ONCE", 7)     # a task joins its tries in several steps
    random = np.random.default_rng(5)
    bits = random.integers(-2**63, 2**63, 60).tolist()
    for base in bits[:20] * 6:
        flips = random.choice(64, random.integers(1, 6), replace=False)
        bits.append(int(np.int64(base) ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64)).view(np.int64)))
    # Two that differ in the last bit only, and one that is near the first of them only.
    bits = sorted({*bits, 0, 1, 1 << 40 | 1 << 24 | 1 << 8})
    roots = {r["node"]: r["root"] for r in simhash.connected(simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits long"))).collect()}
    label = brute_components(bits)
    assert [roots.get(b, b) for b in bits] == [bits[k] for k in label]


def test_fingerprint_by_definition():
    def plain(text):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " ", "One", "one two", "a b c d a b c d É", "x " * 500):
        assert simhash.fingerprint(text.encode()) % 2**64 == plain(text)


def test_near_copies_of_odd_documents(spark, odd_docs):
    found = {r["doc_id"]: r for r in simhash.near_copies(odd_docs).collect()}
    assert found[1]["fingerprint"] == "0" * 16
    assert [found[d]["component_id"] for d in (1, 2, 3, 5, 6, 7, 8, 9, None)] == [1, 1, 1, 5, 5, 5, 8, 8, 8]
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {1, 4, 5, 8} <= {r["doc_id"] for r in kept.collect()}
    assert simhash.near_copies(odd_docs.limit(0)).collect() == []


def test_one_near_copy_stays_whatever_the_ids(spark):
    # Two rows share id 9, of which only one is a near copy; others have no id.
    rows = [(1, "one two three", "a"), (9, "One two three", "b"), (9, "something else entirely", "c"), (None, "no id here", "d"), (None, "no ID here", "e"),
            (None, "something else ENTIRELY", "f"), (7, "Common words", "g")] + [(i, "common words", "h") for i in range(100, 160)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, near_row string")).collect()
    assert all(tuple(r) in rows for r in kept)
    assert sorted((r["text"].lower(), r["doc_id"]) for r in kept) == [
        ("common words", 7), ("no id here", None), ("one two three", 1), ("something else entirely", 9)]
