"""Tokens, packing and token files."""

import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from strata.llm import monotone, packing, token_files
from strata.llm.shared import shared_folder, stage
from strata.llm.tokens import TextEncoder, encode_texts, encoder, tokenizer_path

PATH = tokenizer_path()


def plain_ids(text):
    return encoder(PATH).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("aB é\n\t ,.'s5²$_!ß語\x1c\x85 ")), max_size=30))
def test_remembered_words_give_the_tokenizers_ids(text):
    assert np.frombuffer(encode_texts(PATH, [text.encode()])[0], "<u4").tolist() == plain_ids(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 10**12), max_size=700))
def test_monotone_codes_round_trip(values):
    values = sorted(values)
    code = monotone.encode(np.array(values, np.int64))
    assert monotone.decode(code).tolist() == values
    assert [monotone.select(code, i) for i in range(0, len(values), 41)] == values[::41]
    assert all(monotone.decode(code, a, a + 300).tolist() == values[a:a + 300] for a in range(0, len(values) - 300, 41))


def test_plan_fills_gaps_with_two_pieces():
    assert sorted(packing._fill(np.array([0, 0, 0, 1, 2, 0, 1, 0, 0, 0, 0]), 10)) == [4, 6]
    # 6 and 3 leave a gap of 1, which 2 and 2 fill in place of the 3.
    assert sorted(packing._fill(np.array([0, 0, 2, 1, 0, 0, 1, 0, 0, 0, 0]), 10)) == [2, 2, 6]


def check_packed(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_packing_odd_documents(spark, odd_docs):
    got = packing.pack_documents(odd_docs, PATH, 64).collect()
    n = check_packed(got, 64)
    assert n <= 1.02 * sum(r["length"] for r in got) / 64 + 1
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for doc_id, text in texts.items():
        own = sorted({(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == doc_id})
        ids = np.array(plain_ids(text), "<u4")
        assert sum(p[2] for p in own) == len(ids)
        assert all(p[2] == 64 for p in own[1:])
        assert all(zlib.crc32(ids[s:s + n]) == crc for _, s, n, crc in own)
    assert packing.pack_documents(odd_docs.limit(0), PATH).collect() == []


def test_token_files_round_trip(spark, odd_docs):
    folder = shared_folder(spark, "test-tokens")
    files = stage(token_files.write_tokens(odd_docs, folder, PATH), "test-token-index")
    got = sorted(token_files.read_tokens(files, folder).collect(), key=lambda r: r["start"])
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda d: (d is not None, d))
    at = 0
    for r in got:
        ids = np.array(plain_ids(texts[r["doc_id"]]), "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    name = files.orderBy("part").first()["file"]
    one = token_files.TokenFile(fs.FileSystem.from_uri(folder)[0], name)
    assert [one.document(i).tolist() for i in range(len(one.doc_ids()))][0] == plain_ids(texts[one.doc_ids()[0]])
    none = stage(token_files.write_tokens(odd_docs.limit(0), folder, PATH), "test-token-index")
    assert token_files.read_tokens(none, folder).collect() == []


def test_reader_decodes_the_bounds_of_one_block_at_a_time(spark, monkeypatch):
    folder = shared_folder(spark, "test-tokens")
    docs = spark.range(1000).selectExpr("CASE WHEN id >= 30 THEN id * 7 END AS doc_id", "repeat('a b ', int(id % 40)) AS text")
    name = token_files.write_tokens(docs.coalesce(1), folder, PATH).orderBy(F.desc("documents")).first()["file"]
    one = token_files.TokenFile(fs.FileSystem.from_uri(folder)[0], name)
    doc_ids, ends = one.doc_ids(), monotone.decode(one.codes["ends"]).tolist()
    decode, sizes = monotone.decode, []
    monkeypatch.setattr(monotone, "decode", lambda *args: sizes.append(len(found := decode(*args))) or found)
    blocks = list(one.blocks(60))
    assert [d for ids, _ in blocks for d in ids] == doc_ids
    assert [int(b) for _, bounds in blocks for b in bounds[1:]] == ends
    assert all(bounds[-1] - bounds[0] <= 60 or len(ids) == 1 for ids, bounds in blocks)
    assert len(blocks) > 1 and max(sizes) == max(len(ids) for ids, _ in blocks)


@pytest.mark.parametrize("counts", [{}, {2048: 5}, {1: 10_000_000}, {1500: 7, 548: 3, 300: 4}])
def test_plan_places_every_piece_once(counts):
    places = packing.plan_sequences(counts)
    for length, count in counts.items():
        own = [(int(p[1]), int(p[2])) for p in places if p[0] == length]
        assert own[0][0] == 0
        assert all(a < count for a, _ in own)
    assert {int(p[0]) for p in places} == set(counts)
