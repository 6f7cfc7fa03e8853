"""Source mixing, WARC archives and the pipeline."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F
from strata.llm import mixing, warc
from strata.llm.shared import shared_folder, stage


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Reshare by weight until no target exceeds its cap."""
    weight = {s: weights[i % 3] for i, s in enumerate(sizes)}
    capped, left = {}, dict(weight)
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        targets = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return capped | targets
        capped |= over
        left = {s: w for s, w in left.items() if s not in over}


def test_mix_reaches_targets(spark):
    sizes = {"a": 400, "b": 30, "c": 20, "d": 300}
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), s) for s, n in sizes.items() for i in range(1000 * ord(s), 1000 * ord(s) + n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    expected = shared_out(found.groupby("source")["size"].sum().to_dict())
    for source, own in found.groupby("source"):
        assert own["target"].iloc[0] == pytest.approx(expected[source])
        assert own["taken"].sum() == pytest.approx(expected[source], abs=4)
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mixing.mix(docs.repartition(3)).toPandas()
    assert dict(zip(found["doc_id"], found["copies"], strict=True)) == dict(zip(again["doc_id"], again["copies"], strict=True))


def recomputed(spark, sized, seed=7):
    """Copies per document of {doc_id: (size, source)}, taken one by one down each source's ranking."""
    chances = {r.id: (r.h % (1 << 40) + 0.5) / (1 << 40) for r in
               spark.createDataFrame([(d,) for d in sized], "id long").select("id", F.xxhash64("id", F.lit(seed)).alias("h")).collect()}
    totals = {s: sum(n for n, source in sized.values() if source == s) for s in sorted({s for _, s in sized.values()})}
    copies = {}
    for source, target in shared_out(totals).items():
        own = {d: n for d, (n, s) in sized.items() if s == source}
        certain = int(target / totals[source] + 1e-9)
        left = target - certain * totals[source]
        squares, missing = sum(n * n for n in own.values()), left
        share = {d: max(1e-9, min(0.999, missing * n / squares)) for d, n in own.items()}
        ranking = sorted(own, key=lambda d: chances[d] / (1 - chances[d]) * (1 - share[d]) / share[d])
        copies |= dict.fromkeys(own, certain)
        unfit = []
        for d in ranking:
            if own[d] <= left:
                copies[d] += 1
                left -= own[d]
            else:
                unfit.append(d)
        closing = min(unfit, key=own.get, default=None)
        if closing is not None and own[closing] - left < left:
            copies[closing] += 1
    return copies


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_long_documents_do_not_keep_a_source_from_its_target(spark, seed):
    # A source whose one long document has most of its words, and one with lengths of all kinds.
    sized = {i: (10, "a") for i in range(2000)} | {5000: (40_000, "a")}
    sized |= {10_000 + i: (1 + i * i % 997, "b") for i in range(400)} | {20_000 + i: (900, "c") for i in range(60)}
    docs = spark.createDataFrame([(d, "w " * n, s) for d, (n, s) in sized.items()], "doc_id long, text string, source string")
    found = mixing.mix(docs, seed).toPandas()
    assert dict(zip(found["doc_id"], found["copies"], strict=True)) == recomputed(spark, sized, seed)
    own = found[found["source"] == "a"]
    assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 10


def test_mix_of_odd_documents(spark, odd_docs):
    found = mixing.mix(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.filter("taken > 3 * size").count() == 0
    assert mixing.mixed_rows(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).collect() == []


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/", None), (4, "b", ""), (5, "c", "x" * 300_000), (None, "d", "<p>é</p>"), (5, "c", "x" * 300_000)]
    folder = shared_folder(spark, "test-warc")
    index = stage(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), "test-warc-index")
    found = warc.read_records(index, folder).collect()
    assert len(found) == len(pages)
    largest = {}
    for page, _, html in pages:
        if page is not None:
            largest[html or ""] = max(largest.get(html or "", 0), page)
    bodies = {page: (html or "") for page, _, html in pages}
    for r in found:
        html, last = bodies[r["page_id"]], largest[bodies[r["page_id"]]]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert r["payload_bytes"] == len(html.encode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if r["page_id"] == last else ("revisit", last))
    assert [r["page_id"] for r in warc.read_records(index.filter("url = 'b'"), folder).collect()] == [4]


def test_ranges_join_close_records():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.GAP_BYTES + 1, 5), ("b", 0, 5)]
    assert [(n, s, e, len(own)) for n, s, e, own in warc.joined_ranges(places)] == [
        ("a", 0, 20, 2), ("a", 20 + warc.GAP_BYTES + 1, 25 + warc.GAP_BYTES + 1, 1), ("b", 0, 5, 1)]
