"""The similarity join finds the pairs that comparing all names finds."""

import random

import pytest

from strata.operators.similarity import similar_names


def grams(name, length):
    text = name.strip(" ").upper()
    return {text[i:i + length] for i in range(max(len(text) - length + 1, 1))} if text else set()


def all_pairs(left, right, percent, length):
    found = set()
    for a in {n for n in left if n is not None}:
        for b in {n for n in right if n is not None}:
            x, y = grams(a, length), grams(b, length)
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                found.add((a, b, round(len(x & y) / len(x | y), 9)))
    return found


@pytest.mark.parametrize("percent,length", [(1, 2), (34, 3), (50, 3), (55, 2), (80, 2), (100, 3)])
def test_pairs_equal_comparing_all_names(spark, percent, length):
    rng = random.Random(percent)
    # Made-up names over a small alphabet, so that many pairs lie at or near the threshold.
    names = ["".join(rng.choice("abcd -é") for _ in range(rng.randint(0, 14))) for _ in range(160)]
    left = [*names[:80], None, "", "  ", "a", "Aurora JV", "Aurora JV"]
    right = [*names[80:], *names[:10], None, "", "A ", "AURORA  JV", "aurora jv "]
    frames = [spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)]
    found = similar_names(*frames, percent=percent, length=length).collect()
    assert len(found) == len({(r["name"], r["similar_name"]) for r in found})
    assert {(r["name"], r["similar_name"], round(r["similarity"], 9)) for r in found} == all_pairs(left, right, percent, length)


def test_a_table_without_names_has_no_pairs(spark):
    some, none = (spark.createDataFrame(rows, "name string") for rows in ([("Aurora",)], []))
    assert similar_names(some, none).count() == similar_names(none, some).count() == 0
