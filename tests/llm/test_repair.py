"""Conversation repair against a search over all edits."""

import hashlib
import itertools
import random
import re

from strata.llm import conversations as conv

# Texts are made up for the test.
TEXTS = ["Fine.", "Right?", "cut", "", " \n", "Done! ", None]
ROLES = ["system", "user", "assistant", "tool", None, ""]


def brute(turns, most_inserts=5):
    """Cheapest (cost, audit, repaired lines) of [(role, text, fault)] by trying all edits."""
    best = None

    def go(i, cost, audit, out):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                found = (cost, audit, [f"{r}:{t}" for r, t in out])
                best = found if best is None or found[:2] < best[:2] else best
        if audit.count("I") < most_inserts and not audit.endswith("II"):
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*out, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                go(i + 1, cost + more, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + more + 3, audit + "R", [*out, (new, text)])
            go(i + 1, cost + 4, audit + "D", out)

    go(0, 0, "", [])
    return best


def expected(turns):
    """What the report holds for turns in their order, as (turn, role, text)."""
    seen, judged = set(), []
    for _, role, text in turns:
        role, text = role if role is not None else " ", text if text is not None else " "
        solid = text.strip(" \t\n\v\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, *_ in turns} - {None}
    initials = [r[:1] for r, *_ in judged]
    cost, audit, lines = brute(judged)
    faults = [f for *_, f in judged]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_matches_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conv, "SPAN_TURNS", 2)     # spans that end inside conversations
    rng = random.Random(5)
    rows, want = [], {}
    for conv_id in [None, *range(40)]:
        turns = [(rng.choice([None, i, i + rng.randrange(3)]), rng.choice(ROLES[:3] if rng.random() < .8 else ROLES), rng.choice(TEXTS))
                 for i in range(rng.randrange(1, 7))]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        rows += [(conv_id, *t) for t in turns]
        want[conv_id] = expected(turns)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    known = spark.createDataFrame([(None,), (3,), (99,)], "conv_id long")
    want[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    got = {r[0]: tuple(r[1:]) for r in conv.repair_report(df, known).collect()}
    assert got == want


def test_spans_double_and_agree_with_one_by_one():
    rng = random.Random(1)
    cells = [conv.turn_cells(rng.choice("suax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(37)]
    one = conv.inserted()
    for c in cells:
        one = conv.combine(one, c)
    assert conv.cheapest(one) == conv.cheapest(conv.parse(cells))


def test_repaired_turns_keep_their_text_and_clashing_columns_do_no_harm(spark):
    rows = [(1, 1, "assistant", "Hello.", "x"), (1, 2, "assistant", "Again?", "y"), (2, 1, "user", "", "z")]
    done = conv.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").withColumnRenamed("place", "row"))
    assert sorted(map(tuple, done.turns.collect())) == [(1, 0, "R", "user", "Hello."), (1, 1, "K", "assistant", "Again?")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conv.repair_report(none, none).count() == 0
