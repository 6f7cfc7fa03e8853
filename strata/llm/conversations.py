"""Repair of a conversation's structure by weighted interval parsing.

A sound conversation is empty, or an optional system turn before turns of user and assistant in
alternation. The repair grammar is in Chomsky normal form: the nonterminal [p, q] spans the turns
that lead from state p of a conversation to state q, and is made of [p, r] and [r, q]. A cell holds
the cheapest edits of its span as (cost, audit), of equal ones the first in ASCII order. Cells of
single turns come from their edits, closed under insertion of missing turns, and longer spans are
combined bottom-up. Both ends of a nonterminal are fixed, so all splits of a span have the same
minimum and one of them is enough: spans double in length, which keeps long conversations cheap and
lets the parts of a very long one be parsed apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.shared import map_batches, stage

#: Costs of edits by their letter in an audit; a truncated turn that stays costs more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Where a conversation stands: at its start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)
SOUND_PAIRS = {"su", "ua", "au"}
#: Turns that one span row holds at most.
SPAN_TURNS = 4096
#: Rows that are Python objects at the same time.
ROWS_AT_ONCE = 500

Cells = dict[tuple[int, int], tuple[int, str]]


def _best(cells: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    out: Cells = {}
    for key, cell in cells:
        if key not in out or cell < out[key]:
            out[key] = cell
    return out


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two halves."""
    return _best(((p, q), (a[0] + b[0], a[1] + b[1])) for (p, r), a in left.items() for (r2, q), b in right.items() if r == r2)


@lru_cache
def inserted() -> Cells:
    """Cells of an empty span: the fewest user and assistant turns to insert between two states."""
    one: Cells = {(p, q): (COSTS["I"], "I") for role in "ua" for p, q in STEPS[role].items()}
    none: Cells = {(p, p): (0, "") for p in range(4)}
    return reduce(lambda cells, _: _best([*cells.items(), *combine(cells, one).items()]), range(3), none)


@lru_cache
def turn_cells(initial: str, fault: str) -> Cells:
    """Cells of one turn, from its role's initial and its fault."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    edits = [((p, p), (COSTS["D"], "D")) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        edits += [((p, q), (COSTS["K"] + extra, "K")) for p, q in STEPS.get(initial, {}).items()]
        edits += [((p, q), (COSTS["R"] + extra, "R")) for role in "ua" for p, q in STEPS[role].items()]
    return combine(combine(inserted(), _best(edits)), inserted())


def parse(spans: Iterable[Cells]) -> Cells:
    """Cells of a whole sequence of spans, shorter ones combined first."""
    waiting: list[tuple[int, Cells]] = []
    for cells in spans:
        length = 1
        while waiting and waiting[-1][0] == length:
            cells, length = combine(waiting.pop()[1], cells), 2 * length
        waiting.append((length, cells))
    return reduce(lambda right, left: combine(left[1], right), reversed(waiting[:-1]), waiting[-1][1]) if waiting else inserted()


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    return min(cells[START, end] for end in ENDS if (START, end) in cells)


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with a row number, ``initial`` of the role, ``fault`` and the text's last mark."""
    return stage(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("row", F.monotonically_increasing_id()), "turns")


def turn_faults(numbered: DataFrame) -> DataFrame:
    """Per turn its first fault: blank, a duplicate of an earlier turn of its conversation, truncated, or none ("").

    The first of equal turns is found by an aggregate that Spark merges within tasks, so a turn
    that occurs very often never gathers in one of them.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = stage(numbered.select("conv_id", "turn", "row", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                                  F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("content")), "turn-facts")
    firsts = facts.groupBy("conv_id", "content").agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    return (facts.join(firsts.select("row", F.lit(True).alias("first")), "row", "left")
            .select("conv_id", "turn", "row", "initial", fault.alias("fault")))


_SPAN = {"conv_id": "long", "turn": "long", "row": "long", "size": "long", "first": "string", "last": "string", "illegal": "long", "numbers": "long",
         "least_turn": "long", "last_turn": "long", "rows": "array<long>", "cells": "array<struct<p:int,q:int,cost:long,audit:string>>"}
_PLAN = {"conv_id": "long", "row": "long", "audit": "string", "place": "long", "system": "boolean",
         "whole_audit": "string", "cost": "long", "illegal": "long", "gaps": "long"}
_EDIT = {"conv_id": "long", "place": "long", "edit": "string", "row": "long", "role": "string"}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from batch.slice(at, ROWS_AT_ONCE).to_pylist()


def _map_rows(df: DataFrame, run: Callable[[Iterator[dict]], Iterator[dict]], columns: dict[str, str]) -> DataFrame:
    """``run`` over the rows of each task, as dictionaries in their order, a batch at a time."""
    schema = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    arrow = to_arrow_schema(schema)

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = run(_rows(given))
        while part := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(part, schema=arrow)

    return map_batches(df, batches, schema)


def _pair_is_wrong(a: str, b: str) -> bool:
    return a + b not in SOUND_PAIRS


def parsed_spans(faults: DataFrame) -> DataFrame:
    """Parsed spans of up to ``SPAN_TURNS`` successive turns; a long conversation has several, in different tasks."""
    def span(turns: list[dict]) -> dict:
        initials = [t["initial"] for t in turns]
        numbers = {t["turn"] for t in turns} - {None}
        cells = parse(turn_cells(t["initial"], t["fault"]) for t in turns)
        return {**{c: turns[0][c] for c in ("conv_id", "turn", "row")}, "size": len(turns), "first": initials[0], "last": initials[-1],
                "illegal": sum(map(_pair_is_wrong, initials, initials[1:])), "numbers": len(numbers),
                "least_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "rows": [t["row"] for t in turns],
                "cells": [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cells.items()]}

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for _, turns in groupby(rows, key=lambda t: t["conv_id"]):
            while held := list(islice(turns, SPAN_TURNS)):
                yield span(held)

    order = ["conv_id", "turn", "row"]
    return _map_rows(faults.repartitionByRange(*order).sortWithinPartitions(*order), run, _SPAN)


def repair_plans(spans: DataFrame) -> DataFrame:
    """Per span its part of the cheapest repair of its conversation; the last span also has the whole one."""
    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, key=lambda s: s["conv_id"]):
            own = list(group)
            cost, audit = cheapest(parse({(c["p"], c["q"]): (c["cost"], c["audit"]) for c in s["cells"]} for s in own))
            system = (len(audit) - audit.count("D")) % 2 == 1     # only a system turn makes their number odd
            at = place = 0
            for s in own:
                end = re.compile(f"(?:I*[KRD]){{{s['size']}}}").match(audit, at).end() if s is not own[-1] else len(audit)
                part = audit[at:end]
                yield {"conv_id": conv_id, "row": s["row"], "audit": part, "place": place, "system": system} | ({} if s is not own[-1] else {
                    "whole_audit": audit, "cost": cost, "gaps": _gaps(own),
                    "illegal": sum(s["illegal"] for s in own) + sum(_pair_is_wrong(a["last"], b["first"]) for a, b in pairwise(own))})
                at, place = end, place + len(part) - part.count("D")

    keys = ["conv_id", "turn", "row"]
    parts = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _map_rows(spans.drop("rows").repartition(parts, "conv_id").sortWithinPartitions(*keys), run, _PLAN)


def _gaps(spans: list[dict]) -> int:
    """Turn numbers that a conversation skips."""
    known = [s for s in spans if s["numbers"]]
    if not known:
        return 0
    shared = sum(a["last_turn"] == b["least_turn"] for a, b in pairwise(known))
    return known[-1]["last_turn"] - known[0]["least_turn"] + 1 - sum(s["numbers"] for s in known) + shared


def edited_turns(spans: DataFrame, plans: DataFrame) -> DataFrame:
    """Per turn of the repaired conversations: ``place``, ``edit``, the ``row`` it comes from and its new ``role``, if any."""
    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for span in rows:
            given, place = iter(span["rows"]), span["place"]
            for edit in span["audit"]:
                row = None if edit == "I" else next(given)
                if edit != "D":
                    role = None if edit == "K" else "assistant" if (place + span["system"]) % 2 else "user"
                    yield {"conv_id": span["conv_id"], "place": place, "edit": edit, "row": row, "role": role}
                    place += 1

    return _map_rows(spans.select("row", "rows").join(plans.select("conv_id", "row", "audit", "place", "system"), "row"), run, _EDIT)


@dataclass
class Repair:
    """Repaired conversations and how they were repaired."""

    turns: DataFrame            # conv_id, place (from 0), edit (K, R or I), role, text
    conversations: DataFrame    # conv_id, cost, audit, gaps, illegal, blank, duplicate, truncated


def repair(turns: DataFrame) -> Repair:
    """Repair every conversation of ``conv_id``, ``turn``, ``role`` and ``text`` at the least cost.

    Turns are kept (K), given another role (R), deleted (D) or inserted without text (I). Blank and
    repeated turns always go. Turns are taken in the order of their numbers, null first, and equal
    numbers in the order of the table. A null role or text is one blank. Turns without a ``conv_id``
    are one conversation.
    """
    numbered = _numbered(turns)
    faults = stage(turn_faults(numbered), "turn-faults")
    spans = stage(parsed_spans(faults), "spans")
    plans = stage(repair_plans(spans), "repair-plans")
    edits = stage(edited_turns(spans, plans), "edits")
    stayed = (edits.filter("row IS NOT NULL").withColumnRenamed("role", "new_role").join(numbered.drop("conv_id", "turn"), "row")
              .select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text"))
    added = edits.filter("row IS NULL").select("conv_id", "place", "edit", "role", F.lit("").alias("text"))
    found = ["blank", "duplicate", "truncated"]
    counts = faults.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == f).alias(f) for f in found))
    whole = plans.filter("cost IS NOT NULL").select("conv_id", "cost", F.col("whole_audit").alias("audit"), "gaps", "illegal")
    both = whole.unionByName(counts, allowMissingColumns=True).groupBy("conv_id")
    return Repair(stayed.union(added), both.agg(*(F.max(c).alias(c) for c in [*whole.columns[1:], *found])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns as lines of ``role:text``, read in order and never held whole."""
    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda t: t["conv_id"]):
            digest = hashlib.sha256()
            for i, turn in enumerate(own):
                digest.update(f"{chr(10) if i else ''}{turn['role']}:{turn['text']}".encode())
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.select("conv_id", "place", "role", "text").repartition(parts, "conv_id").sortWithinPartitions("conv_id", "place")
    return _map_rows(ordered, run, {"conv_id": "long", "sha256": "string"})


def repair_report(turns: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, cost, edits and the repaired text's digest per conversation.

    ``known`` names conversations by ``conv_id`` that are listed even if no turn of theirs is left.
    """
    done = repair(turns)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = (done.conversations.unionByName(conversation_digests(done.turns), allowMissingColumns=True)
            .unionByName(known.select(F.col("conv_id").cast("long")), allowMissingColumns=True).groupBy("conv_id"))
    return rows.agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
                    F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
