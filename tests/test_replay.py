"""Snapshot replay and the lookback-maintained change log against a row-by-row model."""

import datetime as dt
import random
import tempfile

import pytest

from strata import schemas
from strata.operators import scd2
from tests import replay_model
from tests.conftest import rows

BASE = dt.datetime(2024, 1, 1)


def _feed(seed, n=400, wells=8, batches=60):
    rnd = random.Random(seed)
    out, seq = [], 0
    for _ in range(n):
        b = rnd.randint(1, batches)
        captured = BASE + dt.timedelta(hours=b)
        uwi = "HOT" if rnd.random() < 0.4 else f"W{rnd.randint(1, wells)}"
        lag = dt.timedelta(hours=rnd.randint(0, 5))
        if rnd.random() < 0.1:
            lag = dt.timedelta(days=rnd.randint(8, 20))          # captured late
        t = captured - lag
        facets = {c: rnd.choice(["A", "a ", None, "B"]) if c in ("lifecycle", "condition")
                  else "Z" for c in schemas.RAW_FACETS}
        seq += 1
        row = {"change_seq": seq, "batch_id": b, "captured_at": captured,
               "well_status_id": "S" + uwi, "uwi": uwi, **facets, "last_updated_at": t}
        out.append(row)
        r = rnd.random()
        if r < 0.05:
            out.append(dict(row))                                 # redelivered copy
        elif r < 0.1:
            seq += 1                                              # re-sent, same time
            out.append(dict(row, change_seq=seq, batch_id=min(b + 1, batches)))
        elif r < 0.13:
            seq += 1
            out.append(dict(row, change_seq=seq, lifecycle="C"))  # same time, new facet
    for i in range(3):                                            # rows a snapshot rejects
        seq += 1
        out.append(dict(out[i], change_seq=seq, uwi=None if i % 2 else out[i]["uwi"],
                        last_updated_at=None if i % 2 == 0 else out[i]["last_updated_at"]))
    return out


def _prior():
    out = []
    for i, uwi in enumerate(["W1", "W2", "HOT"]):
        t0 = BASE - dt.timedelta(days=30 + i)
        t1 = BASE - dt.timedelta(days=3 + i)
        for t, end in ((t0, t1), (t1, None)):
            out.append({"snapshot_version_id": replay_model.version_id(uwi, t),
                        "well_status_id": "S" + uwi, "uwi": uwi,
                        **{c: "A" for c in schemas.RAW_FACETS}, "last_updated_at": t,
                        "valid_from": t, "valid_to": end})
    out[1]["lifecycle"] = "B"
    return out


def _df(spark, data, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in data], schema)


def _snapshot_rows(data):
    return rows([tuple(r[c] for c in schemas.SNAPSHOT_COLUMNS) for r in data])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_row_by_row(spark, seed):
    feed, prior = _feed(seed), _prior()
    got = scd2.replay_updates(_df(spark, prior, schemas.WELL_STATUS_SNAPSHOT),
                              _df(spark, feed, schemas.WELL_STATUS_FEED)).snapshot
    assert rows(got.select(*schemas.SNAPSHOT_COLUMNS)) == _snapshot_rows(
        replay_model.replay(prior, feed))


def test_stepwise_replay_equals_one_pass_and_is_idempotent(spark):
    feed, prior = _feed(5), _prior()
    feed_df = _df(spark, feed, schemas.WELL_STATUS_FEED)
    one = scd2.replay_updates(_df(spark, prior, schemas.WELL_STATUS_SNAPSHOT), feed_df).snapshot
    snap = _df(spark, prior, schemas.WELL_STATUS_SNAPSHOT)
    for lo in range(0, 61, 20):
        part = feed_df.where(f"batch_id > {lo} AND batch_id <= {lo + 20}")
        snap = scd2.replay_updates(snap, part).snapshot
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    assert rows(snap) == rows(one)
    again = scd2.replay_updates(one, feed_df)
    assert again.new_versions.count() == 0
    assert rows(again.snapshot) == rows(one)


def test_ignored_updates_are_the_valid_rows_that_add_nothing(spark):
    feed, prior = _feed(21), _prior()
    r = scd2.replay_updates(_df(spark, prior, schemas.WELL_STATUS_SNAPSHOT),
                            _df(spark, feed, schemas.WELL_STATUS_FEED))
    valid = {x["change_seq"] for x in feed if x["uwi"] and x["last_updated_at"]}
    ignored = {x[0] for x in r.ignored.select("change_seq").collect()}
    created = r.new_versions.count()
    assert len(ignored) == r.ignored.count()
    assert len(valid) == len(ignored) + created
