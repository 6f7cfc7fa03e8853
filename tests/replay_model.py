"""A plain-Python model of the snapshot replay and change log, row by row.

Used only as a reference for the Spark operators in the tests.
"""

import datetime as dt
import hashlib

from strata import schemas

FIELDS = list(zip(schemas.RAW_FACETS, schemas.FACETS))


def version_id(uwi, t):
    return hashlib.md5(f"{uwi}|{t.strftime('%Y-%m-%d %H:%M:%S.%f')}".encode()).hexdigest()


def replay(prior, feed):
    """prior: list of snapshot dicts; feed: list of feed dicts. Returns new snapshot list."""
    snap = [dict(r) for r in prior]
    high = {}
    for r in snap:
        high[r["uwi"]] = max(high.get(r["uwi"], r["last_updated_at"]), r["last_updated_at"])
    seen = set()
    valid = []
    for r in feed:
        if r["uwi"] is None or r["last_updated_at"] is None or r["change_seq"] in seen:
            continue
        seen.add(r["change_seq"])
        valid.append(r)
    valid.sort(key=lambda r: (r["batch_id"], r["last_updated_at"], r["change_seq"]))
    for r in valid:
        u, t = r["uwi"], r["last_updated_at"]
        if u in high and t <= high[u]:
            continue
        high[u] = t
        for s in snap:
            if s["uwi"] == u and s["valid_to"] is None:
                s["valid_to"] = t
        new = {c: r[c] for c in schemas.STATUS_COLUMNS}
        new.update(snapshot_version_id=version_id(u, t), valid_from=t, valid_to=None)
        snap.append(new)
    return snap


def change_log(snap):
    events = []
    by_well = {}
    for s in snap:
        by_well.setdefault(s["uwi"], []).append(s)
    for u, versions in by_well.items():
        versions.sort(key=lambda s: (s["valid_from"], s["snapshot_version_id"]))
        for prev, cur in zip(versions, versions[1:]):
            for raw, name in FIELDS:
                old, new = prev[raw], cur[raw]
                if old == new:
                    continue
                if old is None:
                    kind = "VALUE_POPULATED"
                elif new is None:
                    kind = "VALUE_CLEARED"
                elif old.strip(" ").upper() == new.strip(" ").upper():
                    kind = "FORMAT_ONLY_CHANGE"
                else:
                    kind = "VALUE_CHANGE"
                events.append((u, cur["snapshot_version_id"], prev["snapshot_version_id"],
                               cur["well_status_id"], cur["valid_from"], name, old, new, kind))
    return events


def lookback_per_batch(prior, feed, days=7):
    """Snapshot then refresh the log once per capture batch, in ascending order."""
    snap = [dict(r) for r in prior]
    log = {(e[1], e[5]): e for e in change_log(snap)}
    for b in sorted({r["batch_id"] for r in feed}):
        snap = replay(snap, [r for r in feed if r["batch_id"] == b])
        mark = max((e[4] for e in log.values()), default=dt.datetime(1900, 1, 1))
        cutoff = mark - dt.timedelta(days=days)
        affected = {s["uwi"] for s in snap if s["valid_from"] > cutoff}
        for e in change_log([s for s in snap if s["uwi"] in affected]):
            log[(e[1], e[5])] = e
    return snap, list(log.values())


def entry_delays(prior, feed, days=7):
    """Per capture batch: versions with events, those entering the log at once, later and never, and the longest wait."""
    captured, entered = {}, {}
    known = {r["snapshot_version_id"] for r in prior}
    last = max(r["batch_id"] for r in feed)
    for b in sorted({r["batch_id"] for r in feed}):
        snap, log = lookback_per_batch(prior, [r for r in feed if r["batch_id"] <= b], days)
        for s in snap:
            captured.setdefault(s["snapshot_version_id"], b)
        for e in log:
            entered.setdefault(e[1], b)
        if b == last:
            changed = {e[1] for e in change_log(snap)} - known
    out = {}
    for v in changed:
        out.setdefault(captured[v], []).append(entered[v] - captured[v] if v in entered else None)
    return [(b, len(w), w.count(0), len(w) - w.count(0) - w.count(None), w.count(None),
             max((x for x in w if x is not None), default=None)) for b, w in out.items()]
