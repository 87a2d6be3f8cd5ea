"""Frequent paths, the effect of silence, and the cleaned log, against plain versions.

All event logs here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from funnelcast.operators import matched, paths, staging, users
from funnelcast.plans import cleaning
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA

START = datetime(2024, 1, 1)
KINDS = ["job_view", "job_search", "signup", "job_apply"]


def staged(spark, events):
    """A staged log of (user, type, time, device, source) rows."""
    raw = [(str(i), u, t, str(at) if at else "tomorrow", d, "A", s) for i, (u, t, at, d, s) in enumerate(events)]
    return staging.stage_events(spark.createDataFrame(raw, RAW_EVENTS_SCHEMA))


def followed(history):
    """All paths through a history of (time, type) pairs, by trying every choice of types at rising times."""
    out, ends = set(), {("",): None}
    while ends:
        longer = {}
        for path, at in ends.items():
            for t in {t for _, t in history}:
                later = min((x for x, kind in history if kind == t and (at is None or x > at)), default=None)
                if later is not None:
                    longer[(*path, t)] = later
        out |= {p[1:] for p in longer if len(p) > 2}
        ends = longer
    return out


def test_frequent_paths(spark):
    rng = random.Random(1)
    events = []
    for i in range(60):
        kinds = KINDS if i % 2 else KINDS[:3]
        events += [(f"u{i}", rng.choice(kinds), START + timedelta(days=rng.randrange(3), hours=rng.randrange(3)), "m", "s") for _ in range(rng.randrange(1, 8))]
    events += [*events[:20], ("u1", "signup", None, "m", "s"), ("end", "job_view", START + timedelta(days=200), "m", "s"), ("end", "job_apply", START + timedelta(days=201), "m", "s")]
    histories = defaultdict(set)
    for u, t, at, *_ in events:
        if at:
            histories[u].add((at, t))
    count, total = defaultdict(Counter), Counter()
    for history in histories.values():
        until = min((at for at, t in history if t == "job_apply"), default=None)
        outcome = "applied" if until else "left"
        total[outcome] += 1
        count[outcome].update(followed({(at, t) for at, t in history if until is None or at < until}))
    expected = {(o, " > ".join(p), n) for o, c in count.items() for p, n in c.items() if n >= 3 and n >= 0.15 * total[o]}
    log = staged(spark, events)
    rows = paths.frequent_paths(log, users.user_summary(log), min_share=0.15, min_users=3).collect()
    assert {(r.outcome, r.path, r.users) for r in rows} == expected and len(rows) == len(expected) > 10
    assert all(r.share_pct == pytest.approx(100 * r.users / total[r.outcome], abs=0.051) for r in rows)
    assert paths.frequent_paths(log.where("false"), users.user_summary(log.where("false"))).count() == 0


def test_paths_leave_no_rows_per_user_behind(spark, scratch, monkeypatch):
    """Each length is deleted once the next is stored, and what stays has one row per path or moment."""
    kept, store = [], paths.stored
    monkeypatch.setattr(paths, "fresh_dir", lambda *_: f"{scratch}/paths")
    monkeypatch.setattr(paths, "stored", lambda df: kept.append(store(df)) or kept[-1])
    kinds = ["job_view", "job_search", "signup", "job_save"]
    log = staged(spark, [(f"u{i}", k, START + timedelta(hours=h), "m", "s") for i in range(40) for h, k in enumerate([*kinds, "job_apply"])])
    assert paths.frequent_paths(log, users.user_summary(log)).count() == 11
    assert not [f for _, _, files in os.walk(f"{scratch}/paths") for f in files]
    assert max(df.count() for df in kept) <= 40 * len(kinds)


def test_ghosting_effect(spark):
    rng = random.Random(4)
    events = [("end", "job_view", START + timedelta(days=80), "m", "s")]
    for i in range(150):
        at = START + timedelta(days=rng.randrange(80))
        device, source = rng.choice(["m", "d", None]), rng.choice(["a", "b"])
        events += [(f"u{i}", "job_view", at - timedelta(hours=1), "x", "x")] * rng.choice([0, 1, 2, 12])
        events += [(f"u{i}", "job_apply", at, device, source), (f"u{i}", "job_apply", at, None, "c")]
        for kind, days in ((k, d) for k in ("interview_invite", "job_view", "job_apply") for d in (0, 7, 7.5, 20, 37, 37.5)):
            if rng.random() < 0.07:
                events.append((f"u{i}", kind, at + timedelta(days=days), "z", "z"))
    end = max(e[2] for e in events)
    groups = defaultdict(lambda: {True: [], False: []})
    applicants = 0
    for user in {e[0] for e in events}:
        own = [e for e in events if e[0] == user]
        first = min((e[2] for e in own if e[1] == "job_apply"), default=None)
        if first is None or first + timedelta(days=37) > end:
            continue
        at_first = [e for e in own if e[1] == "job_apply" and e[2] == first]
        n = sum(e[2] <= first for e in own)
        key = (*(min((e[i] for e in at_first if e[i]), default=None) for i in (3, 4)), "high" if n >= 10 else "medium" if n >= 3 else "low")
        silent = not any(e[1] == "interview_invite" and first <= e[2] <= first + timedelta(days=7) for e in own)
        groups[key][silent].append(not any(first + timedelta(days=7) < e[2] <= first + timedelta(days=37) for e in own))
        applicants += 1
    both = [(g[True], g[False]) for g in groups.values() if g[True] and g[False]]
    compared = sum(len(s) + len(a) for s, a in both)
    weighted = [((len(s) + len(a)) / compared, sum(s) / len(s), sum(a) / len(a), len(s), len(a)) for s, a in both]
    silent, answered = (100 * sum(w[0] * w[i] for w in weighted) for i in (1, 2))
    error = 100 * math.sqrt(sum(w * w * (p * (1 - p) / n + q * (1 - q) / m) for w, p, q, n, m in weighted))
    got = tuple(matched.ghosting_effect(staged(spark, events)).first())
    assert got == (applicants, compared, *(pytest.approx(x) for x in (silent, answered, silent - answered, error)))
    assert len(both) > 3


def test_ghosting_effect_without_old_applications(spark):
    assert tuple(matched.ghosting_effect(staged(spark, [("u", "job_apply", START, "m", "s")])).first()) == (0, 0, None, None, None, None)


def test_cleaning(spark, scratch):
    day = timedelta(days=1)
    raw = [
        ("1", " u1 ", "signup", START),
        ("2", "U1", "job_apply", START + day),
        ("2", "u1", "job_apply", START + day),  # the same event under another spelling
        ("2", "U1", "job_apply", START + day),
        ("3", "  ", "job_view", START),
        ("3", "  ", "job_view", START),
        ("4", "U2", "signup", None),
        ("5", "U2", "signup", datetime(1970, 1, 1)),
        ("6", "U3", "job_view", START),
        ("7", " u0000004242", "job_view", START + 200 * day),
    ]
    rows = [(i, u, t, str(at) if at else "NaN", "m", None, "referral") for i, u, t, at in raw]
    log = staging.stage_events(spark.createDataFrame(rows, RAW_EVENTS_SCHEMA))
    found = cleaning.cleaning_impact(log, f"{scratch}/events", f"{scratch}/quarantine").collect()
    assert [(r.version, r.rows, r.total_users) for r in found] == [("delivered", 10, 7), ("user_ids", 8, 4), ("repeats", 6, 4), ("times", 4, 3), ("machines", 3, 2)]
    assert [r.total_ltv for r in found] == [210.0, 210.0, 70.0, 70.0, 70.0]
    assert found[3].churn_rate_pct == 100.0  # the machine's late event makes everybody look gone
    assert found[4].churn_rate_pct is None
    assert {(r.event_id, r.user_id) for r in spark.read.parquet(f"{scratch}/events").collect()} == {("1", "U1"), ("2", "U1"), ("6", "U3")}
    dropped = spark.read.parquet(f"{scratch}/quarantine").groupBy("version").agg(F.sum("copies")).collect()
    assert {tuple(r) for r in dropped} == {("user_ids", 2), ("repeats", 2), ("times", 2), ("machines", 1)}
