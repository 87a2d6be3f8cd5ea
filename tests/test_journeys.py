"""Visits, waits, influence, rhythm, confidence, active users and place names against plain versions.

All event logs here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcast.operators import active, confidence, journeys, places, staging, users
from funnelcast.plans import jobs
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA

START = datetime(2024, 1, 1, 22)
TYPES = ["session_start", "signup", "profile_complete", "job_search", "job_view", "job_apply", "interview_invite", "ghosted_by_recruiter", ""]


def staged(spark, events, city="A"):
    raw = [(str(i), u, t, str(at) if at else "tomorrow", "mobile", city, "email") for i, (u, t, at) in enumerate(events)]
    return staging.stage_events(spark.createDataFrame(raw, RAW_EVENTS_SCHEMA))


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    out = []
    for _ in range(700):
        at = START + timedelta(days=rng.choice([0, 0, 1, 2, 30, 31, 75]), minutes=10 * rng.randrange(30), seconds=rng.choice([0, 0, 1]))
        out.append((rng.choice(["", "a", "b", "c", "d", "e", *(f"u{i}" for i in range(20))]), rng.choice(TYPES), at))
    return [*out, *out[:50], ("a", "job_apply", None), ("only", "interview_invite", START), ("late", "job_apply", START + timedelta(days=90))]


@pytest.fixture(scope="module")
def log(spark, events):
    return staged(spark, events).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return staged(spark, [("a", "signup", None)])


def by_user(events, left_out=()):
    out = defaultdict(list)
    for u, t, at in events:
        if at and t not in left_out:
            out[u].append((at, t))
    return {u: sorted(rows) for u, rows in out.items()}


RECRUITERS = ("interview_invite", "ghosted_by_recruiter")


def test_sessions(log, events, nothing):
    expected = set()
    for user, rows in by_user(events, RECRUITERS).items():
        visits = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
        for i, visit in enumerate(visits):
            kinds = Counter(t for _, t in visit)
            expected.add((user, i + 1, visit[0][0], visit[-1][0], len(visit), kinds["job_search"], kinds["job_view"], kinds["job_apply"]))
    got = [tuple(r) for r in journeys.user_sessions(log).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert journeys.user_sessions(nothing).count() == 0


def test_a_pause_of_exactly_the_gap_and_midnight_do_not_end_a_visit(spark):
    times = [datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 20), datetime(2024, 1, 2, 0, 50, 1)]
    got = journeys.user_sessions(staged(spark, [("u", "job_view", t) for t in times])).orderBy("session_no").collect()
    assert [(r.started_at, r.ended_at) for r in got] == [(times[0], times[1]), (times[2], times[2])]


def test_waiting_curve(log, events, nothing):
    end = max(at for *_, at in events if at)
    invited, open_ = Counter(), Counter()
    for rows in by_user(events).values():
        for at in {at for at, t in rows if t == "job_apply"}:
            answer = min((i for i, t in rows if t == "interview_invite" and i >= at), default=None)
            (invited if answer else open_)[((answer or end) - at).days] += 1
    share, risk, expected = 1.0, sum(invited.values()) + sum(open_.values()), []
    for day in sorted(invited | open_):
        share *= 1 - invited[day] / risk
        expected.append((day, risk, invited[day], open_[day], pytest.approx(share)))
        risk -= invited[day] + open_[day]
    assert [tuple(r) for r in journeys.invite_waiting_curve(log).orderBy("wait_days").collect()] == expected
    assert journeys.invite_waiting_curve(nothing).count() == 0


def walk(moves, without=None):
    """Chance of an invite from each state, by following the moves until nothing changes."""
    chance = defaultdict(float, {"interview_invite": 1.0})
    for _ in range(3000):
        for state, to in moves.items():
            chance[state] = sum(n * chance[x] * (x != without) for x, n in to.items()) / sum(to.values())
    return chance


def test_influence(log, events, nothing):
    moves, seen = defaultdict(Counter), Counter()
    for rows in by_user(events).values():
        state = "start"
        for _, t in sorted(set(rows)):
            moves[state][t] += 1
            state = t
            if t == "interview_invite":
                break
            seen[t] += 1
        else:
            moves[state]["left"] += 1
    chance = walk(moves)
    expected = {t: (n, pytest.approx(chance[t]), pytest.approx(1 - walk(moves, t)["start"] / chance["start"])) for t, n in seen.items()}
    assert {r[0]: tuple(r)[1:] for r in journeys.invite_influence(log).collect()} == expected
    assert journeys.invite_influence(nothing).count() == 0


def test_influence_without_invites(spark):
    rows = journeys.invite_influence(staged(spark, [("u", "signup", START), ("u", "job_view", START)])).collect()
    assert {tuple(r) for r in rows} == {("signup", 1, 0.0, None), ("job_view", 1, 0.0, None)}


def entropy(values):
    n = len(values)
    return -sum(c / n * math.log2(c / n) for c in Counter(values).values())


def test_regularity(log, events):
    expected = {}
    for user, rows in by_user(events, RECRUITERS).items():
        times = sorted({at for at, _ in rows})
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        gap = entropy(gaps) if len(gaps) > 1 else None
        expected[user] = (len(times), gap and pytest.approx(gap), gap and pytest.approx(gap / math.log2(len(gaps))), pytest.approx(entropy([t.hour for t in times]), abs=1e-12))
    assert {r[0]: tuple(r)[1:] for r in journeys.account_regularity(log).collect()} == expected


def test_clockwork_has_no_entropy(spark):
    ticks = [("bot", "job_view", START + timedelta(minutes=7 * i)) for i in range(500)]
    row = journeys.account_regularity(staged(spark, ticks)).first()
    assert (row.moments, row.gap_entropy, row.gap_irregularity) == (500, 0.0, 0.0)


def test_active_users(log, events, nothing, scratch):
    days = defaultdict(set)
    for u, _, at in events:
        if at:
            days[at.date()].add(u)

    def span(day, first, last):
        return set().union(*(days.get(day + timedelta(days=i), set()) for i in range(first, last + 1)))

    expected = {(d, len(days[d]), len(span(d, -6, 0)), len(span(d, -29, 0)), len(span(d, -6, 0) & span(d, -13, -7))) for d in list(days)}
    active.daily_users(log).write.parquet(f"{scratch}/daily")
    daily = log.sparkSession.read.parquet(f"{scratch}/daily")
    assert {tuple(r) for r in active.rolling_active_users(daily).collect()} == expected
    assert active.active_users(daily, "2024-01-02", "2024-01-31").first()[0] == len(span(datetime(2024, 1, 2).date(), 0, 29))
    assert active.active_users(daily, "2020-01-01", "2020-01-02").first()[0] == 0
    assert active.rolling_active_users(active.daily_users(nothing)).count() == 0


def test_active_users_beyond_the_size_of_a_sketch(spark):
    log = spark.range(200_000).selectExpr("cast(id % 60000 as string) user_id", "date'2024-01-01' + cast(id % 10 as int) event_date")
    rows = active.rolling_active_users(active.daily_users(log, size=10), size=10).orderBy("event_date").collect()
    assert rows[-1].monthly_users == pytest.approx(60_000, rel=0.15)
    assert rows[-1].returning_users == 0  # nobody comes back in these ten days


def test_places(spark):
    composed, apart = "Zürich", unicodedata.normalize("NFD", "Zürich")
    texts = [composed] * 2 + [apart] * 3 + [" ZÜRICH"] * 4 + ["Zurich", " ", "", "New  York", "new york", "x" * 5000 + " "]
    raw = [(str(i), "u", "signup", "2024-01-01 00:00", "m", c, "s") for i, c in enumerate([*texts, None])]
    log = staging.stage_events(spark.createDataFrame(raw, RAW_EVENTS_SCHEMA))
    got = {r.city: (r.place, r.events) for r in places.city_names(log).collect()}
    assert got == {
        composed: (composed, 2),
        apart: (composed, 3),
        " ZÜRICH": (composed, 4),
        "Zurich": ("Zurich", 1),
        " ": (None, 1),
        "": (None, 1),
        "New  York": ("New York", 1),
        "new york": ("New York", 1),
        "x" * 5000 + " ": ("x" * 5000, 1),
    }


def test_confidence(spark, sf001):
    summary = jobs.user_summary(spark, sf001).cache()
    rows = {r.metric: r for r in confidence.kpi_confidence(summary).collect()}
    kpi, health = jobs.kpi_summary(spark, sf001).first(), jobs.health_score(spark, sf001).first()
    assert {m: r.value for m, r in rows.items()} == {**{m: kpi[m] for m in confidence.RATES}, "health_score": health["health_score"]}
    # Drawing every user one by one gives the same bounds.
    people = summary.selectExpr("is_activated", "is_ghosted", "did_apply", "is_churned", "int(coalesce(days_since_signup >= 90, false))", "coalesce(relevance_score, 0)", "int(relevance_score is not null)").toPandas().to_numpy(float)
    rng = np.random.default_rng(9)
    draws = np.array([people[rng.integers(0, len(people), len(people))].sum(axis=0) for _ in range(4000)])
    a, g, p, c, e, r, n = draws.T
    drawn = dict(zip(confidence.RATES, (100 * a / len(people), 100 * g / p, 100 * c / e, r / n)))
    drawn["health_score"] = 0.35 * drawn["activation_rate_pct"] + 0.3 * (100 - drawn["ghosting_rate_pct"]) + 0.25 * (100 - drawn["churn_rate_pct"]) + 10 * drawn["avg_relevance_score"]
    for metric, values in drawn.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert (rows[metric].lower, rows[metric].upper) == (pytest.approx(low, abs=0.1 * (high - low)), pytest.approx(high, abs=0.1 * (high - low)))


def test_confidence_of_undefined_rates(spark, nothing):
    nobody = confidence.kpi_confidence(users.user_summary(nothing.where("false"))).collect()
    assert [(r.value, r.lower, r.upper) for r in nobody] == [(None, None, None)] * 5
    one = confidence.kpi_confidence(users.user_summary(staged(spark, [("u", "signup", START)])), draws=50).collect()
    assert [tuple(r) for r in one if r.metric == "activation_rate_pct"] == [("activation_rate_pct", 0.0, 0.0, 0.0)]
    assert [tuple(r)[1:] for r in one if r.metric == "ghosting_rate_pct"] == [(None, None, None)]


def test_each_log_is_read_in_whole(spark, sf001):
    counted = jobs.user_sessions(spark, sf001).agg(F.sum("events")).first()[0]
    ev = jobs.stage_events(spark, sf001)
    assert counted == ev.where(F.col("created_at").isNotNull() & ~F.col("event_type").isin(*RECRUITERS)).count()
    assert jobs.city_names(spark, sf001).agg(F.sum("events")).first()[0] == ev.where("city is not null").count()
