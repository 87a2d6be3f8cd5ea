"""Campaign lists, recruiter reminders, churn risk and the weekly health history.

All small event logs here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from funnelcast.operators import churn_model, funnel, history, kpis, outreach, staging, users
from funnelcast.plans import jobs
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA, read_raw_events

START = datetime(2024, 1, 1)


def staged(spark, events):
    """A staged log of (user, type, time) triples."""
    raw = [(str(i), u, t, None if at is None else str(at), "mobile", "A", "email") for i, (u, t, at) in enumerate(events)]
    raw = [(*r[:3], r[3] or "tomorrow", *r[4:]) for r in raw]
    return staging.stage_events(spark.createDataFrame(raw, RAW_EVENTS_SCHEMA))


def test_nudges_equal_a_plain_search(spark):
    rng = random.Random(5)
    events = []
    for _ in range(400):
        kind = rng.choice(["job_apply", "job_apply", "interview_invite", "ghosted_by_recruiter"])
        events.append((rng.choice(["", "a", "b", "c", "d"]), kind, START + timedelta(hours=rng.randrange(24 * 90))))
    events += events[:30] + [("a", "job_apply", None), ("e", "session_start", START + timedelta(days=95))]
    as_of = max(at for _, _, at in events if at)
    expected = set()
    for user, kind, at in events:
        for mark in (72, 168):
            if kind == "job_apply" and at and at + timedelta(hours=mark) <= as_of:
                due = at + timedelta(hours=mark)
                if not any(u == user and k == "interview_invite" and i and at <= i <= due for u, k, i in events):
                    expected.add((user, at, mark, due))
    got = [tuple(r) for r in outreach.recruiter_nudges(staged(spark, events)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_nudge_limits_are_inclusive(spark):
    def due(*events):
        return [r["mark_hours"] for r in outreach.recruiter_nudges(staged(spark, [("u", "job_apply", START), *events])).orderBy("mark_hours").collect()]

    assert due() == []
    assert due(("v", "job_view", START + timedelta(hours=72))) == [72]
    assert due(("v", "job_view", START + timedelta(hours=168))) == [72, 168]
    assert due(("u", "interview_invite", START), ("v", "job_view", START + timedelta(days=9))) == []
    assert due(("u", "interview_invite", START + timedelta(hours=72, seconds=1)), ("v", "job_view", START + timedelta(days=9))) == [72]
    assert due(("u", "interview_invite", START + timedelta(hours=168)), ("v", "job_view", START + timedelta(days=9))) == [72]


def test_campaign_audiences_by_hand(spark):
    end = START + timedelta(days=100)
    log = staged(
        spark,
        [
            ("new", "session_start", end - timedelta(days=7)),
            ("back", "job_apply", START),
            *[("busy", "job_view", end)] * 3,
            ("timeless", "session_start", None),
        ],
    )
    got = {(r["audience"], r["user_id"]): r["estimated_ltv_usd"] for r in outreach.campaign_audiences(users.user_summary(log)).collect()}
    assert got == {
        ("week1_activation", "new"): 0.0,
        ("week1_activation", "busy"): 0.0,
        ("re_onboarding", "new"): 0.0,
        ("re_onboarding", "back"): 70.0,
        ("re_onboarding", "timeless"): 0.0,
        ("re_engagement", "back"): 70.0,
    }


def test_cohort_dropouts_add_up_to_the_profiles(spark, sf0001):
    weekly = jobs.dropout_by_cohort_week(spark, sf0001)
    totals = weekly.groupBy("dropout_stage").agg(F.sum("users").alias("users"))
    profiles = jobs.dropout_profiles(spark, sf0001).groupBy("dropout_stage").agg(F.sum("users").alias("users"))
    assert rows_of(totals) == rows_of(profiles)
    sizes = jobs.user_cohorts(spark, sf0001).groupBy("cohort_week").agg(F.count("*").alias("n"))
    assert weekly.join(sizes, "cohort_week").where("n != cohort_size or users > n").isEmpty()


def test_short_funnels_have_fewer_dropout_stages():
    assert [s for s, _, _ in funnel.dropout_stages(("view", "click", "purchase"))] == ["signup_dropout", "profile_dropout"]


def assert_history_holds(log, weeks):
    got = {r["event_week"]: tuple(r)[1:] for r in history.health_history(log).collect()}
    for week in weeks(sorted(got)):
        kpi = kpis.kpi_summary(users.user_summary(log.where(F.col("created_at").isNotNull() & (F.col("event_week") <= week))))
        k, h = kpi.first(), kpis.health_score(kpi).first()
        rates = (k["activation_rate_pct"], k["ghosting_rate_pct"], k["churn_rate_pct"], k["avg_relevance_score"])
        assert got[week] == (k["total_users"], *rates, h["health_score"]), week
    return got


def test_health_history_equals_the_kpis_of_each_week(spark, sf0001):
    log = staging.stage_events(read_raw_events(spark, sf0001)).cache()
    got = assert_history_holds(log, lambda weeks: [weeks[0], *weeks[5::5], weeks[-1]])
    assert len(got) == log.where("created_at is not null").select("event_week").distinct().count()


def test_health_history_with_gaps_returns_and_exact_limits(spark):
    day = 86400
    idle, tenure = history.seconds_to_reach(30.0, exceed=True), history.seconds_to_reach(90.0)
    assert (idle, tenure) == (30 * day + 4320, 90 * day - 4320)
    at = [0, idle, tenure - 1, tenure, tenure + idle, 200 * day, 200 * day + idle - 1, 200 * day + idle, 300 * day]
    events = [("clock", "job_view", START + timedelta(seconds=s)) for s in at]
    events += [("a", "job_apply", START), ("b", "job_apply", START), ("b", "profile_complete", START + timedelta(days=200))]
    events += [("a", "interview_invite", START + timedelta(days=150)), ("c", "job_view", None), ("d", "job_view", datetime(1970, 1, 1))]
    assert_history_holds(staged(spark, events).cache(), lambda weeks: weeks)


def test_churn_risk_ranks_those_who_stay_away_higher(spark, sf001):
    log = staging.stage_events(read_raw_events(spark, sf001)).where("created_at is not null").cache()
    cut = log.agg(F.max("created_at")).first()[0] - timedelta(days=30)
    before, after = log.where(F.col("created_at") <= F.lit(cut)), log.where(F.col("created_at") > F.lit(cut))
    risk = {r["user_id"]: r["churn_risk"] for r in churn_model.churn_risk(before).collect()}
    recent = before.where(F.col("created_at") >= before.agg(F.max("created_at")).first()[0] - timedelta(days=30))
    assert set(risk) == {r[0] for r in recent.select("user_id").distinct().collect()}
    assert all(0 <= r <= 1 for r in risk.values())
    back = {r[0] for r in after.select("user_id").distinct().collect()}
    away, returned = [r for u, r in risk.items() if u not in back], [r for u, r in risk.items() if u in back]
    wins = sum((a > b) + (a == b) / 2 for a in away for b in returned)
    assert wins / (len(away) * len(returned)) >= 0.7


@pytest.mark.parametrize("days, known", [(29, False), (30, True)])
def test_churn_risk_needs_a_month_of_history(spark, days, known):
    log = staged(spark, [("a", "job_view", START), ("b", "job_view", START + timedelta(days=days))])
    got = churn_model.churn_risk(log).collect()
    assert {r["user_id"] for r in got} == {"a", "b"}
    assert all((r["churn_risk"] is not None) == known for r in got)
