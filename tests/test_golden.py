"""A hand-built 30-row log with results worked out by hand.

The log is made up for the test: five users walking parts of the funnel,
one with dirty spellings, and one record without a user.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from funnelcast.operators import churn, cohorts, funnel, kpis, ltv, staging, users
from funnelcast.plans.derived import Derived
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA

GOLDEN = [
    ("1", "u1", "session_start", "2024-01-01 09:00:00", "mobile", "A", "organic"),
    ("2", "u1", "signup", "2024-01-01 09:10:00", "mobile", "A", "organic"),
    ("3", "u1", "profile_complete", "2024-01-01 09:30:00", "mobile", "A", "organic"),
    ("4", "u1", "job_search", "2024-01-01 10:00:00", "mobile", "A", "organic"),
    ("5", "u1", "job_view", "2024-01-01 10:05:00", "mobile", "A", "organic"),
    ("6", "u1", "job_apply", "2024-01-01 10:20:00", "mobile", "A", "organic"),
    ("7", "u1", "interview_invite", "2024-01-03 22:20:00", "mobile", "A", "organic"),
    ("8", "u1", "job_search", "2024-01-08 09:00:00", "mobile", "A", "organic"),
    ("9", "u1", "job_view", "2024-01-29 09:00:00", "mobile", "A", "organic"),
    ("10", "u1", "session_start", "2024-05-01 00:00:00", "mobile", "A", "organic"),
    ("11", "u2", "session_start", "2024-01-02 09:00:00", "desktop", "B", "paid_ad"),
    ("12", "u2", "signup", "2024-01-02 09:05:00", "desktop", "B", "paid_ad"),
    ("13", "u2", "profile_complete", "2024-01-02 09:15:00", "desktop", "B", "paid_ad"),
    ("14", "u2", "job_search", "2024-01-02 09:45:00", "desktop", "B", "paid_ad"),
    ("15", "u2", "irrelevant_job_shown", "2024-01-02 09:50:00", "desktop", "B", "paid_ad"),
    ("16", "u2", "irrelevant_job_shown", "2024-01-02 09:55:00", "desktop", "B", "paid_ad"),
    ("17", "u2", "job_apply", "2024-01-02 10:00:00", "desktop", "B", "paid_ad"),
    ("18", "u2", "job_apply", "2024-01-09 10:00:00", "desktop", "B", "paid_ad"),
    ("19", "u3", "session_start", "2024-01-03 09:00:00", "tablet", "C", "referral"),
    ("20", "u4", "session_start", "2024-01-08 09:00:00", "mobile", "D", "email"),
    ("21", "u4", "signup", "2024-01-08 09:00:00", "mobile", "D", "email"),
    ("22", "u4", "job_apply", "2024-01-08 09:30:00", "mobile", "D", "email"),
    ("23", "u4", "job_search", "2024-01-08 10:00:00", "mobile", "D", "email"),
    ("24", "u4", "ghosted_by_recruiter", "2024-01-10 09:30:00", "mobile", "D", "email"),
    ("25", "u4", "job_view", "2024-04-01 00:00:00", "mobile", "D", "email"),
    ("26", "u5", " Session_Start ", "2024-04-01 12:00:00", " Desktop", "E", "ORGANIC"),
    ("27", "u5", "SIGNUP", "2024-04-01 12:30:00", "desktop", "E", "organic"),
    ("28", "u5", "profile_complete", "2024-04-01 13:00:00", "desktop", "E", "organic"),
    ("29", "u5", "job_search", "2024-04-01 13:30:00", "desktop", "E", "organic"),
    ("30", None, "signup", "2024-06-01 00:00:00", "mobile", "F", "email"),
]


@pytest.fixture(scope="module")
def d(spark) -> Derived:
    return Derived.from_raw(spark.createDataFrame(GOLDEN, RAW_EVENTS_SCHEMA))


def by_user(df, *cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_staging_keeps_29_rows(d, spark):
    assert d.stg_events.count() == 29
    raw = spark.createDataFrame(GOLDEN, RAW_EVENTS_SCHEMA)
    rejects = staging.staging_rejects(raw).collect()
    assert [(r["event_id"], r["reject_reason"]) for r in rejects] == [("30", "null_user_id")]


def test_user_table(d):
    got = by_user(
        d.user_summary,
        "total_events",
        "days_since_active",
        "days_since_signup",
        "is_activated",
        "is_ghosted",
        "is_churned",
        "relevance_score",
        "recruiter_response_rate",
        "engagement_segment",
    )
    assert got == {
        "u1": (10, 0.0, 120.6, 1, 0, 0, 0.5, 1.0, "high"),
        "u2": (8, 112.6, 119.6, 1, 1, 1, 2.0, 0.0, "medium"),
        "u3": (1, 118.6, 118.6, 0, 0, 1, None, None, "low"),
        "u4": (6, 30.0, 113.6, 0, 1, 0, 1.0, 0.0, "medium"),
        "u5": (4, 29.4, 29.5, 0, 0, 0, None, None, "medium"),
    }
    assert d.user_summary.agg({"last_active_at": "max"}).first()[0] == datetime(2024, 5, 1)


def test_ltv_and_cac(d):
    assert by_user(d.ltv_proxy, "estimated_ltv_usd", "estimated_cac_usd") == {
        "u1": (250.0, 10.0),
        "u2": (170.0, 50.0),
        "u3": (0.0, 30.0),
        "u4": (70.0, 20.0),
        "u5": (0.0, 10.0),
    }


def test_time_to_convert(d):
    cols = ("mins_session_to_signup", "mins_signup_to_profile", "mins_profile_to_search", "mins_search_to_apply", "days_apply_to_invite")
    assert by_user(d.funnel_time_to_convert, *cols) == {
        "u1": (10.0, 20.0, 30.0, 20.0, 2.5),
        "u2": (5.0, 10.0, 30.0, 15.0, None),
        "u3": (None, None, None, None, None),
        "u4": (0.0, None, None, -30.0, None),
        "u5": (30.0, 30.0, 30.0, None, None),
    }
    assert tuple(funnel.avg_time_to_convert(d.funnel_time_to_convert).first()) == (15.0, 20.0, 30.0, 17.5, 2.5)


def test_funnel_metrics_and_worst_step(d):
    rows = d.funnel_metrics.orderBy("step_num").collect()
    assert [r["users_reached"] for r in rows] == [5, 3, 3, 3, 2, 1]
    assert [r["conversion_rate_pct"] for r in rows] == [100.0, 60.0, 100.0, 100.0, 66.7, 50.0]
    assert funnel.biggest_dropoff(d.funnel_metrics).first()["step_name"] == "interview_invite"


def test_dropout_profiles(d):
    got = sorted((r["dropout_stage"], r["device"], r["source"], r["users"], r["pct"]) for r in d.funnel_dropout_profiles.collect())
    assert got == [
        ("apply_dropout", "desktop", "organic", 1, 100.0),
        ("profile_dropout", "mobile", "email", 1, 100.0),
        ("signup_dropout", "tablet", "referral", 1, 100.0),
    ]


def test_kpis_and_health(d):
    assert tuple(d.kpi_summary.first()) == (5, 2, 40.0, 2, 66.7, 4, 2, 50.0, 1.167, 1, 3, 1)
    assert d.health.first()["health_score"] == 48.2


def test_north_star(d):
    got = [tuple(r) for r in d.north_star_metric.orderBy("event_week").collect()]
    assert got == [
        ("2024-01", 2, 2, 2, 2, None, None, 2.0),
        ("2024-02", 1, 2, 2, 3, 2, -50.0, 1.5),
        ("2024-14", 0, 1, 0, 1, 1, -100.0, 1.0),
    ]


def test_aarrr(d):
    got = {r["metric"]: r["value"] for r in d.aarrr_summary.collect()}
    assert got == {"Acquisition": 5.0, "Activation": 2.0, "Retention": 2.0, "Referral": 1.0, "Revenue": 490.0}


def test_cohort_retention(d):
    got = sorted((r["cohort_week"], r["week_number"], r["cohort_size"], r["retention_rate_pct"]) for r in d.cohort_retention.collect())
    assert got == [
        ("2024-01", 0, 3, 100.0),
        ("2024-01", 1, 3, 66.7),
        ("2024-01", 4, 3, 33.3),
        ("2024-02", 0, 1, 100.0),
        ("2024-14", 0, 1, 100.0),
    ]


def test_behavioral_retention(d):
    got = sorted((r["behavior_group"], r["week_number"], r["retention_rate_pct"]) for r in d.behavioral_cohort_retention.collect())
    assert got == [
        ("Activated & Responded", 0, 100.0),
        ("Activated & Responded", 1, 100.0),
        ("Activated & Responded", 4, 100.0),
        ("Activated but Ghosted", 0, 100.0),
        ("Activated but Ghosted", 1, 100.0),
        ("Applied but Not Activated", 0, 100.0),
        ("Never Applied", 0, 100.0),
    ]


def test_retention_health(d):
    got = {r["cohort_week"]: (r["retention_health"], r["week1_to_week4_decay"]) for r in d.cohort_retention_health.collect()}
    assert got == {"2024-01": ("Moderate", 33.4), "2024-02": ("Insufficient Data", None), "2024-14": ("Insufficient Data", None)}


def test_ghosting_and_churn(d):
    m = sorted(tuple(r) for r in d.ghosting_churn_matrix.collect())
    assert m == [(0, 0, 1, 100.0), (1, 0, 1, 50.0), (1, 1, 1, 50.0)]
    assert churn.churn_uplift(d.ghosting_churn_matrix).first()["uplift_points"] == 50.0
    edges = {(r["source"], r["target"]): r["users"] for r in churn.churn_pathway(d.user_summary).collect()}
    assert edges == {
        ("all_applicants", "ghosted"): 2,
        ("all_applicants", "not_ghosted"): 1,
        ("ghosted", "churned_after_ghosting"): 1,
        ("ghosted", "retained_after_ghosting"): 1,
        ("not_ghosted", "churned_not_ghosted"): 0,
        ("not_ghosted", "retained_not_ghosted"): 1,
    }


def test_ltv_summaries(d):
    ratios = {(r["engagement_segment"], r["source"]): r["ltv_cac_ratio"] for r in d.ltv_cac_summary.collect()}
    assert ratios == {
        ("high", "organic"): 25.0,
        ("medium", "email"): 3.5,
        ("medium", "paid_ad"): 3.4,
        ("medium", "organic"): 0.0,
        ("low", "referral"): 0.0,
    }
    r = ltv.revenue_at_risk(d.ltv_proxy).first()
    assert (r["total_ltv"], r["avg_ltv"], r["ghosted_ltv"], r["churned_ltv"]) == (490.0, 98.0, 240.0, 170.0)


def test_segments_and_tiers(d):
    dist = {r["engagement_segment"]: (r["users"], r["share_pct"]) for r in users.engagement_distribution(d.user_summary).collect()}
    assert dist == {"high": (1, 20.0), "medium": (3, 60.0), "low": (1, 20.0)}
    order = [r["engagement_segment"] for r in users.segment_comparison(d.user_summary).collect()]
    assert order == ["high", "medium", "low"]


def test_cohort_keys(d):
    got = by_user(d.user_cohorts, "cohort_week", "cohort_month")
    assert got["u1"] == ("2024-01", "2024-01") and got["u5"] == ("2024-14", "2024-04")
    weekly = kpis.north_star_headline(d.north_star_metric).first()
    assert (weekly["latest_week"], weekly["latest_value"], weekly["peak_value"], weekly["avg_value"]) == ("2024-14", 0, 2, 1)
    matrix = cohorts.retention_matrix(d.cohort_retention).where("cohort_week = '2024-01'").first()
    assert (matrix["week_0"], matrix["week_1"], matrix["week_2"], matrix["week_4"]) == (100.0, 66.7, 0.0, 33.3)
