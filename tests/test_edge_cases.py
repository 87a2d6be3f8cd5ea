"""Edge cases of staging, calendar keys, the funnel rule, thresholds and rounding."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from funnelcast.functions.exprs import round_ratio, week_label
from funnelcast.operators import cohorts, funnel, kpis, staging, users
from funnelcast.plans.derived import Derived
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)


def ev(i, user, kind, ts, device="mobile", source="organic"):
    return (str(i), user, kind, ts, device, "X", source)


def test_time_spellings(spark):
    cases = {
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T10:00:00Z": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00+02:00": datetime(2024, 1, 1, 8, 0, 0),
        "2024-01-31T23:30:00-05:00": datetime(2024, 2, 1, 4, 30, 0),
        "2024-01-01 10:00:00.999": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00.123456": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:15": datetime(2024, 1, 1, 10, 15, 0),
        "1970-01-01 00:00:00": datetime(1970, 1, 1),
        "2024-02-30 10:00:00": None,
        "24/03/2024 10:15": None,
        "NaN": None,
        "tomorrow": None,
        "2024-01-01 10:00:00+02:00\n": None,
        "1711000000": None,
        "0000-00-00 00:00:00": None,
        "": None,
    }
    rows = [ev(i, "u", "signup", text) for i, text in enumerate(cases)]
    got = {r["event_id"]: (r["created_at"], r["event_week"]) for r in staging.stage_events(raw(spark, rows)).collect()}
    for i, (text, want) in enumerate(cases.items()):
        ts, week = got[str(i)]
        assert ts == want, text
        assert (week is None) == (want is None)


def test_unparseable_time_and_reused_id_survive(spark):
    rows = [ev(1, "u", "signup", "not a date"), ev(1, "u", "signup", "not a date"), ev(2, "", "", "")]
    staged = staging.stage_events(raw(spark, rows))
    assert staged.count() == 3
    assert staged.where(F.col("created_at").isNull() & F.col("event_date").isNull()).count() == 3


def test_only_spaces_are_trimmed(spark):
    rows = [ev(1, " U1 ", "\tjob_view ", "2024-01-01 00:00:00", device=" Desktop", source="Paid_Ad ")]
    r = staging.stage_events(raw(spark, rows)).first()
    assert (r["user_id"], r["event_type"], r["device"], r["source"]) == (" U1 ", "\tjob_view", "desktop", "paid_ad")


def test_week_labels_match_strftime(spark):
    start = date(1995, 1, 1)
    days = [start + timedelta(days=i) for i in range(0, 13149, 3)] + [date(2023, 1, 1), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_label("d").alias("w"))
    for r in df.collect():
        assert r["w"] == r["d"].strftime("%Y-%W"), r["d"]
    fixed = {r["d"]: r["w"] for r in df.collect()}
    assert fixed[date(2023, 1, 1)] == "2023-00" and fixed[date(2024, 12, 30)] == "2024-53"
    assert fixed[date(2025, 1, 1)] == "2025-00" and fixed[date(2025, 1, 6)] == "2025-01"


def test_first_times_decide_order(spark):
    rows = [
        ev(1, "a", "session_start", "2024-01-01 00:00:00"),
        ev(2, "a", "signup", "2024-01-01 00:01:00"),
        ev(3, "a", "profile_complete", "2024-01-01 00:02:00"),
        ev(4, "a", "job_apply", "2024-01-01 00:03:00"),
        ev(5, "a", "job_search", "2024-01-01 00:04:00"),
        ev(6, "a", "job_apply", "2024-01-01 00:05:00"),
        ev(7, "b", "session_start", "2024-01-01 00:00:00"),
        ev(8, "b", "signup", "2024-01-01 00:00:00"),
    ]
    d = Derived.from_raw(raw(spark, rows))
    strict = {r["user_id"]: tuple(r[1:]) for r in d.funnel_strict.collect()}
    assert strict["a"] == (1, 1, 1, 1, 0, 0)
    assert strict["b"] == (1, 0, 0, 0, 0, 0)


def test_device_is_smallest_not_first(spark):
    rows = [ev(1, "a", "session_start", "2024-01-01 00:00:00", device="tablet"), ev(2, "a", "signup", "2024-01-02 00:00:00", device="desktop")]
    assert Derived.from_raw(raw(spark, rows)).funnel_base.first()["device"] == "desktop"


def test_thresholds_apply_to_rounded_days(spark):
    end = datetime(2024, 6, 1)

    def at(days):
        return (end - timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")

    rows = [ev(0, "clock", "job_view", at(0))]
    # Tenure 89.94 and 89.96 days, idle 40; then tenure 100 with idle 30.04 and 30.06.
    for i, (user, first, last) in enumerate([("t1", 89.94, 40), ("t2", 89.96, 40), ("i1", 100, 30.04), ("i2", 100, 30.06)]):
        rows += [ev(10 + 2 * i, user, "session_start", at(first)), ev(11 + 2 * i, user, "job_view", at(last))]
    summary = {r["user_id"]: (r["days_since_signup"], r["days_since_active"], r["is_churned"]) for r in Derived.from_raw(raw(spark, rows)).user_summary.collect()}
    assert summary["t1"] == (89.9, 40.0, 0)
    assert summary["t2"] == (90.0, 40.0, 1)
    assert summary["i1"] == (100.0, 30.0, 0)
    assert summary["i2"] == (100.0, 30.1, 1)


def test_tier_edges(spark):
    rows = []
    for user, n in [("n2", 2), ("n3", 3), ("n9", 9), ("n10", 10)]:
        rows += [ev(f"{user}-{k}", user, "job_view", f"2024-01-01 00:{k:02d}:00") for k in range(n)]
    got = {r["user_id"]: r["engagement_segment"] for r in Derived.from_raw(raw(spark, rows)).user_summary.collect()}
    assert got == {"n2": "low", "n3": "medium", "n9": "medium", "n10": "high"}


def test_retention_grades(spark):
    rows = [(f"c{i}", 4, 1, 10, rate) for i, rate in enumerate([40.0, 20.0, 10.0, 9.9])] + [("c9", 0, 10, 10, 100.0)]
    ret = spark.createDataFrame(rows, "cohort_week string, week_number int, active_users bigint, cohort_size bigint, retention_rate_pct double")
    got = {r["cohort_week"]: r["retention_health"] for r in cohorts.retention_health(ret).collect()}
    assert got == {"c0": "Strong", "c1": "Moderate", "c2": "Weak", "c3": "Critical", "c9": "Insufficient Data"}


def test_no_applicants_gives_null_rates(spark):
    rows = [ev(1, "a", "session_start", "2024-01-01 00:00:00"), ev(2, "a", "job_view", "2024-01-02 00:00:00")]
    d = Derived.from_raw(raw(spark, rows))
    k = d.kpi_summary.first()
    assert k["ghosting_rate_pct"] is None and k["churn_rate_pct"] is None
    assert d.health.first()["health_score"] is None


def test_filter_matching_nobody_gives_six_null_rows(spark):
    rows = [ev(1, "a", "session_start", "2024-01-01 00:00:00")]
    d = Derived.from_raw(raw(spark, rows))
    out = funnel.filtered_funnel(d.funnel_base, device="nothing").orderBy("step_num").collect()
    assert len(out) == 6
    assert all(r["users_reached"] is None and r["conversion_rate_pct"] is None for r in out)
    assert funnel.biggest_dropoff(funnel.filtered_funnel(d.funnel_base, device="nothing")).count() == 0


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 40), (-23, 40), (1, 8), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [0.58, -0.58, 0.13, -0.13, None]


def test_empty_log_gives_six_null_funnel_rows_and_three_tiers(spark):
    d = Derived.from_raw(raw(spark, []))
    rows = d.funnel_metrics.collect()
    assert len(rows) == 6 and all(r["users_reached"] is None for r in rows)
    tiers = users.engagement_distribution(d.user_summary).collect()
    assert [(r["users"], r["share_pct"]) for r in tiers] == [(0, None)] * 3
    assert kpis.north_star_headline(d.north_star_metric).count() == 0


def test_single_dropout_chart(spark):
    rows = [ev(1, "a", "session_start", "2024-01-01 00:00:00", device="tablet"), ev(2, "b", "job_search", "2024-01-01 00:00:00", source=None)]
    profiles = funnel.dropout_profiles(Derived.from_raw(raw(spark, rows)).funnel_base)
    got = [tuple(r) for r in funnel.dropout_breakdown(profiles, "signup_dropout", "device").collect()]
    assert got == [("signup_dropout", "device", "tablet", 1)]
    assert funnel.dropout_breakdown(profiles, "apply_dropout", "source").count() == 0


def test_user_steps_compose(spark):
    rows = [ev(1, "a", "profile_complete", "2024-01-01 00:00:00"), ev(2, "a", "job_apply", "2024-03-01 00:00:00")]
    activity = users.user_activity(staging.stage_events(raw(spark, rows)))
    r = activity.transform(users.user_recency).transform(users.lifecycle_flags).transform(users.user_scores).transform(users.engagement_tiers).first()
    assert (r["days_since_signup"], r["is_activated"], r["is_ghosted"], r["relevance_score"], r["engagement_segment"]) == (60.0, 1, 1, None, "low")


def test_filter_choices_have_no_cap(spark):
    rows = [ev(i, f"u{i}", "session_start", "2024-01-01 10:00:00", source=f"s{i}") for i in range(10_050)]
    base = Derived.from_raw(raw(spark, rows)).funnel_base
    out = funnel.funnel_by_dimension(base)
    assert out.select("source_filter").distinct().count() == 10_051
    assert out.count() == 2 * 10_051 * 6
