"""Properties that must hold on real-sized data, and plan shapes that must hold at any scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from funnelcast.operators import churn, cohorts, funnel, users
from funnelcast.plans import jobs
from funnelcast.plans.derived import Derived
from funnelcast.sources.tables import read_raw_events


@pytest.fixture(scope="module")
def d(spark, sf001) -> Derived:
    return jobs.derived(spark, sf001)


def test_funnel_counts_never_rise_and_balance(d):
    rows = d.funnel_metrics.orderBy("step_num").collect()
    reached = [r["users_reached"] for r in rows]
    assert reached == sorted(reached, reverse=True)
    assert all(r["users_reached"] + r["users_dropped"] == r["users_at_prev_step"] for r in rows)


def test_unfiltered_funnel_equals_funnel_metrics(d):
    assert rows_of(funnel.filtered_funnel(d.funnel_base)) == rows_of(d.funnel_metrics)


def test_filtered_funnel_matches_user_filter(d):
    device = "desktop"
    by_events = funnel.funnel_metrics(funnel.strict_from_base(d.funnel_base.where(F.col("device") == device)))
    assert rows_of(funnel.filtered_funnel(d.funnel_base, device=device)) == rows_of(by_events)


def test_funnel_by_dimension_contains_every_choice(d):
    fbd = funnel.funnel_by_dimension(d.funnel_base)
    absent = fbd.where(F.col("device_filter").isNull() & F.col("source_filter").isNull()).drop("device_filter", "source_filter")
    assert rows_of(absent) == rows_of(d.funnel_metrics)
    one = fbd.where((F.col("device_filter") == "mobile") & (F.col("source_filter") == "email")).drop("device_filter", "source_filter")
    assert rows_of(one) == rows_of(funnel.filtered_funnel(d.funnel_base, "mobile", "email"))
    devices = d.funnel_base.where(F.col("device").isNotNull()).select("device").distinct().count()
    sources = d.funnel_base.where(F.col("source").isNotNull()).select("source").distinct().count()
    assert fbd.count() == 6 * (devices + 1) * (sources + 1)


def test_funnel_by_cohort_week_sums_to_funnel(spark, sf001, d):
    by_week = jobs.funnel_by_cohort_week(spark, sf001).groupBy("step_num").agg(F.sum("users_reached").alias("n"))
    total = {r["step_num"]: r["users_reached"] for r in d.funnel_metrics.collect()}
    assert {r["step_num"]: r["n"] for r in by_week.collect()} == total


def test_week_zero_is_full_and_tiers_sum(d):
    assert {r[0] for r in d.cohort_retention.where("week_number = 0").select("retention_rate_pct").collect()} == {100.0}
    dist = users.engagement_distribution(d.user_summary).agg(F.sum("users")).first()[0]
    assert dist == d.user_summary.count()


def test_pathway_flows_balance(d):
    e = {(r["source"], r["target"]): r["users"] for r in churn.churn_pathway(d.user_summary).collect()}
    assert e[("ghosted", "churned_after_ghosting")] + e[("ghosted", "retained_after_ghosting")] == e[("all_applicants", "ghosted")]
    assert e[("not_ghosted", "churned_not_ghosted")] + e[("not_ghosted", "retained_not_ghosted")] == e[("all_applicants", "not_ghosted")]
    assert e[("all_applicants", "ghosted")] + e[("all_applicants", "not_ghosted")] == d.user_summary.where("did_apply = 1").count()


def test_results_survive_repartitioning_and_time_zone(spark, sf001, d):
    shuffled = Derived.from_raw(read_raw_events(spark, sf001).repartition(17))
    before = rows_of(d.kpi_summary), rows_of(d.cohort_retention), rows_of(d.north_star_metric)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows_of(shuffled.kpi_summary), rows_of(shuffled.cohort_retention), rows_of(shuffled.north_star_metric)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_approximate_results_are_within_bounds(spark, sf001, d):
    exact = {(r["cohort_week"], r["week_number"]): (r["active_users"], r["cohort_size"]) for r in d.cohort_retention.collect()}
    approx = {(r["cohort_week"], r["week_number"]): (r["active_users"], r["cohort_size"]) for r in jobs.approx_cohort_retention(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (a, s) in approx.items():
        for est, ex in ((a, exact[k][0]), (s, exact[k][1])):
            assert abs(est - ex) <= (2 if ex < 70 else 0.03 * ex)
    ns = {r["event_week"]: r for r in d.north_star_metric.collect()}
    for r in jobs.approx_north_star(spark, sf001).collect():
        for c in ("searchers", "applicants", "total_weekly_users", "weekly_active_applicants"):
            ex = ns[r["event_week"]][c]
            assert abs(r[c] - ex) <= (2 if ex < 40 else 0.05 * ex)
    assert set(ns) == {r["event_week"] for r in jobs.approx_north_star(spark, sf001).collect()}


def test_approximate_quantiles_rank_bound(spark, sf001, d):
    values = {}
    for r in d.ltv_proxy.select("engagement_segment", "estimated_ltv_usd").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_ltv_distribution(spark, sf001).collect():
        v = sorted(values[r["engagement_segment"]])
        n = len(v)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    cut = jobs.approx_time_to_convert_histogram(spark, sf001).first()["cut"]
    ttc = d.funnel_time_to_convert.where("mins_session_to_signup > 0").select("mins_session_to_signup").collect()
    v = sorted(x[0] for x in ttc)
    ranks = [i + 1 for i, x in enumerate(v) if x == cut]
    assert ranks and min(abs(k - 0.95 * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["funnel_metrics", "user_summary", "cohort_retention", "behavioral_retention", "north_star", "ltv_distribution", "time_to_convert_histograms", "churn_pathway", "aarrr_summary"],
)
def test_plans_stay_in_the_jvm_without_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_only_product_is_the_bounded_choice_grid(spark, sf001):
    plan = _plan(jobs.funnel_by_dimension(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastNestedLoopJoin") + plan.count("CartesianProduct") <= 1


def _sort_aggregates_over_raw_rows(plan: str) -> int:
    """Sort aggregates with no hash aggregate below them, i.e. ones that sort input rows."""
    nodes = []
    for line in plan.splitlines():
        m = re.match(r"^([\s:+\-|]*)(?:\*\(\d+\)\s*)?(\w+)", line)
        if m:
            nodes.append((len(m.group(1)), m.group(2)))
    bad = 0
    for i, (depth, name) in enumerate(nodes):
        if name != "SortAggregate":
            continue
        below = []
        for d, n in nodes[i + 1 :]:
            if d <= depth:
                break
            below.append(n)
        bad += "HashAggregate" not in below
    return bad


@pytest.mark.parametrize(
    "name", ["funnel_base", "user_summary", "dropout_profiles", "funnel_by_dimension", "segment_comparison", "dimension_values", "cohort_retention_by_source"]
)
def test_per_user_text_minima_never_sort_the_log(spark, sf001, name):
    # A text minimum in the per-user aggregate must not turn the event-level step into a sort.
    assert _sort_aggregates_over_raw_rows(_plan(getattr(jobs, name)(spark, sf001))) == 0


@pytest.mark.parametrize("name", ["funnel_metrics", "time_to_convert", "funnel_by_cohort_week"])
def test_step_times_are_one_hash_aggregation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "SortAggregate" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, \d+\)", plan)) == 1


@pytest.mark.parametrize("name", ["time_to_convert_histograms", "time_to_convert_histogram", "ltv_distribution"])
def test_log_is_read_once(spark, sf001, name):
    assert len(re.findall(r"FileScan parquet ", _plan(getattr(jobs, name)(spark, sf001)))) == 1


def test_filter_choices_read_the_log_once(spark, sf001, monkeypatch):
    plans = []
    store = funnel.stored
    monkeypatch.setattr(funnel, "stored", lambda df: plans.append(_plan(df)) or store(df))
    result = jobs.funnel_by_dimension(spark, sf001)
    assert [p.count("FileScan parquet ") for p in plans] == [1]
    assert _sort_aggregates_over_raw_rows(plans[0]) == 0
    assert "FileScan parquet " not in _plan(result)


@pytest.mark.parametrize("name", ["user_summary", "kpi_summary", "ghosting_report", "ltv_report"])
def test_users_and_latest_time_come_from_one_pass_over_the_log(spark, sf0001, monkeypatch, name):
    plans = []
    store = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df: plans.append(_plan(df)) or store(df))
    result = getattr(jobs, name)(spark, sf0001)
    assert [p.count("FileScan parquet ") for p in plans] == [1]
    assert _sort_aggregates_over_raw_rows(plans[0]) == 0
    assert "FileScan parquet " not in _plan(result)


def test_latest_time_is_computed_once(spark, sf001):
    assert len(re.findall(r"(?m)^[\s:]*\+- Subquery subquery", _plan(jobs.user_summary(spark, sf001)))) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.north_star(spark, sf001))
    assert "ReadSchema: struct<event_id:string,user_id:string,event_type:string,created_at:string>" in plan
    assert "city" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_north_star_has_no_event_level_join(spark, sf001):
    plan = _plan(jobs.north_star(spark, sf001))
    assert "Join" not in plan


def test_retention_health_reuses_retention(d):
    health = cohorts.retention_health(d.cohort_retention)
    assert health.count() == d.cohort_retention.select("cohort_week").distinct().count()
