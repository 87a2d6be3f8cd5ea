"""Results worked out by hand, over small tables made up for the tests, and the contents of the page reports."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from conftest import rows_of
from funnelcast.operators import churn, cohorts, funnel, ltv, users
from funnelcast.plans import jobs


def test_waterfall_bands_at_their_edges(spark):
    rates = [0.0, 19.9, 20.0, 24.9, 25.0, 39.9, 40.0, 49.9, 50.0, 99.9, 100.0, None]
    steps = [(i + 1, f"s{i}", 10, r) for i, r in enumerate([55.0, *rates])]
    metrics = spark.createDataFrame(steps, "step_num int, step_name string, users_dropped long, drop_off_rate_pct double")
    got = [(r.drop_off_rate_pct, r.table_band, r.chart_band) for r in funnel.dropoff_waterfall(metrics).orderBy("step_num").collect()]
    table = ["green"] * 4 + ["yellow"] * 4 + ["orange"] * 2 + ["dark_red", None]
    chart = ["green"] * 2 + ["yellow"] * 4 + ["red"] * 5 + ["green"]
    assert got == list(zip(rates, table, chart))


GAPS = "mins_session_to_signup double, mins_signup_to_profile double, mins_profile_to_search double, mins_search_to_apply double, days_apply_to_invite double"


def test_histogram_by_hand(spark):
    # 21 gaps of 0, 4, ..., 80 minutes: the cut lies at position 19, which is 76, so bins are 1.9 wide.
    people = [(1.0, 4.0 * i, None, None, None) for i in range(21)]
    people += [(0.0, 500.0, None, None, None), (-1.0, 500.0, None, None, None), (None, 500.0, None, None, None)]
    rows = funnel.time_to_convert_histogram(spark.createDataFrame(people, GAPS), "mins_signup_to_profile").orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(40))
    expected = [0] * 40
    for i in range(20):
        expected[min(39, 40 * 4 * i // 76)] += 1
    assert [r.users for r in rows] == expected and sum(expected) == 20
    assert (rows[0].bin_start, rows[0].bin_end, rows[39].bin_end) == (0.0, pytest.approx(1.9), pytest.approx(76.0))


def test_histogram_of_one_value_and_of_none(spark):
    same = spark.createDataFrame([(5.0, None, None, None, None)] * 3, GAPS)
    assert [tuple(r) for r in funnel.time_to_convert_histogram(same).collect()] == [("mins_session_to_signup", 0, 5.0, 5.0, 3)]
    assert funnel.time_to_convert_histogram(same, "mins_search_to_apply").count() == 0


def retention(spark, cells):
    rows = [(c, w, 1, 10, rate) for c, w, rate in cells]
    return spark.createDataFrame(rows, "cohort_week string, week_number int, active_users long, cohort_size long, retention_rate_pct double")


def test_curves_of_the_longest_cohorts(spark):
    weeks = {"2024-01": (0, 1), "2024-02": (0, 1, 2), "2024-03": (0, 3, 4, 5), "2024-04": (0, 2), "2024-05": (0, 1), "2024-06": (0,)}
    table = retention(spark, [(c, w, 1.0) for c, ws in weeks.items() for w in ws])
    got = {(r.cohort_week, r.week_number) for r in cohorts.retention_curves(table).collect()}
    assert got == {(c, w) for c in ("2024-01", "2024-02", "2024-03", "2024-04") for w in weeks[c]}


def test_retention_overview_by_hand(spark):
    table = retention(spark, [("a", 0, 100.0), ("a", 1, 40.0), ("b", 0, 100.0), ("b", 1, 30.5), ("c", 7, 2.0)])
    assert tuple(cohorts.retention_overview(table).first()) == (5, 7, 35.3, None)  # 35.25 is rounded up
    assert tuple(cohorts.retention_overview(table.where("false")).first()) == (0, None, None, None)


def test_response_rates_by_hand(spark):
    people = [("low", 3, 0.333, 0), ("low", 1, 0.0, 1), ("high", 2, 0.5, 0), ("low", 0, None, 0), ("high", 1, 0.0, 1), ("high", 8, 0.0, 1)]
    table = spark.createDataFrame(people, "engagement_segment string, job_applies long, recruiter_response_rate double, is_ghosted int")
    assert [tuple(r) for r in churn.response_rate_by_segment(table).collect()] == [("high", 3, 16.7, 66.7), ("low", 2, 16.7, 50.0)]


def test_value_distribution_by_hand(spark):
    values = [0, 10, 20, 30, 1000]
    table = spark.createDataFrame([("low", float(v)) for v in values] + [("high", 70.0)] * 2, "engagement_segment string, estimated_ltv_usd double")
    got = {r.engagement_segment: r.asDict() for r in ltv.ltv_distribution(table).collect()}
    # Quartiles 10 and 30 put the fences at -20 and 60.
    low = dict(n=5, min_ltv=0.0, q1=10.0, median=20.0, q3=30.0, max_ltv=1000.0, mean_ltv=212.0, lower_whisker=0.0, upper_whisker=30.0)
    assert got["low"] == {"engagement_segment": "low", **low}
    assert set(got["high"].values()) == {"high", 2, 70.0}


def test_dimension_values_by_hand(spark):
    table = spark.createDataFrame([("mobile", None), ("desktop", "email"), ("mobile", "email"), ("", None)], "device string, source string")
    got = [tuple(r) for r in users.dimension_values(table).collect()]
    assert got == [("device", ""), ("device", "desktop"), ("device", "mobile"), ("source", None), ("source", "email")]


def test_retention_by_source_by_hand(spark):
    days = [("a", 0), ("a", 1), ("a", 1), ("b", 0), ("c", 0), ("c", 2), ("d", 0), ("d", 12)]
    activity = spark.createDataFrame(days, "user_id string, week_number int").selectExpr(
        "user_id", "'2024-01' cohort_week", "date'2024-01-01' cohort_date", "date_add(date'2024-01-01', 7 * week_number) active_date", "week_number"
    )
    channel = spark.createDataFrame([("a", "ads"), ("b", "ads"), ("c", None), ("d", None)], "user_id string, source string")
    got = {tuple(r) for r in cohorts.cohort_retention_by(activity, channel).collect()}
    assert got == {("ads", "2024-01", 0, 2, 2, 100.0), ("ads", "2024-01", 1, 1, 2, 50.0), (None, "2024-01", 0, 2, 2, 100.0), (None, "2024-01", 2, 1, 2, 50.0)}


#: The job whose result each section of a report shows, where their names differ.
SHOWS = {"funnel": "funnel_metrics", "waterfall": "dropoff_waterfall", "retention_by_source": "cohort_retention_by_source"}


@pytest.mark.parametrize("report", ["funnel_report", "cohort_report", "ghosting_report", "ltv_report", "overview_report"])
def test_reports_hold_the_results_of_their_jobs(spark, sf0001, report):
    found = getattr(jobs, report)(spark, sf0001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "raw_events" not in plan  # what the sections share was computed before
    sections = defaultdict(list)
    for r in found.collect():
        sections[r.section].append(tuple(json.loads(r.row).values()))
    for section, rows in sections.items():
        expected = [tuple(x) for x in rows_of(getattr(jobs, SHOWS.get(section, section))(spark, sf0001))]
        assert sorted(rows, key=repr) == expected, section
