"""Batch jobs over a tables folder.

Each job takes a Spark session and the folder holding the input tables
(``raw_events.parquet`` and friends) and returns a lazy DataFrame; nothing is
collected.  The jobs are thin compositions of the operators in
:mod:`funnelcast.operators` through :class:`~funnelcast.plans.derived.Derived`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.config import DEFAULT
from funnelcast.functions.exprs import week_label
from funnelcast.operators import active, churn, churn_model, cohorts, confidence, funnel, history, journeys, kpis, ltv, matched, outreach, paths, places, staging, users
from funnelcast.plans import cleaning, rebuild, reports
from funnelcast.plans.derived import Derived
from funnelcast.session import fresh_dir, stored
from funnelcast.sources import marts
from funnelcast.sources.tables import read_raw_events, read_table


def derived(spark: SparkSession, tables_dir: str) -> Derived:
    """Derived tables over the raw event log of ``tables_dir``."""
    return Derived.from_raw(read_raw_events(spark, tables_dir), DEFAULT)


def _kept(spark: SparkSession, tables_dir: str, *tables: str) -> Derived:
    """Derived tables of which some are computed first and kept, so that what is built on them doesn't read the log again."""
    d = derived(spark, tables_dir)
    for name in tables:
        d = d.with_stored({name: stored(getattr(d, name))})
    return d


def _by_user(spark: SparkSession, tables_dir: str) -> Derived:
    """Derived tables for results that need both the users and the latest event time, from one pass over the log."""
    return _kept(spark, tables_dir, "user_activity")


# Staging ---------------------------------------------------------------------


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed events with date, week and month keys."""
    return derived(spark, tables_dir).stg_events


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw rows that staging drops, with the reason, as a quarantine table and return it."""
    path = fresh_dir(spark, "staging-rejects")
    staging.staging_rejects(read_raw_events(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Funnel ----------------------------------------------------------------------


def funnel_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).funnel_base


def funnel_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).funnel_ordered


def funnel_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).funnel_strict


def funnel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do users drop out? Six ordered steps with conversion and drop-off."""
    return derived(spark, tables_dir).funnel_metrics


def filtered_funnel(spark: SparkSession, tables_dir: str, device: str | None = None, source: str | None = None) -> DataFrame:
    return funnel.filtered_funnel(derived(spark, tables_dir).funnel_base, device, source)


def biggest_dropoff(spark: SparkSession, tables_dir: str, device: str | None = None, source: str | None = None) -> DataFrame:
    return funnel.biggest_dropoff(filtered_funnel(spark, tables_dir, device, source))


def dropoff_waterfall(spark: SparkSession, tables_dir: str, device: str | None = None, source: str | None = None) -> DataFrame:
    return funnel.dropoff_waterfall(filtered_funnel(spark, tables_dir, device, source))


def funnel_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_by_dimension(derived(spark, tables_dir).funnel_base)


def _step_times_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First step times and weekly cohort of every user, from one aggregate."""
    d = derived(spark, tables_dir)
    base = funnel.funnel_base(d.stg_events, dims=(), extra=[("cohort_date", F.min("event_date"), F.min)])
    return base.withColumn("cohort_week", week_label("cohort_date"))


def funnel_by_cohort_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel per weekly signup cohort."""
    strict = funnel.strict_from_base(_step_times_by_cohort(spark, tables_dir), keep=("cohort_week",))
    return funnel.funnel_metrics(strict, by=("cohort_week",))


def time_to_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).funnel_time_to_convert


def avg_time_to_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.avg_time_to_convert(derived(spark, tables_dir).funnel_time_to_convert)


def time_to_convert_histogram(spark: SparkSession, tables_dir: str, transition: str | None = None) -> DataFrame:
    return funnel.time_to_convert_histogram(derived(spark, tables_dir).funnel_time_to_convert, transition)


def time_to_convert_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.time_to_convert_histograms(derived(spark, tables_dir).funnel_time_to_convert)


def approx_time_to_convert_histogram(spark: SparkSession, tables_dir: str, transition: str | None = None) -> DataFrame:
    return funnel.time_to_convert_histogram(derived(spark, tables_dir).funnel_time_to_convert, transition, approx=True)


def dropout_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).funnel_dropout_profiles


def dropout_by_cohort_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do newer cohorts drop out earlier or later than older ones?"""
    return funnel.dropout_by_cohort_week(_step_times_by_cohort(spark, tables_dir))


def dropout_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.dropout_breakdown(derived(spark, tables_dir).funnel_dropout_profiles)


# Users -----------------------------------------------------------------------


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).user_summary


def segment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.segment_comparison(_by_user(spark, tables_dir).user_summary)


def engagement_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.engagement_distribution(derived(spark, tables_dir).user_summary)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.dimension_values(derived(spark, tables_dir).funnel_base)


# Outreach --------------------------------------------------------------------


def campaign_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to address in activation, re-onboarding and re-engagement campaigns, and what they are worth."""
    return outreach.campaign_audiences(_by_user(spark, tables_dir).user_summary)


def recruiter_nudges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications that recruiters have left unanswered for 72 hours and for 7 days."""
    return outreach.recruiter_nudges(derived(spark, tables_dir).stg_events)


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each active user to stay away for the next 30 days?"""
    return churn_model.churn_risk(derived(spark, tables_dir).stg_events)


# KPIs ------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).kpi_summary


def health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).health


def health_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health score and its KPIs as they stood at the end of every week."""
    return history.health_history(derived(spark, tables_dir).stg_events)


def aarrr_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).aarrr_summary


def north_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).north_star_metric


def north_star_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.north_star_headline(derived(spark, tables_dir).north_star_metric)


def approx_north_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_north_star(derived(spark, tables_dir).stg_events)


# Ghosting and churn ----------------------------------------------------------


def ghosting_churn_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).ghosting_churn_matrix


def churn_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_uplift(_by_user(spark, tables_dir).ghosting_churn_matrix)


def churn_pathway(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _by_user(spark, tables_dir)
    return churn.churn_pathway(d.user_summary)


def response_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.response_rate_by_segment(derived(spark, tables_dir).user_summary)


# Lifetime value --------------------------------------------------------------


def ltv_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_user(spark, tables_dir).ltv_proxy


def ltv_cac_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).ltv_cac_summary


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.revenue_at_risk(_by_user(spark, tables_dir).ltv_proxy)


def ltv_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_distribution(derived(spark, tables_dir).ltv_proxy)


def approx_ltv_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_distribution(derived(spark, tables_dir).ltv_proxy, approx=True)


# Cohorts ---------------------------------------------------------------------


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).user_cohorts


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).cohort_activity


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).cohort_retention


def approx_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derived(spark, tables_dir)
    return cohorts.cohort_retention(d.cohort_activity, approx=True)


def cohort_retention_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohort retention per acquisition channel (the user's smallest staged source)."""
    d = derived(spark, tables_dir)
    return cohorts.cohort_retention_by(d.cohort_activity, d.funnel_base, "source")


def behavioral_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).behavioral_cohort_retention


def retention_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived(spark, tables_dir).cohort_retention_health


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_matrix(derived(spark, tables_dir).cohort_retention)


def retention_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_curves(derived(spark, tables_dir).cohort_retention)


def retention_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_overview(derived(spark, tables_dir).cohort_retention)


# Run log ---------------------------------------------------------------------


def run_history(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent load runs by run id."""
    return marts.run_history(read_table(spark, tables_dir, "run_log"), n)


# Page jobs -------------------------------------------------------------------


def funnel_report(spark: SparkSession, tables_dir: str, device: str | None = None, source: str | None = None) -> DataFrame:
    return reports.funnel_report(_kept(spark, tables_dir, "funnel_base"), device, source)


def cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_report(_kept(spark, tables_dir, "cohort_activity", "cohort_retention", "user_activity"))


def ghosting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ghosting_report(_by_user(spark, tables_dir))


def ltv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ltv_report(_by_user(spark, tables_dir))


def overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overview_report(_kept(spark, tables_dir, "user_activity", "north_star_metric"))


# Loading ---------------------------------------------------------------------


def load_raw_events(spark: SparkSession, tables_dir: str, raw_table_path: str | None = None) -> DataFrame:
    """Parse the landed CSV export lines of ``tables_dir`` into a raw event table.

    Without ``raw_table_path`` the table is written to a fresh folder under
    the session's shared checkpoint folder.
    """
    path = raw_table_path or f"{fresh_dir(spark, 'load')}/raw_events"
    return rebuild.load_raw_events(spark, read_table(spark, tables_dir, "event_csv_lines"), path)


# Journeys --------------------------------------------------------------------


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did every visit lead to?"""
    return journeys.user_sessions(derived(spark, tables_dir).stg_events)


def invite_waiting_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long do applicants wait for an invite?"""
    return journeys.invite_waiting_curve(derived(spark, tables_dir).stg_events)


def invite_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which actions lead to invites?"""
    return journeys.invite_influence(derived(spark, tables_dir).stg_events)


def account_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accounts act like machines?"""
    return journeys.account_regularity(derived(spark, tables_dir).stg_events)


def kpi_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Between which bounds do the headline KPIs lie?"""
    users_ = stored(_by_user(spark, tables_dir).user_summary)
    return confidence.kpi_confidence(users_, DEFAULT.users, DEFAULT.health)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each day's users, and count daily, weekly, monthly and returning ones from it."""
    path = fresh_dir(spark, "daily-users")
    active.daily_users(derived(spark, tables_dir).stg_events).write.parquet(path)
    return active.rolling_active_users(spark.read.parquet(path))


def city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name for all spellings of a place."""
    return places.city_names(derived(spark, tables_dir).stg_events)


def frequent_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What do users do before they apply, or before they leave without applying?"""
    d = _by_user(spark, tables_dir)
    return paths.frequent_paths(d.stg_events, d.user_summary)


def ghosting_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much does recruiter silence itself add to applicants leaving?"""
    return matched.ghosting_effect(derived(spark, tables_dir).stg_events, cfg=DEFAULT.users)


def cleaning_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned event log and its quarantine, and compare the headline figures before and after each step."""
    path = fresh_dir(spark, "cleaned-events")
    return cleaning.cleaning_impact(derived(spark, tables_dir).stg_events, f"{path}/events", f"{path}/quarantine")
