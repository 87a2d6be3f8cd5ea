"""Page jobs: several related results of one dashboard page computed together.

Each report is one DataFrame in long form, ``section`` naming the result and
``row`` holding one of its rows as JSON, so a page can be built from a single
Spark job.  The sections share a few derived tables; the jobs keep those first,
so that the log isn't read again for every section.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators import churn, cohorts, funnel, kpis, ltv, users
from funnelcast.plans.derived import Derived


def combine(sections: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack results with different columns as (section, JSON row); NULL fields are written as null."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")) for name, df in sections]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funnel_report(d: Derived, device: str | None = None, source: str | None = None) -> DataFrame:
    """Filtered funnel, waterfall, worst step, time to convert and dropout breakdowns."""
    base = d.funnel_base.where(funnel.user_filter(device, source))
    metrics = funnel.funnel_metrics(funnel.strict_from_base(base))
    ttc = funnel.time_to_convert(base)
    return combine(
        [
            ("funnel", metrics),
            ("waterfall", funnel.dropoff_waterfall(metrics)),
            ("biggest_dropoff", funnel.biggest_dropoff(metrics)),
            ("avg_time_to_convert", funnel.avg_time_to_convert(ttc)),
            ("time_to_convert_histograms", funnel.time_to_convert_histograms(ttc)),
            ("dropout_breakdown", funnel.dropout_breakdown(funnel.dropout_profiles(base))),
        ]
    )


def cohort_report(d: Derived) -> DataFrame:
    """Heatmap matrix, top cohort curves, overview, health grades and outcome-group retention."""
    ret = d.cohort_retention
    return combine(
        [
            ("retention_matrix", cohorts.retention_matrix(ret)),
            ("retention_curves", cohorts.retention_curves(ret)),
            ("retention_overview", cohorts.retention_overview(ret)),
            ("retention_health", cohorts.retention_health(ret)),
            ("behavioral_retention", d.behavioral_cohort_retention),
            ("retention_by_source", cohorts.cohort_retention_by(d.cohort_activity, d.user_summary, "source")),
        ]
    )


def ghosting_report(d: Derived) -> DataFrame:
    """Churn of ghosted versus answered applicants, the applicant pathway and response by tier."""
    matrix = d.ghosting_churn_matrix
    return combine(
        [
            ("ghosting_churn_matrix", matrix),
            ("churn_uplift", churn.churn_uplift(matrix)),
            ("churn_pathway", churn.churn_pathway(d.user_summary)),
            ("response_rate_by_segment", churn.response_rate_by_segment(d.user_summary)),
        ]
    )


def ltv_report(d: Derived) -> DataFrame:
    """Revenue at risk, LTV to CAC ratios and the value distribution by tier."""
    return combine(
        [
            ("revenue_at_risk", ltv.revenue_at_risk(d.ltv_proxy)),
            ("ltv_cac_summary", d.ltv_cac_summary),
            ("ltv_distribution", ltv.ltv_distribution(d.ltv_proxy)),
        ]
    )


def overview_report(d: Derived) -> DataFrame:
    """Headline KPIs, health score, engagement mix, growth stages and the north-star trend."""
    return combine(
        [
            ("kpi_summary", d.kpi_summary),
            ("health_score", d.health),
            ("engagement_distribution", users.engagement_distribution(d.user_summary)),
            ("aarrr_summary", d.aarrr_summary),
            ("north_star", d.north_star_metric),
            ("north_star_headline", kpis.north_star_headline(d.north_star_metric)),
        ]
    )
