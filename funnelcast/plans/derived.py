"""The derived tables of the event log, built lazily from one staged log.

:class:`Derived` names every intermediate once, so a job that needs several
of them shares the same logical sub-plans (and Spark reuses their shuffles),
and the batch rebuild can swap any of them for a stored copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from funnelcast.config import DEFAULT, Config
from funnelcast.operators import churn, cohorts, funnel, kpis, ltv, staging, users


class Derived:
    """Lazy derived tables over a staged event log (or over a raw log, staged on first use)."""

    def __init__(self, staged: DataFrame, cfg: Config = DEFAULT, overrides: dict[str, DataFrame] | None = None):
        self.cfg = cfg
        self._staged = staged
        self._overrides = dict(overrides or {})

    @classmethod
    def from_raw(cls, raw: DataFrame, cfg: Config = DEFAULT) -> "Derived":
        return cls(staging.stage_events(raw), cfg)

    def with_stored(self, stored: dict[str, DataFrame]) -> "Derived":
        """The same derived tables, with the given ones replaced by stored copies."""
        return Derived(self.stg_events, self.cfg, {**self._overrides, **stored})

    def _get(self, name: str, build):
        if name in self._overrides:
            return self._overrides[name]
        return build()

    @property
    def stg_events(self) -> DataFrame:
        return self._overrides.get("stg_events", self._staged)

    @cached_property
    def funnel_base(self) -> DataFrame:
        return self._get("funnel_base", lambda: funnel.funnel_base(self.stg_events, self.cfg.funnel.steps))

    @cached_property
    def funnel_step_times(self) -> DataFrame:
        """First time of each step per user, for analyses that ignore the dimensions.

        Without the dimension minima this is a single hash aggregation; a
        stored ``funnel_base`` already holds the times.
        """
        if "funnel_base" in self._overrides:
            return self.funnel_base
        return funnel.funnel_base(self.stg_events, self.cfg.funnel.steps, dims=())

    @cached_property
    def funnel_time_to_convert(self) -> DataFrame:
        return self._get("funnel_time_to_convert", lambda: funnel.time_to_convert(self.funnel_step_times, self.cfg.funnel.steps))

    @cached_property
    def funnel_ordered(self) -> DataFrame:
        return self._get("funnel_ordered", lambda: funnel.funnel_ordered(self.funnel_step_times, self.cfg.funnel.steps))

    @cached_property
    def funnel_strict(self) -> DataFrame:
        return self._get("funnel_strict", lambda: funnel.funnel_strict(self.funnel_ordered, self.cfg.funnel.steps))

    @cached_property
    def funnel_metrics(self) -> DataFrame:
        return self._get("funnel_metrics", lambda: funnel.funnel_metrics(self.funnel_strict, self.cfg.funnel.steps))

    @cached_property
    def funnel_dropout_profiles(self) -> DataFrame:
        return self._get("funnel_dropout_profiles", lambda: funnel.dropout_profiles(self.funnel_base, self.cfg.funnel.steps))

    @cached_property
    def user_activity(self) -> DataFrame:
        return self._get("user_activity", lambda: users.user_activity(self.stg_events))

    @cached_property
    def user_summary(self) -> DataFrame:
        # From the staged log the latest time is a cheap partial max; from stored
        # per-user rows it is the max of their last times.
        as_of = None if "user_activity" in self._overrides else users.latest_staged_time(self.stg_events)
        return self._get("user_summary", lambda: users.finish_user_summary(self.user_activity, as_of, self.cfg.users))

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return self._get("kpi_summary", lambda: kpis.kpi_summary(self.user_summary, self.cfg.users))

    @cached_property
    def health(self) -> DataFrame:
        return self._get("health", lambda: kpis.health_score(self.kpi_summary, self.cfg.health))

    @cached_property
    def platform_health_score(self) -> DataFrame:
        return self._get("platform_health_score", lambda: self.health.drop("score_band", "relevance_band"))

    @cached_property
    def ghosting_churn_matrix(self) -> DataFrame:
        return self._get("ghosting_churn_matrix", lambda: churn.ghosting_churn_matrix(self.user_summary, self.cfg.users))

    @cached_property
    def north_star_metric(self) -> DataFrame:
        return self._get("north_star_metric", lambda: kpis.north_star(self.stg_events))

    @cached_property
    def ltv_proxy(self) -> DataFrame:
        return self._get("ltv_proxy", lambda: ltv.ltv_proxy(self.user_summary, self.cfg.ltv))

    @cached_property
    def ltv_cac_summary(self) -> DataFrame:
        return self._get("ltv_cac_summary", lambda: ltv.ltv_cac_summary(self.ltv_proxy))

    @cached_property
    def aarrr_summary(self) -> DataFrame:
        return self._get("aarrr_summary", lambda: kpis.aarrr_summary(self.user_summary, self.cfg.users, self.cfg.ltv))

    @cached_property
    def user_cohorts(self) -> DataFrame:
        return self._get("user_cohorts", lambda: cohorts.user_cohorts(self.stg_events))

    @cached_property
    def cohort_activity(self) -> DataFrame:
        return self._get("cohort_activity", lambda: cohorts.cohort_activity(self.stg_events))

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return self._get(
            "cohort_retention", lambda: cohorts.cohort_retention(self.cohort_activity, cfg=self.cfg.retention)
        )

    @cached_property
    def behavioral_cohort_retention(self) -> DataFrame:
        return self._get(
            "behavioral_cohort_retention",
            lambda: cohorts.behavioral_retention(self.cohort_activity, self.user_summary, self.cfg.retention),
        )

    @cached_property
    def cohort_retention_health(self) -> DataFrame:
        return self._get("cohort_retention_health", lambda: cohorts.retention_health(self.cohort_retention, self.cfg.retention))


# The twenty stored tables of a rebuild, in build order, each with the query it holds.
MART_TABLES = (
    "stg_events",
    "funnel_base",
    "funnel_time_to_convert",
    "funnel_ordered",
    "funnel_strict",
    "funnel_metrics",
    "funnel_dropout_profiles",
    "user_summary",
    "kpi_summary",
    "ghosting_churn_matrix",
    "north_star_metric",
    "ltv_proxy",
    "ltv_cac_summary",
    "aarrr_summary",
    "platform_health_score",
    "user_cohorts",
    "cohort_activity",
    "cohort_retention",
    "behavioral_cohort_retention",
    "cohort_retention_health",
)
