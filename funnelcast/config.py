"""Parameters of the analyses, with defaults suited to a job marketplace.

Every operator takes its thresholds, steps and weights from these frozen
dataclasses, so a different product can reuse the same code by passing its
own configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six ordered steps of the job-seeker funnel.
FUNNEL_STEPS: tuple[str, ...] = (
    "session_start",
    "signup",
    "profile_complete",
    "job_search",
    "job_apply",
    "interview_invite",
)

# The seven text columns of a raw event record, in their canonical order.
RAW_COLUMNS: tuple[str, ...] = (
    "event_id",
    "user_id",
    "event_type",
    "created_at",
    "device",
    "city",
    "source",
)

# Engagement tiers, in display order.
TIERS: tuple[str, ...] = ("high", "medium", "low")

# Dimensions a user carries and the funnel can be filtered by.
DIMENSIONS: tuple[str, ...] = ("device", "source")


@dataclass(frozen=True)
class FunnelConfig:
    """Ordered funnel steps; step ``i`` must come strictly after step ``i-1``."""

    steps: tuple[str, ...] = FUNNEL_STEPS

    def __post_init__(self) -> None:
        if len(self.steps) < 2 or len(set(self.steps)) != len(self.steps):
            raise ValueError("a funnel needs at least two distinct steps")


@dataclass(frozen=True)
class UserConfig:
    """Thresholds of the per-user lifecycle flags and engagement tiers."""

    min_tenure_days: float = 90.0
    max_idle_days: float = 30.0
    high_events: int = 10
    medium_events: int = 3
    retained_min_tenure_days: float = 30.0
    retained_max_idle_days: float = 30.0

    def __post_init__(self) -> None:
        if not self.high_events > self.medium_events > 0:
            raise ValueError("engagement thresholds must satisfy high > medium > 0")


@dataclass(frozen=True)
class LtvConfig:
    """Lifetime-value weights and acquisition cost per channel (USD)."""

    invite_weight: int = 150
    apply_weight: int = 70
    activation_weight: int = 30
    # Acquisition cost by acquisition channel; any other value, NULL included, costs default_cac.
    cac_by_source: tuple[tuple[str, int], ...] = (("paid_ad", 50), ("referral", 30), ("email", 20))
    default_cac: int = 10


@dataclass(frozen=True)
class HealthConfig:
    """Weights of the platform health score (percent points) and its display bands."""

    activation_weight: float = 0.35
    non_ghosting_weight: float = 0.30
    non_churn_weight: float = 0.25
    relevance_weight: float = 10.0
    score_green: float = 65.0
    score_yellow: float = 45.0
    relevance_red_below: float = 0.3
    relevance_yellow_below: float = 0.6


@dataclass(frozen=True)
class RetentionConfig:
    """Cohort retention horizon, health weeks and week-4 grade cuts."""

    max_week: int = 11
    health_weeks: tuple[int, ...] = (1, 2, 4, 8)
    grade_week: int = 4
    cuts: tuple[float, float, float] = (40.0, 20.0, 10.0)
    curves: int = 4
    overview_weeks: tuple[int, int] = (1, 4)

    def __post_init__(self) -> None:
        if not self.cuts[0] > self.cuts[1] > self.cuts[2]:
            raise ValueError("retention grade cuts must be strictly decreasing")


@dataclass(frozen=True)
class Config:
    """All parameters together."""

    funnel: FunnelConfig = field(default_factory=FunnelConfig)
    users: UserConfig = field(default_factory=UserConfig)
    ltv: LtvConfig = field(default_factory=LtvConfig)
    health: HealthConfig = field(default_factory=HealthConfig)
    retention: RetentionConfig = field(default_factory=RetentionConfig)


DEFAULT = Config()
