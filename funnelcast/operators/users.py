"""Per-user features, lifecycle flags, scores and engagement tiers.

There is no user table: a user is the result of one ``groupBy("user_id")``
over the staged events.  The aggregate is mergeable (min, max, sums and
counts), which is what lets the streaming and incremental jobs keep it up to
date batch by batch; :func:`finish_user_summary` then derives the recency,
lifecycle and score columns from it and the latest event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.config import DIMENSIONS, TIERS, UserConfig
from funnelcast.functions.exprs import flag, mean_of_rounded, pct, round_ratio, seconds_between, tier_order
from funnelcast.functions.grouping import Part, group_with_text_minima

# Event type behind each per-user presence flag.
FLAG_TYPES = (
    ("did_profile", "profile_complete"),
    ("did_apply", "job_apply"),
    ("got_invite", "interview_invite"),
    ("was_ghosted", "ghosted_by_recruiter"),
    ("saw_irrelevant", "irrelevant_job_shown"),
)

# Event type behind each per-user count.
COUNT_TYPES = (("job_views", "job_view"), ("job_applies", "job_apply"))

USER_SUMMARY_COLUMNS = (
    "user_id",
    "device",
    "source",
    "did_profile",
    "did_apply",
    "got_invite",
    "was_ghosted",
    "saw_irrelevant",
    "job_views",
    "job_applies",
    "total_events",
    "first_seen_at",
    "last_active_at",
    "days_since_active",
    "days_since_signup",
    "is_activated",
    "is_ghosted",
    "is_churned",
    "relevance_score",
    "engagement_segment",
    "recruiter_response_rate",
)

ACTIVITY_COLUMNS = USER_SUMMARY_COLUMNS[:13]


def activity_parts() -> list[Part]:
    """The mergeable per-user aggregates over staged events, besides the dimensions."""
    t = F.col("event_type")
    return [
        *[(name, F.max(flag(t == F.lit(et))), F.max) for name, et in FLAG_TYPES],
        *[(name, F.count_if(t == F.lit(et)), F.sum) for name, et in COUNT_TYPES],
        ("total_events", F.count(F.lit(1)), F.sum),
        ("first_seen_at", F.min("created_at"), F.min),
        ("last_active_at", F.max("created_at"), F.max),
    ]


def user_activity(ev: DataFrame) -> DataFrame:
    """Per user: dimensions, presence flags, counts, first and last event time."""
    return group_with_text_minima(ev, "user_id", DIMENSIONS, activity_parts())


def merge_activity(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial per-user activity frames into one (same schema)."""
    both = a.select(*ACTIVITY_COLUMNS).unionByName(b.select(*ACTIVITY_COLUMNS))
    return group_with_text_minima(both, "user_id", DIMENSIONS, [(n, merge(n), merge) for n, _, merge in activity_parts()])


def latest_event_time(activity: DataFrame) -> Column:
    """The latest event time of the whole log, as a scalar subquery over the per-user rows."""
    return activity.agg(F.max("last_active_at")).scalar()


def latest_staged_time(ev: DataFrame) -> Column:
    """The latest event time of a staged log, as a scalar subquery (a partial max per partition)."""
    return ev.agg(F.max("created_at")).scalar()


def user_recency(activity: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add ``days_since_active`` and ``days_since_signup``: days from the last and first
    event to ``as_of`` (default the latest event of all users), one place.

    The latest time is attached once as a column, so its subquery runs once.
    """
    as_of = latest_event_time(activity) if as_of is None else as_of

    def days(c: str) -> Column:
        return round_ratio(seconds_between(c, "_as_of"), 86400, 1)

    return (
        activity.withColumn("_as_of", as_of)
        .withColumns({"days_since_active": days("last_active_at"), "days_since_signup": days("first_seen_at")})
        .drop("_as_of")
    )


def lifecycle_flags(df: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """Activated (profile and apply), ghosted (applied, no invite) and churned
    (old enough and idle too long, on the rounded days)."""
    idle = F.col("days_since_active")
    tenure = F.col("days_since_signup")
    return df.withColumns(
        {
            "is_activated": flag((F.col("did_profile") == 1) & (F.col("did_apply") == 1)),
            "is_ghosted": flag((F.col("did_apply") == 1) & (F.col("got_invite") == 0)),
            "is_churned": flag((tenure >= F.lit(cfg.min_tenure_days)) & (idle > F.lit(cfg.max_idle_days))),
        }
    )


def user_scores(df: DataFrame) -> DataFrame:
    """Relevance (applies per view or irrelevant listing) and recruiter response rate, three places."""
    return df.withColumns(
        {
            "relevance_score": round_ratio(F.col("job_applies"), F.col("job_views") + F.col("saw_irrelevant"), 3),
            "recruiter_response_rate": round_ratio(F.col("got_invite"), F.col("job_applies"), 3),
        }
    )


def engagement_tiers(df: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """``high`` at ``high_events`` events or more, ``medium`` at ``medium_events``, else ``low``."""
    events = F.col("total_events")
    tier = (
        F.when(events >= cfg.high_events, F.lit(TIERS[0]))
        .when(events >= cfg.medium_events, F.lit(TIERS[1]))
        .otherwise(F.lit(TIERS[2]))
    )
    return df.withColumn("engagement_segment", tier)


def finish_user_summary(activity: DataFrame, as_of: Column | None = None, cfg: UserConfig = UserConfig()) -> DataFrame:
    """Per-user activity with recency, lifecycle flags, scores and tier, in summary column order."""
    return (
        activity.transform(user_recency, as_of)
        .transform(lifecycle_flags, cfg)
        .transform(user_scores)
        .transform(engagement_tiers, cfg)
        .select(*USER_SUMMARY_COLUMNS)
    )


def user_summary(ev: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """One row per user: flags, counts, recency, lifecycle flags, scores and tier."""
    return finish_user_summary(user_activity(ev), latest_staged_time(ev), cfg)


def segment_comparison(users: DataFrame, by: str = "engagement_segment", tiers: Sequence[str] = TIERS) -> DataFrame:
    """Compare tiers on activation, ghosting, churn, activity, relevance and response.

    Rates divide by all users of the tier; means use the rounded per-user values.
    """
    n = F.count(F.lit(1))
    return (
        users.groupBy(by)
        .agg(
            n.alias("users"),
            pct(F.sum("is_activated"), n).alias("activation_rate"),
            pct(F.sum("is_ghosted"), n).alias("ghosting_rate"),
            pct(F.sum("is_churned"), n).alias("churn_rate"),
            round_ratio(F.sum("job_views"), n, 1).alias("avg_job_views"),
            round_ratio(F.sum("job_applies"), n, 1).alias("avg_applies"),
            mean_of_rounded("relevance_score", 3, 3).alias("avg_relevance"),
            mean_of_rounded("recruiter_response_rate", 3, 1, factor=100).alias("avg_response_rate"),
        )
        .orderBy(tier_order(by, tiers), F.col(by))
    )


def engagement_distribution(users: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Users and share of all users per tier; always one row per tier."""
    counts = users.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("engagement_segment") == F.lit(t)).alias(f"n{i}") for i, t in enumerate(tiers)],
    )
    rows = F.inline(F.array(*[F.struct(F.lit(t).alias("engagement_segment"), F.col(f"n{i}").alias("users")) for i, t in enumerate(tiers)]))
    return counts.select("total", rows).select(
        "engagement_segment", F.col("users").cast("long").alias("users"), pct(F.col("users"), F.col("total")).alias("share_pct")
    )


def dimension_values(users: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct values of each user dimension, NULL included, sorted with NULL first."""
    long = users.select(F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])))
    return long.distinct().orderBy(F.asc("dimension"), F.asc_nulls_first("value"))

