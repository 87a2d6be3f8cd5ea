"""Lists to act on: campaign audiences and reminders to recruiters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import TIERS, LtvConfig, UserConfig
from funnelcast.operators.ltv import ltv_value
from funnelcast.operators.users import latest_staged_time


def campaign_audiences(
    users: DataFrame, cfg: UserConfig = UserConfig(), ltv_cfg: LtvConfig = LtvConfig(), first_days: float = 7.0
) -> DataFrame:
    """One row per audience and user in it, with the user's estimated lifetime value.

    ``week1_activation`` are users of at most ``first_days`` days who aren't activated,
    ``re_onboarding`` the lowest engagement tier, and ``re_engagement`` ghosted
    applicants idle for longer than ``cfg.max_idle_days``.  A user can be in several.
    """
    audiences = F.array(
        F.when((F.col("days_since_signup") <= first_days) & (F.col("is_activated") == 0), F.lit("week1_activation")),
        F.when(F.col("engagement_segment") == TIERS[-1], F.lit("re_onboarding")),
        F.when((F.col("days_since_active") > cfg.max_idle_days) & (F.col("is_ghosted") == 1), F.lit("re_engagement")),
    )
    return users.select(
        F.explode(F.array_compact(audiences)).alias("audience"), "user_id", ltv_value(ltv_cfg).cast("double").alias("estimated_ltv_usd")
    )


def recruiter_nudges(ev: DataFrame, marks: Sequence[int] = (72, 168)) -> DataFrame:
    """Applications without an interview invite by each of the ``marks``, in hours after they were sent.

    A mark is due once the log reaches it.  The log is cut into periods as long as the
    last mark, so only invites of an application's own and the next period can
    answer it in time.  Each invite is placed in its own period and the one before, and the next
    invite is looked up within a user's period.  That holds at most one row per second and
    type, however many events the user has.
    """
    days = -(-max(marks) // 24)
    period = F.floor(F.unix_date(F.to_date("created_at")) / F.lit(days))
    times = (
        ev.where(F.col("event_type").isin("job_apply", "interview_invite") & F.col("created_at").isNotNull())
        .select("user_id", "created_at", (F.col("event_type") == "interview_invite").alias("is_invite"))
        .distinct()
    )
    placed = times.withColumn("_period", F.explode(F.when(F.col("is_invite"), F.array(period - 1, period)).otherwise(F.array(period))))
    # Latest first: the running minimum is the next invite at or after a row's time.
    later = Window.partitionBy("user_id", "_period").orderBy(F.desc("created_at"))
    next_invite = F.min(F.when(F.col("is_invite"), F.col("created_at"))).over(later)
    applications = placed.withColumn("_next_invite", next_invite).where(~F.col("is_invite"))
    marked = applications.select(
        "user_id", F.col("created_at").alias("applied_at"), "_next_invite", F.explode(F.array(*[F.lit(m) for m in marks])).alias("mark_hours")
    ).withColumn("due_at", F.timestamp_add("HOUR", F.col("mark_hours"), F.col("applied_at")))
    unanswered = F.col("_next_invite").isNull() | (F.col("_next_invite") > F.col("due_at"))
    return (
        marked.where(unanswered)
        .withColumn("_as_of", latest_staged_time(ev))
        .where(F.col("due_at") <= F.col("_as_of"))
        .select("user_id", "applied_at", "mark_hours", "due_at")
    )
