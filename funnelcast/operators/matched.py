"""What recruiter silence itself does to applicants, compared between applicants who are otherwise alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.config import DIMENSIONS, UserConfig
from funnelcast.functions.exprs import flag, seconds_between
from funnelcast.operators.moments import moments
from funnelcast.operators.users import engagement_tiers, latest_staged_time

DAY = 86400


def first_applications(ev: DataFrame, answer_days: int, watch_days: int, cfg: UserConfig) -> DataFrame:
    """One row per applicant whose first application is old enough to tell what came of it.

    ``silent`` says that no invite came within ``answer_days``, and ``gone`` that no event followed in the ``watch_days`` after those.
    """
    kind = F.col("event_type")
    applied = F.max(flag(kind == "job_apply"))
    own = {d: F.min(F.when(kind == "job_apply", F.col(d))) for d in DIMENSIONS}
    times = moments(ev, events=F.count(F.lit(1)), applied=applied, invited=F.max(flag(kind == "interview_invite")), **own)
    first = times.where("applied = 1").groupBy("user_id").agg(F.min("created_at").alias("first_at")).withColumn("as_of", latest_staged_time(ev))
    old = first.where(seconds_between("first_at", "as_of") >= (answer_days + watch_days) * DAY)
    after = seconds_between("first_at", "created_at")
    answered = (F.col("invited") == 1) & after.between(0, answer_days * DAY)
    stayed = (after > answer_days * DAY) & (after <= (answer_days + watch_days) * DAY)
    people = times.join(old, "user_id").groupBy("user_id").agg(
        *[F.max(F.when(after == 0, F.col(d))).alias(d) for d in DIMENSIONS],  # one row per user and time
        F.sum(F.when(after <= 0, F.col("events"))).alias("total_events"),
        (1 - F.max(flag(answered))).alias("silent"),
        (1 - F.max(flag(stayed))).alias("gone"),
    )
    return engagement_tiers(people, cfg)


def ghosting_effect(ev: DataFrame, answer_days: int = 7, watch_days: int = 30, cfg: UserConfig = UserConfig()) -> DataFrame:
    """How many more silent than answered applicants leave, in points, within groups alike in device, source and tier."""
    people = first_applications(ev, answer_days, watch_days, cfg)

    def sums(silent: int, n: str, left: str) -> list[Column]:
        side = F.col("silent") == silent
        return [F.count_if(side).alias(n), F.sum(F.when(side, F.col("gone"))).alias(left)]

    groups = people.groupBy(*DIMENSIONS, "engagement_segment").agg(*sums(1, "n", "silent_left"), *sums(0, "m", "answered_left"))
    both = (F.col("n") > 0) & (F.col("m") > 0)
    size = F.when(both, F.col("n") + F.col("m"))
    p, q = F.try_divide("silent_left", "n"), F.try_divide("answered_left", "m")
    variance = F.try_divide(p * (1 - p), F.col("n")) + F.try_divide(q * (1 - q), F.col("m"))
    total = groups.agg(
        F.coalesce(F.sum(F.col("n") + F.col("m")), F.lit(0)).alias("applicants"),
        F.coalesce(F.sum(size), F.lit(0)).alias("compared_applicants"),
        F.sum(size * p).alias("p"),
        F.sum(size * q).alias("q"),
        F.sum(size * size * variance).alias("v"),
    )
    silent, answered = (100 * F.try_divide(c, F.col("compared_applicants")) for c in (F.col("p"), F.col("q")))
    error = 100 * F.try_divide(F.sqrt("v"), F.col("compared_applicants"))
    return total.select(
        "applicants",
        "compared_applicants",
        silent.alias("silent_left_pct"),
        answered.alias("answered_left_pct"),
        (silent - answered).alias("effect_points"),
        error.alias("std_error_points"),
    )
