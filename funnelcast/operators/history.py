"""The platform's health as it stood at the end of every week.

Computing every week's KPIs from all users so far would cost users times
weeks.  Instead, every user contributes *changes*: what differs after a week in which they were
active, and the two moments when time alone changes them, on reaching the tenure that
churn needs and on having been idle for too long.  Running totals of the
changes, one row per calendar week, are the counts that the KPIs divide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import DEFAULT, Config
from funnelcast.functions.exprs import flag, pct, round_ratio, scaled, week_label
from funnelcast.operators.kpis import weighted_health
from funnelcast.operators.users import activity_parts, lifecycle_flags, user_scores
from funnelcast.session import stored

# What changes when a user is active, and what changes with time alone.
BY_ACTIVITY = ("users", "activated", "ghosted", "applicants", "relevance", "rated")
BY_TIME = ("eligible", "churned")


def seconds_to_reach(days: float, exceed: bool = False) -> int:
    """The fewest seconds that, in days rounded to one place, are at least ``days``, or more with ``exceed``."""
    tenths = round(days * 10, 6)
    tenths = math.floor(tenths) + 1 if exceed else math.ceil(tenths)
    return tenths * 8640 - 4320


def _change(week: Column, at: Column | None = None, **amounts: Column | int) -> Column:
    """Amounts to add from ``week`` on; with ``at``, from the first week whose latest event is not before that time."""
    values = [F.lit(amounts.get(m, 0)) if isinstance(amounts.get(m, 0), int) else amounts[m] for m in (*BY_ACTIVITY, *BY_TIME)]
    return F.struct(
        week.alias("week"),
        (F.lit(None).cast("timestamp_ntz") if at is None else at).alias("at"),
        *[v.cast("long").alias(m) for m, v in zip((*BY_ACTIVITY, *BY_TIME), values)],
    )


def _user_changes(user_weeks: DataFrame, weeks: DataFrame, cfg: Config) -> DataFrame:
    by_user = Window.partitionBy("user_id").orderBy("event_week")
    so_far = by_user.rowsBetween(Window.unboundedPreceding, 0)
    # A user has one row per active calendar week at most, which bounds these windows.
    state = user_weeks.join(F.broadcast(weeks.select("event_week", "before")), "event_week").select(
        "user_id", "event_week", "before", *[merge(name).over(so_far).alias(name) for name, _, merge in activity_parts()]
    )
    no_days = F.lit(None).cast("double")
    state = state.withColumns({"days_since_active": no_days, "days_since_signup": no_days}).transform(lifecycle_flags, cfg.users).transform(user_scores)
    now = {
        "users": F.lit(1),
        "activated": F.col("is_activated"),
        "ghosted": F.col("is_ghosted"),
        "applicants": F.col("did_apply"),
        "relevance": F.coalesce(scaled("relevance_score", 3), F.lit(0)),
        "rated": flag(F.col("relevance_score").isNotNull()),
    }
    state = state.withColumns(now)
    gained = {m: F.col(m) - F.coalesce(F.lag(m).over(by_user), F.lit(0)) for m in BY_ACTIVITY}
    old_enough = F.timestamp_add("SECOND", F.lit(seconds_to_reach(cfg.users.min_tenure_days)), F.col("first_seen_at"))
    too_idle = F.timestamp_add("SECOND", F.lit(seconds_to_reach(cfg.users.max_idle_days, exceed=True)), F.col("last_active_at"))
    state = state.select(
        "event_week",
        F.struct(*[c.alias(m) for m, c in gained.items()]).alias("gained"),
        F.lag("event_week").over(by_user).isNull().alias("is_first"),
        F.lead("event_week").over(by_user).alias("next_week"),
        F.lead("before").over(by_user).alias("idle_until"),
        old_enough.alias("eligible_at"),
        F.greatest(old_enough, too_idle).alias("churned_at"),
    )
    # A user churns between two active weeks only if some week in between ends late enough.
    returns = F.col("next_week").isNotNull()
    churns = ~returns | (F.col("churned_at") <= F.col("idle_until"))
    changes = F.array(
        _change(F.col("event_week"), **{m: F.col(f"gained.{m}") for m in BY_ACTIVITY}),
        F.when(F.col("is_first"), _change(week_label(F.to_date("eligible_at")), F.col("eligible_at"), eligible=1)),
        F.when(churns, _change(week_label(F.to_date("churned_at")), F.col("churned_at"), churned=1)),
        F.when(churns & returns, _change(F.col("next_week"), churned=-1)),
    )
    return state.select(F.inline(F.array_compact(changes)))


def health_history(ev: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per week with events: users, KPI rates and health score over that week and all before.

    Recency and tenure count to the latest event so far, so a user churned in one
    week can be back in the next.  Events without a time are left out.
    """
    measures = (*BY_ACTIVITY, *BY_TIME)
    timed = ev.where(F.col("created_at").isNotNull())
    user_weeks = stored(timed.groupBy("user_id", "event_week").agg(*[agg.alias(name) for name, agg, _ in activity_parts()]))
    # One row per calendar week: safe to order without a partition, and to broadcast.
    latest = user_weeks.groupBy("event_week").agg(F.max("last_active_at").alias("as_of"))
    weeks = latest.withColumn("before", F.lag("as_of").over(Window.orderBy("event_week")))
    ends = weeks.select(F.col("event_week").alias("week"), "as_of")
    # A change due after the last event of its week counts from the next week with events.
    changes = _user_changes(user_weeks, weeks, cfg).join(F.broadcast(ends), "week", "left")
    totals = changes.groupBy("week", flag(F.col("at") > F.col("as_of")).alias("late")).agg(
        F.max("as_of").alias("as_of"), *[F.sum(m).alias(m) for m in measures]
    )
    running = Window.orderBy("week", "late").rowsBetween(Window.unboundedPreceding, 0)
    counts = totals.select("week", "late", "as_of", *[F.sum(m).over(running).alias(m) for m in measures])
    rates = counts.where((F.col("late") == 0) & F.col("as_of").isNotNull()).select(
        F.col("week").alias("event_week"),
        F.col("users").alias("total_users"),
        pct("activated", "users").alias("activation_rate_pct"),
        pct("ghosted", "applicants").alias("ghosting_rate_pct"),
        pct("churned", "eligible").alias("churn_rate_pct"),
        round_ratio(F.col("relevance"), F.col("rated") * F.lit(1000), 3).alias("avg_relevance_score"),
    )
    return rates.withColumn("health_score", weighted_health(cfg.health))
