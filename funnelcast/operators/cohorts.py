"""Weekly cohorts and retention.

Users are grouped by the calendar week of their first event, but week numbers
run from each user's own first date.  Activity is deduplicated to distinct
user-days before anything is joined, so a user with thousands of events a day
still contributes one row per day; every later step works on user-days or on
per-cohort rows, whose number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import RetentionConfig
from funnelcast.functions.exprs import idiv, mean_of_rounded, pct, scaled, unscale, month_label, week_label

BEHAVIOR_GROUPS = (
    "Activated & Responded",
    "Activated but Ghosted",
    "Applied but Not Activated",
    "Never Applied",
)


def user_cohorts(ev: DataFrame) -> DataFrame:
    """Per user: the date, week and month of their first dated event of any type."""
    first = ev.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    return first.select(
        "user_id",
        "cohort_date",
        week_label("cohort_date").alias("cohort_week"),
        month_label("cohort_date").alias("cohort_month"),
    )


def user_days(ev: DataFrame) -> DataFrame:
    """Distinct (user, date) pairs with a known date."""
    return ev.where(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()


def cohort_activity_from_days(days: DataFrame) -> DataFrame:
    """Each user's active days with whole weeks since their own first day.

    The first day is a minimum over the user's own distinct days.  A user has
    at most one row per calendar day of the log, so the per-user window is
    bounded by the length of the log, not by the user's number of events.
    """
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    return number_weeks(days.withColumn("cohort_date", first))


def number_weeks(days: DataFrame) -> DataFrame:
    """Cohort activity rows of distinct user-days that carry the user's first day as ``cohort_date``."""
    return days.select(
        "user_id",
        week_label("cohort_date").alias("cohort_week"),
        "cohort_date",
        F.col("event_date").alias("active_date"),
        idiv(F.datediff("event_date", "cohort_date"), F.lit(7)).cast("int").alias("week_number"),
    )


def cohort_activity(ev: DataFrame) -> DataFrame:
    """Each user's distinct active days on or after their first day, with week numbers."""
    return cohort_activity_from_days(user_days(ev))


def _retention_cells(activity: DataFrame, group: str, max_week: int, approx: bool = False) -> DataFrame:
    in_range = activity.where(F.col("week_number").between(0, max_week))
    if approx:
        return in_range.groupBy(group, "week_number").agg(F.approx_count_distinct("user_id", 0.01).alias("active_users"))
    # Deduplicate to (user, week) first, then count: two plain aggregations.
    weeks = in_range.select(group, "week_number", "user_id").distinct()
    return weeks.groupBy(group, "week_number").agg(F.count(F.lit(1)).alias("active_users"))


def _with_rate(cells: DataFrame, sizes: DataFrame, group: str, size_col: str) -> DataFrame:
    # ``sizes`` has one row per cohort week or behaviour group, a set bounded
    # by the calendar (or fixed), so it is broadcast to the cells.
    return cells.join(F.broadcast(sizes), group).select(
        group,
        F.col("week_number").cast("int").alias("week_number"),
        F.col("active_users").cast("long").alias("active_users"),
        F.col(size_col).cast("long").alias(size_col),
        pct(F.col("active_users"), F.col(size_col)).alias("retention_rate_pct"),
    )


def cohort_retention(
    activity: DataFrame, cohorts: DataFrame | None = None, cfg: RetentionConfig = RetentionConfig(), approx: bool = False
) -> DataFrame:
    """Share of each weekly cohort active in week numbers 0 to ``max_week``.

    Cells without active users have no row.  A cohort's size is its number of
    users; without ``cohorts`` it is read off the activity itself, where
    every dated user has exactly one week-0 first day.  With ``approx`` both
    counts are HyperLogLog++ estimates (relative standard deviation 1 %).
    """
    cells = _retention_cells(activity, "cohort_week", cfg.max_week, approx)
    size = F.approx_count_distinct("user_id", 0.01) if approx else F.count(F.lit(1))
    if cohorts is None:
        members = activity.where(F.col("active_date") == F.col("cohort_date"))
    else:
        members = cohorts.where(F.col("cohort_week").isNotNull())
    sizes = members.groupBy("cohort_week").agg(size.alias("cohort_size"))
    return _with_rate(cells, sizes, "cohort_week", "cohort_size")


def behavior_group(users_col_prefix: str = "") -> Column:
    """Outcome group of a user from its activation, ghosting and apply flags."""
    act = F.col(f"{users_col_prefix}is_activated")
    gh = F.col(f"{users_col_prefix}is_ghosted")
    app = F.col(f"{users_col_prefix}did_apply")
    return (
        F.when((act == 1) & (gh == 0), F.lit(BEHAVIOR_GROUPS[0]))
        .when((act == 1) & (gh == 1), F.lit(BEHAVIOR_GROUPS[1]))
        .when((act == 0) & (app == 1), F.lit(BEHAVIOR_GROUPS[2]))
        .otherwise(F.lit(BEHAVIOR_GROUPS[3]))
    )


def behavioral_retention(activity: DataFrame, users: DataFrame, cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """Retention by outcome group; the divisor is the whole group, users without dated events included."""
    groups = users.select("user_id", behavior_group().alias("behavior_group"))
    sizes = groups.groupBy("behavior_group").agg(F.count(F.lit(1)).alias("group_size"))
    # Deduplicate to (user, week) before the join with the per-user groups.
    weeks = activity.where(F.col("week_number").between(0, cfg.max_week)).select("user_id", "week_number").distinct()
    cells = (
        weeks.join(groups, "user_id")
        .groupBy("behavior_group", "week_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return _with_rate(cells, sizes, "behavior_group", "group_size")


def retention_health(retention: DataFrame, cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """Per cohort: rates at the health weeks, a grade from the grade week and the first-to-grade decay."""
    rate = F.col("retention_rate_pct")
    weeks = cfg.health_weeks
    per = retention.groupBy("cohort_week").agg(
        F.max("cohort_size").alias("cohort_size"),
        *[F.max(F.when(F.col("week_number") == w, rate)).alias(f"week{w}_retention") for w in weeks],
    )
    strong, moderate, weak = cfg.cuts
    g = F.col(f"week{cfg.grade_week}_retention")
    grade = (
        F.when(g.isNull(), F.lit("Insufficient Data"))
        .when(g >= strong, F.lit("Strong"))
        .when(g >= moderate, F.lit("Moderate"))
        .when(g >= weak, F.lit("Weak"))
        .otherwise(F.lit("Critical"))
    )
    first = F.col(f"week{weeks[0]}_retention")
    decay = unscale(scaled(first, 1) - scaled(g, 1), 1)
    return per.select(
        "cohort_week",
        F.col("cohort_size").cast("long").alias("cohort_size"),
        *[f"week{w}_retention" for w in weeks],
        grade.alias("retention_health"),
        decay.alias(f"week{weeks[0]}_to_week{cfg.grade_week}_decay"),
    )


def retention_matrix(retention: DataFrame, cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """Cohort x week-number matrix of rates; always weeks 0 to ``max_week``, gaps as 0."""
    weeks = list(range(cfg.max_week + 1))
    wide = retention.groupBy("cohort_week").pivot("week_number", weeks).agg(F.first("retention_rate_pct"))
    return wide.select(
        "cohort_week", *[F.coalesce(F.col(str(w)), F.lit(0.0)).alias(f"week_{w}") for w in weeks]
    )


def retention_curves(retention: DataFrame, cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """All rows of the ``curves`` cohorts with the most cells after week 0 (ties: earlier cohort)."""
    ranked = (
        retention.where(F.col("week_number") > 0)
        .groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("cells"))
        .orderBy(F.desc("cells"), F.asc("cohort_week"))
        .limit(cfg.curves)
        .select("cohort_week")
    )
    return retention.join(F.broadcast(ranked), "cohort_week", "left_semi")


def retention_overview(retention: DataFrame, cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """Row count, furthest week and unweighted mean rate at the overview weeks."""
    a, b = cfg.overview_weeks
    rate = F.col("retention_rate_pct")
    return retention.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.max("week_number").cast("int").alias("max_week_number"),
        mean_of_rounded(F.when(F.col("week_number") == a, rate), 1, 1).alias(f"week{a}_avg_retention"),
        mean_of_rounded(F.when(F.col("week_number") == b, rate), 1, 1).alias(f"week{b}_avg_retention"),
    )



def cohort_retention_by(activity: DataFrame, dims: DataFrame, dim: str = "source", cfg: RetentionConfig = RetentionConfig()) -> DataFrame:
    """Weekly cohort retention split by a per-user attribute (NULL is its own group).

    ``dims`` has one row per user with the attribute, e.g. the user's
    acquisition channel.  User-days are joined to it on the user id (both
    sides hold at most one row per user and calendar day), then counted per
    attribute, cohort and week; each group's size is its number of first days.
    """
    joined = activity.where(F.col("week_number").between(0, cfg.max_week)).join(dims.select("user_id", dim), "user_id")
    cells = (
        joined.select(dim, "cohort_week", "week_number", "user_id")
        .distinct()
        .groupBy(dim, "cohort_week", "week_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = (
        joined.where(F.col("active_date") == F.col("cohort_date"))
        .groupBy(F.col(dim).alias("_d"), F.col("cohort_week").alias("_w"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return cells.join(sizes, cells[dim].eqNullSafe(sizes["_d"]) & (cells["cohort_week"] == sizes["_w"])).select(
        dim,
        "cohort_week",
        F.col("week_number").cast("int").alias("week_number"),
        F.col("active_users").cast("long").alias("active_users"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        pct(F.col("active_users"), F.col("cohort_size")).alias("retention_rate_pct"),
    )
