"""Headline KPIs, the platform health score, growth stages and the weekly north star.

Every KPI is a global or per-week aggregate over per-user or per-(week, user)
rows: partial aggregation on each partition, one small merge, no window over
users.  The only unpartitioned windows run over weekly rows, one per calendar
week, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import TIERS, HealthConfig, LtvConfig, UserConfig
from funnelcast.functions.exprs import band, flag, idiv, mean_of_rounded, pct, round_ratio, scaled
from funnelcast.operators.ltv import ltv_value


def kpi_summary(users: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """One row of user, activation, ghosting and churn figures, mean relevance and tier counts."""
    total = F.count(F.lit(1))
    activated = F.count_if(F.col("is_activated") == 1)
    ghosted = F.count_if(F.col("is_ghosted") == 1)
    applicants = F.count_if(F.col("did_apply") == 1)
    eligible = F.count_if(F.col("days_since_signup") >= F.lit(cfg.min_tenure_days))
    churned = F.count_if(F.col("is_churned") == 1)
    tier = F.col("engagement_segment")
    return users.agg(
        total.alias("total_users"),
        activated.alias("activated_users"),
        pct(activated, total).alias("activation_rate_pct"),
        ghosted.alias("ghosted_users"),
        pct(ghosted, applicants).alias("ghosting_rate_pct"),
        eligible.alias("churn_eligible_users"),
        churned.alias("churned_users"),
        pct(churned, eligible).alias("churn_rate_pct"),
        mean_of_rounded("relevance_score", 3, 3).alias("avg_relevance_score"),
        *[F.count_if(tier == F.lit(t)).alias(f"{t}_engagement_users") for t in TIERS],
    )


def weighted_health(cfg: HealthConfig = HealthConfig()) -> Column:
    """The health score of a row of KPI rates, NULL if one of them is.

    It is computed exactly from the rounded inputs: with rates in tenths
    and relevance in thousandths, and weights in thousandths, the weighted sum
    is an integer count of millionths before the final rounding.
    """
    a = scaled("activation_rate_pct", 1)
    g = scaled("ghosting_rate_pct", 1)
    c = scaled("churn_rate_pct", 1)
    r = scaled("avg_relevance_score", 3)
    wa, wg, wc, wr = (round(w * 1000) for w in (cfg.activation_weight, cfg.non_ghosting_weight, cfg.non_churn_weight, cfg.relevance_weight))
    units = F.lit(100) * (F.lit(wa) * a + F.lit(wg) * (F.lit(1000) - g) + F.lit(wc) * (F.lit(1000) - c)) + F.lit(wr) * r
    return round_ratio(units, 1_000_000, 1)


def health_score(kpi: DataFrame, cfg: HealthConfig = HealthConfig()) -> DataFrame:
    """Weighted health score from the rounded KPI rates, with score and relevance bands."""
    rel = F.col("avg_relevance_score")
    relevance_band = (
        F.when(rel.isNull(), F.lit(None).cast("string"))
        .when(rel < cfg.relevance_red_below, F.lit("red"))
        .when(rel < cfg.relevance_yellow_below, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )
    return kpi.select(
        weighted_health(cfg).alias("health_score"),
        "activation_rate_pct",
        "ghosting_rate_pct",
        "churn_rate_pct",
        "avg_relevance_score",
    ).select(
        "*",
        band("health_score", [(cfg.score_green, "green"), (cfg.score_yellow, "yellow")], "red").alias("score_band"),
        relevance_band.alias("relevance_band"),
    )


def weekly_user_flags(ev: DataFrame, a: str = "job_search", b: str = "job_apply") -> DataFrame:
    """One row per (week, user) with whether the user did ``a`` and ``b`` that week."""
    t = F.col("event_type")
    return (
        ev.where(t.isin(a, b) & F.col("event_week").isNotNull())
        .groupBy("event_week", "user_id")
        .agg(F.max(flag(t == F.lit(a))).alias("did_a"), F.max(flag(t == F.lit(b))).alias("did_b"))
    )


def north_star_from_flags(flags: DataFrame, window: int = 4) -> DataFrame:
    """Weekly counts with lag, growth and trailing mean from per-(week, user) flags."""
    weekly = flags.groupBy("event_week").agg(
        F.count_if((F.col("did_a") == 1) & (F.col("did_b") == 1)).alias("weekly_active_applicants"),
        F.count_if(F.col("did_a") == 1).alias("searchers"),
        F.count_if(F.col("did_b") == 1).alias("applicants"),
        F.count(F.lit(1)).alias("total_weekly_users"),
    )
    # One row per calendar week: safe to order without a partition.
    order = Window.orderBy("event_week")
    trailing = order.rowsBetween(-(window - 1), 0)
    prev = F.lag("weekly_active_applicants").over(order)
    cur = F.col("weekly_active_applicants")
    return weekly.select(
        "event_week",
        "weekly_active_applicants",
        "searchers",
        "applicants",
        "total_weekly_users",
        prev.alias("prev_week_count"),
        F.sum(cur).over(trailing).alias("_sum"),
        F.count(cur).over(trailing).alias("_n"),
    ).select(
        "event_week",
        "weekly_active_applicants",
        "searchers",
        "applicants",
        "total_weekly_users",
        "prev_week_count",
        pct(cur - F.col("prev_week_count"), F.col("prev_week_count")).alias("wow_growth_pct"),
        round_ratio(F.col("_sum"), F.col("_n"), 1).alias("rolling_4w_avg"),
    )


def north_star(ev: DataFrame, a: str = "job_search", b: str = "job_apply", window: int = 4) -> DataFrame:
    """Weekly users doing both ``a`` and ``b``, each and either, with growth and trailing mean.

    Written as two aggregations (per week and user, then per week) rather than
    a self-join of searches with applies.
    """
    return north_star_from_flags(weekly_user_flags(ev, a, b), window)


def approx_north_star(ev: DataFrame, a: str = "job_search", b: str = "job_apply", lg_k: int = 21) -> DataFrame:
    """Weekly distinct searchers, applicants, either and both from HyperLogLog sketches.

    Each week keeps one sketch of the ``a`` users and one of the ``b`` users;
    "either" is their union and "both" follows by inclusion-exclusion, so no
    per-(week, user) rows are ever shuffled.
    """
    t = F.col("event_type")
    week = ev.where(t.isin(a, b) & F.col("event_week").isNotNull()).groupBy("event_week").agg(
        F.hll_sketch_agg(F.when(t == F.lit(a), F.col("user_id")), lg_k).alias("sa"),
        F.hll_sketch_agg(F.when(t == F.lit(b), F.col("user_id")), lg_k).alias("sb"),
    )
    ea = F.hll_sketch_estimate("sa")
    eb = F.hll_sketch_estimate("sb")
    eu = F.hll_sketch_estimate(F.hll_union("sa", "sb", True))
    return week.select(
        "event_week",
        ea.alias("searchers"),
        eb.alias("applicants"),
        eu.alias("total_weekly_users"),
        F.greatest(ea + eb - eu, F.lit(0)).cast("long").alias("weekly_active_applicants"),
    )


def north_star_headline(weekly: DataFrame) -> DataFrame:
    """Latest week with its value and growth, the peak and the truncated mean; no row when empty."""
    v = F.col("weekly_active_applicants")
    return weekly.agg(
        F.max("event_week").alias("latest_week"),
        F.max_by(v, F.col("event_week")).alias("latest_value"),
        F.max_by(F.col("wow_growth_pct"), F.col("event_week")).alias("latest_growth_pct"),
        F.max(v).alias("peak_value"),
        idiv(F.sum(v), F.count(v)).alias("avg_value"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def aarrr_summary(users: DataFrame, cfg: UserConfig = UserConfig(), ltv_cfg: LtvConfig = LtvConfig()) -> DataFrame:
    """Acquisition, activation, retention, referral and revenue in five rows, from one aggregate."""
    u = users.agg(
        F.count(F.lit(1)).alias("acq"),
        F.count_if(F.col("is_activated") == 1).alias("act"),
        F.count_if(
            (F.col("days_since_signup") >= F.lit(cfg.retained_min_tenure_days))
            & (F.col("days_since_active") <= F.lit(cfg.retained_max_idle_days))
        ).alias("ret"),
        F.count_if(F.col("source") == F.lit("referral")).alias("ref"),
        F.coalesce(F.sum(ltv_value(ltv_cfg).cast("long")), F.lit(0)).alias("rev"),
    )

    def row(metric: str, value: Column, description: str) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"), F.lit(description).alias("description"))

    return u.select(
        F.inline(
            F.array(
                row("Acquisition", F.col("acq"), "Users who arrived on the platform"),
                row("Activation", F.col("act"), "Users who completed a profile and applied to a job"),
                row("Retention", F.col("ret"), "Users at least 30 days old who were active in the last 30 days"),
                row("Referral", F.col("ref"), "Users acquired through referrals"),
                row("Revenue", F.col("rev"), "Total estimated lifetime value in USD"),
            )
        )
    )
