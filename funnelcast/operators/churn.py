"""Recruiter non-response (ghosting) and churn.

A user is ghosted when they applied and never got an invite; churn is only
judged for users old enough to be eligible.  All results are aggregates of
the per-user summary with at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import TIERS, UserConfig
from funnelcast.functions.exprs import mean_of_rounded, pct, scaled, tier_order, unscale


def ghosting_churn_matrix(users: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """Among churn-eligible applicants: users per ghosted x churned cell and share of the ghosted group."""
    eligible = users.where((F.col("did_apply") == 1) & (F.col("days_since_signup") >= F.lit(cfg.min_tenure_days)))
    cells = eligible.groupBy("is_ghosted", "is_churned").agg(F.count(F.lit(1)).alias("user_count"))
    # At most four cells: the window runs over an already tiny frame.
    group_total = F.sum("user_count").over(Window.partitionBy("is_ghosted"))
    return cells.select(
        F.col("is_ghosted").cast("int"),
        F.col("is_churned").cast("int"),
        F.col("user_count").cast("long"),
        pct(F.col("user_count"), group_total).alias("pct_within_ghost_group"),
    )


def churn_uplift(matrix: DataFrame) -> DataFrame:
    """Churned and retained shares of ghosted and answered applicants, and the uplift in points."""

    def churn_tenths(ghosted: int):
        cell = (F.col("is_ghosted") == ghosted) & (F.col("is_churned") == 1)
        return F.coalesce(F.max(F.when(cell, scaled("pct_within_ghost_group", 1))), F.lit(0))

    m = matrix.agg(churn_tenths(1).alias("g"), churn_tenths(0).alias("n"))
    return m.select(
        unscale("g", 1).alias("ghosted_churn_pct"),
        unscale(F.lit(1000) - F.col("g"), 1).alias("ghosted_retained_pct"),
        unscale("n", 1).alias("not_ghosted_churn_pct"),
        unscale(F.lit(1000) - F.col("n"), 1).alias("not_ghosted_retained_pct"),
        unscale(F.col("g") - F.col("n"), 1).alias("uplift_points"),
    )


def churn_pathway(users: DataFrame, cfg: UserConfig = UserConfig()) -> DataFrame:
    """Six weighted edges: applicants to ghosted or not, then to churned or retained.

    Churn counts only eligible users (the cells of the ghosting-churn
    matrix), so young applicants count as retained; flows balance at every
    node.  All six weights come from one aggregate over the users.
    """
    applied = F.col("did_apply") == 1
    ghosted = F.col("is_ghosted") == 1
    churned_eligible = applied & (F.col("days_since_signup") >= F.lit(cfg.min_tenure_days)) & (F.col("is_churned") == 1)
    totals = users.agg(
        F.count_if(ghosted).alias("ghosted"),
        F.count_if(applied & ~ghosted).alias("answered"),
        F.count_if(churned_eligible & ghosted).alias("cg"),
        F.count_if(churned_eligible & ~ghosted).alias("cn"),
    )

    def edge(src: str, dst: str, users_col):
        return F.struct(F.lit(src).alias("source"), F.lit(dst).alias("target"), users_col.cast("long").alias("users"))

    g, a, cg, cn = F.col("ghosted"), F.col("answered"), F.col("cg"), F.col("cn")
    return totals.select(
        F.inline(
            F.array(
                edge("all_applicants", "ghosted", g),
                edge("all_applicants", "not_ghosted", a),
                edge("ghosted", "churned_after_ghosting", cg),
                edge("ghosted", "retained_after_ghosting", g - cg),
                edge("not_ghosted", "churned_not_ghosted", cn),
                edge("not_ghosted", "retained_not_ghosted", a - cn),
            )
        )
    )


def response_rate_by_segment(users: DataFrame, tiers=TIERS) -> DataFrame:
    """For applicants, per tier: users, mean response rate and ghosting rate, as percentages."""
    applicants = users.where(F.col("job_applies") > 0)
    n = F.count(F.lit(1))
    return (
        applicants.groupBy("engagement_segment")
        .agg(
            n.alias("users"),
            mean_of_rounded("recruiter_response_rate", 3, 1, factor=100).alias("avg_response_rate_pct"),
            pct(F.sum("is_ghosted"), n).alias("ghosting_rate_pct"),
        )
        .orderBy(tier_order("engagement_segment", tiers))
    )
