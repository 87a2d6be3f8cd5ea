"""Lifetime-value proxy, acquisition cost and value distribution.

Estimated LTV is a weighted sum of a user's invite flag, applications and
activation; acquisition cost (CAC) depends on the channel.  Both are whole
dollars, so sums and means are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import LtvConfig
from funnelcast.functions.exprs import band, round_ratio
from funnelcast.functions.grouping import quantile_from_counts

LTV_COLUMNS = (
    "user_id",
    "engagement_segment",
    "source",
    "is_activated",
    "is_ghosted",
    "is_churned",
    "got_invite",
    "job_applies",
)


def ltv_value(cfg: LtvConfig = LtvConfig()) -> Column:
    """Estimated lifetime value of a per-user summary row, in whole dollars."""
    return (
        F.lit(cfg.invite_weight) * F.col("got_invite")
        + F.lit(cfg.apply_weight) * F.col("job_applies")
        + F.lit(cfg.activation_weight) * F.col("is_activated")
    )


def ltv_proxy(users: DataFrame, cfg: LtvConfig = LtvConfig()) -> DataFrame:
    """Per user: estimated lifetime value and acquisition cost by channel."""
    ltv = ltv_value(cfg)
    cac = None
    for src, cost in cfg.cac_by_source:
        cond = F.col("source") == F.lit(src)
        cac = F.when(cond, F.lit(cost)) if cac is None else cac.when(cond, F.lit(cost))
    assert cac is not None
    return users.select(
        *LTV_COLUMNS,
        ltv.cast("double").alias("estimated_ltv_usd"),
        cac.otherwise(F.lit(cfg.default_cac)).cast("double").alias("estimated_cac_usd"),
    )


def ltv_cac_summary(ltv: DataFrame, by: Sequence[str] = ("engagement_segment", "source")) -> DataFrame:
    """Per group: users, mean LTV and CAC, their ratio and total LTV, with ratio bands."""
    s_ltv = F.sum(F.col("estimated_ltv_usd").cast("long"))
    s_cac = F.sum(F.col("estimated_cac_usd").cast("long"))
    n = F.count(F.lit(1))
    out = ltv.groupBy(*by).agg(
        n.alias("users"),
        round_ratio(s_ltv, n, 2).alias("avg_ltv"),
        round_ratio(s_cac, n, 2).alias("avg_cac"),
        round_ratio(s_ltv, s_cac, 2).alias("ltv_cac_ratio"),
        s_ltv.cast("double").alias("total_ltv"),
    )
    return out.withColumn("ratio_band", band("ltv_cac_ratio", [(3.0, "green"), (1.5, "yellow")], "red")).orderBy(
        F.desc_nulls_last("ltv_cac_ratio"), *[F.asc_nulls_first(c) for c in by]
    )


def revenue_at_risk(ltv: DataFrame) -> DataFrame:
    """Total and mean LTV, and the LTV held by ghosted and by churned users (sets overlap)."""
    v = F.col("estimated_ltv_usd").cast("long")
    n = F.count(F.lit(1))
    return ltv.agg(
        n.alias("users"),
        F.coalesce(F.sum(v), F.lit(0)).cast("double").alias("total_ltv"),
        round_ratio(F.sum(v), n, 2).alias("avg_ltv"),
        F.coalesce(F.sum(F.when(F.col("is_ghosted") == 1, v)), F.lit(0)).cast("double").alias("ghosted_ltv"),
        F.coalesce(F.sum(F.when(F.col("is_churned") == 1, v)), F.lit(0)).cast("double").alias("churned_ltv"),
    )


def ltv_distribution(ltv: DataFrame, by: str = "engagement_segment", approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics of estimated LTV per group.

    Quartiles are exact linear interpolations, read from running counts of
    the distinct LTV values (few), or with ``approx`` values of the group
    whose rank is within about ``1/accuracy``.  For the approximate variant
    the whiskers need the fences, so its per-group quartiles (one row per
    group) are broadcast back to the values.
    """
    if not approx:
        return _exact_ltv_distribution(ltv, by)
    v = F.col("estimated_ltv_usd")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile_approx(v, probs, accuracy) if approx else F.percentile(v, probs)
    stats = ltv.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("min_ltv"),
        q.alias("_q"),
        F.max(v).alias("max_ltv"),
        (F.sum(v.cast("long")) / F.count(v)).alias("mean_ltv"),
    ).select(
        by,
        "n",
        "min_ltv",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max_ltv",
        "mean_ltv",
    )
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(by, (F.col("q1") - F.lit(1.5) * iqr).alias("lo"), (F.col("q3") + F.lit(1.5) * iqr).alias("hi"))
    whiskers = (
        ltv.select(by, v.alias("v"))
        .join(F.broadcast(fences), by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
            F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        )
    )
    return stats.join(whiskers, by, "left")


def _exact_ltv_distribution(ltv: DataFrame, by: str) -> DataFrame:
    """Exact box-plot statistics in one pass over the per-user rows.

    Users are counted per group and distinct LTV (a partial count; LTV takes
    few values).  One window per group gives running counts, hence the
    quartiles (as Spark's ``percentile`` computes them) and the fences; one
    grouped aggregate over those rows gives every statistic, so the users
    are read once.
    """
    counted = ltv.groupBy(by, F.col("estimated_ltv_usd").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    part = Window.partitionBy(by)
    upto = part.orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.when(F.col("v").isNotNull(), F.col("c")).otherwise(F.lit(0))
    ranked = counted.select("*", F.sum(present).over(upto).alias("cum"), F.sum(present).over(part).alias("total"))
    quartiles = ranked.select(
        "*",
        *[quantile_from_counts("v", "cum", "total", part, p).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))],
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    return quartiles.groupBy(by).agg(
        F.sum("c").alias("n"),
        F.min("v").alias("min_ltv"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.max("v").alias("max_ltv"),
        (F.sum(F.col("v").cast("long") * F.col("c")) / F.sum(present)).alias("mean_ltv"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
    )
