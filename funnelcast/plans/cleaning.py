"""Clean the event log, and measure how far each kind of dirt had shifted the headline figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.config import DEFAULT, Config
from funnelcast.operators import kpis, ltv, users
from funnelcast.operators.staging import STAGED_COLUMNS
from funnelcast.session import stored

#: Versions of the log, each made from the one before.
VERSIONS = ("delivered", "user_ids", "repeats", "times", "machines")
#: Accounts that a monitoring system acts under.
MACHINES = ("U0000004242",)
FIGURES = ("total_users", "activation_rate_pct", "ghosting_rate_pct", "churn_rate_pct", "avg_relevance_score")


def tidy_user_ids(ev: DataFrame) -> DataFrame:
    """User ids without spaces around them and with a-z in upper case."""
    upper = F.translate(F.trim("user_id"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return ev.withColumn("user_id", upper)


def figures(version: str, ev: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The headline KPIs, health score and total lifetime value over one version of the log."""
    summary = stored(users.user_summary(ev, cfg.users).withColumn("estimated_ltv_usd", ltv.ltv_value(cfg.ltv)))
    kpi = kpis.kpi_summary(summary, cfg.users).withColumn("health_score", kpis.weighted_health(cfg.health))
    rows, total = summary.agg(F.coalesce(F.sum("total_events"), F.lit(0))).scalar(), ltv.revenue_at_risk(summary).select("total_ltv").scalar()
    return kpi.select(F.lit(version).alias("version"), rows.alias("rows"), *FIGURES, "health_score", total.alias("total_ltv"))


def cleaning_impact(ev: DataFrame, cleaned: str, quarantine: str, excluded_users: Sequence[str] = MACHINES, cfg: Config = DEFAULT) -> DataFrame:
    """Write the cleaned log and what was dropped, and return the figures over each version of the log.

    Steps: tidy user ids and drop empty ones; keep equal events once; drop events
    without a time or from an unset clock; drop those of ``excluded_users``.  The
    quarantine has one row per distinct dropped event, with the ``version`` that
    dropped it and how many ``copies`` of it.
    """
    spark = ev.sparkSession
    named = tidy_user_ids(ev.select(*STAGED_COLUMNS))
    counted = named.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    unset = F.col("created_at").isNull() | (F.to_date("created_at") == F.lit("1970-01-01").cast("date"))
    dropped_by = F.when(F.col("user_id") == "", "user_ids").when(unset, "times").when(F.col("user_id").isin(*excluded_users), "machines")
    marked = stored(counted.withColumn("dropped_by", dropped_by))
    last = F.col("dropped_by").isNull()
    marked.where(last).select(*STAGED_COLUMNS).write.mode("overwrite").parquet(cleaned)

    repeats = (F.col("copies") > 1) & ~F.col("dropped_by").eqNullSafe("user_ids")
    gone = marked.where(~last).withColumn("copies", F.when(F.col("dropped_by") == "user_ids", F.col("copies")).otherwise(F.lit(1).cast("long")))
    again = marked.where(repeats).withColumns({"copies": F.col("copies") - 1, "dropped_by": F.lit("repeats")})
    gone.union(again).withColumnRenamed("dropped_by", "version").write.mode("overwrite").parquet(quarantine)

    once = marked.where(~F.col("dropped_by").eqNullSafe("user_ids"))
    logs = (ev, named.where(F.col("user_id") != ""), once, once.where(last | (F.col("dropped_by") == "machines")), spark.read.schema(ev.schema).parquet(cleaned))
    out = None
    for version, log in zip(VERSIONS, logs, strict=True):
        row = figures(version, log, cfg)
        out = row if out is None else out.union(row)
    return out
