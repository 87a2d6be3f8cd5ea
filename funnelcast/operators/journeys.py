"""How users move through the product: visits, waits for an answer, what leads to it, and the rhythm of an account."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.exprs import flag, idiv, seconds_between
from funnelcast.operators.moments import BY_RECRUITERS, moments, nearest
from funnelcast.operators.users import latest_staged_time

DAY = 86400
INVITE, APPLY = "interview_invite", "job_apply"
#: Names of the states before and after all events of a path.
START, LEFT = "(start)", "(left)"
INFLUENCE = "event_type string, occurrences bigint, invite_chance double, invite_loss double"


def user_sessions(ev: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's visits: longest runs of own events with at most ``gap`` seconds between neighbours.

    Numbered from 1 in order of time, with their first and last time and what was done in them.
    """
    kind = F.col("event_type")
    counts = {name: F.count_if(kind == t) for name, t in (("searches", "job_search"), ("views", "job_view"), ("applies", APPLY))}
    times = moments(ev.where(~kind.isin(*BY_RECRUITERS)), events=F.count(F.lit(1)), **counts)
    before = nearest(times, before=F.col("created_at"))
    is_first = F.col("before").isNull() | (seconds_between("before", "created_at") > gap)
    placed = nearest(before, own=True, started_at=F.when(is_first, F.col("created_at")))
    visits = placed.groupBy("user_id", "started_at").agg(F.max("created_at").alias("ended_at"), *[F.sum(c).alias(c) for c in ("events", *counts)])
    # Visits of a user are more than the gap apart, so the calendar bounds their number.
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("started_at")).cast("long")
    return visits.select("user_id", number.alias("session_no"), "started_at", "ended_at", "events", *counts)


def invite_waiting_curve(ev: DataFrame) -> DataFrame:
    """The share of applications that wait longer than each number of days for an invite (Kaplan-Meier).

    Applications without an invite are known to have waited until the end of
    the log and count as waiting up to then, not as never answered.
    """
    kind = F.col("event_type")
    times = moments(ev.where(kind.isin(APPLY, INVITE)), applied=F.max(flag(kind == APPLY)), answers=F.max(flag(kind == INVITE)))
    answered = nearest(times, later=True, own=True, answered_at=F.when(F.col("answers") == 1, F.col("created_at")))
    sent = answered.where("applied = 1").withColumn("as_of", latest_staged_time(ev))
    days = idiv(seconds_between("created_at", F.coalesce("answered_at", "as_of")), F.lit(DAY)).alias("wait_days")
    waits = sent.groupBy(days).agg(F.count("answered_at").alias("invited"), F.count_if(F.col("answered_at").isNull()).alias("still_open"))
    # One row per day of waiting from here on.
    onwards = Window.orderBy("wait_days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("wait_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = waits.withColumn("at_risk", F.sum(F.col("invited") + F.col("still_open")).over(onwards))
    share = F.product(1 - F.col("invited") / F.col("at_risk")).over(so_far)
    return at_risk.select("wait_days", "at_risk", "invited", "still_open", share.alias("waiting_share"))


def path_moves(ev: DataFrame) -> DataFrame:
    """How often each event type follows another on the users' paths up to their first invite: ``before``, ``after``, ``moves``."""
    steps = moments(ev, by=["event_type"])
    order = ("created_at", "event_type")
    steps = nearest(steps, order=order, invited_at=F.when(F.col("event_type") == INVITE, F.col("created_at")), before=F.col("event_type"))
    steps = steps.where(F.col("invited_at").isNull())
    moves = steps.groupBy(F.coalesce("before", F.lit(START)).alias("before"), F.col("event_type").alias("after")).agg(F.count(F.lit(1)).alias("moves"))
    last = steps.groupBy("user_id").agg(F.max(F.struct(*order)).getField("event_type").alias("before")).where(F.col("before") != INVITE)
    return moves.union(last.groupBy("before").agg(F.count(F.lit(1)).alias("moves")).select("before", F.lit(LEFT).alias("after"), "moves"))


def invite_influence(ev: DataFrame) -> DataFrame:
    """The chance of an invite after each event type, and the share of invites lost if it led nowhere.

    Paths are taken as a random walk between event types.  Spark counts the
    moves; the walk itself is one small matrix, with a row per event type.
    ``N = (I - Q)^-1`` holds the expected visits of each state from each other,
    and a walk that meets a state at all is lost without it.
    """
    moves = path_moves(ev).collect()
    names = [START, *sorted({r["after"] for r in moves} - {INVITE, LEFT})]
    at = {x: i for i, x in enumerate(names)}
    counts, to_invite = np.zeros((len(names), len(names))), np.zeros(len(names))
    left = np.zeros(len(names))
    for r in moves:
        if r["after"] in at:
            counts[at[r["before"]], at[r["after"]]] = r["moves"]
        else:
            (to_invite if r["after"] == INVITE else left)[at[r["before"]]] = r["moves"]
    total = np.maximum(counts.sum(axis=1) + to_invite + left, 1)
    visits = np.linalg.inv(np.eye(len(names)) - counts / total[:, None])
    chance = np.clip(visits @ (to_invite / total), 0, 1)
    met = visits[0] / np.diag(visits)
    rows = [(x, int(counts[:, i].sum()), float(chance[i]), float(met[i] * chance[i] / chance[0]) if chance[0] else None) for x, i in at.items() if i]
    return ev.sparkSession.createDataFrame(rows, INFLUENCE)


def account_regularity(ev: DataFrame) -> DataFrame:
    """How machine-like the timing of each account is: entropy of the gaps between its events and of the hours of the day.

    ``gap_irregularity`` is 0 for clockwork and 1 if no gap recurs.
    """
    times = nearest(moments(ev.where(~F.col("event_type").isin(*BY_RECRUITERS))), before=F.col("created_at"))
    gap = F.struct(F.lit("gap").alias("kind"), seconds_between("before", "created_at").alias("value"))
    hour = F.struct(F.lit("hour").alias("kind"), F.hour("created_at").cast("long").alias("value"))
    seen = times.select("user_id", F.inline(F.array(gap, hour))).where(F.col("value").isNotNull())
    counts = seen.groupBy("user_id", "kind", "value").agg(F.count(F.lit(1)).alias("n"))

    def over(kind: str) -> tuple[DataFrame, DataFrame]:
        n = F.when(F.col("kind") == kind, F.col("n"))
        return F.sum(n).alias(f"{kind}s"), F.sum(n * F.log2(n)).alias(f"{kind}_logs")

    def entropy(kind: str):
        n = F.col(f"{kind}s")
        return (n * F.log2(n) - F.col(f"{kind}_logs")) / n

    summed = counts.groupBy("user_id").agg(*over("gap"), *over("hour"))
    several = F.col("gaps") >= 2
    return summed.select(
        "user_id",
        F.col("hours").alias("moments"),
        F.when(several, entropy("gap")).alias("gap_entropy"),
        F.when(several, entropy("gap") / F.log2("gaps")).alias("gap_irregularity"),
        entropy("hour").alias("hour_entropy"),
    )
