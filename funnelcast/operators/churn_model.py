"""The chance that an active user silently stays away, learned from the log's own past.

Looking back from an earlier moment, the log tells both what a user had done by
then and whether they came back in the month after.  Boosted trees learned from
that score the users who are active today.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.exprs import flag, seconds_between
from funnelcast.operators.users import latest_staged_time
from funnelcast.session import stored

DAY = 86400
WEEKS = 8
FEATURES = ("idle", "tenure", "events", "recent_events", "applied", "invited", *[f"week_{w}" for w in range(WEEKS)])


def _as_seen(days_ago: int, horizon: int) -> tuple[list[Column], Column]:
    """Aggregates over a user's events as known ``days_ago`` days before the end, and the row they form."""
    start, name = days_ago * DAY, f"m{days_ago}_"
    age = F.col("age") - F.lit(start)
    known = age >= 0
    t = F.col("event_type")
    parts = {
        "idle": F.min(F.when(known, age)),
        "tenure": F.max(F.when(known, age)),
        "events": F.count_if(known),
        "recent_events": F.count_if(known & (age <= horizon * DAY)),
        "applied": F.max(flag(known & (t == "job_apply"))),
        "invited": F.max(flag(known & (t == "interview_invite"))),
        **{f"week_{w}": F.max(flag((age >= w * 7 * DAY) & (age < (w + 1) * 7 * DAY))) for w in range(WEEKS)},
        "returned": F.max(flag((age < 0) & (age >= -horizon * DAY))),
    }
    row = F.struct(F.lit(days_ago).alias("days_ago"), *[F.col(name + p).cast("double").alias(p) for p in parts])
    return [agg.alias(name + p) for p, agg in parts.items()], row


def user_moments(ev: DataFrame, moments: Sequence[int], horizon: int = 30) -> DataFrame:
    """One row per user and moment (in days before the latest event) by which the user had been seen.

    All moments come from one aggregate per user, so the log is shuffled once, as partial results.
    """
    timed = ev.where(F.col("created_at").isNotNull()).withColumn("_as_of", latest_staged_time(ev))
    aged = timed.select("user_id", "event_type", seconds_between("created_at", "_as_of").alias("age"))
    seen = [_as_seen(m, horizon) for m in moments]
    per_user = aged.groupBy("user_id").agg(*[a for aggs, _ in seen for a in aggs])
    return per_user.select("user_id", F.inline(F.array(*[row for _, row in seen]))).where(F.col("idle").isNotNull())


def churn_risk(ev: DataFrame, horizon: int = 30, moments: Sequence[int] = (30,)) -> DataFrame:
    """The chance, for every user active in the last ``horizon`` days, of no event in the next ``horizon``.

    Learned from all users seen by each of the ``moments``, in days before the latest event.  The
    risk is NULL if the log doesn't reach back to the first of them.
    """
    rows = stored(user_moments(ev, (0, *moments), horizon))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    active = rows.where((F.col("days_ago") == 0) & (F.col("idle") <= horizon * DAY))
    past = rows.where(F.col("days_ago") > 0).withColumn("label", 1 - F.col("returned"))
    if past.isEmpty():
        return active.select("user_id", F.lit(None).cast("double").alias("churn_risk"))
    model = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(past)
    return model.transform(active).select("user_id", vector_to_array("probability")[1].alias("churn_risk"))
