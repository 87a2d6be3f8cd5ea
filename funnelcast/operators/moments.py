"""What came before or after in a user's history, without sorting a whole history in one task.

A single account can hold a large share of all events.  So events are ordered
within each day of a user, and what the nearest other day has to say is
taken from one row per user and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events that recruiters cause, not the user.
BY_RECRUITERS = ("interview_invite", "ghosted_by_recruiter")


def moments(ev: DataFrame, by: Sequence[str] = (), **totals: Column) -> DataFrame:
    """The distinct event times of each user, with aggregates over the events of each."""
    aggregates = [total.alias(name) for name, total in totals.items()] or [F.count(F.lit(1)).alias("events")]
    return ev.where(F.col("created_at").isNotNull()).groupBy("user_id", "event_date", "created_at", *by).agg(*aggregates)


def nearest(times: DataFrame, later: bool = False, own: bool = False, order: Sequence[str] = ("created_at",), **values: Column) -> DataFrame:
    """Add the nearest non-NULL value of each kind among a user's earlier (or ``later``) rows; ``own`` includes the row itself.

    Rows are ordered by the columns in ``order``, of which the first is the event time.
    """
    valued = times.withColumns({f"_{name}": value for name, value in values.items()})
    towards = [F.desc(c) if later else F.asc(c) for c in order]
    within = Window.partitionBy("user_id", "event_date").orderBy(*towards).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    edge = F.min_by if later else F.max_by
    edges = [edge(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.struct(*order))).alias(f"_{name}") for name in values]
    other_days = Window.partitionBy("user_id").orderBy(F.desc("event_date") if later else F.asc("event_date")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = [F.last(f"_{name}", ignorenulls=True).over(other_days).alias(f"_beyond_{name}") for name in values]
    days = valued.groupBy("user_id", "event_date").agg(*edges).select("user_id", "event_date", *beyond)
    found = valued.select(*times.columns, *[F.last(f"_{name}", ignorenulls=True).over(within).alias(f"_{name}") for name in values])
    joined = found.join(days, ["user_id", "event_date"])
    return joined.select(*times.columns, *[F.coalesce(f"_{name}", f"_beyond_{name}").alias(name) for name in values])
