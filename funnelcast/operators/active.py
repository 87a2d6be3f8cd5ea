"""Distinct active users over any span of days, from one small stored summary per day.

The summary is a theta sketch of the day's users.  Sketches can be united over days and
intersected between spans, so questions about any period never go back to the log.
Counts are exact up to the sketch's size and within about 1 % beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of the users that a sketch tells apart exactly.
SKETCH_SIZE = 14


def daily_users(ev: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per day with events: ``event_date`` and ``users``, a sketch of its active users."""
    # Sketches leave out empty text, which is an id like any other here.
    user = F.concat(F.lit("u"), F.col("user_id"))
    return ev.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(F.theta_sketch_agg(user, size).alias("users"))


def active_users(daily: DataFrame, first: str, last: str, size: int = SKETCH_SIZE) -> DataFrame:
    """The number of distinct users active from one date to another, both included."""
    span = daily.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("users", size)), F.lit(0)).alias("users"))


def rolling_active_users(daily: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """For each day: distinct users of the 1, 7 and 30 days up to it, and those of the 7 days who were also active in the 7 before.

    Works on one row per calendar day, so a single window holds them all.
    """

    def span(start: int, end: int) -> Column:
        return F.theta_union_agg("users", size).over(Window.orderBy(F.unix_date("event_date")).rangeBetween(start, end))

    spans = daily.select("event_date", "users", span(-6, 0).alias("week"), span(-29, 0).alias("month"), span(-13, -7).alias("week_before"))
    both = F.when(F.col("week_before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("week", "week_before")))
    counts = {"daily_users": F.theta_sketch_estimate("users"), "weekly_users": F.theta_sketch_estimate("week"), "monthly_users": F.theta_sketch_estimate("month"), "returning_users": F.coalesce(both, F.lit(0))}
    return spans.select("event_date", *[c.cast("long").alias(name) for name, c in counts.items()])
