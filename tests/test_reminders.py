"""Profile reminders while events arrive late, repeated and in any order.  The events are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from funnelcast.sources.tables import RAW_EVENTS_SCHEMA
from funnelcast.streaming import reminders

START = datetime(2024, 1, 1)


def land(spark, scratch, *events):
    rows = [(str(i), user, kind, str(START + timedelta(hours=h)), "mobile", "A", "email") for i, (user, kind, h) in enumerate(events)]
    spark.createDataFrame(rows, RAW_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")


def run(spark, scratch):
    found = reminders.run_profile_reminders(spark, f"{scratch}/landing", f"{scratch}/work").collect()
    return {r.user_id: (r.due_at - START) // timedelta(hours=1) for r in found}


def logged(spark, scratch, batch):
    rows = spark.read.parquet(f"{scratch}/work/changes/batch={batch}").collect()
    return {(r.user_id, r.change) for r in rows}


def test_reminders_follow_late_events(spark, scratch):
    land(spark, scratch, ("a", "signup", 0), ("b", "signup", 1), ("c", "signup", 2), ("c", "profile_complete", 26), ("d", "signup", 9))
    assert run(spark, scratch) == {"a": 24, "b": 25}  # c completed just in time, and d isn't due
    assert logged(spark, scratch, 0) == {("a", "issued"), ("b", "issued")}
    # Somebody else's event makes d due; late events withdraw a and move b.
    land(spark, scratch, ("x", "job_view", 33), ("a", "profile_complete", 3), ("b", "signup", 0), ("b", "signup", 1))
    assert run(spark, scratch) == {"b": 24, "d": 33}
    assert logged(spark, scratch, 1) == {("a", "withdrawn"), ("b", "moved"), ("d", "issued")}
    land(spark, scratch, ("d", "profile_complete", 34))
    assert run(spark, scratch) == {"b": 24, "d": 33}
    assert logged(spark, scratch, 2) == set()
    assert run(spark, scratch) == {"b": 24, "d": 33}  # nothing new


def test_order_of_delivery_does_not_matter(spark, scratch):
    events = [("a", "profile_complete", 0), ("a", "signup", 5), ("b", "signup", 40), ("b", "signup", 0), ("b", "profile_complete", 25), ("c", "job_view", 60), ("b", "signup", 0)]
    for name, order in (("one", events), ("other", events[::-1])):
        for event in order[:3]:
            land(spark, f"{scratch}/{name}", event)
        run(spark, f"{scratch}/{name}")
        land(spark, f"{scratch}/{name}", *order[3:])
        assert run(spark, f"{scratch}/{name}") == {"b": 24}
