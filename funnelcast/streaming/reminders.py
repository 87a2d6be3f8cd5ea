"""Remind users to complete their profile, while events stream in.

Spark's state store keeps two times per user: the earliest signup and the earliest
completed profile.  A reminder falls due a day after the signup, once the
log has got that far, whether or not the user does anything else.  Late events
change the two times like any others, so they can move or withdraw a reminder
that was already issued.

Every batch publishes the reminders that stand, and logs how they differ from the
ones before.  Whoever sends the messages reads the log; a batch that is
repeated after a stop writes the same entries in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelcast.operators import staging
from funnelcast.streaming.jobs import raw_stream, run_to_end
from funnelcast.streaming.published import PublishedTables

REMINDERS = "profile_reminders"
SCHEMA = "user_id string, signed_up_at timestamp_ntz, due_at timestamp_ntz"


def profile_times(raw: DataFrame) -> DataFrame:
    """Per user: the earliest signup and completed profile, and the latest event, over a batch or a stream of raw records."""
    kind, at = F.col("event_type"), F.col("created_at")
    return staging.stage_events(raw).groupBy("user_id").agg(
        F.min(F.when(kind == "signup", at)).alias("signed_up_at"),
        F.min(F.when(kind == "profile_complete", at)).alias("completed_at"),
        F.max(at).alias("last_active_at"),
        F.count(F.lit(1)).alias("events"),
    )


def due_reminders(times: DataFrame, hours: int = 24) -> DataFrame:
    """Users who signed up ``hours`` before the latest event or earlier and had no profile by then."""
    due = times.withColumn("due_at", F.timestamp_add("HOUR", F.lit(hours), F.col("signed_up_at")))
    open_ = F.col("completed_at").isNull() | (F.col("completed_at") > F.col("due_at"))
    reached = due.withColumn("as_of", times.agg(F.max("last_active_at")).scalar()).where(F.col("due_at") <= F.col("as_of"))
    return reached.where(open_).select("user_id", "signed_up_at", "due_at")


def changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Reminders ``issued``, ``moved`` to another time or ``withdrawn``: ``user_id``, ``change`` and the time it is ``due_at`` now."""
    old = before.select("user_id", F.col("due_at").alias("was_due_at"))
    both = now.select("user_id", "due_at").join(old, "user_id", "full")
    change = F.when(F.col("was_due_at").isNull(), "issued").when(F.col("due_at").isNull(), "withdrawn").when(F.col("due_at") != F.col("was_due_at"), "moved")
    return both.select("user_id", change.alias("change"), "due_at").where(F.col("change").isNotNull())


def start_profile_reminders(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None, every: str | None = "10 seconds") -> StreamingQuery:
    """Keep reminders current as files land; without an interval, the query ends once it has processed what is there."""
    out = PublishedTables(spark, f"{work_dir}/published")

    def publish(times: DataFrame, batch_id: int) -> None:
        before = out.read(REMINDERS, before=batch_id) if out.newest(before=batch_id) is not None else spark.createDataFrame([], SCHEMA)
        out.write(batch_id, times, {REMINDERS: due_reminders}, F.sum("events"))
        changes(before, out.read(REMINDERS, before=batch_id + 1)).write.mode("overwrite").parquet(f"{work_dir}/changes/batch={batch_id}")

    times = profile_times(raw_stream(spark, landing_dir, max_files_per_trigger))
    writer = times.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_profile_reminders(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has landed, and return the reminders that stand."""
    run_to_end(start_profile_reminders(spark, landing_dir, work_dir, max_files_per_trigger, every=None))
    return PublishedTables(spark, f"{work_dir}/published").read(REMINDERS)
