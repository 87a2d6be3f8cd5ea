"""Sequences of actions that many users go through before they apply, or before they leave without applying.

Paths grow by one action at a time, and only frequent ones grow on.  For each
user and path, all that needs keeping is the earliest time by which the user has
followed it; the next step is looked up in a table that tells, for each of the
user's event times, when each type comes next.  So no task ever holds a user's history.
Frequent paths are numbered, and only the numbers stand beside the users.  Each
length is stored in columns, and deleted once the next one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.exprs import pct
from funnelcast.operators.moments import moments, nearest
from funnelcast.session import fresh_dir, stored
from funnelcast.streaming.state import filesystem

TO = " > "
KEY = ["outcome", "path"]


def histories(ev: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users of each outcome (``user_id``, ``outcome``, ``until``), and their events before ``until``.

    ``applied`` users count up to their first application; ``left`` are churned users who never applied.
    """
    timed = ev.where(F.col("created_at").isNotNull())
    applied = timed.where("event_type = 'job_apply'").groupBy("user_id").agg(F.min("created_at").alias("until"))
    left = users.where("did_apply = 0 AND is_churned = 1").select("user_id", F.lit(None).cast("timestamp_ntz").alias("until"))
    people = applied.withColumn("outcome", F.lit("applied")).unionByName(left.withColumn("outcome", F.lit("left")))
    times = moments(timed, types=F.collect_set("event_type"))
    return people, times.join(people, "user_id").where("until IS NULL OR created_at < until").drop("until")


def frequent_paths(ev: DataFrame, users: DataFrame, min_share: float = 0.1, min_users: int = 10) -> DataFrame:
    """Every path of two or more event types that at least ``min_share`` of an outcome's users and ``min_users`` of them followed.

    A user follows a path by having its types at rising times, whatever lies between.
    """
    people, events = histories(ev, users)
    events = stored(events)
    totals = stored(people.groupBy("outcome").agg(F.count(F.lit(1)).alias("total")))
    enough = (F.col("users") >= F.lit(min_share).cast("decimal(12,9)") * F.col("total")) & (F.col("users") >= min_users)

    def frequent(counts: DataFrame) -> DataFrame:
        some = counts.join(F.broadcast(totals), "outcome").where(enough)  # one total per outcome
        return stored(some.withColumn("number", F.monotonically_increasing_id()))

    first = events.select("user_id", "outcome", F.explode("types").alias("path"), "created_at").groupBy("user_id", *KEY).agg(F.min("created_at").alias("at"))
    found = [frequent(first.groupBy(*KEY).agg(F.count(F.lit(1)).alias("users")))]
    types = [r["path"] for r in found[0].select("path").distinct().orderBy("path").collect()]
    if not types:
        return _shares(found[0])

    # A type is in few enough users' paths to be listed, or it isn't frequent.
    def when(t: str) -> Column:
        return F.when(F.array_contains("types", F.lit(t)), F.col("created_at"))

    ahead = nearest(events, later=True, **{f"next_{i}": when(t) for i, t in enumerate(types)})
    steps = F.array(*[F.struct(F.lit(i).alias("type"), F.col(f"next_{i}").alias("next")) for i, t in enumerate(types)])
    ahead = stored(ahead.select("user_id", F.col("created_at").alias("at"), F.filter(steps, lambda s: s["next"].isNotNull()).alias("steps")))
    names = F.array(*[F.lit(t) for t in types])
    followed = first.join(F.broadcast(found[0].select(*KEY, "number")), KEY).select("user_id", "number", "at")
    spark, place, last = ev.sparkSession, fresh_dir(ev.sparkSession, "paths"), None
    while True:
        length = f"{place}/{len(found) + 1}"
        followed.join(ahead, ["user_id", "at"]).select("user_id", F.col("number").alias("start"), F.inline("steps")).write.parquet(length)
        if last:
            fs, path = filesystem(spark, last)
            fs.delete(path, True)
        last, longer = length, spark.read.parquet(length)
        counts = longer.groupBy("start", "type").agg(F.count(F.lit(1)).alias("users"))
        starts = found[-1].select("outcome", F.col("path").alias("before"), F.col("number").alias("start"))
        some = frequent(counts.join(starts, "start").withColumn("path", F.concat("before", F.lit(TO), names[F.col("type")])))
        if some.isEmpty():
            break
        found.append(some)
        followed = longer.join(F.broadcast(some.select("start", "type", "number")), ["start", "type"]).select("user_id", "number", F.col("next").alias("at"))
    fs, path = filesystem(spark, last)
    fs.delete(path, True)
    out = _shares(found[1] if len(found) > 1 else found[0].limit(0))
    for more in found[2:]:
        out = out.union(_shares(more))
    return out


def _shares(counts: DataFrame) -> DataFrame:
    return counts.select(*KEY, "users", pct("users", "total").alias("share_pct"))
