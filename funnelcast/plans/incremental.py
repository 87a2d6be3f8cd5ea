"""Incremental refresh of the twenty derived tables as raw event files keep landing.

One streaming query runs to completion on every refresh (``availableNow``) and
remembers in its checkpoint which raw files it has processed.  Each batch of
files is stored as staged rows, one folder of ``stg_events`` per batch, as
quarantined rows, and as what it tells about its users: mergeable aggregates,
active days and weekly flags.

Tables that hold a user's own history are split into parts by user id.  A refresh
merges the aggregates of the parts that have users with new events, and replaces
only these.  New parts are worked out from the batches, not from the stored part,
so a refresh that was stopped while replacing them is made good by the next one.

Recency and churn depend on the latest event of all, so ``user_summary`` and what
is built on it are written anew, as are the small result tables.  Both read the
stored per-user rows, not the events.

A completed refresh appends one row to the run log.  It covers all batches since
the last logged one, those of stopped refreshes included, and compares the raw
rows read with the rows found in the stored tables.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.config import DEFAULT, Config
from funnelcast.operators import staging
from funnelcast.plans.derived import MART_TABLES
from funnelcast.plans.rebuild import USER_STATE, WRITERS, derived_from_state, read_run_log, row_counts, write_all
from funnelcast.sources import marts
from funnelcast.sources.marts import USER_PART
from funnelcast.streaming.jobs import raw_stream, run_to_end, start_batches
from funnelcast.streaming.state import AppendedTable, distinct_user_days, merge_user_partials, merge_week_flags, user_partials, week_user_flags

#: Tables whose rows follow from the events of their own user; no event ever takes a row away.
OWN_HISTORY = ("funnel_base", "funnel_time_to_convert", "funnel_ordered", "funnel_strict", "user_cohorts", "cohort_activity")


class RefreshState:
    """The tables that an incremental refresh adds to batch by batch."""

    def __init__(self, spark: SparkSession, state_dir: str, dest: str, cfg: Config = DEFAULT, parts: int = 32):
        root = state_dir.rstrip("/")
        self.steps = cfg.funnel.steps
        self.part = marts.user_part(parts)
        self.staged = AppendedTable(spark, marts.mart_path(dest, "stg_events"), staging.STAGED_SCHEMA, ["event_month"])
        self.rejected = AppendedTable(spark, f"{root}/rejected")
        self.users = AppendedTable(spark, f"{root}/users", partition_by=[USER_PART])
        self.days = AppendedTable(spark, f"{root}/user_days", partition_by=[USER_PART])
        self.flags = AppendedTable(spark, f"{root}/week_users")
        self.raw_counts = AppendedTable(spark, f"{root}/raw_counts")
        self.logged = AppendedTable(spark, f"{root}/logged")
        self.checkpoint = f"{root}/checkpoint"

    def on_batch(self, raw: DataFrame, batch_id: int) -> None:
        self.staged.write(staging.stage_events(raw), batch_id)
        self.rejected.write(staging.staging_rejects(raw), batch_id)
        staged = self.staged.read(upto=batch_id, after=batch_id - 1)
        self.users.write(user_partials(staged, self.steps).withColumn(USER_PART, self.part), batch_id)
        self.days.write(distinct_user_days(staged).withColumn(USER_PART, self.part), batch_id)
        self.flags.write(week_user_flags(staged), batch_id)
        self.raw_counts.write(raw.agg(F.count(F.lit(1)).alias("raw_rows")), batch_id)

    def last_logged(self, log: DataFrame) -> int | None:
        """The last batch that a row of the run log covers.

        A row is first noted here beside the number of its last batch.  A note
        counts only if the run log has its row, so a refresh stopped between
        the two steps neither loses nor repeats a batch.
        """
        notes = self.logged.read()
        return notes and notes.join(log, ["run_id", "run_at"], "left_semi").agg(F.max("batch")).first()[0]

    def log_run(self, spark: SparkSession, run_log_path: str, started: float) -> None:
        """Append the run-log row for all batches that no earlier row covers."""
        log = read_run_log(spark, run_log_path)
        last = self.last_logged(log)
        raw_counts = self.raw_counts.read(after=last)
        if raw_counts is None:
            marts.append_run(marts.audit_row(spark, log, 0, 0, started), run_log_path)
            return
        generated = raw_counts.agg(F.sum("raw_rows")).first()[0]
        loaded = sum(t.count() for t in (self.staged.read(after=last), self.rejected.read(after=last)) if t is not None)
        row = marts.audit_row(spark, log, generated, loaded, started)
        self.logged.write(row, self.raw_counts.batches()[-1])
        marts.append_run(row, run_log_path)


def incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    dest: str,
    run_log_path: str,
    state_dir: str,
    cfg: Config = DEFAULT,
    max_files_per_trigger: int | None = None,
    parts: int = 32,
) -> DataFrame:
    """Process raw files landed since the last refresh and bring the twenty tables up to date.

    ``parts`` is the number of parts of the per-user tables.  The more there are,
    the less a small delivery rewrites.  Keep it for the life of a state folder.
    """
    started = time.monotonic()
    state = RefreshState(spark, state_dir, dest, cfg, parts)
    run_to_end(start_batches(raw_stream(spark, landing_dir, max_files_per_trigger), state.checkpoint, state.on_batch, True))
    if not state.users.batches():
        raise LookupError("no batch has been processed yet")
    last = state.last_logged(read_run_log(spark, run_log_path))
    if state.users.read(after=last) is None:
        counts = row_counts(spark, {name: marts.read_mart(spark, dest, name, view=False) for name in MART_TABLES})
    else:
        counts = _merge_batches(spark, state, last, dest, cfg, parts)
    state.log_run(spark, run_log_path, started)
    return counts


def _merge_batches(spark: SparkSession, state: RefreshState, last: int | None, dest: str, cfg: Config, parts: int) -> DataFrame:
    """Bring all tables up to date with the batches after ``last``."""

    def replace(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        marts.replace_user_parts(df, dest, name, parts, whole=last is None)
        return name, marts.read_mart(spark, dest, name, view=False)

    touched = [r[0] for r in state.users.read(after=last).select(USER_PART).distinct().collect()]  # at most ``parts``
    in_touched = F.col(USER_PART).isin(touched)
    merged = merge_user_partials(state.users.read().where(in_touched), cfg.funnel.steps)
    _, everyone = replace(USER_STATE, merged)
    changed = spark.read.parquet(marts.mart_path(dest, USER_STATE)).where(in_touched).drop(USER_PART)
    days = state.days.read().where(in_touched).select("user_id", "event_date").distinct()
    stg = marts.read_mart(spark, dest, "stg_events", view=False)
    flags = merge_week_flags(state.flags.read())
    own = derived_from_state(stg, changed, days, flags, cfg)
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        ready = dict(pool.map(lambda name: replace(name, getattr(own, name)), OWN_HISTORY))
    return write_all(spark, derived_from_state(stg, everyone, days, flags, cfg), dest, ready)
