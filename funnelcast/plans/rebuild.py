"""Loading the raw event table, the full batch rebuild and the load audit.

The rebuild stages the raw log once, writes it (partitioned by month) and
reads it back, so every derived table starts from a stored copy instead of
re-running staging; the per-user aggregates are written and read back the
same way before the tables built on them.  Each written table is therefore
also a lineage cut: a lost executor costs a stage of recomputation, never the
whole job.  The run log row is appended only after every table is written.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from funnelcast.config import DEFAULT, RAW_COLUMNS, Config
from funnelcast.functions.exprs import month_label, week_label
from funnelcast.operators import cohorts, kpis, staging, users
from funnelcast.plans.derived import MART_TABLES, Derived
from funnelcast.streaming import state
from funnelcast.sources import marts
from funnelcast.sources.csv_lines import read_event_csv_lines
from funnelcast.sources.tables import RUN_LOG_SCHEMA

# The twenty tables by dependency level: each level reads only stored tables
# of earlier levels, so the tables of one level are written concurrently.
LEVELS = (
    ("funnel_base", "user_summary", "user_cohorts", "cohort_activity", "north_star_metric"),
    ("funnel_time_to_convert", "funnel_ordered", "funnel_dropout_profiles", "kpi_summary", "ghosting_churn_matrix", "ltv_proxy", "cohort_retention"),
    ("funnel_strict", "ltv_cac_summary", "aarrr_summary", "platform_health_score", "behavioral_cohort_retention", "cohort_retention_health"),
    ("funnel_metrics",),
)

# Concurrent table writes; small tables leave most cores idle when written one by one.
WRITERS = 4

QUARANTINE = "_quarantine_staging_rejects"
USER_STATE = "_user_state"


def load_raw_events(spark: SparkSession, lines: DataFrame, raw_table_path: str) -> DataFrame:
    """Parse landed CSV export lines and write them as the raw event table, replacing it."""
    read_event_csv_lines(lines).write.mode("overwrite").parquet(raw_table_path)
    return spark.read.parquet(raw_table_path)


def read_run_log(spark: SparkSession, run_log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_path)


def load_audit(spark: SparkSession, source: DataFrame, raw_table_path: str, run_log_path: str) -> DataFrame:
    """Load every source row into the raw table and append the reconciling run-log row.

    ``events_generated`` counts source rows, ``events_loaded`` rows of the
    written table; the run succeeds when they agree.
    """
    started = time.monotonic()
    generated = source.count()
    source.write.mode("overwrite").parquet(raw_table_path)
    loaded = spark.read.parquet(raw_table_path).count()
    row = marts.audit_row(spark, read_run_log(spark, run_log_path), generated, loaded, started)
    marts.append_run(row, run_log_path)
    return row


def write_all(spark: SparkSession, d: Derived, dest: str, ready: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the twenty tables of ``d`` to ``dest`` and return their row counts.

    Tables in ``ready`` are stored already and only read.  Levels are written in order; within a level the tables are submitted as
    concurrent Spark jobs.  Every written table is read back and used by the
    later levels, which both cuts lineage and avoids recomputing it.
    """
    stored: dict[str, DataFrame] = {"stg_events": d.stg_events, **(ready or {})}

    def write(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        marts.write_mart(df, dest, name)
        return name, marts.read_mart(spark, dest, name, view=False)

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        for level in LEVELS:
            current = d.with_stored(stored)
            stored.update(pool.map(lambda n: write(n, getattr(current, n)), [n for n in level if n not in stored]))
    return row_counts(spark, stored)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each of the twenty tables."""
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        counts = dict(pool.map(lambda n: (n, tables[n].count()), MART_TABLES))
    return spark.createDataFrame([(n, counts[n]) for n in MART_TABLES], "table_name string, rows bigint")


def derived_from_state(stg: DataFrame, user_state: DataFrame, days: DataFrame, week_flags: DataFrame, cfg: Config = DEFAULT) -> Derived:
    """Derived tables whose per-user, per-day and per-week inputs are given as state tables.

    ``user_state`` holds the mergeable per-user aggregates (first step times,
    activity and first date), ``days`` distinct (user, date) pairs and
    ``week_flags`` per-(week, user) search and apply flags.
    """
    steps = cfg.funnel.steps
    base = user_state.select("user_id", "device", "source", *[f"ts_{s}" for s in steps])
    activity = user_state.select(*users.ACTIVITY_COLUMNS)
    user_cohorts = user_state.select(
        "user_id", "cohort_date", week_label("cohort_date").alias("cohort_week"), month_label("cohort_date").alias("cohort_month")
    )
    return Derived(
        stg,
        cfg,
        {
            "funnel_base": base,
            "user_activity": activity,
            "user_cohorts": user_cohorts,
            "cohort_activity": cohorts.cohort_activity_from_days(days),
            "north_star_metric": kpis.north_star_from_flags(week_flags),
        },
    )


def build_tables(spark: SparkSession, raw: DataFrame, dest: str, cfg: Config = DEFAULT) -> DataFrame:
    """Stage the raw log and store all twenty derived tables and the quarantined rows; returns the row counts."""
    marts.write_mart(staging.stage_events(raw), dest, "stg_events")
    marts.write_mart(staging.staging_rejects(raw), dest, QUARANTINE)
    stg = marts.read_mart(spark, dest, "stg_events", view=False)
    # One pass over the staged log for every per-user aggregate, stored once.
    marts.write_mart(state.user_partials(stg, cfg.funnel.steps), dest, USER_STATE)
    user_state = marts.read_mart(spark, dest, USER_STATE, view=False)
    d = derived_from_state(stg, user_state, state.distinct_user_days(stg), state.week_user_flags(stg), cfg)
    return write_all(spark, d, dest)


def full_rebuild(spark: SparkSession, raw: DataFrame, dest: str, run_log_path: str, cfg: Config = DEFAULT) -> DataFrame:
    """Stage the raw log, store all twenty derived tables, and log the run.

    Tables are replaced in full, so a second run on the same input gives the
    same tables.  Staged and quarantined rows together must account for
    every raw row for the run to be logged as a success.  If any table fails
    the exception propagates and no run-log row is written.
    """
    started = time.monotonic()
    generated = raw.count()
    counts = build_tables(spark, raw, dest, cfg)
    staged = counts.where("table_name = 'stg_events'").select("rows").first()[0]
    rejected = marts.read_mart(spark, dest, QUARANTINE, view=False).count()
    row = marts.audit_row(spark, read_run_log(spark, run_log_path), generated, staged + rejected, started)
    marts.append_run(row, run_log_path)
    return counts


def load_and_rebuild(spark: SparkSession, lines: DataFrame, dest: str, run_log_path: str, cfg: Config = DEFAULT) -> DataFrame:
    """From the physical lines of landed CSV files to every derived table, in one logged run.

    The records are stored as table ``raw_events`` beside the twenty tables built
    from it; all are replaced in full.  The run-log row compares the records in the
    files with the rows of that table, and is only written once every table is.
    Returns the row count of each of the 21 tables.
    """
    started = time.monotonic()
    records = read_event_csv_lines(lines)
    marts.write_mart(records.select(*RAW_COLUMNS), dest, "raw_events")
    raw = marts.read_mart(spark, dest, "raw_events", view=False)
    counts = build_tables(spark, raw, dest, cfg)
    loaded = raw.count()
    marts.append_run(marts.audit_row(spark, read_run_log(spark, run_log_path), records.count(), loaded, started), run_log_path)
    return counts.union(spark.createDataFrame([("raw_events", loaded)], counts.schema))
