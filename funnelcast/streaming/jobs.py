"""Continuous versions of the staging, funnel, cohort, north-star, KPI and per-user jobs.

Raw event files landing in a folder are read as a Structured Streaming source.
One streaming aggregation by user holds all that the results need: counts, first
times, active days and weeks.  Spark keeps it in its state store, so a batch
reads neither earlier events nor earlier results.  After every batch the tables
are built from the aggregate and published together.  Nothing is dropped for
lateness: a late event changes its user's row like any other, and after the whole
input each table equals the batch job over the full log.

``start_*`` functions return a query that runs until :func:`stop` is called.
``run_*`` functions process what has landed and return the result.  Both resume from
the checkpoint in their work folder after a stop, counting every row once.

The state has one row per user.  For very many users, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider,
which keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelcast.config import DEFAULT, DIMENSIONS, RAW_COLUMNS, Config
from funnelcast.operators import cohorts, funnel, kpis, staging, users
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA
from funnelcast.streaming.published import STATUS, PublishedTables

BatchFn = Callable[[DataFrame, int], None]


def raw_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw event records of the Parquet files landing in ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(RAW_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_batches(stream: DataFrame, checkpoint: str, fn: BatchFn, available_now: bool, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


# Staging ---------------------------------------------------------------------


def start_stage_events(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append each staged micro-batch to a table partitioned by ``event_month``.

    The file sink commits each batch's files in its own log, so a restarted
    query neither loses nor repeats a batch, and readers of ``table`` see
    committed batches only.
    """
    staged = staging.stage_events(raw_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        staged.writeStream.format("parquet")
        .partitionBy("event_month")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_stage_events(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_stage_events(spark, landing_dir, table, checkpoint, max_files_per_trigger))
    return spark.read.schema(staging.STAGED_SCHEMA).parquet(table)


# Tables kept by a per-user aggregate --------------------------------------------


@dataclass(frozen=True)
class LiveTable:
    """What a table needs to know of each user, and how it is built from that."""

    per_user: Callable[[Config], dict[str, Column]]
    build: Callable[[DataFrame, Config], DataFrame]


def _step_times(cfg: Config) -> dict[str, Column]:
    return {name: agg for name, agg, _ in funnel.step_first_times(cfg.funnel.steps)}


def _activity(cfg: Config) -> dict[str, Column]:
    return {**{d: F.min(d) for d in DIMENSIONS}, **{name: agg for name, agg, _ in users.activity_parts()}}


def _active_days(cfg: Config) -> dict[str, Column]:
    return {"days": F.collect_set("event_date")}  # at most one entry per calendar day


def _active_weeks(cfg: Config) -> dict[str, Column]:
    return {f"{t}_weeks": F.collect_set(F.when(F.col("event_type") == t, F.col("event_week"))) for t in ("job_search", "job_apply")}


def _funnel_metrics(state: DataFrame, cfg: Config) -> DataFrame:
    return funnel.funnel_metrics(funnel.strict_from_base(state, cfg.funnel.steps), cfg.funnel.steps)


def _user_summary(state: DataFrame, cfg: Config) -> DataFrame:
    return users.finish_user_summary(state, cfg=cfg.users)


def _cohort_retention(state: DataFrame, cfg: Config) -> DataFrame:
    days = state.select("user_id", F.array_min("days").alias("cohort_date"), F.explode("days").alias("event_date"))
    return cohorts.cohort_retention(cohorts.number_weeks(days), cfg=cfg.retention)


def _north_star(state: DataFrame, cfg: Config) -> DataFrame:
    searched, applied = F.col("job_search_weeks"), F.col("job_apply_weeks")
    weeks = state.select("user_id", searched, applied, F.explode(F.array_union(searched, applied)).alias("event_week"))
    did = {name: F.array_contains(done, F.col("event_week")).cast("int") for name, done in (("did_a", searched), ("did_b", applied))}
    return kpis.north_star_from_flags(weeks.withColumns(did))


LIVE_TABLES = {
    "funnel_metrics": LiveTable(_step_times, _funnel_metrics),
    "cohort_retention": LiveTable(_active_days, _cohort_retention),
    "north_star_metric": LiveTable(_active_weeks, _north_star),
    "kpi_summary": LiveTable(_activity, lambda state, cfg: kpis.kpi_summary(_user_summary(state, cfg), cfg.users)),
    "user_summary": LiveTable(_activity, _user_summary),
}


def per_user(raw: DataFrame, tables: Sequence[str], cfg: Config = DEFAULT) -> DataFrame:
    """The aggregate by user that the given tables are built from, over a batch or a stream of raw records.

    Records that staging drops are counted under a NULL user, so ``raw_rows`` sums to all records read.
    """
    parts = {name: agg for t in tables for name, agg in LIVE_TABLES[t].per_user(cfg).items()}
    records = raw.select(*[F.when(staging.is_complete(), F.col(c)).alias(c) for c in RAW_COLUMNS])
    return staging.typed_events(records).groupBy("user_id").agg(F.count(F.lit(1)).alias("raw_rows"), *[agg.alias(name) for name, agg in parts.items()])


def start_tables(
    spark: SparkSession,
    tables: Sequence[str],
    landing_dir: str,
    work_dir: str,
    cfg: Config = DEFAULT,
    max_files_per_trigger: int | None = None,
    every: str | None = "10 seconds",
) -> StreamingQuery:
    """Keep the given ones of :data:`LIVE_TABLES` current as files land, looking for new ones at the interval ``every``.

    Without an interval, the query ends once it has processed what is there.
    """
    out = PublishedTables(spark, f"{work_dir}/published")

    def publish(state: DataFrame, batch_id: int) -> None:
        builders = {t: lambda stored, t=t: LIVE_TABLES[t].build(stored.where(F.col("user_id").isNotNull()), cfg) for t in tables}
        out.write(batch_id, state, builders, F.sum("raw_rows"))

    state = per_user(raw_stream(spark, landing_dir, max_files_per_trigger), tables, cfg)
    writer = state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def stop(query: StreamingQuery) -> None:
    """Let a running query finish what has landed, then stop it."""
    query.processAllAvailable()
    query.stop()


#: Tables that the live dashboard shows.
DASHBOARD = ("funnel_metrics", "cohort_retention", "north_star_metric", "kpi_summary", "user_summary")


def start_live_dashboard(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None, every: str = "10 seconds"
) -> StreamingQuery:
    """Keep the funnel, retention, north-star, KPI and user tables current in one long-running query."""
    return start_tables(spark, DASHBOARD, landing_dir, work_dir, cfg, max_files_per_trigger, every)


def live_table(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """The newest published version of a table, also while its query runs."""
    return PublishedTables(spark, f"{work_dir}/published").read(table)


def live_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows of each published table, and the number of raw records that it reflects."""
    return live_table(spark, work_dir, STATUS)


def _run(spark: SparkSession, table: str, landing_dir: str, work_dir: str, cfg: Config, max_files_per_trigger: int | None) -> DataFrame:
    run_to_end(start_tables(spark, (table,), landing_dir, work_dir, cfg, max_files_per_trigger, every=None))
    return live_table(spark, work_dir, table)


def run_funnel_metrics(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ordered funnel, from every user's first step times so far."""
    return _run(spark, "funnel_metrics", landing_dir, work_dir, cfg, max_files_per_trigger)


def run_kpi_summary(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The headline KPIs, recency refreshed for every user."""
    return _run(spark, "kpi_summary", landing_dir, work_dir, cfg, max_files_per_trigger)


def run_user_summary_upsert(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The per-user summary: new users inserted, known ones updated, recency and churn refreshed for all."""
    return _run(spark, "user_summary", landing_dir, work_dir, cfg, max_files_per_trigger)


def run_cohort_retention(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly cohort retention; a late event before a user's first moves the user to an earlier cohort."""
    return _run(spark, "cohort_retention", landing_dir, work_dir, cfg, max_files_per_trigger)


def run_north_star(
    spark: SparkSession, landing_dir: str, work_dir: str, cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The weekly north star; a late event counts in the week of its own time."""
    return _run(spark, "north_star_metric", landing_dir, work_dir, cfg, max_files_per_trigger)
