"""Stored tables, the run log, streaming jobs and the incremental refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from funnelcast.operators import staging
from funnelcast.plans import incremental, jobs, rebuild, reference_sql
from funnelcast.plans.derived import MART_TABLES
from funnelcast.sources import marts
from funnelcast.sources.tables import RAW_EVENTS_SCHEMA, read_raw_events, read_table
from funnelcast.streaming import jobs as streams
from funnelcast.streaming.published import KEPT


def landed(spark, tables_dir: str, landing: str, pieces: int):
    """Write the raw log as ``pieces`` files, in file order, and return a function landing the next one."""
    raw = read_raw_events(spark, tables_dir).withColumn("_pos", F.monotonically_increasing_id())
    staged_pieces = f"{landing}-pieces"
    raw.repartitionByRange(pieces, "_pos").withColumn("_piece", F.spark_partition_id()).write.partitionBy("_piece").parquet(staged_pieces)
    ids = sorted(r[0] for r in spark.read.parquet(staged_pieces).select("_piece").distinct().collect())

    def land(i: int) -> None:
        spark.read.parquet(f"{staged_pieces}/_piece={ids[i]}").drop("_pos").coalesce(1).write.mode("append").parquet(landing)

    return land, len(ids)


def copy_run_log(spark, tables_dir: str, path: str) -> str:
    read_table(spark, tables_dir, "run_log").write.parquet(path)
    return path


def test_full_rebuild_is_repeatable_and_logged(spark, sf0001, scratch):
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    before = spark.read.parquet(log).count()
    first = rows_of(rebuild.full_rebuild(spark, read_raw_events(spark, sf0001), f"{scratch}/marts", log))
    stored = {n: rows_of(marts.read_mart(spark, f"{scratch}/marts", n)) for n in ("funnel_metrics", "user_summary", "cohort_retention_health")}
    second = rows_of(rebuild.full_rebuild(spark, read_raw_events(spark, sf0001), f"{scratch}/marts", log))
    assert first == second and len(first) == 20
    assert stored["funnel_metrics"] == rows_of(jobs.funnel_metrics(spark, sf0001))
    assert {n: rows_of(marts.read_mart(spark, f"{scratch}/marts", n)) for n in stored} == stored
    runs = spark.read.parquet(log).orderBy(F.desc("run_id")).collect()
    assert len(runs) == before + 2 and runs[0]["status"] == "success"
    assert runs[0]["events_generated"] == read_raw_events(spark, sf0001).count() == runs[0]["events_loaded"]
    assert {p.split("=")[0] for p in spark.read.parquet(f"{scratch}/marts/stg_events").inputFiles() for p in [p.split("/")[-2]]} == {"event_month"}


def test_failed_rebuild_writes_no_run(spark, sf0001, scratch):
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    before = spark.read.parquet(log).count()
    broken = read_raw_events(spark, sf0001).withColumn("user_id", F.raise_error(F.lit("broken input")))
    with pytest.raises(Exception):
        rebuild.full_rebuild(spark, broken, f"{scratch}/marts", log)
    assert spark.read.parquet(log).count() == before


def test_read_mart_reports_missing_table(spark, scratch):
    with pytest.raises(marts.MartNotBuilt):
        marts.read_mart(spark, scratch, "kpi_summary")


def test_load_audit_appends_one_row(spark, sf0001, scratch):
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    old = spark.read.parquet(log)
    top = old.agg(F.max("run_id")).first()[0]
    row = rebuild.load_audit(spark, read_raw_events(spark, sf0001), f"{scratch}/raw", log).first()
    assert row["run_id"] == top + 1 and row["status"] == "success" and row["duration_seconds"] >= 0
    assert spark.read.parquet(log).count() == old.count() + 1
    assert rows_of(spark.read.parquet(log).where(f"run_id <= {top}")) == rows_of(read_table(spark, sf0001, "run_log"))


def test_run_history_orders_by_id(spark, sf001):
    ids = [r["run_id"] for r in jobs.run_history(spark, sf001, 3).collect()]
    top = read_table(spark, sf001, "run_log").agg(F.max("run_id")).first()[0]
    assert ids == [top, top - 1, top - 2]


def test_load_raw_events_round_trip(spark, sf0001, scratch):
    out = jobs.load_raw_events(spark, sf0001, f"{scratch}/raw_events")
    first = rows_of(out)
    again = jobs.load_raw_events(spark, sf0001, f"{scratch}/raw_events")
    assert rows_of(again) == first and len(first) > 0
    assert again.columns == ["file_name", "line_no", *RAW_EVENTS_SCHEMA.fieldNames()]


@pytest.mark.parametrize(
    "runner, batch_job",
    [
        (streams.run_funnel_metrics, jobs.funnel_metrics),
        (streams.run_cohort_retention, jobs.cohort_retention),
        (streams.run_kpi_summary, jobs.kpi_summary),
        (streams.run_user_summary_upsert, jobs.user_summary),
    ],
)
def test_streams_equal_batch_after_restarts(spark, sf0001, scratch, runner, batch_job):
    land, n = landed(spark, sf0001, f"{scratch}/landing", 5)
    for i in range(n):
        land(i)
        out = runner(spark, f"{scratch}/landing", f"{scratch}/work", max_files_per_trigger=1)
    assert rows_of(out) == rows_of(batch_job(spark, sf0001))


def test_north_star_and_staging_streams(spark, sf0001, scratch):
    land, n = landed(spark, sf0001, f"{scratch}/landing", 4)
    for i in range(n):
        land(i)
        weekly = streams.run_north_star(spark, f"{scratch}/landing", f"{scratch}/ns", max_files_per_trigger=1)
        staged = streams.run_stage_events(spark, f"{scratch}/landing", f"{scratch}/stg", f"{scratch}/stg-ck", 1)
    assert rows_of(weekly) == rows_of(jobs.north_star(spark, sf0001))
    assert rows_of(staged) == rows_of(jobs.stage_events(spark, sf0001))


def test_replayed_batch_is_not_counted_twice(spark, sf0001, scratch):
    raw = read_raw_events(spark, sf0001)
    state = incremental.RefreshState(spark, f"{scratch}/state", f"{scratch}/marts")
    state.on_batch(raw, 0)
    first = rows_of(state.users.read())
    state.on_batch(raw, 0)
    assert rows_of(state.users.read()) == first
    assert state.users.batches() == [0]


def test_refresh_replaces_only_the_parts_of_users_with_new_events(spark, sf0001, scratch, monkeypatch):
    def files(table: str) -> dict[str, set[str]]:
        root = f"{scratch}/marts/{table}"
        return {part: set(os.listdir(f"{root}/{part}")) for part in os.listdir(root) if part.startswith("user_part=")}

    def refresh():
        return incremental.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/marts", log, f"{scratch}/state", parts=4)

    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    raw = read_raw_events(spark, sf0001)
    raw.coalesce(1).write.parquet(f"{scratch}/landing")
    refresh()
    tables = ("_user_state", *incremental.OWN_HISTORY)
    before = {t: files(t) for t in tables}
    # A made-up application, long after all other events, of one user.
    user = raw.where("event_type = 'job_apply'").agg(F.min(F.trim("user_id"))).first()[0]
    spark.createDataFrame([("new", user, "job_apply", "2024-07-01 10:00:00", "mobile", "x", "email")], RAW_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    replace = marts.replace_user_parts

    def stopped(df, dest, name, *rest, **more):
        if name == "cohort_activity":
            raise KeyboardInterrupt
        return replace(df, dest, name, *rest, **more)

    with monkeypatch.context() as patch:
        patch.setattr(marts, "replace_user_parts", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh()
    counts = refresh()
    for t in tables:
        after = files(t)
        assert len([part for part in after if after[part] != before[t][part]]) == 1, t
    full = rebuild.full_rebuild(spark, spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{scratch}/landing"), f"{scratch}/full", log)
    assert rows_of(counts) == rows_of(full)
    for name in MART_TABLES:
        assert rows_of(marts.read_mart(spark, f"{scratch}/marts", name)) == rows_of(marts.read_mart(spark, f"{scratch}/full", name)), name


def test_incremental_refresh_equals_full_rebuild(spark, sf0001, scratch):
    land, n = landed(spark, sf0001, f"{scratch}/landing", 4)
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    before = spark.read.parquet(log).count()
    for i in range(n):
        land(i)
        counts = incremental.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/marts", log, f"{scratch}/state", max_files_per_trigger=1)
    full_log = copy_run_log(spark, sf0001, f"{scratch}/run_log_full")
    full = rebuild.full_rebuild(spark, read_raw_events(spark, sf0001), f"{scratch}/full", full_log)
    assert rows_of(counts) == rows_of(full)
    for name in ("user_summary", "funnel_metrics", "cohort_retention", "north_star_metric", "ltv_cac_summary", "cohort_activity"):
        assert rows_of(marts.read_mart(spark, f"{scratch}/marts", name)) == rows_of(marts.read_mart(spark, f"{scratch}/full", name)), name
    stg = marts.read_mart(spark, f"{scratch}/marts", "stg_events")
    assert stg.columns == staging.STAGED_SCHEMA.fieldNames()
    assert rows_of(stg) == rows_of(jobs.stage_events(spark, sf0001))
    runs = spark.read.parquet(log).orderBy("run_id").collect()[before:]
    assert len(runs) == n and sum(r["events_generated"] for r in runs) == read_raw_events(spark, sf0001).count()


def test_stopped_refresh_is_logged_once_by_the_next(spark, sf0001, scratch, monkeypatch):
    land, _ = landed(spark, sf0001, f"{scratch}/landing", 3)
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    before = spark.read.parquet(log).count()

    def refresh():
        incremental.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/marts", log, f"{scratch}/state")

    def stop(*_):
        raise KeyboardInterrupt

    land(0)
    for target, name in ((incremental, "write_all"), (marts, "append_run")):  # before the tables, then before the log
        with monkeypatch.context() as patch:
            patch.setattr(target, name, stop)
            with pytest.raises(KeyboardInterrupt):
                refresh()
    land(1)
    refresh()
    refresh()  # nothing new
    runs = spark.read.parquet(log).orderBy("run_id").collect()[before:]
    assert [r["events_generated"] for r in runs] == [spark.read.parquet(f"{scratch}/landing").count(), 0]
    assert [r["status"] for r in runs] == ["success"] * 2


def test_file_landing_during_a_refresh_waits_for_the_next(spark, sf0001, scratch, monkeypatch):
    land, _ = landed(spark, sf0001, f"{scratch}/landing", 3)
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    on_batch = incremental.RefreshState.on_batch

    def landing_meanwhile(self, raw, batch_id):
        land(1)
        on_batch(self, raw, batch_id)

    land(0)
    expected = staging.stage_events(spark.read.parquet(f"{scratch}/landing")).count()
    monkeypatch.setattr(incremental.RefreshState, "on_batch", landing_meanwhile)
    incremental.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/marts", log, f"{scratch}/state")
    stg = marts.read_mart(spark, f"{scratch}/marts", "stg_events")
    assert stg.count() == expected
    assert marts.read_mart(spark, f"{scratch}/marts", "user_summary").count() == stg.select("user_id").distinct().count()


def test_missing_rows_make_a_refresh_fail(spark, sf0001, scratch, monkeypatch):
    land, _ = landed(spark, sf0001, f"{scratch}/landing", 2)
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    stage = staging.stage_events
    monkeypatch.setattr(staging, "stage_events", lambda raw: stage(raw).where("event_type != 'job_apply'"))
    land(0)
    incremental.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/marts", log, f"{scratch}/state")
    last = spark.read.parquet(log).orderBy(F.desc("run_id")).first()
    assert last["status"] == "failed" and last["events_loaded"] < last["events_generated"]


def test_rebuild_row_counts_match_statements(spark, sf001, scratch):
    log = copy_run_log(spark, sf001, f"{scratch}/run_log")
    counts = rebuild.full_rebuild(spark, read_raw_events(spark, sf001), f"{scratch}/marts", log)
    assert_same(counts, reference_sql.MART_ROW_COUNTS, sf001)


def test_load_and_rebuild_is_repeatable_and_logged(spark, sf0001, scratch):
    log = copy_run_log(spark, sf0001, f"{scratch}/run_log")
    before = spark.read.parquet(log).count()
    lines = read_table(spark, sf0001, "event_csv_lines")
    first = rows_of(rebuild.load_and_rebuild(spark, lines, f"{scratch}/marts", log))
    raw = rows_of(spark.read.parquet(f"{scratch}/marts/raw_events"))
    again = rebuild.load_and_rebuild(spark, lines.orderBy(F.desc("line")), f"{scratch}/marts", log)
    assert rows_of(again) == first and rows_of(spark.read.parquet(f"{scratch}/marts/raw_events")) == raw
    counts = dict(first)
    assert len(counts) == 21 and counts["raw_events"] == counts["stg_events"] == len(raw)
    runs = spark.read.parquet(log).orderBy("run_id").collect()[before:]
    assert [(r["events_generated"], r["events_loaded"], r["status"]) for r in runs] == [(len(raw), len(raw), "success")] * 2


def test_live_dashboard_takes_up_files_while_running_and_after_a_restart(spark, sf0001, scratch):
    land, n = landed(spark, sf0001, f"{scratch}/landing", 8)
    for pieces in (range(n // 2), range(n // 2, n)):
        land(pieces[0])
        query = streams.start_live_dashboard(spark, f"{scratch}/landing", f"{scratch}/work", every="1 second")
        for i in pieces[1:]:
            query.processAllAvailable()
            land(i)
        streams.stop(query)
    total = read_raw_events(spark, sf0001).count()
    status = {r["table_name"]: (r["rows"], r["events_in"]) for r in streams.live_status(spark, f"{scratch}/work").collect()}
    batch = {
        "funnel_metrics": jobs.funnel_metrics,
        "cohort_retention": jobs.cohort_retention,
        "north_star_metric": jobs.north_star,
        "kpi_summary": jobs.kpi_summary,
        "user_summary": jobs.user_summary,
    }
    for name, job in batch.items():
        expected = rows_of(job(spark, sf0001))
        assert rows_of(streams.live_table(spark, f"{scratch}/work", name)) == expected, name
        assert status[name] == (len(expected), total)
    kept = [f for f in os.listdir(f"{scratch}/work/published") if f.startswith("v=")]
    assert len(kept) <= 2 * KEPT < n  # each run leaves its last versions
