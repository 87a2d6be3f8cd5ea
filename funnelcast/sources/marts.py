"""Stored tables: writing derived tables, reading them back, and the run log.

A *mart folder* holds one Parquet dataset per derived table, named after the
table.  A build replaces tables in full, so rerunning it is idempotent; a refresh
replaces only the parts of per-user tables whose users have new events.  The
staged event log is partitioned by ``event_month`` so that readers of a month
range prune files.  The run log is the only append-only table.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators.staging import STAGED_SCHEMA
from funnelcast.sources.tables import RUN_LOG_SCHEMA

# Tables stored with a partition column.
PARTITIONS = {"stg_events": ("event_month",)}

# Declared schemas of stored tables whose partition values must not be type-inferred.
SCHEMAS = {"stg_events": STAGED_SCHEMA}

# Partition column of per-user tables that are refreshed part by part; readers of a table don't see it.
USER_PART = "user_part"


class MartNotBuilt(LookupError):
    """Raised when a stored table is read before any build has written it."""


def mart_path(dest: str, name: str) -> str:
    return f"{dest.rstrip('/')}/{name}"


def write_mart(df: DataFrame, dest: str, name: str) -> str:
    """Write ``df`` as table ``name`` of the mart folder, replacing earlier content."""
    path = mart_path(dest, name)
    writer = df.write.mode("overwrite")
    if name in PARTITIONS:
        # One task per partition value, more for a large one, so that files stay few.
        writer = df.hint("rebalance", *[F.col(c) for c in PARTITIONS[name]]).write.mode("overwrite").partitionBy(*PARTITIONS[name])
    writer.parquet(path)
    return path


def user_part(parts: int) -> Column:
    """Which of ``parts`` parts of the per-user tables a user's rows lie in."""
    return F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")


def replace_user_parts(df: DataFrame, dest: str, name: str, parts: int, whole: bool = False) -> str:
    """Put ``df`` in place of the parts of table ``name`` that its users lie in, or with ``whole`` of the entire table.

    ``df`` must hold all rows of each part that it has users of.  Spark writes
    the new files first and then swaps the folders of these parts alone.
    """
    path = mart_path(dest, name)
    writer = df.withColumn(USER_PART, user_part(parts)).hint("rebalance", F.col(USER_PART)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(USER_PART).parquet(path)
    return path


def write_marts(tables: dict[str, DataFrame], dest: str) -> dict[str, str]:
    """Write several tables to the mart folder, each replacing its earlier content."""
    return {name: write_mart(df, dest, name) for name, df in tables.items()}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_mart(spark: SparkSession, dest: str, name: str, view: bool = True) -> DataFrame:
    """Scan stored table ``name``; with ``view`` it is also registered as a temp view of that name.

    Raises :class:`MartNotBuilt` when the table has not been written yet.
    """
    path = mart_path(dest, name)
    # A batch write leaves _SUCCESS, a streaming file sink _spark_metadata, and a refresh one folder per batch.
    if not any(_exists(spark, f"{path}/{sign}") for sign in ("_SUCCESS", "_spark_metadata", "batch=0/_SUCCESS")):
        raise MartNotBuilt(f"table {name!r} has not been built in {dest}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(path)
    if name in SCHEMAS:
        df = df.select(*SCHEMAS[name].fieldNames())
    df = df.drop(USER_PART)
    if view:
        df.createOrReplaceTempView(name)
    return df


def run_history(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs with the largest run id, newest first."""
    return log.orderBy(F.desc("run_id")).limit(n).select("run_id", "run_at", "events_loaded", "duration_seconds", "status")


def audit_row(spark: SparkSession, log: DataFrame, generated: int, loaded: int, started: float) -> DataFrame:
    """The run-log row of a load that counted ``generated`` source and ``loaded`` stored records."""
    next_id = log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + F.lit(1)).scalar()
    duration = max(0.0, round(time.monotonic() - started, 2))
    status = "success" if generated == loaded else "failed"
    now = datetime.now(timezone.utc)
    run_at = F.make_timestamp_ntz(
        F.lit(now.year), F.lit(now.month), F.lit(now.day), F.lit(now.hour), F.lit(now.minute),
        F.lit(now.second + now.microsecond / 1e6).cast("decimal(16,6)"),
    )
    row = spark.range(1).select(
        next_id.cast("long").alias("run_id"),
        run_at.alias("run_at"),
        F.lit(generated).cast("long").alias("events_generated"),
        F.lit(loaded).cast("long").alias("events_loaded"),
        F.lit(duration).cast("double").alias("duration_seconds"),
        F.lit(status).alias("status"),
    )
    return spark.createDataFrame(row.collect(), RUN_LOG_SCHEMA)


def append_run(row: DataFrame, run_log_path: str) -> None:
    """Append one audit row to the run log, keeping earlier rows."""
    row.coalesce(1).write.mode("append").parquet(run_log_path)
