"""Reading the input tables of a tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, never inferred, so a scan reads exactly the columns a
plan needs and the types cannot drift between folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelcast.config import RAW_COLUMNS

RAW_EVENTS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

EVENT_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_at", T.TimestampNTZType(), True),
        T.StructField("events_generated", T.LongType(), True),
        T.StructField("events_loaded", T.LongType(), True),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "event_csv_lines": EVENT_CSV_LINES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a tables folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event log of a tables folder."""
    return read_table(spark, tables_dir, "raw_events")
