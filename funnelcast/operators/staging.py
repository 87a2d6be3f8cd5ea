"""Staging: clean and type the raw event log.

Raw records arrive as seven nullable text columns.  Staging keeps every
record whose id, user, type and time text are present (empty strings pass),
normalises the category columns, parses the time to whole seconds in UTC and
adds calendar keys.  It never deduplicates: repeated deliveries and reused ids
stay, because every count downstream is defined over delivered records.
Rows it drops are kept, with a reason, by :func:`staging_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast.config import RAW_COLUMNS
from funnelcast.functions.exprs import month_label, week_label

# Text accepted as an event time: a date, a space or T, HH:MM with optional
# :SS, an optional fraction (dropped) and an optional Z or +-HH:MM offset.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

REQUIRED = ("event_id", "user_id", "event_type", "created_at")
NORMALISED = ("event_type", "device", "source")

STAGED_COLUMNS = RAW_COLUMNS + ("event_date", "event_week", "event_month")

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "created_at" else T.StringType(), True) for c in RAW_COLUMNS]
    + [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("event_week", T.StringType(), True),
        T.StructField("event_month", T.StringType(), True),
    ]
)


def parse_event_time(text: Column) -> Column:
    """Parse event time text to a UTC ``timestamp_ntz`` with whole seconds.

    Offsets are converted to UTC; a fraction of a second is dropped, not
    rounded; any text that is not a valid date and time gives NULL.  One
    pattern match validates the shape; the parts are then taken by position
    (date 1-10, hour and minute 12-16, seconds at 17 when present, an offset
    in the last six characters when one is there), and the cast rejects
    impossible dates and times.
    """
    ok = text.rlike(TIME_PATTERN)
    has_seconds = F.substring(text, 17, 1) == F.lit(":")
    local = F.concat(
        F.substring(text, 1, 10),
        F.lit(" "),
        F.substring(text, 12, 5),
        F.when(has_seconds, F.substring(text, 17, 3)).otherwise(F.lit(":00")),
    ).try_cast("timestamp_ntz")
    tail = F.substring(text, -6, 6)
    sign = F.substring(tail, 1, 1)
    offset_minutes = (
        F.when(sign == F.lit("-"), F.lit(-1))
        .when(sign == F.lit("+"), F.lit(1))
        .otherwise(F.lit(0))
        * (F.substring(tail, 2, 2).try_cast("int") * F.lit(60) + F.substring(tail, 5, 2).try_cast("int"))
    )
    return F.when(ok, F.timestamp_add("MINUTE", -F.coalesce(offset_minutes, F.lit(0)), local))


def normalise(value: Column) -> Column:
    """Strip leading and trailing U+0020 spaces and lower-case."""
    return F.lower(F.trim(value))


def calendar_keys(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add ``event_date``, Monday-based ``event_week`` (``YYYY-WW``) and ``event_month`` (``YYYY-MM``)."""
    date = F.to_date(F.col(ts))
    return df.withColumns(
        {
            "event_date": date,
            "event_week": week_label(date),
            "event_month": month_label(date),
        }
    )


def is_complete() -> Column:
    """Whether a raw record has all that staging requires."""
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED))


def typed_events(records: DataFrame) -> DataFrame:
    """Raw records with normalised categories, parsed times and calendar keys, one row each."""
    typed = records.select(
        F.col("event_id"),
        F.col("user_id"),
        normalise(F.col("event_type")).alias("event_type"),
        parse_event_time(F.col("created_at")).alias("created_at"),
        normalise(F.col("device")).alias("device"),
        F.col("city"),
        normalise(F.col("source")).alias("source"),
    )
    return calendar_keys(typed)


def stage_events(raw: DataFrame) -> DataFrame:
    """Staged event log: one row per raw record with id, user, type and time text present."""
    return typed_events(raw.where(is_complete()))


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw records that staging drops, unchanged, with the first missing column as the reason."""
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        label = F.lit(f"null_{c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    assert reason is not None
    missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED)
    return raw.where(missing).select(*[F.col(c) for c in RAW_COLUMNS], reason.alias("reject_reason"))


# DuckDB statement of the staged log, reading the view ``raw_events``.
STAGED_EVENTS_SQL = r"""
SELECT event_id, user_id, event_type, created_at, device, city, source,
       CAST(created_at AS DATE) AS event_date,
       strftime(CAST(created_at AS DATE), '%Y-%W') AS event_week,
       strftime(CAST(created_at AS DATE), '%Y-%m') AS event_month
FROM (
  SELECT event_id, user_id,
         lower(trim(event_type, ' ')) AS event_type,
         CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN
           CAST(try_strptime(
             regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
             regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2})', 1) ||
             coalesce(nullif(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})', 1), ''), ':00'),
             '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           - to_minutes(CAST(coalesce(
               CASE WHEN regexp_extract(created_at, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END *
               (CAST(nullif(regexp_extract(created_at, '[+-](\d{2}):(\d{2})$', 1), '') AS INTEGER) * 60 +
                CAST(nullif(regexp_extract(created_at, '[+-]\d{2}:(\d{2})$', 1), '') AS INTEGER)), 0) AS BIGINT))
         END AS created_at,
         lower(trim(device, ' ')) AS device, city,
         lower(trim(source, ' ')) AS source
  FROM raw_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND created_at IS NOT NULL
) s
"""

STAGING_REJECTS_SQL = """
SELECT event_id, user_id, event_type, created_at, device, city, source,
       CASE WHEN event_id IS NULL THEN 'null_event_id'
            WHEN user_id IS NULL THEN 'null_user_id'
            WHEN event_type IS NULL THEN 'null_event_type'
            ELSE 'null_created_at' END AS reject_reason
FROM raw_events
WHERE event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR created_at IS NULL
"""
