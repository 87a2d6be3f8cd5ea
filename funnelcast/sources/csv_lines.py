"""Landed CSV event export files, read from their physical lines.

Export files arrive as a table of physical lines (file, line number, text).
A record can span lines when a quoted field holds a line break, and every
file names its own columns in its header, in its own order.  The whole parse
stays in Spark:

1. Each line is cleaned (a trailing carriage return and an opening byte-order
   mark are dropped) and its double quotes are counted.
2. A line can open a quoted field, close it, or leave things as they are.  What
   the lines so far amount to is found within fixed-size chunks of a file, and
   the result is stored, so the files are read once.  One row per chunk then tells how
   each chunk begins, and a single enormous file is spread over many tasks.
3. Single-line records are parsed in place; only lines of multi-line records
   are grouped to rebuild their text.
4. Fields are split by a regular expression that honours quotes, unquoted,
   and bound by name to the header fields of the record's own file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.config import RAW_COLUMNS
from funnelcast.session import fresh_dir

# Lines per chunk of the prefix scan.
CHUNK_LINES = 1 << 16

# One CSV field and its separator, a comma or the end.  A field that opens with a
# quote runs to its closing quote (doubled ones are text) and on to the
# separator; one that is never closed is plain text.  Possessive quantifiers keep
# the match linear on very long fields.  The end of a record also yields one
# empty match, which lies beyond every header field.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+)(?:,|\z)'
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'

# Whether a line leaves a quoted field open, if it begins outside or inside one.
# A quote opens a field only at the field's start; any other one is text.
_FIELDS = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+'
_UNCLOSED = r'"(?:[^"]++|"")*+\z'
OPENS_FROM_OUTSIDE = rf"^{_FIELDS}{_UNCLOSED}"
OPENS_FROM_INSIDE = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{_FIELDS}{_UNCLOSED})'

BOM = "﻿"


def _clean(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def _marked(lines: DataFrame) -> DataFrame:
    """Each line with the file's chunk it is in and how it changes the state, stored once.

    A line sets whether the file is inside a quoted field, keeps it or flips it.
    ``is_set`` tells whether some line of the chunk so far has set it, and
    ``after`` the state after the line, if the chunk begins outside of one.
    """
    clean = lines.select("file_name", "line_no", _clean(F.col("line"), F.col("line_no")).alias("text"))
    judged = clean.select("*", F.col("text").rlike(OPENS_FROM_OUTSIDE).alias("outside"), F.col("text").rlike(OPENS_FROM_INSIDE).alias("inside"))
    chunked = judged.withColumn("chunk", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)))
    path = fresh_dir(lines.sparkSession, "csv-lines")
    _after(chunked, ("file_name", "chunk"), "line_no").write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _after(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``is_set`` and ``after`` from the effects ``outside`` and ``inside`` of the rows so far, those of a key in ``order``."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = rows.withColumn("flips", F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(so_far))
    # The state that the last setting line left, with the flips up to it taken off.
    base = F.when(F.col("outside") == F.col("inside"), (F.col("outside").cast("int") + F.col("flips")) % 2)
    last = F.last(base, ignorenulls=True).over(so_far)
    return flips.withColumns({"is_set": last.isNotNull(), "after": (F.coalesce(last, F.lit(0)) + F.col("flips")) % 2 == 1}).drop("flips")


def _record_of(lines: DataFrame) -> DataFrame:
    """Add ``record``, the line that the record of each line starts at: the last start so far in its file."""
    start = F.when(F.col("start"), F.col("line_no"))
    within = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("file_name", "chunk").agg(F.max(start).alias("last")).select("file_name", "chunk", F.max("last").over(earlier).alias("before"))
    return lines.withColumn("own", F.max(start).over(within)).join(chunks, ["file_name", "chunk"]).withColumn("record", F.coalesce("own", "before"))


def split_fields(text: Column) -> Column:
    """Array of the unquoted fields of one CSV record."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inside = F.regexp_replace(F.regexp_extract(f, QUOTED, 1), '""', '"')
        return F.when(f.startswith('"') & f.rlike(QUOTED), F.concat(inside, F.regexp_extract(f, QUOTED, 2))).otherwise(f)

    return F.transform(raw, unquote)


def records(lines: DataFrame) -> DataFrame:
    """CSV records of each file: ``file_name``, ``line_no`` of the first line, and ``text``."""
    marked = _marked(lines)
    # What a whole chunk does to the state, from outside and from inside, and so how each one begins.
    ends = marked.groupBy("file_name", "chunk").agg(F.max(F.struct("line_no", "is_set", "after")).alias("end"))
    effects = ends.select("file_name", "chunk", F.col("end.after").alias("outside"), (F.col("end.after") != ~F.col("end.is_set")).alias("inside"))
    before = Window.partitionBy("file_name").orderBy("chunk")
    begins = _after(effects, ("file_name",), "chunk").select("file_name", "chunk", F.coalesce(F.lag("after").over(before), F.lit(False)).alias("begins_inside"))

    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    after = F.col("after") != (F.col("begins_inside") & ~F.col("is_set"))
    known = marked.join(begins, ["file_name", "chunk"]).withColumn("open_after", after)
    known = known.withColumn("open_before", F.coalesce(F.lag("open_after").over(in_chunk), F.col("begins_inside")))
    kept = known.withColumn("start", ~F.col("open_before") & (F.col("text") != "")).where("start OR open_before")
    kept = kept.select("file_name", "chunk", "line_no", "text", "start", "open_after")
    whole = F.col("start") & ~F.col("open_after")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    several = _record_of(kept.where(~whole)).groupBy("file_name", F.col("record").alias("line_no")).agg(parts.alias("parts"))
    joined = several.select("file_name", "line_no", F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))
    return kept.where(whole).select("file_name", "line_no", "text").unionByName(joined)


def bind_by_header(recs: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Bind each data record's fields to ``columns`` by its file's header; missing fields give ''."""
    parsed = recs.select("file_name", "line_no", split_fields(F.col("text")).alias("fields"))
    headers = parsed.groupBy("file_name").agg(
        F.min("line_no").alias("_hline"), F.min_by("fields", "line_no").alias("_header")
    )
    data = parsed.join(headers, "file_name").where(F.col("line_no") != F.col("_hline"))
    cols = []
    for c in columns:
        pos = F.array_position(F.col("_header"), F.lit(c))
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        cols.append(F.coalesce(value, F.lit("")).alias(c))
    return data.select("file_name", F.col("line_no").cast("long").alias("line_no"), *cols)


def read_event_csv_lines(lines: DataFrame) -> DataFrame:
    """Raw event records of landed CSV export files given as physical lines."""
    return bind_by_header(records(lines))


def physical_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Physical lines of text files as (file_name, line_no, line).

    Lines split at ``\\n`` only, so a carriage return stays for the parser to
    drop.  Line numbers are counted inside each input split (a bounded
    window) and offset by the line counts of the earlier splits of the same
    file, so a single huge file is numbered by many tasks.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    within = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_pos"))
    counts = rows.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "file_name",
        "_block",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    numbered = rows.withColumn("_within", within).join(before, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_within") + F.col("_before")).cast("long").alias("line_no"), "line")


def read_events_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw event records of CSV export files, each bound by its own header."""
    return read_event_csv_lines(physical_lines(spark, path))
