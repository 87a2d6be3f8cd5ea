"""Drop lines that several documents share, keeping them where they stand first.

Lines are exploded to (document, position, key hash) without their text, once;
documents are counted per key by hash aggregation, and only keys over the
threshold are joined back.  A key that a large share of all lines has is one
row per task before the shuffle of the count, and Spark can split its side of
the join, because the other side has one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: blanks at both ends and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Remove each line whose key is in ``min_docs`` documents or more, except from the document with the smallest id.

    Keys of fewer than ``min_chars`` characters always stay.  Repeats within
    the document that keeps a line stay as well.  Adds ``n_lines`` (before)
    and ``n_dropped``, and puts the remaining lines into ``text``; other
    columns stay.  Null text counts as one empty line and becomes empty.  Ids
    must be unique; a row without an id keeps all its lines and isn't counted.
    """
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = rows.where("id is not null").select("id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    # 96 bits, so that two different lines never meet by chance, however many there are.
    place = fresh_dir(docs.sparkSession, "lines")
    keyed.select("id", "at", F.xxhash64("key").alias("h"), F.hash("key").alias("g")).write.parquet(place)
    hashed = docs.sparkSession.read.parquet(place)
    if min_docs <= 2:
        shared = hashed.groupBy("h", "g").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    else:
        once = hashed.select("id", "h", "g").distinct()
        shared = once.groupBy("h", "g").agg(F.min("id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= min_docs).drop("n")
    dropped = hashed.join(shared, ["h", "g"]).where("id > first").groupBy("id").agg(F.array_sort(F.collect_list("at")).alias("dropped"))

    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long")
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0)).cast("long")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"), n_lines))
    joined = rows.join(dropped, "id", "left").select("row", kept.alias("text"), n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))
    columns = [F.col("text").alias(text) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c in (text, *others)]
    return joined.select(*columns, "n_lines", "n_dropped")


def _without(text: Column, dropped: Column, n_lines: Column) -> Column:
    """The text without the lines at ascending positions: the runs of lines between them, put together."""
    lines = F.split(text, "\n", -1)
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(n_lines.cast("int")))
    runs = F.zip_with(edges, F.slice(edges, 2, F.size(dropped) + 1), lambda a, b: F.when(b - a > 1, F.slice(lines, a + 2, b - a - 1)))
    return F.array_join(F.flatten(F.array_compact(runs)), "\n")
