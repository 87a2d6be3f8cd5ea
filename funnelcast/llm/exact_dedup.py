"""Exact deduplication of new documents against stored ones and each other.

Stored documents are an immutable snapshot.  Its distinct digests are dealt
out to buckets, each with a static filter of about one byte a digest.  New
documents are first grouped among themselves; of each group, one digest is
held against its bucket's filter.  Only the few that pass are joined to the
snapshot's exact digests, and only for those are texts read again and compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm import fuse_filter

#: Distinct digests to a bucket, at most about.
BUCKET = 1 << 19


def normalised(text: Column) -> Column:
    """The text with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` (lowercase hex) of the normalised text."""
    return docs.select(docs[doc_id].alias("doc_id"), F.sha2(normalised(docs[text]).cast("binary"), 256).alias("digest"))


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: smallest id and number of rows."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def _keys(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([int(x[16:32], 16) for x in digests.to_pylist()], dtype=np.uint64)


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """The filter of each bucket of a snapshot's distinct digests."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([fuse_filter.build(_keys(table["digest"]))], pa.binary())})

    return groups.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screened(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows whose digest passes its bucket's filter."""
    dealt = groups.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest", "first_id")

    def screen(new: pa.Table, stored: pa.Table) -> pa.Table:
        new = new.select(["digest", "first_id"])
        if not new.num_rows or not stored.num_rows:
            return new.slice(0, 0)
        return new.filter(pa.array(fuse_filter.contains(stored["filter"][0].as_py(), _keys(new["digest"]))))

    kind = groups.schema["first_id"].dataType.simpleString()
    return dealt.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, f"digest string, first_id {kind}")


def deduplicate(snapshot: DataFrame, incoming: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the copies among stored and new documents.

    Texts are equal when they are the same after every run of blanks is made
    one space; null counts as empty.  One row per document of either table:
    ``doc_id``, ``keep_id`` (the smallest id with an equal text), ``group_size``,
    ``kept`` and ``text_sha256``.  Either table may be empty.  Ids should be
    unique; rows that share an id are all kept or all dropped, and a null id is
    never kept in place of another one.
    """
    old, new = with_digest(snapshot, doc_id, text), with_digest(incoming, doc_id, text)
    stored, fresh = _grouped(old), _grouped(new)
    buckets = snapshot.count() // BUCKET + 1
    passed = screened(fresh, snapshot_filters(stored, buckets), buckets)
    pairs = passed.join(stored.select("digest", F.col("first_id").alias("old_id")), "digest")
    # Bytes are compared once for each pair of groups, not for each copy.
    new_texts = incoming.select(incoming[doc_id].alias("first_id"), normalised(incoming[text]).alias("_new"))
    old_texts = snapshot.select(snapshot[doc_id].alias("old_id"), normalised(snapshot[text]).alias("_old"))
    same = pairs.join(new_texts, "first_id").join(old_texts, "old_id").where("_new = _old").select("digest").distinct()
    matched = same.withColumn("_same", F.lit(True))
    both = stored.withColumn("_old", F.lit(True)).unionByName(fresh.withColumn("_old", F.lit(False))).join(matched, "digest", "left")
    # A digest without equal bytes on the other side stays a group of its own.
    part = F.when(F.col("_same"), F.lit(None)).otherwise(F.col("_old"))
    groups = both.groupBy("digest", part.alias("_part")).agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    rows = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)))
    joined = rows.join(groups, (rows["digest"] == groups["digest"]) & F.coalesce(groups["_part"] == rows["_old"], F.lit(True)))
    return joined.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), rows["digest"].alias("text_sha256"))
