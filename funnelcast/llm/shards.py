"""Deal documents out to shards of nearly equal size that hold similar documents, by a k-d tree.

Each metadata column is a dimension.  Starting from all documents, every part is
cut in two at the point along its widest dimension that leaves each side the
bytes its shards should hold, until every part is one shard.  All parts of a
level are cut at once: histograms of bytes, summed by Spark over ever narrower
brackets, close in on each cut.  Only the cuts reach the driver, one per shard.

Rows with the same value, such as those of a dominant source, are ordered by a
hash of the id, so a cut can also run through them.  A document that is larger than
a fair shard gets one to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from funnelcast.functions.exprs import idiv
from funnelcast.session import stored

#: Bars of a histogram.
BARS = 4096
#: Cuts may miss their goal by this part of a shard's size.
SLACK = 0.0005
#: Rows that are numbered in one task, about.
NUMBERED = 1_000_000

_BITS = 31


def _positions(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Where each document lies along each dimension, from 0 to 2^31 - 1.

    Numbers are spread from the lowest to the highest; null and non-finite ones lie at 0.
    Other values have no natural distance and lie at a hash.
    """
    number = {c: F.col(c).cast("double") for c in dimensions if isinstance(docs.schema[c].dataType, NumericType)}
    number = {c: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x) for c, x in number.items()}
    ends = docs.agg(F.count("*"), *[f(x) for x in number.values() for f in (F.min, F.max)]).first()[1:]
    out = {c: F.shiftrightunsigned(F.xxhash64(F.col(c).cast("string")), 64 - _BITS) for c in dimensions if c not in number}
    for i, (c, x) in enumerate(number.items()):
        low, high = ends[2 * i : 2 * i + 2]
        extent = (high - low if high is not None else 0) or 1
        out[c] = F.coalesce(((x - F.lit(low)) / extent * (2**_BITS - 1)).cast("long"), F.lit(0).cast("long"))
    return [out[c] for c in dimensions]


def _oversized(rows: DataFrame, total: int, shards: int) -> tuple[int, int | None]:
    """How many documents exceed what would be a fair shard without them, and the size of the smallest."""
    alone, least = 0, None
    for (size,) in rows.select("size").orderBy(F.desc("size")).limit(shards).collect():
        if size * (shards - alone) <= total:
            break
        total -= size
        alone, least = alone + 1, size
    return alone, least


def _cut(rows: DataFrame, parts: dict[int, int], slack: float) -> DataFrame | None:
    """Where to cut each part in two: ``node``, ``dimension``, ``cut`` and the part that lies beyond.

    ``parts`` has the number of shards by part; a part is known by its first shard.
    """
    session, count = rows.sparkSession, len(rows.select("keys.*").columns)
    ends = [f(F.col(f"keys.k{i}")) for i in range(count) for f in (F.min, F.max)]
    open_, cuts = {}, []
    for node, weight, *keys in rows.groupBy("node").agg(F.sum("weight"), *ends).collect():
        if node in parts and weight:
            width = [(keys[2 * i + 1] >> _BITS) - (keys[2 * i] >> _BITS) for i in range(count)]
            widest = width.index(max(width))
            goal = weight * (parts[node] // 2) / parts[node]
            open_[node] = (widest, keys[2 * widest], keys[2 * widest + 1], 0, goal)
    while open_:
        asked = session.createDataFrame([(n, d, low, high, (high - low) // BARS + 1, float(goal - below)) for n, (d, low, high, below, goal) in open_.items()], "node int, dimension int, low long, high long, width long, missing double")
        key = F.element_at(F.array("keys.*"), F.col("dimension") + 1)
        inside = rows.join(F.broadcast(asked), "node").withColumn("key", key).where(F.col("key").between(F.col("low"), F.col("high")))
        bars = inside.groupBy("node", "missing", idiv(F.col("key") - F.col("low"), F.col("width")).alias("bar")).agg(F.sum("weight").alias("weight"), F.min("key").alias("first"), F.max("key").alias("last"))
        upto = bars.withColumn("upto", F.sum("weight").over(Window.partitionBy("node").orderBy("bar")))
        met = upto.where("upto >= missing").groupBy("node").agg(F.min(F.struct("bar", "weight", "first", "last", "upto")).alias("bar"))
        for node, (_, weight, first, last, upto_) in met.collect():
            dimension, _, _, below, goal = open_[node]
            before, after = below + upto_ - weight, below + upto_
            if first == last or weight <= slack:
                cuts.append((node, dimension, first if goal - before <= after - goal else last + 1, node + parts[node] // 2))
                del open_[node]
            else:
                open_[node] = (dimension, first, last, before, goal)
    return session.createDataFrame(cuts, "node int, dimension int, cut long, beyond int") if cuts else None


def _divided(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows on the far side of their part's cut move to the part beyond."""
    far = F.element_at(F.array("keys.*"), F.col("dimension") + 1) >= F.col("cut")
    moved = rows.join(F.broadcast(cuts), "node", "left").withColumn("node", F.when(far, F.col("beyond")).otherwise(F.col("node")))
    return moved.drop("dimension", "cut", "beyond")


def deal_out(docs: DataFrame, dimensions: Sequence[str] = ("lang", "source", "n_chars"), shards: int | None = None, target_bytes: int = 512 << 20, size: Column | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot``, the place within the shard without gaps, both from 0.

    ``size`` is what a document takes up, a positive number (default: its text's
    bytes and 16 more).  Without a number of ``shards``, there are as many as
    ``target_bytes`` require.  Rows alike in id, size and a dimension can't be parted along it.
    Columns named ``shard`` and ``slot`` are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16 if size is None else size
    tie = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), size), 64 - _BITS)
    keys = [F.shiftleft(p, _BITS).bitwiseOR(tie).alias(f"k{i}") for i, p in enumerate(_positions(docs, dimensions))]
    whole = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"), size.alias("size"), F.struct(*keys).alias("keys"), tie.alias("tie"))
    rows = stored(whole.select("size", "keys"))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, -(-total // target_bytes)) if shards is None else shards

    alone, least = _oversized(rows, total, shards)
    is_alone = F.col("size") >= least if alone else F.lit(False)
    # Oversized documents form a part of their own, in which each counts the same.
    start = F.when(is_alone, F.lit(shards - alone)).otherwise(F.lit(0))
    rows = rows.select("keys", start.alias("node"), F.when(is_alone, F.lit(1)).otherwise(F.col("size")).cast("long").alias("weight"))
    whole = whole.withColumn("node", start)
    parts = {0: shards - alone, shards - alone: alone}
    while parts := {node: n for node, n in parts.items() if n > 1}:
        cuts = _cut(rows, parts, SLACK * total / shards)
        if cuts is None:
            break
        rows, whole = stored(_divided(rows, cuts)), _divided(whole, cuts)
        parts = {k: v for node, n in parts.items() for k, v in ((node, n // 2), (node + n // 2, n - n // 2))}

    runs = count // (shards * NUMBERED) + 1
    placed = whole.withColumn("run", F.pmod(F.col("tie"), F.lit(runs)))
    per_run = placed.groupBy("node", "run").agg(F.count("*").alias("rows"))
    before = per_run.select("node", "run", (F.sum("rows").over(Window.partitionBy("node").orderBy("run")) - F.col("rows")).alias("before"))
    slot = F.row_number().over(Window.partitionBy("node", "run").orderBy("tie")) - 1
    numbered = placed.withColumn("slot", slot).join(before, ["node", "run"])
    return numbered.select("row.*", F.col("node").alias("shard"), (F.col("slot") + F.col("before")).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in the order of its slots."""
    dealt.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
