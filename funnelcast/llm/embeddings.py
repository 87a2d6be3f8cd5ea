"""Near-duplicate embeddings: every vector's neighbours above a cosine, counted and grouped.

Exact copies are grouped first.  The distinct vectors that may be compared are
dealt out to shards of bounded size, each with a small-world graph, and every
vector queries every shard.  A beam that holds nothing but neighbours is
widened, and very crowded places are scanned in full.  Each graph is audited
before it is used: vectors turned away from its own by just the wanted cosine
must be found from there.  Until they are, all its beams start wider; if they
never are, the shard is scanned in full.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.components import components
from funnelcast.llm.small_world import BATCH, Graph
from funnelcast.session import stored

#: Distinct vectors to a shard, at most about.
SHARD = 16_384
#: Narrowest and widest beams.
WIDTH, WIDEST = 8, 128
#: Queries that audit a graph, and the mean share of its neighbours that each must find.
AUDITED, RECALL = 512, 0.995
#: Room for rounding in single precision; what passes is verified in double precision.
SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at unit length, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _scan(queries: np.ndarray, shard: np.ndarray, least: float) -> list[np.ndarray]:
    return [np.flatnonzero(row >= least) for a in range(0, len(queries), BATCH) for row in queries[a : a + BATCH] @ shard.T]


def neighbours(queries: np.ndarray, shard: np.ndarray, graph: Graph, cosine: float, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of the shard at about ``cosine`` or more from each query, and which queries needed a full scan.

    Vectors have unit length and single precision.
    """
    least = cosine - SLACK
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    left = np.arange(len(queries))
    while len(left) and width <= WIDEST and width < len(shard):
        crowded = []
        for a in range(0, len(left), BATCH):
            part = left[a : a + BATCH]
            ids, score = graph.search(queries[part], width)
            near = score >= least
            for i, row, close in zip(part.tolist(), ids, near, strict=True):
                found[i] = row[close]
            crowded.append(part[near.all(axis=1)])
        left = np.concatenate(crowded)
        width *= 4
    for i, row in zip(left.tolist(), _scan(queries[left], shard, least), strict=True):
        found[i] = row
    return found, left


def audited_width(shard: np.ndarray, graph: Graph, cosine: float) -> int:
    """The narrowest beam with which a graph finds what it should; the size of the shard if none does."""
    rng = np.random.default_rng(len(shard))
    known = shard[rng.permutation(len(shard))[:AUDITED]]
    aside = rng.normal(size=known.shape).astype(np.float32)
    aside -= (aside * known).sum(axis=1, keepdims=True) * known
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    queries = cosine * known + np.float32(max(0.0, 1 - cosine**2) ** 0.5) * aside
    truth = _scan(queries, shard, cosine - SLACK)
    width = WIDTH
    while width <= WIDEST:
        found, scanned = neighbours(queries, shard, graph, cosine, width)
        judged = np.setdiff1d(np.arange(len(queries)), scanned).tolist()
        recall = [len(np.intersect1d(found[i], truth[i])) / len(truth[i]) for i in judged if len(truth[i])]
        if not recall or np.mean(recall) >= RECALL:
            return width
        width *= 2
    return len(shard)


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of the same ``label`` whose cosine is at least ``cosine``.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.  Links are
    verified in double precision, so none is below the threshold.  Exact copies
    are always linked; of other links, a few in a thousand may be missed in
    shards of more than a few hundred vectors.  Vectors that are null, empty or
    zero or hold null or non-finite values, and those without a label or id, are
    linked with nothing, as are vectors of different lengths.  A repeated row
    counts once; otherwise ids must be unique.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.countDistinct("vec_id").alias("copies"))
    distinct = stored(copies.withColumn("size", F.size("embedding")))
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = distinct.join(shards, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("shards")).cast("int"))
    kind = rows.schema["label"].dataType.simpleString()
    keys = ["label", "size", "shard"]
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    def build(table: pa.Table) -> pa.Table:
        ids, copies, exact = _arrays(table)
        single = exact.astype(np.float32)
        graph = Graph(single)
        packed = pickle.dumps((ids, copies, exact, graph, audited_width(single, graph, cosine)))
        return table.slice(0, 1).select([*keys, "shards"]).append_column("graph", pa.array([packed], pa.binary()))

    def query(table: pa.Table, shard: pa.Table) -> pa.Table:
        ids, _, exact = _arrays(table)
        there, copies, exact_there, graph, width = pickle.loads(shard["graph"][0].as_py())
        everyone = np.union1d(ids, there)
        here, other = np.searchsorted(everyone, ids), np.searchsorted(everyone, there)
        group = np.arange(len(everyone))
        count = np.zeros(len(everyone), dtype=np.int64)
        found, _ = neighbours(exact.astype(np.float32), exact_there.astype(np.float32), graph, cosine, width)
        for i, near in enumerate(found):
            near = near[(exact_there[near] @ exact[i] >= cosine) & (there[near] != ids[i])]
            count[here[i]] = copies[near].sum()
            roots = np.unique(group[np.append(other[near], here[i])])
            if len(roots) > 1:
                group[np.isin(group, roots)] = roots[0]
        return pa.table({"first_id": everyone, "n_links": count, "with_id": everyone[group]})

    graphs = dealt.withColumnRenamed("part", "shard").groupBy(*keys).applyInArrow(build, f"label {kind}, size int, shard int, shards int, graph binary")
    asked = dealt.withColumn("shard", every).groupBy(*keys, "part")
    found = stored(asked.cogroup(graphs.withColumn("part", every).groupBy(*keys, "part")).applyInArrow(query, "first_id long, n_links long, with_id long"))
    counts = found.groupBy("first_id").agg(F.sum("n_links").alias("others"))
    groups = components(found.select(F.col("first_id").alias("a"), F.col("with_id").alias("b"))).withColumnRenamed("id", "first_id")
    linked = distinct.join(counts, "first_id").join(groups, "first_id", "left")
    linked = linked.select("label", "embedding", (F.col("others") + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "first_id").alias("with_id"))
    known = F.col("vec_id").isNotNull()
    component = F.coalesce(F.when(known, F.col("with_id")), F.col("vec_id"))
    return rows.join(linked, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(known, F.col("links")), F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and unit vectors of a table, by id."""
    table = table.sort_by("first_id")
    flat = pa.concat_arrays([x.flatten() for x in table["embedding"].chunks]).to_numpy(zero_copy_only=False)
    return table["first_id"].to_numpy(), table["copies"].to_numpy(), unit(flat.reshape(table.num_rows, -1))
