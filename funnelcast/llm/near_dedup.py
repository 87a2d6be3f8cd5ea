"""Join documents whose sets of word sequences have a high Jaccard similarity, exactly.

Most documents can't have a partner: too few of their word sequences stand in
any other document.  The rest are reduced to distinct sets and split into
candidate groups by their rarest sequences, so that similar sets always meet.
Sets that share a rare sequence but differ too much in size, or have too few
sequences left after it, can't be similar and don't hold a group together.
Within a group, a token-group matrix does the join: sets are partitioned around
leaders, the matrix says which sequences occur in the union of which
partition, and its sums bound how much a set can share with any member.  Only
partitions whose bound suffices are opened and compared set by set.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm import recurring
from funnelcast.llm.components import components
from funnelcast.llm.words import Words, mixed, sequence_hashes, window_starts
from funnelcast.session import fresh_dir, stored

#: Sequences that one task compares at a time, about; larger groups are split into parts and compared two parts at a time.
TASK = 4_000_000
COUNTS = (np.uint32, np.uint16)
SETS = "doc_id long, n_shingles long, digest binary, shingles binary, rare array<long>, reach array<long>"


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct sequences of ``n`` words, as ascending hashes, and the offsets of the rows.

    A-Z count as a-z.  A text of fewer words has one sequence, the whole text;
    one without words has none.
    """
    words = Words(texts, lower=True)
    hashes, count = words.hashes(), words.counts
    size = np.where(count >= n, count - n + 1, count > 0)
    bounds = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    is_short = np.repeat(count < n, size)
    out[~is_short] = sequence_hashes(hashes, n)[window_starts(words.bounds, n)]
    for k in range(1, n):
        rows = np.flatnonzero(count == k)
        if len(rows):
            out[bounds[rows]] = mixed(sequence_hashes(hashes, k)[words.bounds[rows]] + np.uint64(k))
    for a, b in pairwise(bounds.tolist()):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][size > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """Partition sets of ascending hashes so that linked ones are together; gives each set's first companion.

    Two sets are linked if ``100 * intersection >= percent * union``.
    """
    size = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    tokens = np.split(token, np.cumsum(size)[:-1])
    marked = np.zeros(int(token.max()) + 1, dtype=bool)
    parent = list(range(len(sets)))

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        """Which of the other sets are linked with one."""
        marked[tokens[one]] = True
        start = np.cumsum(size[others]) - size[others]
        both = np.add.reduceat(marked[np.concatenate([tokens[i] for i in others])].astype(np.int64), start)
        marked[tokens[one]] = False
        return 100 * both >= percent * (size[one] + size[others] - both)

    groups: list[np.ndarray] = []
    left = np.arange(len(sets))
    while len(left):
        close = similar(left[0], left)
        close[0] = True
        groups.append(left[close])
        for i in groups[-1].tolist():
            parent[i] = int(left[0])
        left = left[~close]
    if len(groups) == 1:
        return parent

    # The matrix: which groups have each token in their union, by token.
    g = len(groups)
    cells = np.unique(np.concatenate([np.concatenate([tokens[i] for i in members]) * g + k for k, members in enumerate(groups)]))
    column, first = cells % g, np.searchsorted(cells // g, np.arange(len(marked) + 1))
    for i in range(len(sets)):
        start, width = first[tokens[i]], first[tokens[i] + 1] - first[tokens[i]]
        at = np.repeat(start - (np.cumsum(width) - width), width) + np.arange(int(width.sum()))
        bound = np.bincount(column[at], minlength=g)
        for k in np.flatnonzero(100 * bound >= percent * size[i]).tolist():
            mine, other = _root(parent, i), _root(parent, int(groups[k][0]))
            if mine != other and similar(i, groups[k]).any():
                parent[max(mine, other)] = min(mine, other)
    return [_root(parent, i) for i in range(len(sets))]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Each set and its first companion, for sets dealt out by ``component_id`` and ``part``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        companion = linked([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)
        return pa.table({"a": ids, "b": ids[companion]})

    return sets.select("component_id", "part", "id", "shingles").groupBy("component_id", "part").applyInArrow(run, "a long, b long")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Groups that hold all links: ``id``, ``component_id``.  ``sets`` has ``id``, ``n``, ``rare`` and ``reach``.

    ``reach`` is the size up to which another set can be similar if the
    sequence is the first that both have.  Of two similar sets, the smaller one
    reaches beyond its own size.  So by ascending size, each set is tied to the one
    of farthest reach before it, if it lies within that; a set that only reaches
    smaller ones takes the place of its reach.  This holds together all sets within
    reach of each other, with one row per set and sequence.
    """
    rare = sets.select("id", "n", F.inline(F.arrays_zip("rare", "reach"))).withColumn("late", F.col("reach") < F.col("n"))
    before = Window.partitionBy("rare").orderBy(F.least("n", "reach"), "late", "id").rowsBetween(Window.unboundedPreceding, -1)
    tied = rare.withColumn("to", F.max(F.when(~F.col("late"), F.struct("reach", "id"))).over(before)).where("n <= to.reach")
    return components(tied.select(F.col("id").alias("a"), F.col("to.id").alias("b")))


def _joined(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the linked sets: ``id``, ``component_id``.  ``sets`` has ``id``, ``n``, ``shingles``, ``rare`` and ``reach``."""
    candidates = candidate_groups(sets)
    sized = candidates.join(sets.select("id", "n"), "id")
    weight = sized.groupBy("component_id").agg(F.sum("n").alias("total")).select("component_id", F.when(F.col("total") <= TASK, 1).otherwise(_parts("total")).alias("parts"))
    dealt = candidates.join(weight, "component_id").join(sets.select("id", "n", "shingles"), "id")
    # The first set of a group is in each of its parts and holds together what resembles it.
    once = dealt.withColumn("part", F.explode(F.when(F.col("id") == F.col("component_id"), _upto("parts")).otherwise(F.array(_part("parts")))))
    links = stored(_links(once, percent).where("a != b"))
    split = dealt.where("parts > 1")
    if split.isEmpty():
        return components(links)
    # Any other link across parts has an end that isn't held together with the first set yet.
    so_far = components(links).withColumnRenamed("component_id", "root")
    placed = split.drop("parts").join(so_far, "id", "left").withColumn("held", F.coalesce("root", "id") == F.col("component_id"))
    return components(links.union(_links(_paired(placed), percent).where("a != b")))


def _parts(total: str) -> Column:
    """Into how many parts to deal sets with so many sequences, so that one task can hold two parts."""
    return F.ceil(2 * F.col(total) / TASK)


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(parts))


def _upto(parts: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)


def _paired(placed: DataFrame) -> DataFrame:
    """Deal sets out so that each one that isn't ``held`` meets every other of its group, two parts to a task.

    Held and open sets make parts of their own.  An open part meets every held
    part and every other open part; held parts needn't meet.
    """
    total = [F.sum(F.when(F.col("held") == held, F.col("n"))).alias(name) for name, held in (("held_n", True), ("open_n", False))]
    parts = placed.groupBy("component_id").agg(*total).where("open_n > 0").select("component_id", _parts("held_n").alias("held_parts"), _parts("open_n").alias("open_parts"))
    own = F.when(F.col("held"), _part("held_parts")).otherwise(F.col("held_parts") + _part("open_parts"))
    numbered = placed.join(parts, "component_id").withColumn("own", own)
    others = F.when(F.col("held"), F.transform(_upto("open_parts"), lambda k: k + F.col("held_parts"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("held_parts") + F.col("open_parts") - 1), lambda k: k != F.col("own"))
    )
    met = numbered.withColumn("other", F.explode(others))
    return met.withColumn("part", F.least("own", "other") * (F.col("held_parts") + F.col("open_parts")) + F.greatest("own", "other"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word sequences have a Jaccard similarity of at least ``percent`` %.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links.  No link is missed
    and none is made below the threshold.  Documents without words are linked
    with nothing; of rows with a null id nothing is said.
    """
    blocked, bits = recurring.in_blocks(docs.where(docs[doc_id].isNotNull()), doc_id, text)

    def counts(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _ = shingle_sets(table["text"], words)
        hashes.sort()
        first = recurring.run_starts(hashes)
        documents = np.diff(np.append(first, len(hashes)))
        return recurring.packed(key[0].as_py(), hashes[first], np.minimum(documents, 65535).astype(np.uint16), bits, short=True)

    def sets(table: pa.Table, known: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "text"]).sort_by("doc_id")
        hashes, bounds = shingle_sets(table["text"], words)
        frequency = recurring.looked_up(recurring.short_keys(hashes, bits), *recurring.answers(known, COUNTS, short=True), 1)
        shared = np.concatenate([[0], np.cumsum(frequency > 1)])[bounds]
        size, shared = np.diff(bounds), np.diff(shared)
        needed = -(-percent * size // 100)
        digest, kept, rare, reach = ([None] * len(size) for _ in range(4))
        seen = set()
        for i in np.flatnonzero((size > 0) & (shared >= needed)).tolist():
            own, often = hashes[bounds[i] : bounds[i + 1]], frequency[bounds[i] : bounds[i + 1]]
            digest[i] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            if digest[i] in seen:
                continue
            seen.add(digest[i])
            kept[i] = own.tobytes()
            # Similar sets share one of their first sequences in any common order; the rarest come first here.
            order = np.lexsort((own, often))[: size[i] - needed[i] + 1]
            at = np.flatnonzero(often[order] > 1)
            rare[i] = own[order[at]].view(np.int64)
            # Two similar sets share percent / (100 + percent) of their summed sizes, all from their first common sequence on.
            reach[i] = np.minimum((100 + percent) * (size[i] - at) // percent - size[i], 100 * size[i] // percent)
        columns = [table["doc_id"], pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(kept, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(reach, pa.list_(pa.int64()))]
        return pa.table(dict(zip(("doc_id", "n_shingles", "digest", "shingles", "rare", "reach"), columns, strict=True)))

    by_block = blocked.groupBy("block")
    # Counts stop at 65,535, as in a single block.
    again = recurring.combined(by_block.applyInArrow(counts, "bucket int, block int, keys binary, values binary"), COUNTS, np.add, lambda total, own: total > 1)
    place = fresh_dir(docs.sparkSession, "shingles")
    by_block.cogroup(again.groupBy("block")).applyInArrow(sets, SETS).write.parquet(place)
    found = docs.sparkSession.read.parquet(place)

    # Of equal sets only the first goes on.
    whole = found.where("shingles is not null")
    first = whole.groupBy("digest").agg(F.min("doc_id").alias("id"))
    distinct = whole.join(first, (whole["doc_id"] == first["id"]) & (whole["digest"] == first["digest"])).select("id", F.col("n_shingles").alias("n"), "shingles", "rare", "reach")
    joined = _joined(distinct, percent)
    places = first.join(joined, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "digest").join(places, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
