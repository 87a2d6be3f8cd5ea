"""Rank documents for text queries, with an index that is stratified by document length.

A term counts for less in a longer document, by a normaliser that takes few
values.  Documents are dealt out to shards of bounded size, and those of a
shard with the same normaliser form a stratum.  Postings lie together by
stratum, the highest term frequency first, so an impact is computed once per
frequency, and the first posting bounds what a term adds in a stratum.

A search adds up these bounds, visits the strata with the highest ones first,
and leaves out those that can't reach the best documents found by then.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm import recurring
from funnelcast.llm.recurring import run_starts
from funnelcast.llm.words import Words, ranges, row_of, slices
from funnelcast.session import fresh_dir, stored

_IN_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Query terms that are sent to all tasks at a time; further ones take another pass.
ASKED = 1_000_000
#: Weight of a document's length and of the frequency's saturation, in hundredths and thousandths.
LENGTH, SATURATION = 25, 1200
POSTINGS = "shard int, term long, documents long, places binary, times binary"


class LengthIndex(NamedTuple):
    """An index with the corpus statistics that its normalisers come from.

    ``postings`` has a row per shard and term: the places of its documents in the
    shard and how often each holds the term.  A row without a term holds the
    ids and normalisers of the shard's documents instead.
    """

    postings: DataFrame
    documents: int
    terms: int


def _terms(column: pa.ChunkedArray | pa.Array) -> Words:
    return Words(column, lower=True, made_of=_IN_TERM)


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``."""
    offsets = (np.append(first, len(values)) * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LengthIndex:
    """Index every term of every document; the index lies in the checkpoint folder.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII;
    only A-Z are lower-cased.  They are told apart by 64-bit hashes.  Null
    texts hold no terms.  Every row counts as a document, repeated ones too.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count = _terms(batch.column(0)).counts
            yield pa.RecordBatch.from_pydict({"documents": pa.array([int((count > 0).sum())], pa.int64()), "terms": pa.array([int(count.sum())], pa.int64())})

    counted = docs.select(docs[text].alias("text")).mapInArrow(lengths, "documents long, terms long")
    documents, terms = (int(x or 0) for x in counted.agg(F.sum("documents"), F.sum("terms")).first())

    def invert(key: tuple, table: pa.Table) -> pa.Table:
        words = _terms(table["text"])
        length = 100 - LENGTH + LENGTH * words.counts * documents // max(terms, 1)
        order = np.argsort(length, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        length, ids = length[order], table["doc_id"].take(pa.array(order)).fill_null(-1).to_numpy()
        known, term = np.unique(words.hashes(), return_inverse=True)
        both = np.sort(term.astype(np.uint64) << np.uint64(32) | place[row_of(words.bounds)].astype(np.uint64))
        first = run_starts(both)
        times = np.diff(np.append(first, len(both)))
        term, where = (both[first] >> np.uint64(32)).astype(np.int64), (both[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ranked = np.lexsort((-times, length[where], term))
        term, where, times = term[ranked], where[ranked], times[ranked]
        first = run_starts(term)
        found = [known.view(np.int64), np.diff(np.append(first, len(term))), _binary(where.astype(np.uint32), first), _binary(times.astype(np.uint32), first)]
        head = [pa.array([None], pa.int64()), [len(ids)], pa.array([ids.tobytes()]), pa.array([length.tobytes()])]
        parts = []
        for a, b, c, d in (head, found):
            parts.append(pa.table({"shard": pa.array([key[0].as_py()] * len(b), pa.int32()), "term": pa.array(a, pa.int64()), "documents": pa.array(b, pa.int64()), "places": c, "times": d}))
        return pa.concat_tables(parts)

    blocked, _ = recurring.in_blocks(docs, doc_id, text)
    path = fresh_dir(docs.sparkSession, "text-index")
    blocked.groupBy("block").applyInArrow(invert, POSTINGS).write.parquet(path)
    return LengthIndex(docs.sparkSession.read.parquet(path), documents, terms)


class Shard:
    """The postings that a set of queries needs from one shard, in cells of one term and stratum."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("term", "ascending")])  # null, the shard's documents, comes last
        places, times = table["places"].to_pylist(), table["times"].to_pylist()
        self.ids, length = np.frombuffer(places[-1], np.int64), np.frombuffer(times[-1], np.int64)
        self.terms = table["term"].slice(0, len(places) - 1).to_numpy()
        self.place = np.frombuffer(b"".join(places[:-1]), np.uint32).astype(np.int64)
        times = np.frombuffer(b"".join(times[:-1]), np.uint32).astype(np.int64)
        starts = run_starts(length)
        self.size = np.diff(np.append(starts, len(length)))
        stratum = np.repeat(np.arange(len(starts)), self.size)[self.place]
        term = np.repeat(np.arange(len(self.terms)), table["documents"].to_numpy()[:-1])
        cell = term * len(starts) + stratum
        # Equal frequencies of a cell lie together and share an impact.
        same = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (times[1:] != times[:-1]))) if len(cell) else np.zeros(0, np.int64)
        impact = 1_000_000_000 * times[same] // (1000 * times[same] + SATURATION // 100 * length[self.place[same]])
        self.impact = np.repeat(impact, np.diff(np.append(same, len(cell))))
        self.start = run_starts(cell)
        self.width = np.diff(np.append(self.start, len(cell)))
        self.stratum, self.highest = stratum[self.start], self.impact[self.start]
        self.cells = np.searchsorted(term[self.start], np.arange(len(self.terms) + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents by score and then id, and their scores."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        count = self.cells[at + 1] - self.cells[at]
        cells, weight = ranges(self.cells[at], count), np.repeat(weights, count)
        bound = np.zeros(len(self.size), np.int64)
        np.add.at(bound, self.stratum[cells], weight * self.highest[cells])
        score = np.zeros(len(self.ids), np.int64)

        def visit(strata: np.ndarray) -> None:
            chosen = strata[self.stratum[cells]]
            width = self.width[cells[chosen]]
            postings = ranges(self.start[cells[chosen]], width)
            np.add.at(score, self.place[postings], np.repeat(weight[chosen], width) * self.impact[postings])

        order = np.argsort(-bound)
        enough = int(np.searchsorted(np.cumsum(self.size[order]), 4 * top)) + 1
        early = np.zeros(len(bound), bool)
        early[order[:enough]] = True
        visit(early & (bound > 0))
        least = np.partition(score, -top)[-top] if len(score) >= top else 0
        visit(~early & (bound > 0) & (bound >= least))
        if len(score) > top:
            least = np.partition(score, -top)[-top]
        found = np.flatnonzero((score > 0) & (score >= least))
        found = found[np.lexsort((self.ids[found], -score[found]))[:top]]
        return self.ids[found], score[found]


def search(index: LengthIndex, queries: DataFrame, top: int = 20, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` documents for each query, among those with a score above 0.

    A term's weight is ``w = floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))``,
    and it adds ``w * (1000000000 * tf div (1000 * tf + 12 * m))`` each time the query
    holds it, where ``m`` is the document's normaliser, 75 and 25 times its
    length over the mean length.  Returns the query's id, ``rank`` (equal scores by
    ascending document id), ``doc_id`` and ``score``.  Texts with the same query id are
    one query.  Queries without known terms have no rows.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _terms(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row_of(words.bounds))), pa.array(words.hashes().view(np.int64))], names=["query", "term"])

    kind = queries.schema[query_id].dataType.simpleString()
    held = queries.select(F.col(query_id).alias("query"), F.col(text).alias("text")).mapInArrow(terms, f"query {kind}, term long")
    asked = stored(held.groupBy("query", "term").agg(F.count("*").alias("times")))
    passes = asked.count() // ASKED + 1
    found = None
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i)
        some = _search(index, part, kind, top)
        found = some if found is None else found.union(some)
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_id), "rank", "doc_id", "score")


def _search(index: LengthIndex, asked: DataFrame, kind: str, top: int) -> DataFrame:
    """Each shard's best documents for queries with a bounded number of terms."""
    needed = index.postings.join(F.broadcast(asked.select("term").distinct()), "term", "left_semi")
    frequency = needed.groupBy("term").agg(F.sum("documents").alias("df"))
    table = asked.join(frequency, "term").orderBy("query").toArrow()
    df = table["df"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64) * table["times"].to_numpy()
    if not table.num_rows:
        return asked.sparkSession.createDataFrame([], f"query {kind}, doc_id long, score long")
    code = pa.concat_arrays(table["query"].chunks).dictionary_encode(null_encoding="encode")
    first = run_starts(code.indices.to_numpy())
    told = asked.sparkSession.sparkContext.broadcast((code.dictionary, first, table["term"].to_numpy(), weight))

    def run(table: pa.Table) -> pa.Table:
        names, first, terms, weight = told.value
        shard = Shard(table)
        ids, scores = [], []
        for a, b in zip(first, np.append(first[1:], len(terms)), strict=True):
            best = shard.best(terms[a:b], weight[a:b], top)
            ids.append(best[0])
            scores.append(best[1])
        query = names.take(pa.array(np.repeat(np.arange(len(first)), [len(x) for x in ids])))
        return pa.table({"query": query, "doc_id": np.concatenate(ids), "score": np.concatenate(scores)})

    return needed.union(index.postings.where("term is null").select(needed.columns)).groupBy("shard").applyInArrow(run, f"query {kind}, doc_id long, score long")
