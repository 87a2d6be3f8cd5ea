"""Find collocations: phrases whose words stand together more often than each on its own.

The documents are dealt out to shards, and each shard gets an FM-index over its
word ids, in both directions.  Every phrase is an interval of places that are
sorted by the words from there on.  The transform tells which word precedes
(or, in the other direction, follows) each place of an interval, so one step
extends all phrases of a length by all the words next to them, with counts.
As phrases are short, places need sorting only that deep.

A phrase can be rare in every shard and yet frequent overall, so shards first
send compact hashed counts of all their phrases.  Only those whose hash is frequent
in the sum are then sent as text and counted exactly.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm import recurring
from funnelcast.llm.words import Words, mixed, ranges, row_of, sequence_hashes, span_hashes, text_bytes
from funnelcast.session import stored

_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_ENDS & ~np.isin(np.arange(256), list(b" \t"))
#: Counts that matter are small, so hashed ones stop at 255.
COUNTS = (np.uint32, np.uint8)
#: Language of documents without one.
UNKNOWN = "und"
#: Parts that the phrases of a language are ranked in at first.
RUNS = 64
FOUND = "lang string, words int, phrase string, count long"


class Places:
    """The places of a text sorted by the words from there on, and the word on the other side of each.

    ``step`` is 1 to read on to the right, so that phrases grow to the left, and -1 for the opposite.
    """

    def __init__(self, words: np.ndarray, depth: int, step: int):
        key, reach = words.astype(np.uint64), 1
        while reach < depth:
            key = key << np.uint64(32) | np.roll(key, -step * reach)
            reach *= 2
            if reach < depth:
                key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        self.order = np.argsort(key)
        self.beside = np.roll(words, step)[self.order]

    @cached_property
    def extended(self) -> np.ndarray:
        """Where each place goes when it is extended by the word beside it."""
        out = np.empty_like(self.order)
        out[np.argsort(self.beside, kind="stable")] = np.arange(len(out))
        return out


class Phrases(NamedTuple):
    """Phrases of one length: their intervals among the places of both directions, and where each stands first or elsewhere."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray
    start: np.ndarray


class PhraseIndex:
    """FM-index in both directions over word ids; id 0 marks the ends of pieces and comes first."""

    def __init__(self, words: np.ndarray, longest: int):
        self.words, self.longest = words, longest
        self.sides = (Places(words, longest - 1, 1), Places(words, longest - 1, -1))

    def single(self) -> Phrases:
        """All words."""
        count = np.bincount(self.words)
        first = np.cumsum(count) - count
        return Phrases(first[1:], first[1:], count[1:], self.sides[0].order[first[1:]])

    def longer(self, of: Phrases, length: int) -> Phrases:
        """The phrases of ``length`` words that extend those given: to the right if even, to the left if odd."""
        grows_right = length % 2 == 0
        side = self.sides[grows_right]
        own, other = (of.right, of.left) if grows_right else (of.left, of.right)
        rows = ranges(own, of.count)
        key = np.repeat(np.arange(len(own), dtype=np.uint64) << np.uint64(32), of.count) | side.beside[rows].astype(np.uint64)
        order = np.argsort(key)
        key = key[order]
        every = recurring.run_starts(key)
        inside = (key[every] & np.uint64(0xFFFFFFFF)) > 0
        first, count = every[inside], np.diff(np.append(every, len(key)))[inside]
        parent = (key[first] >> np.uint64(32)).astype(np.int64)
        # Words that sort before the new one take up the other direction's interval first.
        other = other[parent] + first - (np.cumsum(of.count) - of.count)[parent]
        # The phrases two words longer are the next to grow in this direction.
        own = np.minimum.reduceat(side.extended[rows[order]], every)[inside] if length + 2 <= self.longest and len(every) else np.zeros(len(first), np.int64)
        start = side.order[rows[order[first]]] + (2 - length if grows_right else -1)
        return Phrases(other, own, count, start) if grows_right else Phrases(own, other, count, start)


class Shard:
    """The words of some documents as ids, with language and piece boundaries."""

    def __init__(self, table: pa.Table):
        self.text = words = Words(table["text"], lower=True, made_of=_IN_WORD)
        self.lang = pa.array(table["lang"].to_pylist(), pa.string()).fill_null(UNKNOWN).dictionary_encode()
        row = row_of(words.bounds)
        self.code = self.lang.indices.to_numpy(zero_copy_only=False)[row]
        # A piece ends where a mark or a new document comes before the next word.
        marks = np.cumsum(_ENDS[words.data], dtype=np.int32)
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (marks[words.start[1:]] != marks[words.end[:-1] - 1])
        self.place = np.arange(len(row)) + np.cumsum(new)
        data, offsets = text_bytes(self.lang.dictionary)
        languages = mixed(span_hashes(data, offsets[:-1], offsets[1:]) + np.uint64(1))
        known, ids = np.unique(mixed(words.hashes() ^ languages[self.code]), return_inverse=True)
        size = int(self.place[-1]) + 2 if len(row) else 1
        self.ids, self.hashes, self.word = np.zeros(size, np.uint32), np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.ids[self.place], self.hashes[self.place], self.word[self.place] = ids + 1, known[ids], np.arange(len(row))

    def texts(self, start: np.ndarray, length: int) -> pa.Array:
        """The phrases at some places, in lower case, with one space between words."""
        first = self.word[start]
        size = self.text.end - self.text.start + 1
        at = ranges(first, np.full(len(first), length))
        source = ranges(self.text.start[at], size[at])
        last = np.cumsum(size[at]) - 1
        data = self.text.data[np.minimum(source, len(self.text.data) - 1)]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        data[last] = 32
        ends = np.cumsum(size[at].reshape(-1, length).sum(axis=1))
        data = np.delete(data, ends - 1)
        offsets = np.concatenate([[0], ends - np.arange(1, len(ends) + 1)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Count the phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at spaces and tabs; A-Z count as a-z.  Every occurrence within a piece
    counts, overlaps and repeated rows included.  Null texts hold no words; the
    language ``und`` stands for null.  Returns ``lang``, ``words``, ``phrase`` and
    ``count``, and for each language a row without a phrase that counts all its words.
    """
    if not 2 <= longest or not 1 <= min_count <= 255:
        raise ValueError("phrases have at least 2 words and occur 1 to 255 times at least")
    blocked, bits = recurring.in_blocks(docs, doc_id, text, lang=lang)

    def counts(key: tuple, table: pa.Table) -> pa.Table:
        shard = Shard(table)
        index = PhraseIndex(shard.ids, longest)
        found = index.single()
        hashes, count = [], []
        for n in range(1, longest + 1):
            found = found if n == 1 else index.longer(found, n)
            hashes.append(sequence_hashes(shard.hashes, n)[found.start])
            count.append(np.minimum(found.count, 255).astype(np.uint8))
        every, count = np.concatenate(hashes), np.concatenate(count)
        order = np.argsort(every)
        return recurring.packed(key[0].as_py(), every[order], count[order], bits, short=True)

    def exact(table: pa.Table, known: pa.Table) -> pa.Table:
        shard = Shard(table)
        index = PhraseIndex(shard.ids, longest)
        frequent = recurring.answers(known, COUNTS, short=True)
        languages, total = shard.lang.dictionary, np.bincount(shard.code, minlength=len(shard.lang.dictionary))
        out = [_rows(languages, np.arange(len(total)), 0, pa.nulls(len(total), pa.string()), total)]
        found = index.single()
        for n in range(1, longest + 1):
            found = found if n == 1 else index.longer(found, n)
            keys = recurring.short_keys(sequence_hashes(shard.hashes, n)[found.start], bits)
            # What isn't frequent has no frequent extensions.
            found = Phrases(*(x[recurring.looked_up(keys, *frequent, 0) > 0] for x in found))
            if not len(found.start):
                break
            out.append(_rows(languages, shard.code[shard.word[found.start]], n, shard.texts(found.start, n), found.count))
        return pa.concat_tables(out)

    by_block = blocked.groupBy("block")
    often = recurring.combined(by_block.applyInArrow(counts, recurring.SENT), COUNTS, np.add, lambda total, own: total >= min_count)
    sent = by_block.cogroup(often.groupBy("block")).applyInArrow(exact, FOUND)
    summed = sent.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return summed.where((F.col("count") >= min_count) | F.col("phrase").isNull())


def _rows(languages: pa.Array, code: np.ndarray, words: int, phrases: pa.Array, count: np.ndarray) -> pa.Table:
    return pa.table({"lang": languages.take(pa.array(code)), "words": pa.array(np.full(len(code), words, np.int32)), "phrase": phrases, "count": pa.array(count.astype(np.int64))})


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, inside_percent: int = 50, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would let expect.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down; its worst cut
    counts, the first of equal ones.  Phrases are left out if a longer frequent
    one contains them and is at least ``inside_percent`` % as frequent.  Returns
    ``lang``, ``rank`` (from 1; more frequent ones first, then by text, where scores are
    equal), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    found = stored(frequent_phrases(docs, longest, min_count, doc_id, text, lang))
    phrases = found.where("words >= 2").withColumnRenamed("count", "a")
    first = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), F.call_function("substring_index", F.col("phrase"), F.lit(" "), k).alias("first")))
    cuts = phrases.select("lang", "phrase", "words", "a", F.inline(first)).withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    parts = found.where(F.col("words").between(1, longest - 1))
    left, right = (parts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    word = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice(word, i, n), " "))))
    inside = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    stays = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    kept = worst.join(inside, ["lang", "phrase"], "left").where(stays).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each of many runs come first, so that no task ranks all phrases of a language.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    in_run, best = Window.partitionBy("lang", "run").orderBy(*order), Window.partitionBy("lang").orderBy(*order)
    kept = kept.withColumn("run", F.pmod(F.xxhash64("phrase"), F.lit(RUNS))).withColumn("rank", F.row_number().over(in_run)).where(F.col("rank") <= top)
    total = found.where("phrase is null").select("lang", F.col("count").alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
