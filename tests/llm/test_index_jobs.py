"""Ranked search, collocations and shards against brute-force versions, over small rows made up for these tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcast.llm import phrases, queries, recurring, search, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, term string, block int"  # some names that operators use themselves


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    word = ["the", "of", "Été", "x1", "new", "york", "times", *(f"w{i}" for i in range(30))]
    out = []
    for i in range(90):
        own = [str(w) for w in rng.choice(word, int(rng.integers(1, 90)))]
        if i % 2:
            own.insert(len(own) // 2, "New York  Times")
        out.append((". " if i % 5 else "\n").join([" ".join(own[:20]), " ".join(own[20:])]))
    out += [None, "", " \t\n", "...", "a b a b a b " * 2000, "one", "ONE", out[0], out[0], "y" * 300_000, "\x00 é e", "of the\tof the"]
    return [(i, t, ("en", "fr", "und", None)[i % 4], "hot" if i % 3 else None, len(t or ""), "s", "t", 1) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ranking(texts, items, top):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    held = [(i, Counter(term.findall(lower(t)))) for i, t, *_ in texts]
    documents, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in term.findall(lower(text)) if w in c)
            if score:
                found.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("block", "asked"), [(8 << 20, 1_000_000), (3000, 1_000_000), (3000, 10)])
def test_search(spark, docs, texts, monkeypatch, block, asked):
    monkeypatch.setattr(recurring, "BLOCK", block)
    monkeypatch.setattr(search, "ASKED", asked)
    items = [("a", "New York: the Times, times!"), ("b", "w1 w2 w3 w4 of"), ("c", "nowhere"), ("d", None), ("e", "ÉTÉ été"), ("f", "y" * 300_000)]
    found = search.search(search.build_index(docs), spark.createDataFrame(items, "item_id string, text string"), top=7)
    assert sorted(tuple(r) for r in found.collect()) == ranking(texts, items, 7)


def test_search_without_rows(spark, docs, nothing):
    items = nothing.select(F.col("doc_id").alias("item_id"), "text")
    assert search.search(search.build_index(docs), items).count() == 0
    some = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.search(search.build_index(nothing), some).count() == 0


def counted(texts, longest):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in texts:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return count, total


def expected_collocations(texts, longest, least, top):
    out = []
    found, total = counted(texts, longest)
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i : i + n]] = max(covered[p[i : i + n]], a)
        ranked = []
        for p, a in often.items():
            if p not in covered or 100 * covered[p] < 50 * a:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("block", "longest", "top"), [(8 << 20, 3, 2000), (3000, 3, 12), (3000, 5, 2000)])
def test_collocations(docs, texts, monkeypatch, block, longest, top):
    monkeypatch.setattr(recurring, "BLOCK", block)
    found = phrases.collocations(docs, longest=longest, top=top)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(texts, longest, 10, top)


def test_collocations_without_rows(nothing):
    assert phrases.collocations(nothing).count() == 0


def test_shards(docs, texts):
    rows = shards.deal_out(docs, shards=6).collect()
    assert sorted(r.doc_id for r in rows) == [t[0] for t in texts]
    assert {r.doc_id: r.text for r in rows} == {t[0]: t[1] for t in texts}
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(6))
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    size = {s: sum(len((r.text or "").encode()) + 16 for r in part) for s, part in by_shard.items()}
    alone = [s for s, part in by_shard.items() if len(part) == 1]
    assert len(alone) == 2  # the two very long texts
    rest = [n for s, n in size.items() if s not in alone]
    assert max(rest) - min(rest) <= 1200  # the longest of the other texts


def test_shards_follow_the_target_and_the_widest_dimension(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'x' text", "if(id < 3000, 'hot', 'cold') source", "id % 2 n_chars")
    dealt = shards.deal_out(docs, dimensions=("source", "n_chars"), target_bytes=17_000)
    found = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("source").alias("sources"), F.countDistinct("n_chars").alias("kinds")).collect()
    assert len(found) == 4
    assert all(990 <= r.n <= 1010 for r in found)
    assert all(r.kinds == 1 for r in found)


def test_shards_of_few_or_no_rows(docs, nothing, scratch):
    assert shards.deal_out(nothing, shards=5).count() == 0
    few = docs.limit(3)
    dealt = shards.deal_out(few, shards=40)
    assert {(r.slot, r.n) for r in dealt.groupBy("shard").agg(F.max("slot").alias("slot"), F.count("*").alias("n")).collect()} <= {(0, 1), (1, 2), (2, 3)}
    shards.write_shards(dealt, f"{scratch}/shards")
    assert docs.sparkSession.read.parquet(f"{scratch}/shards").count() == 3


def test_repeated_rows(spark, docs, nothing):
    twice = docs.limit(20).union(docs.limit(20))
    assert shards.deal_out(twice, shards=3).count() == 40
    with_null = spark.createDataFrame([(None, "the of", None, None, None, None, None, None)] * 12, SCHEMA)
    assert shards.deal_out(with_null, shards=2).count() == 12
    assert {(r.lang, r.phrase, r.a) for r in phrases.collocations(with_null).collect()} == {("und", "the of", 12)}


def test_registered_jobs(odd, spark):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    assert sorted(tuple(r) for r in queries.benchmark_search(spark, odd).collect()) == ranking(docs, items, 20)
    assert sorted(tuple(r) for r in queries.collocations(spark, odd).collect()) == expected_collocations(docs, 3, 10, 2000)
    sizes = Counter()
    for r in queries.even_shards(spark, odd).collect():
        sizes[r.shard] += r["size"]
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) - min(sizes.values()) < max(len((t or "").encode()) for _, t, _ in docs)
