"""Each text operator against a brute-force version, over small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm import bpe, embeddings, exact_dedup, fuse_filter, language, lines, near_dedup, packing, recurring, resampling, small_world, substrings, url_filter

BLANK = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, digest string, block int"  # two names that operators use themselves


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    word = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(word, 20))
    out = []
    for i in range(60):
        own = " ".join(rng.choice(word, int(rng.integers(1, 120))))
        out.append(own if i % 3 else f"{own}\n{passage}\nA line that many share\n{own[:40]}")
    long = " ".join(rng.choice(word, 300))
    out += [long, long + " end", long.upper(), long.replace(" ", "  "), long, None, "", "  \n ", "one", "ONE", "one two", "é <|endoftext|> 's\t\n\n x", "x" * 5000, "same\nsame\n\nsame"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "d", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def test_exact_copies(docs, texts, nothing):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[BLANK.sub(" ", t or "")].append(i)
    got = rows(exact_dedup.deduplicate(docs.where("doc_id < 62"), docs.where("doc_id >= 62")))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert exact_dedup.deduplicate(nothing, nothing).count() == 0


@pytest.mark.parametrize("size", [0, 1, 3, 5000])
def test_fuse_filter_finds_all_its_keys(size):
    keys, others = np.split(np.random.default_rng(0).integers(0, 2**63, size + 20_000, dtype=np.uint64), [size])
    table = fuse_filter.build(keys)
    assert fuse_filter.contains(table, keys).all()
    assert fuse_filter.contains(table, others).mean() < 0.01


def test_shared_lines(docs, texts, nothing):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = rows(lines.drop_shared_lines(docs))
    for i, t in texts.items():
        all_ = (t or "").split("\n")
        kept = [x for x in all_ if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].digest) == ("\n".join(kept), len(all_), len(all_) - len(kept), "d")
    assert lines.drop_shared_lines(nothing).count() == 0


def test_shared_lines_with_any_column_names(spark):
    docs = spark.createDataFrame([(i, "same old line\nown", "x", "y", 1) for i in range(3)], "doc_id long, text string, _id string, dropped string, n_lines int")
    found = lines.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "_id", "dropped", "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in found.collect()) == [(0, "same old line\nown", "x", "y", 2, 0), (1, "own", "x", "y", 2, 1), (2, "own", "x", "y", 2, 1)]


@pytest.mark.parametrize("block", [8 << 20, 500])
def test_shared_passages(docs, texts, nothing, monkeypatch, block):
    monkeypatch.setattr(recurring, "BLOCK", block)
    words = {i: [w for w in BLANK.split(t or "") if w] for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = rows(substrings.drop_shared_passages(docs))
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text.split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or got[i].text == (texts[i] or "")
    assert substrings.drop_shared_passages(nothing).count() == 0


@pytest.mark.parametrize("more", [1, 2])
def test_counts_stop_at_the_largest_value(spark, more):
    key = np.array([7], np.uint32).tobytes()
    sent = spark.createDataFrame([(0, block, key, np.array([n], np.uint16).tobytes()) for block, n in enumerate((65535, more))], recurring.SENT)
    told = recurring.combined(sent, near_dedup.COUNTS, np.add, lambda total, own: total > 1).collect()
    assert [(r.keys, np.frombuffer(r["values"], np.uint16).tolist()) for r in sorted(told, key=lambda r: r.block)] == [(key, [65535])] * 2


@pytest.mark.parametrize(("n", "percent", "task"), [(3, 90, 4_000_000), (5, 80, 200)])
def test_similar_documents(docs, texts, nothing, monkeypatch, n, percent, task):
    monkeypatch.setattr(near_dedup, "TASK", task)
    sets = {}
    for i, t in texts.items():
        w = [x for x in BLANK.split((t or "").translate({c: c + 32 for c in range(65, 91)})) if x]
        sets[i] = {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = rows(near_dedup.similar_documents(docs, words=n, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.similar_documents(nothing).count() == 0


def test_no_task_compares_more_than_its_share_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TASK", 1000)
    held, compare = [], near_dedup._links

    def watched(sets, percent):
        held.extend(r.n for r in sets.groupBy("component_id", "part").agg((F.sum(F.length("shingles")) / 8).alias("n")).collect())
        return compare(sets, percent)

    monkeypatch.setattr(near_dedup, "_links", watched)
    # Neighbours in a chain share three of four passages: one group of candidates, but no similar ones besides the copies.
    passage = [" ".join(f"p{i}w{j}" for j in range(10)) for i in range(200)]
    chain = [" ".join(passage[(i + k) % 200] for k in range(4)) for i in range(200)]
    data = list(enumerate(chain)) + [(1000 + i, chain[i] + " end") for i in range(0, 200, 5)]
    got = rows(near_dedup.similar_documents(spark.createDataFrame(data, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == {i: i % 1000 for i, _ in data}
    assert max(held) < 2 * near_dedup.TASK < sum(r.n_shingles for r in got.values()) / 3


def test_candidate_groups_hold_all_pairs_within_reach_and_no_others(spark):
    """The sets are made up: each has a size, and sequences with the size that they reach."""
    rng = random.Random(8)
    sets = []
    for i in range(150):
        n = rng.randrange(20, 200)
        rare = rng.sample(range(60), 2)
        sets.append((i, n, rare, [n + rng.randrange(-n // 20, n // 10) for _ in rare]))
    parent = list(range(len(sets)))
    for a, n, rare, reach in sets:
        for b, m, others, far in sets:
            if any(t == u and m <= x and n <= y for t, x in zip(rare, reach, strict=True) for u, y in zip(others, far, strict=True)):
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = [new if p == old else p for p in parent]
    found = near_dedup.candidate_groups(spark.createDataFrame(sets, "id long, n long, rare array<long>, reach array<long>")).collect()
    assert {r.id: r.component_id for r in found} == {i: p for i, p in enumerate(parent) if parent.count(p) > 1}
    assert len(set(parent)) > 20


def test_tokens_are_those_of_the_tokenizers_library(docs, texts):
    source = bpe.tokenizer_json()
    known = Tokenizer.from_str(source)
    want = [known.encode(t or "", add_special_tokens=False).ids for t in texts.values()]
    for kind in (bpe.Codec, bpe.CompiledCodec):
        ids, bounds = bpe.codec(source, kind).encode(pa.array(texts.values()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == want
    got = rows(bpe.encode_documents(docs, ids=True))
    assert [got[i].token_ids for i in texts] == want
    assert [bpe.codec(source).decode(np.array(x, dtype=int)) for x in want] == [t or "" for t in texts.values()]


def test_packing_holds_every_token_once(docs, texts, nothing):
    codec = bpe.codec(bpe.tokenizer_json())
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.coalesce(1), capacity=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        used[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        joined = []
        for start, ids in sorted(pieces[i]):
            assert start == len(joined)
            joined += ids
        assert joined == [*codec.encode(pa.array([t], pa.string()))[0].tolist(), 0]
    for spans in used.values():
        assert [o for o, _ in sorted(spans)] == [sum(n for _, n in sorted(spans)[:k]) for k in range(len(spans))]
    total = [sum(n for _, n in s) for s in used.values()]
    assert max(total) <= 64 and 64 * len(total) - sum(total) < 64
    assert packing.pack(nothing).count() == 0


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.15, 0.2, 0.3)] + [centres[:1] + rng.normal(size=(90, 16)) * 0.05])
    data = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    data += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    got = rows(embeddings.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")), "vec_id")
    unit = vectors.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 40 % 2
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    counts = np.array([got[i].n_links for i in range(len(unit))])
    assert (counts == links.sum(1)).all()
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1006), 2000])


def test_no_copy_is_missed_among_many_unrelated_embeddings(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 64))
    vectors = np.concatenate([vectors, vectors[:300]])
    data = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = rows(embeddings.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")), "vec_id")
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (int(i % 6000 < 300), i % 6000) for i in range(6300)}


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_are_linked_as_when_all_are_compared(percent):
    rng = np.random.default_rng(percent)
    for _ in range(30):
        families = [rng.integers(0, 300, rng.integers(1, 40)) for _ in range(6)]
        sets = []
        for _ in range(60):
            one = rng.permutation(families[rng.integers(6)])
            changed = rng.integers(0, len(one) // 4 + 2)
            one[:changed] = rng.integers(0, 300, len(one[:changed]))
            sets.append(np.unique(one).astype(np.uint64))
        group = list(range(60))
        for a in range(60):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    old, new = sorted((group[a], group[b]), reverse=True)
                    group = [new if g == old else g for g in group]
        assert near_dedup.linked(sets, percent) == group


def test_graph_finds_neighbours_in_crowded_and_lonely_places():
    rng = np.random.default_rng(7)
    lonely = rng.normal(size=(4000, 32))
    crowd = rng.normal(size=(1, 32)) + rng.normal(size=(2000, 32)) * 0.05  # near copies of one vector, a third of all
    family = np.repeat(rng.normal(size=(50, 32)), 20, axis=0) + rng.normal(size=(1000, 32)) * 0.1
    shard = embeddings.unit(np.concatenate([lonely, crowd, family])).astype(np.float32)
    graph = small_world.Graph(shard)
    width = embeddings.audited_width(shard, graph, 0.98)
    assert width <= embeddings.WIDEST
    found, _ = embeddings.neighbours(shard, shard, graph, 0.98, width)
    for part in (slice(0, 4000), slice(4000, 6000), slice(6000, 7000)):
        true = [np.flatnonzero(row >= 0.98) for row in shard[part] @ shard.T]
        assert np.mean([len(np.intersect1d(a, b)) / len(b) for a, b in zip(found[part], true, strict=True)]) >= 0.99


def test_shard_whose_graph_finds_too_little_is_scanned():
    shard = embeddings.unit(np.random.default_rng(2).normal(size=(1000, 16))).astype(np.float32)
    graph = small_world.Graph(shard)
    graph.layers = [(begin * 0, links) for begin, links in graph.layers]  # a graph without links
    width = embeddings.audited_width(shard, graph, 0.98)
    assert width == 1000
    found, scanned = embeddings.neighbours(shard, shard, graph, 0.98, width)
    assert len(scanned) == 1000 and all(i in near for i, near in enumerate(found))


def test_language(spark):
    train = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5)]
    model = language.learn(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    asked = {"the dog": "en", "LE CHIEN!": "fr", "chiens": "fr", "12 34 ²": "und", None: "und", "": "und"}
    got = language.identify(spark.createDataFrame([(t, "x") for t in asked], "text string, score string"), model).collect()
    assert {r.text: r.lang_pred for r in got} == asked
    assert all(0 <= r.score <= 1 for r in got)


def test_resampling(spark):
    good, bad = "a calm and useful page of text", "$$$ buy %%% now &&&"
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(200)] + [(200, None), (201, "")], "doc_id long, text string")
    weighted = resampling.weigh(docs, docs.where("doc_id in (1, 3, 5)"))
    kept = resampling.resample(weighted, 0.25, sharpness=100.0).where("kept").collect()
    assert len(kept) == round(202 * 0.25) and all(r.doc_id % 2 for r in kept)
    values = spark.createDataFrame([(float(x),) for x in [*range(500), 7, 7, 499]], "v double")
    assert [resampling.nth_largest(values, "v", n) for n in (1, 2, 3, 503)] == [499.0, 499.0, 498.0, 0.0]


def test_urls(spark):
    hosts = [f"spam{i}.bad.test" for i in range(3)] + [f"h{i}.good.test" for i in range(3)]
    data = [(k, f"http://{h}/p?x#y") for k, h in enumerate(hosts * 40)]
    extra = [(9000, "https://WWW.Good.test/en/1?q"), (9001, None), (9002, "no scheme"), (9003, "http://new.bad.test")]
    pages = spark.createDataFrame(data + extra, "page_id long, url string")
    outcomes = spark.createDataFrame([(k, "bad" in u) for k, u in data], "page_id long, bad boolean")
    got = rows(url_filter.judge(pages, outcomes, [("allow", "test", "/en/"), ("block", "good.test", "/en/1")]), "page_id")
    assert Counter((r.host.split(".")[1], r.verdict) for k, r in got.items() if k < 9000) == {("bad", "block"): 120, ("good", "allow"): 120}
    assert (got[9000].host, got[9000].path, got[9000].rule, got[9000].verdict) == ("www.good.test", "/en/1", "good.test/en/1", "block")
    assert [(got[k].host, got[k].path, got[k].rule) for k in (9001, 9002)] == [("", "", None)] * 2
