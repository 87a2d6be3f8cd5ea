"""The jobs over a tables folder, every result column included, against plain versions over the odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm import queries

BLANKS = "[\x20\x09-\x0d]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def groups(links):
    """The smallest id reachable from each id."""
    root = {i: i for i in links}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, others in links.items():
        for j in others:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in links}


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def results(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_exact_copies(spark, odd, texts):
    same = defaultdict(list)
    plain = {i: re.sub(BLANKS, " ", t or "") for i, t in texts.items()}
    for i, t in plain.items():
        same[t].append(i)
    found = queries.exact_copies(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert results(found) == {i: (min(same[t]), len(same[t]), i == min(same[t]), sha(t)) for i, t in plain.items()}


def test_languages(spark, odd, texts):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang").collect()}
    found = results(queries.languages(spark, odd))
    assert {i: r[0] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert {i for i, r in found.items() if r[1] == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t or "")}
    judged = [known[i] == lang for i, (held_out, lang, _) in found.items() if held_out and known[i] and lang != "und"]
    assert sum(judged) >= 0.98 * len(judged) > 100
    assert all(0 <= score <= 1 for *_, score in found.values())


def test_similar_documents(spark, odd, texts):
    sets, holders = {}, defaultdict(set)
    for i, t in texts.items():
        w = words(lower(t or ""))
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
        for s in sets[i]:
            holders[s].add(i)
    links = {}
    for i, own in sets.items():
        near = {j for s in own for j in holders[s] if j < i}
        links[i] = [j for j in near if 100 * len(own & sets[j]) >= 90 * len(own | sets[j])]
    component = groups(links)
    assert results(queries.similar_documents(spark, odd)) == {i: (len(s), component[i]) for i, s in sets.items()}


def test_token_round_trip(spark, odd, texts, tokenizer):
    expected = {}
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    assert results(queries.token_round_trip(spark, odd).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")) == expected


def test_url_verdicts(spark, odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    found = queries.url_verdicts(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(urls)
    ruled = set()
    for page, host, path, rule, verdict in found:
        rest = (urls[page] or "").partition("://")[2]
        name = re.match("[^/?#]*", rest)[0]
        assert (host, path) == (lower(name), re.match("[^?#]*", rest[len(name) :])[0])
        fits = [(h + p, v) for v, h, p in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected = max(fits, key=lambda x: len(x[0]), default=(None, verdict))
        assert (rule, verdict) == expected and verdict in ("allow", "block")
        ruled.add(rule)
    assert len(ruled) > 3


def test_shared_passages(spark, odd, texts):
    split, first = {i: words(t) for i, t in texts.items()}, {}
    for i, w in split.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    expected = {}
    for i, w in split.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        expected[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert results(queries.shared_passages(spark, odd)) == expected


def test_shared_lines(spark, odd, texts):
    holders = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in texts.items()}

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    expected = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert results(queries.shared_lines(spark, odd)) == expected


def test_packed_sequences(spark, odd, texts, tokenizer):
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, odd).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    for spans in (*pieces.values(), *windows.values()):
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(x) for i, x in ids.items()}
    filled = [sum(n for _, n in w) for w in windows.values()]
    assert max(filled) <= 1024 and sum(filled) >= 0.97 * 1024 * len(filled)


@pytest.fixture
def near_copied(spark, sf001, tmp_path) -> str:
    """The given embeddings with exact and near copies of some, which are made up for the test, as the tables hold none."""
    given = spark.read.parquet(f"{sf001}/embeddings.parquet")
    moved = F.transform("embedding", lambda x, i: (x + 0.015 * F.sin(i * F.col("vec_id"))).cast("float"))
    near = given.where("vec_id % 3 = 0").select((F.col("vec_id") + 100_000).alias("vec_id"), moved.alias("embedding"), "label")
    exact = given.where("vec_id % 5 = 0").select((F.col("vec_id") + 200_000).alias("vec_id"), "embedding", "label")
    given.select(*near.columns).union(near).union(exact).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("scale", ["odd", "near_copied"])
def test_similar_embeddings(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    unit = {}
    for i, label, v in rows:
        usable = label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
        unit[i] = (label, np.array(v, float) / np.linalg.norm(np.array(v, float))) if usable else None
    links = {i: [] for i in unit}
    by_label = defaultdict(list)
    for i, x in unit.items():
        if x:
            by_label[x[0], len(x[1])].append(i)
    for ids in by_label.values():
        cosine = np.stack([unit[i][1] for i in ids]) @ np.stack([unit[i][1] for i in ids]).T
        for a, b in zip(*np.nonzero(cosine >= 0.98), strict=True):
            if a != b:
                links[ids[a]].append(ids[b])
    component = groups(links)
    expected = {i: (len(near), component[i], component[i] == i) for i, near in links.items()}
    assert results(queries.similar_embeddings(spark, folder).select("vec_id", "n_links", "component_id", "kept")) == expected
    assert any(links.values()) or scale == "odd"


def test_quality_sample(spark, odd):
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    kept = {r.doc_id: r.kept for r in queries.quality_sample(spark, odd).collect()}

    def share(*wanted):
        of = [kept[i] for i, x in labels.items() if x == wanted and i in kept]
        return sum(of) / len(of)

    assert share(1, 0) > 0.8 > 0.3 > share(0, 0)
