"""Each stage of the corpus pipeline, alone and in turn, over small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from funnelcast.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
VOCABULARY = {"en": "the and of with water house river people under garden", "fr": "le et des avec eau maison fleuve gens sous jardin été"}


def prose(seed, lang, n):
    rng = np.random.default_rng(seed)
    known = VOCABULARY[lang].split()
    return " ".join(w + "aeiou"[k] * (k % 2) for w, k in zip(rng.choice(known, n), rng.integers(0, 5, n), strict=True))


@pytest.fixture(scope="module")
def rows():
    out = [(i, prose(i, lang := ("en", "fr")[i % 2], 60 + i), lang, "s", 1) for i in range(30)]
    passage = prose(99, "en", 20)
    line = "All rights reserved by nobody"
    copy = prose(100, "en", 200)
    out += [(40, copy, "en", None, 1), (41, copy + " end", "en", "s", None), (42, copy, None, "s", 1)]
    out += [(50 + i, f"{prose(200 + i, 'en', 50)} {passage} {prose(300 + i, 'en', 50)}", "en", "s", 1) for i in range(2)]
    out += [(60 + i, f"{prose(400 + i, 'fr', 30)}\n{line}\n{prose(500 + i, 'fr', 30)}", "fr", "s", 1) for i in range(2)]
    return [*out, (70, None, None, None, None), (71, "", "en", "s", 0), (72, "12 34 ...", "en", "s", 9), (73, line, "en", "s", 9)]


def by_id(df):
    found = df.collect()
    assert df.columns == list(corpus_pipeline.COLUMNS)
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_language_keeps_clear_texts(spark, docs, rows):
    kept = by_id(STAGES["language"](spark, docs, ""))
    assert set(kept) >= {r[0] for r in rows if r[0] < 70}
    assert not {70, 71, 72} & set(kept)


def test_shared_lines_go_but_for_the_first(spark, docs, rows):
    kept = by_id(STAGES["shared lines"](spark, docs, ""))
    text = {r[0]: r[1] for r in rows}
    assert kept[60].text == text[60]
    assert kept[61].text == "\n".join(text[61].split("\n")[::2])
    assert kept[61].n_chars == len(kept[61].text)
    assert set(text) - set(kept) == {42, 73}  # the copy of another text, and the line alone
    assert all(kept[i].text == (text[i] or "") for i in kept if i != 61)


def test_near_copies_go(spark, docs, rows):
    assert {r[0] for r in rows} - set(by_id(STAGES["near copies"](spark, docs, ""))) == {41, 42}


def test_shared_passages_are_cut_out(spark, docs, rows):
    kept = by_id(STAGES["shared passages"](spark, docs, ""))
    text = {r[0]: r[1] for r in rows}
    assert kept[51].text == f"{prose(201, 'en', 50)} {prose(301, 'en', 50)}"
    assert (kept[51].lang, kept[51].source) == ("en", "s")
    assert kept[41].text == "end"
    assert all(kept[i].text == (text[i] or "") for i in (*range(30), 50, 60, 61, 70, 73))


def test_packing_holds_every_document(spark, docs, rows):
    assert {r.doc_id for r in STAGES["packing"](spark, docs, "").collect()} == {r[0] for r in rows}


def test_repeated_rows_and_missing_ids(spark, docs, rows):
    odd = docs.union(docs.where("doc_id in (3, 50)")).union(spark.createDataFrame([(None, prose(7, "fr", 67), "fr", None, 1), (None, None, None, None, None)], SCHEMA))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = [r.doc_id for r in stage(spark, odd, "").collect()]
        assert found.count(3) == 2, name
        assert None in found, name


def test_whole_run(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {51, 61} <= {r.doc_id for r in packed.collect()}
    assert not packed.where("doc_id in (42, 70, 71, 72, 73)").count()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert language.learn(spark.createDataFrame([], SCHEMA)).languages == []
