"""Language identification: known words first, then ever shorter letter sequences.

A model holds, for each language, how often words and letter sequences of one
to four letters occur.  A known word scores by its log frequency in each
language; for any other word, the longest sequences of it that are known do.
A text's language is the one with the highest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm.words import Words, row_of, slices

UNKNOWN = "und"
#: Stands before letter sequences, so that they aren't taken for words.
MARK = "\0"
LONGEST = 4
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words whose scores a worker remembers.
REMEMBERED = 500_000
#: Parts that the labelled texts of a language are ranked in at first.
RUNS = 64
#: A score counts the evidence of this many words at most, so that it tells clear texts from mixed ones.
EVIDENCE = 20


class Model:
    """Log frequencies by language of words and letter sequences."""

    def __init__(self, languages: list[str], keys: list[str], counts: np.ndarray):
        """``counts`` has a row for each word or marked sequence and a column for each language."""
        self.languages = languages
        self._at = {k: i for i, k in enumerate(keys)}
        length = np.array([len(k) - 1 if k[:1] == MARK else 0 for k in keys], dtype=int)
        totals = np.stack([counts[length == n].sum(axis=0) for n in range(LONGEST + 1)])
        self._logs = np.log((counts + 0.5) / (totals[length] + 1))
        self._seen: dict[bytes, np.ndarray | None] = {}

    def _word(self, word: str) -> np.ndarray:
        found = self._at.get(word)
        if found is not None:
            return self._logs[found]
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            parts = [x for i in range(len(padded) - n + 1) if (x := self._at.get(MARK + padded[i : i + n])) is not None]
            if parts:
                return self._logs[parts].mean(axis=0)
        return np.zeros(len(self.languages))

    def forget(self) -> None:
        """Free the memory of remembered words."""
        self._seen.clear()

    def score(self, raw: bytes) -> np.ndarray | None:
        """Log frequency by language of a run of letters; None if no letter is in it."""
        if raw not in self._seen:
            if len(self._seen) >= REMEMBERED:
                self._seen.clear()
            words = WORD.findall(raw.decode("utf-8", errors="ignore").lower())
            self._seen[raw] = np.sum([self._word(w) for w in words], axis=0) if words else None
        return self._seen[raw]


def _word_counts(labelled: DataFrame) -> DataFrame:
    words = labelled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("key")).where("key != ''")
    return words.groupBy("lang", "key").agg(F.count("*").alias("n"))


def _sequences(word: Column, n: int) -> Column:
    """All sequences of ``n`` letters of a word with a space at each end, marked."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(MARK), F.substring(padded, i, F.lit(n))))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", per_language: int = 300) -> Model:
    """Fit a model on at most ``per_language`` labelled texts of each language.

    The sample is the texts whose ``order`` column has the smallest hashes, so
    it is the same on every run.  The model keeps every word and letter sequence
    of it.  Texts or labels that are null are left out; without any, every
    prediction is unknown.
    """
    known = labelled.where(labelled[lang].isNotNull() & labelled[text].isNotNull()).select(labelled[order].alias("id"), labelled[lang].alias("lang"), labelled[text].alias("text"))
    # The first of each of many runs are ranked first, so that no task ranks all texts of a language.
    known_ids = known.select("id", "lang").withColumn("run", F.pmod(F.xxhash64("id"), F.lit(RUNS)))
    order_ = (F.xxhash64("id"), F.col("id"))
    for keys in (("lang", "run"), ("lang",)):
        known_ids = known_ids.withColumn("_at", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_))).where(F.col("_at") <= per_language)
    counts = _word_counts(known.join(F.broadcast(known_ids.select("id").distinct()), "id")).cache()
    grams = counts.select("lang", "n", F.explode(F.concat(*[_sequences(F.col("key"), n) for n in range(1, LONGEST + 1)])).alias("key"))
    grams = grams.groupBy("lang", "key").agg(F.sum("n").alias("n"))
    found = [d.select("lang", "key", "n").collect() for d in (counts, grams)]
    counts.unpersist()

    rows = [r for part in found for r in part]
    languages = sorted({r["lang"] for r in rows})
    at = {x: i for i, x in enumerate(languages)}
    keys = {k: i for i, k in enumerate(dict.fromkeys(r["key"] for r in rows))}
    table = np.zeros((len(keys), len(languages)))
    for r in rows:
        table[keys[r["key"]], at[r["lang"]]] = r["n"]
    return Model(languages, list(keys), table)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row; other columns stay.

    The prediction depends on the text alone.  It is ``und`` with a score of 0
    if the text is null or has no letter.  Equal sums go to the language that
    comes first in the alphabet.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text):
            names, scores = predict(model, batch.column(kept.index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])
        model.forget()

    rows = docs.select(*[docs[c] for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    words = Words(texts, lower=True, letters=True)
    n = len(texts)
    if not len(words.start) or not model.languages:
        return [UNKNOWN] * n, np.zeros(n)
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    found = [model.score(raw[a:b]) for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
    lettered = np.array([x is not None for x in found])
    nothing = np.zeros(len(model.languages))
    by_word = np.array([nothing if x is None else x for x in found])
    row = row_of(words.bounds)
    count = np.bincount(row, lettered[which], n)
    total = np.stack([np.bincount(row, by_word[which, k], n) for k in range(len(model.languages))], axis=1)
    evidence = total / np.maximum(count, 1)[:, None] * np.minimum(count, EVIDENCE)[:, None]
    share = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = total.argmax(axis=1)
    names = [model.languages[b] if c else UNKNOWN for b, c in zip(best.tolist(), count.tolist(), strict=True)]
    return names, np.where(count > 0, share[np.arange(n), best], 0.0)
