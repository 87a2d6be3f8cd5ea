"""Jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm import bpe, embeddings, exact_dedup, language, lines, near_dedup, packing, phrases, resampling, search, shards, substrings, url_filter
from funnelcast.session import fresh_dir

#: Verdict, host and start of path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text? The one with the smallest id stays.

    The half of the documents with the smaller ids takes the part of the stored
    snapshot, the other half that of a new delivery.
    """
    docs = table(spark, folder, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    old = F.col("doc_id") <= F.lit(middle)
    return exact_dedup.deduplicate(docs.where(old), docs.where(~F.coalesce(old, F.lit(False))))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; hashes of ids and text tell whether another encoder agrees."""
    return bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has too, as counts and a hash of what is left."""
    out = lines.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token of the documents lies in training sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a third of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def quality_sample(spark: SparkSession, folder: str, targets: int = 20_000) -> DataFrame:
    """Which documents to train on: a sample weighted by likeness to those labelled good.

    The target model is fitted on at most ``targets`` good documents, those
    with the smallest hashes of their ids.  The share of all documents that is
    kept is the share of good ones among the labelled.
    """
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0]
    chosen = labels.where(good).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(targets)
    weighted = resampling.weigh(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    stored = fresh_dir(spark, "weights")
    weighted.write.parquet(stored)
    return resampling.resample(spark.read.parquet(stored), 1.0 if share is None else share, sharpness=500.0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by fixed rules or by what is known of its host.

    A page counts as bad when the label with its id says that it is of low quality or toxic.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_filter.judge(table(spark, folder, "pages"), outcomes, URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences with another member."""
    return near_dedup.similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words that an earlier one has too, as counts and a hash of what is left."""
    out = substrings.drop_shared_passages(table(spark, folder, "documents"))
    words = F.btrim(exact_dedup.normalised(F.col("text")), F.lit(" "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label that have a cosine of 0.98 or more to another member."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def even_shards(spark: SparkSession, folder: str, count: int = 40) -> DataFrame:
    """Shards of nearly equal bytes for training, similar documents together.

    Only metadata is dealt out here; ``grown_shard`` is for laws by which adding a shard moves few documents.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = table(spark, folder, "documents")
    facts = docs.select("doc_id", "lang", "source", "n_chars", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = shards.deal_out(facts, shards=count, size=F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, to look for leaked test questions."""
    return search.search(search.build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed phrases of each language, as candidates for a tokenizer or a glossary."""
    return phrases.collocations(table(spark, folder, "documents"))
