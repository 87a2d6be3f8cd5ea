"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before it kept, as a table with the columns of
``documents``, and returns the same columns; the last one returns packed
sequences.  Null texts count as empty, and other columns may be null too.  A
repeated row stays beside the first one, as copies are told by different ids;
rows without an id take part, but are never dropped as a copy.  ``run`` stores every stage's result as Parquet in the shared
checkpoint folder, so a lost executor never sets a run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm import language, lines, near_dedup, packing, substrings
from funnelcast.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length that the texts have now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are clearly in one of the languages that labelled ones have."""
    model = language.learn(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    return language.identify(docs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents of which nothing is left."""
    out = lines.drop_shared_lines(docs).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    return _counted(out)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word sequences."""
    copies = near_dedup.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 13 words or more that an earlier document has too."""
    return _counted(substrings.drop_shared_passages(docs, keep=("lang", "source")).where("n_words > n_removed or n_removed = 0"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("shared passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{i}")
        docs = spark.read.parquet(f"{stored}/{i}")
    return docs
