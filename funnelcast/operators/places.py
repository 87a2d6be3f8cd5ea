"""One name for the many spellings of a place."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
BLANKS = re.compile("[\t-\r \x85\xa0  -     　]+")


def tidy(text: str) -> str:
    """Compose accents, drop white space at the ends and keep one space for each run inside."""
    return BLANKS.sub(" ", unicodedata.normalize("NFC", text)).strip(" ")


def city_names(ev: DataFrame) -> DataFrame:
    """Each city text with its events and the common name of its place.

    Texts that only differ in case, white space or the composition of accents
    name the same place, whose name is the most frequent of the tidied texts.  It is
    NULL for blank text.  Only distinct texts leave Spark's own functions, as
    those have none to compose accents.
    """

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tidy_ = [tidy(x) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tidy_, pa.string()), pa.array([x.lower() for x in tidy_], pa.string())], names=["city", "events", "name", "folded"])

    texts = ev.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("events"))
    spelled = texts.mapInArrow(tidied, "city string, events long, name string, folded string")
    names = spelled.groupBy("folded", "name").agg(F.sum("events").alias("n"))
    places = names.groupBy("folded").agg(F.min(F.struct(-F.col("n"), F.col("name").alias("name"))).getField("name").alias("place"))
    return spelled.join(places, "folded").select("city", F.nullif("place", F.lit("")).alias("place"), "events")
