"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``component_id``.

    ``links`` has two ids per row, ``a`` and ``b``, in any order; ids without a
    link to another one don't appear in the result.  Links are turned into
    stars around ever smaller ids by alternating large-star and small-star
    steps, which takes about the logarithm of the longest path in rounds.  Each
    round is one row per link and is stored in the checkpoint folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        # Large star: the larger neighbours of each id are linked to its smallest one.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        # Small star: an id and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        links = stored(small)
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.union(stars.select("component_id", "component_id").distinct())
