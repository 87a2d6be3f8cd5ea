"""Tables that the incremental refresh adds to across micro-batches.

Structured Streaming tracks which input files have been read (the source log
in the checkpoint) and replays a micro-batch with the same id after a
failure.  What the analyses need beyond that lies in Parquet tables with one
folder per batch, ``batch=<batch_id>``.  A batch writes its own folder only, and
a replayed one overwrites it, so no count is applied twice.

Per-user aggregates are mergeable (min, max, sums): a batch stores one row for
each user that it has events of, and a user's totals are a grouped aggregate
over the user's rows of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.config import DIMENSIONS, FUNNEL_STEPS
from funnelcast.functions.grouping import Part, group_with_text_minima
from funnelcast.operators.funnel import step_first_times
from funnelcast.operators.kpis import weekly_user_flags
from funnelcast.operators.users import activity_parts


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def numbered_children(spark: SparkSession, root: str, prefix: str, mark: str = "_SUCCESS") -> list[int]:
    """Numbers ``n`` of the ``<prefix>=n`` sub-folders of ``root`` that hold the file ``mark``, which makes them complete."""
    fs, hroot = filesystem(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), mark)):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class AppendedTable:
    """A table that each batch adds one folder of rows to."""

    def __init__(self, spark: SparkSession, root: str, schema=None, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def batches(self) -> list[int]:
        return numbered_children(self.spark, self.root, "batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.partition_by:  # one task per partition value, more for a large one, so that files stay few
            df = df.hint("rebalance", *[F.col(c) for c in self.partition_by])
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}", partitionBy=self.partition_by or None)

    def read(self, upto: int | None = None, after: int | None = None) -> DataFrame | None:
        ids = [b for b in self.batches() if (upto is None or b <= upto) and (after is None or b > after)]
        if not ids:
            return None
        paths = [f"{self.root}/batch={b}" for b in ids]
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        return reader.option("basePath", self.root).parquet(*paths)


# Per-user partial aggregates ---------------------------------------------------


def _user_parts(steps: Sequence[str]) -> list[Part]:
    return [*activity_parts(), *step_first_times(steps), ("cohort_date", F.min("event_date"), F.min)]


def user_partials(ev: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Mergeable per-user aggregates of a batch of staged events."""
    return group_with_text_minima(ev, "user_id", DIMENSIONS, _user_parts(steps))


def merge_user_partials(partials: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per user from the aggregates of any number of batches."""
    merged = [(name, merge(name), merge) for name, _, merge in _user_parts(steps)]
    return group_with_text_minima(partials, "user_id", DIMENSIONS, merged)


def week_user_flags(ev: DataFrame, a: str = "job_search", b: str = "job_apply") -> DataFrame:
    """Per (week, user) flags of a batch; merging is a max over batches."""
    return weekly_user_flags(ev, a, b)


def merge_week_flags(flags: DataFrame) -> DataFrame:
    return flags.groupBy("event_week", "user_id").agg(F.max("did_a").alias("did_a"), F.max("did_b").alias("did_b"))


def distinct_user_days(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()
