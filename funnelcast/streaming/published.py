"""Result tables that a stream republishes together after every batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from funnelcast.streaming.state import filesystem, numbered_children

STATUS = "table_status"

# Versions that a running stream leaves for readers still busy with them.
KEPT = 3


class PublishedTables:
    """One folder per batch, ``v=<batch_id>``, holding every table as of that batch.

    The status table is written last and marks a version complete, so readers
    always get tables of the same batch.  A replayed batch overwrites its own folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[int] = []

    def _path(self, version: int, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def write(self, version: int, state: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], events_in: Column) -> None:
        """Store ``state`` once and every table built from it; ``events_in`` counts the raw rows in the state."""
        state.write.mode("overwrite").parquet(self._path(version, "state"))
        stored = self.spark.read.parquet(self._path(version, "state"))
        total = stored.agg(events_in).first()[0] or 0
        counts = []
        for name, build in tables.items():
            build(stored).write.mode("overwrite").parquet(self._path(version, name))
            counts.append((name, self.spark.read.parquet(self._path(version, name)).count(), total))
        status = self.spark.createDataFrame(counts, "table_name string, rows bigint, events_in bigint")
        status.coalesce(1).write.mode("overwrite").parquet(self._path(version, STATUS))
        self._made.append(version)
        self._drop_old()

    def _drop_old(self) -> None:
        """Delete versions that this run made itself and newer ones have replaced."""
        while len(self._made) > KEPT:
            fs, path = filesystem(self.spark, f"{self.root}/v={self._made.pop(0)}")
            fs.delete(path, True)

    def newest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one ``before`` another."""
        versions = numbered_children(self.spark, self.root, "v", f"{STATUS}/_SUCCESS")
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """A table as of the newest complete version, or the newest one ``before`` another."""
        version = self.newest(before)
        if version is None:
            raise LookupError(f"nothing published yet in {self.root}")
        return self.spark.read.parquet(self._path(version, table))
