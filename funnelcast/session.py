"""Where jobs keep their own files.

Jobs that write intermediate or published tables need a folder that every
executor and the Spark driver can reach.  That is the checkpoint folder the
cluster names in ``spark.checkpoint.dir``; each job run takes a fresh
sub-folder of it, so concurrent and repeated runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    context = spark.sparkContext
    path = context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and context.master.split("[")[0] == "local":
            path = tempfile.mkdtemp(prefix="funnelcast-")  # one process, so any folder is shared
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        context.setCheckpointDir(path)
    return str(path).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/funnelcast/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so that a lost executor loses nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
