"""Cutting lineage with tables written to the cluster's shared checkpoint folder.

An intermediate result is written once as Parquet under
``<spark.checkpoint.dir>/carepulse-materialized/<id>`` and read back.  The
read-back plan starts from files: it survives executor loss, keeps column
pruning and filter pushdown, and gives the planner real sizes for its join
choices.  A ``DataFrame.checkpoint`` would compute the input twice (once to
count, once to save) and hide its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MATERIALIZED = "carepulse-materialized"
#: Makes files of ids and repeated text clearly smaller than Spark's default does.
COMPRESSION = "zstd"


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a ``spark.checkpoint.dir`` setting is applied to the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint folder; fails if the session names none."""
    root = shared_checkpoint_dir(df.sparkSession)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to materialize intermediate results")
    path = f"{root.rstrip('/')}/{MATERIALIZED}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)
