"""Access to one delivery of raw extracts as staged DataFrames, and job settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from carepulse.functions.lineage import shared_checkpoint_dir
from carepulse.operators.staging import ENTITIES, stage
from carepulse.sources.raw import RawExtracts

OUTPUT_DIR_CONF = "spark.carepulse.output.dir"


# Plans per application and delivery, reused by every job of the session.  The
# key holds the size and age of the extracts, so a rewritten one gets new plans.
_PLANS: dict[tuple, object] = {}


def session_plan(spark: SparkSession, key: tuple, build):
    """Reuse a plan object built for ``key`` in this Spark application, or build it."""
    full = (spark.sparkContext.applicationId, *key)
    if full not in _PLANS:
        _PLANS[full] = build()
    return _PLANS[full]


def delivery_stamp(spark: SparkSession, folder: str) -> tuple:
    """Name, size and age of everything directly in a delivery's folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


class StagedExtracts(Mapping):
    """Staged view of every extract under ``source_dir`` (lazy DataFrames, plans reused per session)."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = source_dir.rstrip("/")
        self.fmt = fmt
        self.raw = RawExtracts(spark, source_dir, fmt)

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in ENTITIES:
            raise KeyError(entity)
        return session_plan(self.spark, ("staged", self.root, delivery_stamp(self.spark, self.root), self.fmt, entity),
                            lambda: stage(self.raw.read(entity), entity))

    def __iter__(self) -> Iterator[str]:
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and streaming state.

    ``spark.carepulse.output.dir`` if the session sets it, else a folder under the
    cluster's ``spark.checkpoint.dir``.  One of the two must be configured;
    the library never falls back to a machine-local folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        # The configured folder stays the same from one application to the next.
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or shared_checkpoint_dir(spark)
        if not checkpoint:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        root = checkpoint.rstrip("/") + "/carepulse"
    return root.rstrip("/")
