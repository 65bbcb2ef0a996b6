"""File-backed stores: committed table versions, keyed upserts and snapshot publishing.

Parquet has no in-place update, so every write makes new files, and a commit record written last names
them.  Readers see only what the newest record names: a write that stops halfway leaves the tables before it
readable as a whole, tables that are committed together change together, and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepulse.functions.lineage import COMPRESSION

#: One row per table of a commit; the schema lets a table without rows be read.
COMMITS = "version string, committed timestamp, name string, folder string, fields string"
WRITE_CONCURRENCY = 4


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _bloom_filter(order: list[str] | None) -> dict[str, str]:
    """Parquet settings for a Bloom filter, as large as its values need, of the first column in ``order``."""
    return {f"parquet.bloom.filter.enabled#{order[0]}": "true", "parquet.bloom.filter.adaptive.enabled": "true"} if order else {}


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_version()

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Write and commit ``df`` as this store's version of ``name``.

        ``sort_by`` clusters rows inside files; statistics and a Bloom filter of its first column then let
        lookups of single values skip what doesn't hold them.
        """
        self.write_all({name: df}, {name: sort_by})

    def write_all(self, tables: Mapping[str, DataFrame], sort_by: Mapping[str, list[str] | None] | None = None) -> None:
        """Write tables as concurrent Spark jobs and commit them together."""
        def save(name: str) -> tuple:
            df, order = tables[name], (sort_by or {}).get(name)
            folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
            (df.sortWithinPartitions(*order) if order else df).write.options(**_bloom_filter(order)).parquet(folder, compression=COMPRESSION)
            return self.version, dt.datetime.now(), name, folder, df.schema.json()

        with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
            rows = list(pool.map(save, tables))
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(self._commits())

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The newest committed ``name``, or that of the given version."""
        return self.read_all([name], version)[name]

    def read_all(self, names: Sequence[str], version: str | None = None) -> dict[str, DataFrame]:
        """Several tables, looked up in one pass over the commits."""
        found = self._newest(names, version)
        for name in names:
            if name not in found:
                raise FileNotFoundError(f"no committed version of {name} in {self.root}")
        read = lambda row: self.spark.read.schema(StructType.fromJson(json.loads(row["fields"]))).parquet(row["folder"])
        return {name: read(found[name]) for name in names}

    def exists(self, name: str) -> bool:
        """Whether ``name`` was ever committed; a store that can't be read raises its error."""
        return name in self._newest([name], None)

    def _commits(self) -> str:
        return f"{self.root}/commits"

    def _newest(self, names: Sequence[str], version: str | None) -> dict[str, Row]:
        """The newest commit of each of the tables that has one."""
        try:
            commits = self.spark.read.schema(COMMITS).parquet(self._commits())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        mine = commits.where(F.col("name").isin(list(names)))
        if version is not None:
            mine = mine.where(F.col("version") == version)
        newest = mine.groupBy("name").agg(F.max_by(F.struct("folder", "fields"), F.struct("version", "committed")).alias("found"))
        return {r["name"]: r["found"] for r in newest.collect()}


def upsert(target: DataFrame, updates: DataFrame, keys: list[str] | str = "_id") -> DataFrame:
    """Replace whole rows of ``target`` by key with ``updates`` and insert new keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def publish_snapshot(previous: DataFrame | None, new: DataFrame, mode: str = "replace",
                     keys: tuple[str, ...] = ("metric", "member")) -> DataFrame:
    """The snapshot to publish: ``replace`` drops every old metric, ``merge`` overwrites matching ones."""
    if mode == "replace" or previous is None:
        return new
    if mode == "merge":
        return upsert(previous, new, list(keys))
    raise ValueError(f"unknown snapshot mode {mode!r}")


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write nested records as Parquet (default) or JSON lines, replacing ``path``'s content.

    Callers pass a folder the current run owns (for example a store version).
    """
    writer = docs.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)


def read_documents(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read nested records back; JSON lines need the record schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
