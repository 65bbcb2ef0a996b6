"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors get binary codes: signs after rotations that are learned on a sample to lose little.  A code is
split into substrings, and each substring has an index of its own.  If two codes differ in at most r bits,
one of their m substrings differs in at most r/m, so probing every index that far finds every code within
the radius.  Those are ranked by their inner products with the original vectors.

The radius comes from an audit: for some queries the true neighbours are found by comparing all vectors,
and the radius is the distance within which nearly all of them lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.vectors import matrix, same_length, usable

BITS, SUBSTRING = 256, 16
FOUND = "query_id long, vec_id long, score double, distance int"


def learn_rotations(sample: np.ndarray, bits: int = BITS, rounds: int = 20, seed: int = 1) -> np.ndarray:
    """Rotations side by side, each turned until the signs of the sample lie close to it (iterative quantization)."""
    rng, width, out = np.random.default_rng(seed), sample.shape[1], []
    while sum(r.shape[1] for r in out) < bits:
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        out.append(rotation)
    return np.concatenate(out, axis=1)[:, :bits]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all as long as the longest: angles then follow inner products."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))
    return np.concatenate([vectors, rest[:, None]], axis=1) / longest


def codes(lifted_vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as rows of substrings."""
    return np.packbits(lifted_vectors @ rotations >= 0, axis=1).view(f"u{SUBSTRING // 8}")


class SubstringIndex:
    """The rows that have each value of each substring."""

    def __init__(self, table: np.ndarray) -> None:
        self.codes = table
        self.columns = [np.unique(column, return_inverse=True) for column in table.T]

    def within(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Every row whose code differs in at most ``radius`` bits, and in how many."""
        hit = np.zeros(len(self.codes), bool)
        for (values, rows), part in zip(self.columns, code, strict=True):
            hit |= (np.bitwise_count(values ^ part) <= radius // len(code))[rows]
        rows = np.flatnonzero(hit)
        distance = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)
        return rows[distance <= radius], distance[distance <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            sample_rows: int = 5000, audit_queries: int = 64, recall: float = 0.98, shard_rows: int = 16_384, query_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables have an id and a vector.  A row with the query's id is no candidate for it; ties go to the
    smaller id.  Vectors that are NULL, zero or not finite, or of an uncommon length, take no part, nor do
    rows without an id.  All vectors are indexed, in shards of about ``shard_rows``; blocks of queries visit
    every shard.  The rotations are learned on ``sample_rows`` rows at most.  A query that finds fewer than
    ``k`` vectors in a shard gets a wider radius there.
    """

    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())

    rows = checkpoint(same_length(prepared(vectors), "vector"))
    total, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = rows.orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    width = len(drawn["vector"][0])
    rotations = learn_rotations(lifted(np.stack(drawn["vector"]).astype(np.float64), longest))
    asked = checkpoint(prepared(queries).where(F.size("vector") == width))
    shards, blocks = -(-total // shard_rows), max(1, -(-asked.count() // query_rows))

    def search(queries: DataFrame, blocks: int, radius: int | None) -> DataFrame:
        """The ``k`` best of each shard for each query; without a radius all vectors are compared."""

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            out = []
            if left.num_rows and right.num_rows:
                ids, here, wanted = left.column("id").to_numpy(), matrix(left.column("vector")), matrix(right.column("vector"))
                index = SubstringIndex(codes(lifted(here, longest), rotations))
                lengths = np.sqrt((wanted**2).sum(axis=1, keepdims=True))
                asked_codes = codes(np.concatenate([wanted / lengths, np.zeros((len(wanted), 1))], axis=1), rotations)
                for query_id, query, code in zip(right.column("id").to_pylist(), wanted, asked_codes, strict=True):
                    reach = BITS if radius is None else radius
                    near, distance = index.within(code, reach)
                    while len(near) <= k and reach < BITS:
                        reach = min(BITS, reach + SUBSTRING)
                        near, distance = index.within(code, reach)
                    other = ids[near] != query_id
                    near, distance = near[other], distance[other]
                    score = here[near] @ query
                    best = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(best), query_id), ids[near][best], score[best], distance[best].astype(np.int32)))
            columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, t) for t in ("i8", "i8", "f8", "i4")]
            return pa.Table.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score", "distance"])

        spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        place = lambda n: F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(n)).cast("int")
        index_side = rows.select("id", "vector", place(shards).alias("shard"), spread(blocks).alias("block"))
        query_side = queries.select("id", "vector", spread(shards).alias("shard"), place(blocks).alias("block"))
        return index_side.groupBy("shard", "block").cogroup(query_side.groupBy("shard", "block")).applyInArrow(compare, FOUND)

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    audited = ranked(search(asked.orderBy(F.xxhash64("id")).limit(audit_queries), 1, None))
    radius = audited.agg(F.percentile("distance", recall)).first()[0]
    radius = BITS if radius is None else int(np.ceil(radius))
    return ranked(search(asked, blocks, radius)).select("query_id", "rank", F.col("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
