"""Hard negatives: for pairs of an anchor and a similar row, the most similar rows of other classes, within a window.

Rows are found through an inverted multi-index.  Vectors are cut in two halves, each half has a codebook, and a pair
of codewords is a cell.  A row's half-score is at most that of its codeword plus the anchor's length times the
codeword's radius.  A heap over the two sorted lists of these bounds visits cells in falling order of their sum, so
every row above the next cell's bound has been seen.  The search ends when that certifies the rows asked for.

Vectors are whole numbers, so scores are exact and equal ones are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.vectors import finite, whole_numbers

#: Rows scored at once.
BATCH = 1024


def codebook(points: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres of groups of near points."""
    points = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(points)[:size]
    for _ in range(rounds):
        near = nearest(points, centres)
        sums, counts = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class Cells:
    """Rows by the codewords of their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        middle = codebooks[0].shape[1]
        halves = [vectors[:, :middle].astype(np.float64), vectors[:, middle:].astype(np.float64)]
        codes = [nearest(half, book) for half, book in zip(halves, codebooks, strict=True)]
        self.radii = []
        for half, code, book in zip(halves, codes, codebooks, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors, self.codebooks = ids[order], labels[order], vectors[order], codebooks
        self.edges = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows cell by cell, each time with a bound on the scores of all rows still to come."""
        middle, anchor = self.codebooks[0].shape[1], anchor.astype(np.float64)
        bounds = [book @ half + np.linalg.norm(half) * radius for book, half, radius in
                  zip(self.codebooks, (anchor[:middle], anchor[middle:]), self.radii, strict=True)]
        orders = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, orders, strict=True))
        slack = 1e-9 * (1 + abs(first[0]) + abs(second[0]) + abs(first[-1]) + abs(second[-1]))  # for rounding
        heap, rows, held = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = orders[0][i] * len(second) + orders[1][j]
            begin, end = self.edges[cell], self.edges[cell + 1]
            if end > begin:
                rows.append(np.arange(begin, end))
                held += end - begin
            if rows and (held >= BATCH or not heap):
                yield np.concatenate(rows), -heap[0][0] + slack if heap else -np.inf
                rows, held = [], 0
        if rows:
            yield np.concatenate(rows), -np.inf

    def best(self, anchor: np.ndarray, suits: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (lowest, highest) score, the ids and scores of the first ``k`` of the rows that suit."""
        ids, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        lowest = min(low for low, _ in windows)
        for rows, bound in self.visit(anchor):
            rows = rows[suits[rows]]
            found = self.vectors[rows] @ anchor
            wanted = found >= lowest
            ids, scores = np.concatenate([ids, self.ids[rows[wanted]]]), np.concatenate([scores, found[wanted]])
            seen = scores[scores > bound]
            if all(bound < low or np.count_nonzero(seen <= high) >= k for low, high in windows):
                break
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
        return [(ids[i], scores[i]) for i in inside]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256,
                   codewords: int = 16, sample_rows: int = 5000, shard_rows: int = 32_768, anchor_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranks counting from 1.

    An anchor's positives are the ``positives`` other rows of its label with the largest inner product.  The
    negatives of such a pair are the first ``negatives`` rows of other labels whose score is between the two
    ``percent`` of the positive's, both included; ties go to smaller ids.  ``anchors`` holds ids of rows in
    ``vectors``.  Vectors are taken in whole steps of 1 / ``scale``, rounded down.

    Rows with a NULL id or label, a NULL vector or NULL or non-finite numbers take no part.  Of rows with the same
    id the one with the smallest label, then vector, counts.  Vectors of different lengths aren't compared.
    The codebooks are learned on ``sample_rows`` rows at most; the rows found don't depend on them.  All rows are
    indexed, in shards of about ``shard_rows``, which blocks of anchors visit.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(F.col(vector_col)) & (F.size(vector_col) > 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), whole_numbers(F.col(vector_col), scale).alias("x")).alias("row"))
    rows = checkpoint(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.x").alias("width")))
    widest = {r.width: (r.n, int(r.high)) for r in rows.groupBy("width").agg(
        F.count("*").alias("n"), F.max(F.greatest(F.array_max("x"), -F.array_min("x"))).alias("high")).collect()}
    # Sums below 2^53 are exact in floating point; beyond it whole numbers of any size are used.
    books, kinds = {}, {}
    for width, (_, high) in widest.items():
        drawn = rows.where(F.col("width") == width).orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
        sample = np.stack(drawn["x"]).astype(np.float64)
        books[width] = [codebook(half, codewords) for half in (sample[:, : width // 2], sample[:, width // 2:])]
        kinds[width] = np.float64 if width * high**2 < 1 << 53 else object
    asked = checkpoint(rows.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id"))
    total, n_asked = sum(n for n, _ in widest.values()), asked.count()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-n_asked // anchor_rows))

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The first ``k`` of each shard for each anchor, or for each of its positives."""

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            out = []
            if left.num_rows and right.num_rows:
                width = left.column("width")[0].as_py()
                as_matrix = lambda t: t.column("x").combine_chunks().flatten().to_numpy().reshape(t.num_rows, width).astype(kinds[width])
                cells = Cells(left.column("id").to_numpy(), left.column("label").to_numpy(), as_matrix(left), books[width])
                suits = {label: cells.labels == label for label in set(right.column("label").to_pylist())}
                positives = [[(None, None)]] * right.num_rows if same_label else right.column("positives").to_pylist()
                for anchor, label, vector, known in zip(right.column("id").to_pylist(), right.column("label").to_pylist(), as_matrix(right), positives, strict=True):
                    if same_label:
                        pairs, windows, other = known, [(-np.inf, np.inf)], suits[label] & (cells.ids != anchor)
                    else:
                        pairs, other = [(p["id"], p["score"]) for p in known], ~suits[label]
                        windows = [(-(-percent[0] * score // 100), percent[1] * score // 100) for _, score in pairs]
                    for (positive, score), (ids, scores) in zip(pairs, cells.best(vector, other, windows, k), strict=True):
                        limit = (1 << 63) - 1
                        out += [(anchor, positive, score, i, max(-limit, min(limit, int(s)))) for i, s in zip(ids.tolist(), scores, strict=True)]
            columns = zip(*out, strict=True) if out else [[]] * 5
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

        spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        place = lambda n: F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(n)).cast("int")
        index_side = rows.withColumn("shard", place(shards)).withColumn("block", spread(blocks))
        anchor_side = asked.withColumn("shard", spread(shards)).withColumn("block", place(blocks))
        keys = ("width", "shard", "block")
        return index_side.groupBy(*keys).cogroup(anchor_side.groupBy(*keys)).applyInArrow(
            compare, "anchor_id long, positive_id long, positive_score long, id long, score long")

    if not total:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = search(asked, True, positives).withColumn("rank", first).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = search(checkpoint(asked.join(near, "id")), False, negatives)
    first = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", first).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
